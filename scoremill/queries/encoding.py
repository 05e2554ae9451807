"""Weight of evidence (WoE) encoding and feature selection queries, using the current binning rules."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoremill.functions.columns import nan_to_null, period_start
from scoremill.operators import profiling, selection
from scoremill.operators.binning import apply_buckets
from scoremill.operators.design import WHOLE, Design
from scoremill.operators.evidence import (
    apply_weights,
    bucket_counts,
    learn_weights,
    add_woe,
    add_woe_by_period,
)
from scoremill.operators.features import select_columns
from scoremill.operators.messages import MESSAGE_ID
from scoremill.operators.training import Trial, select_features
from scoremill.plans.encode import SELECTED_FEATURES, MODEL_INPUT
from scoremill.queries.common import create_output_writer, resolve_output_folder
from scoremill.settings import APPLIED_AT, DEFAULT_SETTINGS, KEY, LABEL
from scoremill.sources.models import save_feature_list
from scoremill.sources.portfolio import Portfolio
from scoremill.sources.tables import create_local_dataframe, write_table


def woe_fit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Compute, save and return the counts, WoE and information value (IV) of each non-empty bucket."""
    portfolio = Portfolio(spark, data_dir)
    woe_df = add_woe(bucket_counts(portfolio.applications, portfolio.form_bins))
    return write_table(woe_df, resolve_output_folder(spark, output, "weights"))


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode incoming messages with WoE fitted on the labelled applications, and deduplicate by message ID."""
    portfolio = Portfolio(spark, data_dir)
    weights = learn_weights(portfolio.applications, portfolio.form_bins)
    return apply_weights(
        portfolio.incoming, weights, keep=[MESSAGE_ID, KEY]
    ).dropDuplicates([MESSAGE_ID])


def woe_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly WoE per bucket and IV per feature, alongside the overall WoE."""
    portfolio = Portfolio(spark, data_dir)
    quarter_col = "quarter_start"
    applications_df = portfolio.applications.withColumn(
        quarter_col, period_start(APPLIED_AT, "quarter")
    )
    woe_df = add_woe_by_period(
        bucket_counts(applications_df, portfolio.form_bins, by=[quarter_col]),
        quarter_col,
    )
    return woe_df.drop("non_events", "iv_part").withColumnRenamed(
        "period_iv", "quarter_iv"
    )


def iv_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each form feature's IV and position in the selection, and save the selected features' buckets."""
    portfolio = Portfolio(spark, data_dir)
    weights = learn_weights(portfolio.applications, portfolio.form_bins)
    selected = selection.informative(weights, DEFAULT_SETTINGS.iv_threshold)
    bucketed_df = apply_buckets(
        portfolio.applications, [woe.binning for woe in selected], keep=[KEY, LABEL]
    )
    write_table(
        bucketed_df, resolve_output_folder(spark, output, "bucketed-informative")
    )
    positions = {woe: position for position, woe in enumerate(selected, 1)}
    rows = (
        (woe.feature, woe.iv, woe in positions, positions.get(woe)) for woe in weights
    )
    return create_local_dataframe(
        spark, rows, "feature string, iv double, kept boolean, kept_no int"
    )


def project_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the application key, label and raw values of the features that pass the IV filter, in feature order."""
    portfolio = Portfolio(spark, data_dir)
    selected = selection.informative(
        learn_weights(portfolio.applications, portfolio.form_bins),
        DEFAULT_SETTINGS.iv_threshold,
    )
    return nan_to_null(
        select_columns(
            portfolio.applications, [KEY, LABEL, *(woe.feature for woe in selected)]
        )
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each ordered pair of WoE-encoded form features; null if either is constant."""
    portfolio = Portfolio(spark, data_dir)
    with Design(portfolio.applications, portfolio.form_bins) as design:
        weights = design.weights(WHOLE)
        [matrix] = selection.compute_correlation_matrices(design, [(WHOLE, weights)])
    rows = (
        (woe_a.feature, woe_b.feature, None if math.isnan(correlation) else correlation)
        for woe_a, correlations in zip(weights, matrix.tolist(), strict=True)
        for woe_b, correlation in zip(weights, correlations, strict=True)
    )
    return create_local_dataframe(
        spark, rows, "feature_a string, feature_b string, correlation double"
    )


def prune_correlated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether each feature that passes the IV filter is kept, or which earlier correlated feature excludes it.

    Saves the selected feature list and the WoE-encoded model input.
    """
    portfolio = Portfolio(spark, data_dir)
    with Design(portfolio.applications, portfolio.form_bins) as design:
        [result] = select_features(design, [Trial()])
    create_output_writer(spark, output, "pruned").save(
        {
            MODEL_INPUT: partial(
                write_table,
                apply_weights(portfolio.applications, result.kept, keep=[KEY, LABEL]),
            ),
            SELECTED_FEATURES: partial(
                save_feature_list, spark, [woe.feature for woe in result.kept]
            ),
        }
    )
    names = (woe.feature for woe in result.informative)
    rows = (
        (
            name,
            name not in result.dropped_by,
            *result.dropped_by.get(name, (None, None)),
        )
        for name in names
    )
    return create_local_dataframe(
        spark,
        rows,
        "feature string, kept boolean, dropped_by string, correlation double",
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance inflation factor (VIF) of each feature that passes the IV filter."""
    portfolio = Portfolio(spark, data_dir)
    with Design(portfolio.applications, portfolio.form_bins) as design:
        selected = selection.informative(
            design.weights(WHOLE), DEFAULT_SETTINGS.iv_threshold
        )
        [matrix] = selection.compute_correlation_matrices(design, [(WHOLE, selected)])
    rows = zip(
        (woe.feature for woe in selected), selection.compute_vif(matrix), strict=True
    )
    return create_local_dataframe(spark, rows, "feature string, vif double")


def feature_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact univariate AUC and signed Gini of each raw numeric feature."""
    return profiling.compute_feature_gini(Portfolio(spark, data_dir).applications)
