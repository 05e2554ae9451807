"""Queries that fit binning rules and apply saved ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from scoremill.operators import binning, bucketing
from scoremill.operators.category_prebins import categorical_prebins, number_categories
from scoremill.operators.features import NUMERIC, feature_kinds, features_of_kind
from scoremill.operators.history import HISTORY_DECIMALS
from scoremill.operators.merging import merge_prebins
from scoremill.operators.numeric_prebins import numeric_prebins
from scoremill.operators.quantile_prebins import (
    compute_quantile_cuts,
    approx_numeric_prebins,
)
from scoremill.queries.common import resolve_output_folder
from scoremill.settings import DEFAULT_SETTINGS, KEY
from scoremill.sources.models import save_bins
from scoremill.sources.portfolio import Portfolio
from scoremill.sources.tables import write_table


def prebin_numeric_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each numeric application feature into up to 40 prebins using a decision tree fitted on the label."""
    return numeric_prebins(Portfolio(spark, data_dir).applications).drop(
        "kind", "category"
    )


def prebin_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical application feature by frequency, grouping rare categories together."""
    return number_categories(Portfolio(spark, data_dir).applications)


def optimal_bins_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimal monotonic binning, with at most five buckets, for each numeric application feature."""
    return bucketing.final_intervals(
        merge_prebins(numeric_prebins(Portfolio(spark, data_dir).applications))
    )


def optimal_bins_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimal grouping of each categorical feature's prebins into at most five buckets."""
    return merge_prebins(
        categorical_prebins(Portfolio(spark, data_dir).applications)
    ).drop("kind")


def fit_bucketing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and return the binning rules for all form and history features."""
    features_df = Portfolio(spark, data_dir).features
    merged_df = bucketing.learn_buckets(features_df, decimals=HISTORY_DECIMALS)
    rules = bucketing.binning_rules(
        merged_df.collect(), feature_kinds(features_df), HISTORY_DECIMALS
    )
    save_bins(spark, rules, resolve_output_folder(spark, output, "bins"))
    return bucketing.rule_table(merged_df)


def bucket_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit bins for all form and history features, then save and return one summary row per feature."""
    df = Portfolio(spark, data_dir).features
    summary_df = bucketing.bucket_summary(
        bucketing.learn_buckets(df, decimals=HISTORY_DECIMALS), feature_kinds(df)
    )
    return write_table(
        summary_df.coalesce(1), resolve_output_folder(spark, output, "bucket-summary")
    ).drop("n", "cuts")


def apply_buckets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bucket the application features with the current binning rules, then write the result and read it back."""
    portfolio = Portfolio(spark, data_dir)
    bucketed_df = binning.apply_buckets(
        portfolio.applications, portfolio.form_bins, keep=[KEY]
    )
    return write_table(bucketed_df, resolve_output_folder(spark, output, "bucketed"))


def approx_quantile_prebins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 39 approximate quantiles that split each numeric application feature into 40 equal-frequency bins."""
    return compute_quantile_cuts(Portfolio(spark, data_dir).applications)


def approx_supervised_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sketch-based, near-optimal monotonic cuts and their exact IV for all numeric form and history features."""
    features_df = Portfolio(spark, data_dir).features
    names = features_of_kind(features_df, NUMERIC)
    merged_df = merge_prebins(
        approx_numeric_prebins(features_df, decimals=HISTORY_DECIMALS)
    )
    cut_cols = (
        get("cuts", i).alias(f"cut_{i + 1}")
        for i in range(DEFAULT_SETTINGS.max_buckets - 1)
    )
    return bucketing.bucket_summary(merged_df, dict.fromkeys(names, NUMERIC)).select(
        "feature", "n", *cut_cols, "iv"
    )
