"""Queries that fit, validate and tune scorecards."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoremill.operators.design import WHOLE, Design
from scoremill.operators.logistic import Fit, Problem
from scoremill.operators.sampling import split_by_date
from scoremill.operators.selection import INSIGNIFICANT, informative
from scoremill.operators.training import (
    Trial,
    run_backward_elimination,
    refit_significant_features,
    train,
)
from scoremill.plans.model import (
    FINAL_MODEL,
    FIRST_MODEL,
    SIGNIFICANT_FEATURES,
    build_coefficient_table,
    save_fit,
)
from scoremill.plans.outputs import publish_report
from scoremill.plans.segments import fit_segments
from scoremill.plans.tuning import run_grid_search
from scoremill.plans.validation import (
    cross_validate,
    search_penalty,
    sweep_thresholds,
    walk_forward_validate,
)
from scoremill.queries.common import (
    TEST_START_DATE,
    create_output_writer,
    resolve_output_folder,
)
from scoremill.session import new_scratch_path
from scoremill.settings import DEFAULT_SETTINGS
from scoremill.sources.models import save_feature_list
from scoremill.sources.portfolio import Portfolio
from scoremill.sources.tables import create_local_dataframe, write_table

QUARTER_BOUNDARIES = [
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
    date(2025, 1, 1),
]
IV_THRESHOLDS = [0.02, 0.05, 0.1]
CORR_LIMITS = [0.4, 0.6, 0.8]
PENALTIES = [0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0]
TUNING_GRID = {
    "max_buckets": [5, 8],
    "min_bucket_share": [0.02, 0.05],
    "iv_threshold": [0.02, 0.05],
    "corr_limit": [0.6, 0.8],
    "penalty": [1.0, 30.0],
}


def _build_form_design(spark: SparkSession, data_dir: str) -> Design:
    portfolio = Portfolio(spark, data_dir)
    return Design(portfolio.applications, portfolio.form_bins)


def _fit_initial_model(design: Design) -> Fit | None:
    _, [fit] = train(design, [Trial()])
    return fit


def scorecard_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression on the selected form features, and return its coefficients."""
    with _build_form_design(spark, data_dir) as design:
        fit = _fit_initial_model(design)
    save_fit(spark, FIRST_MODEL, fit, resolve_output_folder(spark, output, "model"))
    return build_coefficient_table(spark, fit).select("term", "coef")


def coefficient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient, standard error, z-score and p-value of each term in the initial model."""
    with _build_form_design(spark, data_dir) as design:
        return build_coefficient_table(spark, _fit_initial_model(design))


def pvalue_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fitted feature's p-value and whether it passes the significance threshold."""
    with _build_form_design(spark, data_dir) as design:
        fit = _fit_initial_model(design)
    terms, insignificant = (
        (fit.stats[1:], fit.insignificant(DEFAULT_SETTINGS.p_value_threshold))
        if fit
        else ([], [])
    )
    rows = ((term.term, term.p_value, term not in insignificant) for term in terms)
    return create_local_dataframe(
        spark, rows, "feature string, p_value double, kept boolean"
    )


def scorecard_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit without insignificant features, save the final model, and return the initial and final coefficients."""
    with _build_form_design(spark, data_dir) as design:
        initial_fit = _fit_initial_model(design)
        [final_fit] = refit_significant_features(
            design, [initial_fit], DEFAULT_SETTINGS.p_value_threshold
        )
    create_output_writer(spark, output, "model").save(
        {
            SIGNIFICANT_FEATURES: partial(
                save_feature_list, spark, final_fit.features if final_fit else []
            ),
            FINAL_MODEL: partial(save_fit, spark, FINAL_MODEL, final_fit),
        }
    )
    initial_coefs, final_coefs = (
        {term.term: term.coef for term in fit.stats} if fit else {}
        for fit in (initial_fit, final_fit)
    )
    rows = (
        (term, coef, term in final_coefs, final_coefs.get(term))
        for term, coef in initial_coefs.items()
    )
    return create_local_dataframe(
        spark, rows, "term string, first_coef double, kept boolean, final_coef double"
    )


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination and return each term's removal round and the statistics from its last fit."""
    with _build_form_design(spark, data_dir) as design:
        problem = Problem(
            WHOLE,
            informative(design.weights(WHOLE), DEFAULT_SETTINGS.iv_threshold),
            DEFAULT_SETTINGS.penalty,
        )
        fits = run_backward_elimination(
            design, problem, DEFAULT_SETTINGS.p_value_threshold
        )
    latest_stats_by_term = {
        term.term: (
            term.term,
            round_number if round_number < len(fits) else None,
            term.coef,
            term.z,
        )
        for round_number, fit in enumerate(fits, 1)
        for term in fit.stats
    }
    return create_local_dataframe(
        spark,
        latest_stats_by_term.values(),
        "term string, removed_in_round int, coef double, z double",
    )


def selection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feature selection step, if any, drops each form and history feature."""
    portfolio = Portfolio(spark, data_dir)
    with Design(portfolio.features, portfolio.bins_for(portfolio.features)) as design:
        [selection], [fit] = train(design, [Trial()])
    z_scores = {term.term: term.z for term in fit.stats[1:]} if fit else {}
    insignificant = (
        {term.term for term in fit.insignificant(DEFAULT_SETTINGS.p_value_threshold)}
        if fit
        else set()
    )
    dropped_by = {
        feature: correlated_feature
        for feature, (correlated_feature, _) in selection.dropped_by.items()
    }
    statuses = {
        woe: INSIGNIFICANT if woe.feature in insignificant else selection.verdict(woe)
        for woe in selection.weights
    }
    rows = (
        (
            woe.feature,
            woe.iv,
            statuses[woe],
            dropped_by.get(woe.feature),
            z_scores.get(woe.feature),
        )
        for woe in statuses
    )
    return create_local_dataframe(
        spark,
        rows,
        "feature string, iv double, verdict string, dropped_by string, z double",
    )


def segment_scorecards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a scorecard per loan product, and return all their coefficients."""
    portfolio = Portfolio(spark, data_dir)
    segment_col = "contract_type"
    folder = resolve_output_folder(spark, output, "product-models")
    coefficients_df = fit_segments(
        portfolio.applications, portfolio.form_bins, segment_col, folder
    )
    return coefficients_df.selectExpr(
        f"model_name AS {segment_col}", "term", "coef", "n", "events"
    )


def cross_validated_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation, publish the AUC per fold, and return each application's probability."""
    portfolio = Portfolio(spark, data_dir)
    scores_df, fold_aucs_df = cross_validate(
        portfolio.applications, portfolio.form_bins
    )
    publish_report(fold_aucs_df, resolve_output_folder(spark, output, "fold-aucs"))
    return scores_df


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quarter of 2024, report the size and performance of a scorecard trained on all earlier data."""
    portfolio = Portfolio(spark, data_dir)
    report_df = walk_forward_validate(
        portfolio.applications, portfolio.form_bins, QUARTER_BOUNDARIES
    )
    return report_df.withColumnRenamed("period_start", "quarter_start")


def selection_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected features and out-of-time AUC for nine pairs of IV and correlation thresholds."""
    portfolio = Portfolio(spark, data_dir)
    split = split_by_date(TEST_START_DATE)
    return sweep_thresholds(
        portfolio.applications, portfolio.form_bins, split, IV_THRESHOLDS, CORR_LIMITS
    )


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-time loss for six regularisation strengths."""
    portfolio = Portfolio(spark, data_dir)
    return search_penalty(
        portfolio.applications,
        portfolio.form_bins,
        split_by_date(TEST_START_DATE),
        PENALTIES,
    )


def tune_scorecard_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search binning limits, selection thresholds and penalties, and return all 32 scorecards' holdout AUCs."""
    return run_grid_search(
        write_table(
            Portfolio(spark, data_dir).features, new_scratch_path(spark, "features")
        ),
        TUNING_GRID,
    )
