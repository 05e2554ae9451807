"""Queries that monitor scorecards on new applications: drift, realised performance and recalibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoremill.functions.columns import period_start
from scoremill.operators import stability
from scoremill.operators.binning import apply_buckets
from scoremill.operators.messages import (
    MESSAGE_ID,
    backtest,
    latest_applications,
    with_outcomes,
)
from scoremill.operators.metrics import margin_counts
from scoremill.operators.recalibration import RECALIBRATIONS, recalibrate
from scoremill.operators.scorecard import compute_margins_by_model
from scoremill.queries.common import CHAMPION, event, rivals, resolve_output_folder
from scoremill.settings import APPLIED_AT, KEY, LABEL
from scoremill.sources.models import save_scorecards
from scoremill.sources.portfolio import Portfolio
from scoremill.sources.tables import create_local_dataframe

MONTH = "month_start"


def _latest_versions_with_month(messages_df: DataFrame) -> DataFrame:
    return latest_applications(messages_df).withColumn(
        MONTH, period_start(APPLIED_AT, "month")
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly population stability index (PSI) of champion scores, new versus labelled applications."""
    portfolio = Portfolio(spark, data_dir)
    baseline_df, recent_df = map(
        portfolio.scorecard(CHAMPION).apply,
        (portfolio.applications, portfolio.incoming),
    )
    return stability.compute_score_psi(
        baseline_df, _latest_versions_with_month(recent_df), MONTH
    )


def feature_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly PSI of each form feature's bucket distribution, new versus labelled applications."""
    portfolio = Portfolio(spark, data_dir)
    bins = portfolio.form_bins
    recent_df = _latest_versions_with_month(
        apply_buckets(portfolio.incoming, bins, keep=[KEY, APPLIED_AT, MESSAGE_ID])
    )
    return stability.compute_feature_psi(
        apply_buckets(portfolio.applications, bins), recent_df, bins, MONTH
    )


def score_shift_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution in points to the shift in the champion's mean score, by month."""
    portfolio = Portfolio(spark, data_dir)
    recent_df = _latest_versions_with_month(portfolio.incoming)
    return stability.compute_points_shift(
        portfolio.applications, recent_df, portfolio.scorecard(CHAMPION), MONTH
    )


def outcome_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the champion's predictions against the outcomes reported so far, by application month."""
    portfolio = Portfolio(spark, data_dir)
    scored_df = _latest_versions_with_month(
        portfolio.scorecard(CHAMPION).apply(portfolio.incoming)
    )
    return backtest(with_outcomes(scored_df, portfolio.outcomes), MONTH)


def recalibrate_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recalibrate the champion and challenger on reported outcomes, save them, and return the intercepts and slopes."""
    portfolio = Portfolio(spark, data_dir)
    models = rivals(portfolio)
    labelled_df = with_outcomes(
        latest_applications(portfolio.incoming), portfolio.outcomes
    ).filter(col(LABEL).isNotNull())
    counts_df = margin_counts(
        compute_margins_by_model(labelled_df, models, keep=[LABEL]),
        event(),
        ["model_name"],
    )
    results = recalibrate(counts_df, models)
    valid_fits = (result for result in results if result.slope is not None)
    recalibrated = {
        fit.model_name: models[fit.model_name].rescaled(fit.intercept, fit.slope)
        for fit in valid_fits
    }
    save_scorecards(
        spark, recalibrated, resolve_output_folder(spark, output, "recalibrated")
    )
    return create_local_dataframe(spark, results, RECALIBRATIONS)
