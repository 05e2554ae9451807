"""Queries that score applications with the saved scorecards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoremill.operators import scorecard
from scoremill.operators.evidence import bucket_counts
from scoremill.plans.outputs import publish_report
from scoremill.plans.scoring import score_applications
from scoremill.queries.common import (
    CHAMPION,
    EXTENDED,
    score_with_champion,
    create_output_writer,
    resolve_output_folder,
)
from scoremill.settings import KEY
from scoremill.sources.models import save_scorecards
from scoremill.sources.portfolio import Portfolio
from scoremill.sources.tables import create_local_dataframe


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's log-odds, probability of default and predicted class from the champion."""
    return score_with_champion(spark, data_dir).select(
        KEY, "margin", "probability", "prediction"
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's predicted class from every saved scorecard."""
    portfolio = Portfolio(spark, data_dir)
    margins_df = scorecard.compute_margins_by_model(
        portfolio.features, portfolio.scorecards, keep=[KEY]
    )
    return margins_df.select(
        KEY, "model_name", scorecard.predicted_class(col("margin")).alias("prediction")
    )


def application_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's champion score, both as a sum of rounded points and unrounded."""
    exact_score = scorecard.exact_score(col("margin")).alias("exact_score")
    return score_with_champion(spark, data_dir).select(KEY, "score", exact_score)


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that lower each application's champion score the most."""
    portfolio = Portfolio(spark, data_dir)
    return scorecard.compute_reason_codes(
        portfolio.applications, portfolio.scorecard(CHAMPION)
    )


def scorecard_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every saved scorecard's points table with application counts per bucket, and write it as CSV."""
    portfolio = Portfolio(spark, data_dir)
    binnings = list(
        dict.fromkeys(
            binning
            for model in portfolio.scorecards.values()
            for binning in model.binnings
        )
    )
    count_rows = bucket_counts(portfolio.features, binnings, label=None).collect()
    counts = {(feature, bucket): n for feature, bucket, n in count_rows}
    total = portfolio.applications.count()
    rows = (
        (name, *row)
        for name, model in portfolio.scorecards.items()
        for row in model.points_table(counts, total)
    )
    points_df = create_local_dataframe(
        spark, rows, f"model_name string, {scorecard.POINTS_SCHEMA}"
    )
    return publish_report(points_df, resolve_output_folder(spark, output, "points"))


def score_from_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the extended scorecard, then reload it to score each incoming application's latest version."""
    portfolio = Portfolio(spark, data_dir)
    writer = create_output_writer(spark, output, "scoring")
    save_scorecards(
        spark, {EXTENDED: portfolio.scorecard(EXTENDED)}, writer.path("model")
    )
    return score_applications(
        portfolio.incoming,
        portfolio.history,
        writer.path("model"),
        writer.path("scores"),
    )
