"""Streaming jobs. Each processes all currently available source files and returns its output table.

When rerun with the same ``folder``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from scoremill.operators.history import (
    BUREAU,
    INSTALLMENTS,
    HistorySpec,
    Measure,
    Statistic,
    features_by_key,
)
from scoremill.queries.common import CHAMPION, EXTENDED
from scoremill.session import new_scratch_path
from scoremill.settings import KEY
from scoremill.sources.files import child
from scoremill.sources.portfolio import (
    APPLICATIONS,
    INCOMING_APPLICATIONS,
    LOAN_OUTCOMES,
    Portfolio,
)
from scoremill.sources.schemas import STREAM_SCHEMAS
from scoremill.sources.sharded import KeyedTable
from scoremill.streaming.features import maintain_history_features, maintain_woe_table
from scoremill.streaming.runtime import read_parquet_stream
from scoremill.streaming.scores import (
    maintain_current_scores,
    log_scores,
    match_outcomes,
    monitor_scores,
)

PAYMENTS_SO_FAR = HistorySpec(
    INSTALLMENTS.table,
    (
        Measure("n_rows", Statistic.ROWS, "payment_seq"),
        Measure("last_payment_seq", Statistic.MAX, "payment_seq"),
        *INSTALLMENTS.measures,
    ),
    INSTALLMENTS.order,
)


def _read_stream(portfolio: Portfolio, table: str) -> DataFrame:
    return read_parquet_stream(
        portfolio.spark, portfolio.path(table), STREAM_SCHEMAS[table]
    )


def stream_bureau_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each key's six bureau features as bureau rows arrive."""
    bureau_df = _read_stream(Portfolio(spark, data_dir), BUREAU.table)
    return maintain_history_features(
        bureau_df, BUREAU, folder or new_scratch_path(spark, "bureau-features")
    ).catch_up()


def stream_last_payments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each key's overall and last-three payment means, handling out-of-order payments."""
    payments_df = _read_stream(Portfolio(spark, data_dir), INSTALLMENTS.table)
    return maintain_history_features(
        payments_df, PAYMENTS_SO_FAR, folder or new_scratch_path(spark, "last-payments")
    ).catch_up()


def stream_woe(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the weight of evidence (WoE) of the existing bins as labelled applications arrive."""
    portfolio = Portfolio(spark, data_dir)
    applications_df = _read_stream(portfolio, APPLICATIONS)
    job = maintain_woe_table(
        applications_df,
        portfolio.bins_for(applications_df),
        folder or new_scratch_path(spark, "live-weights"),
    )
    return job.catch_up().drop("non_events", "iv_part")


def stream_score_applications(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score deduplicated messages with the extended scorecard and return the score log.

    The history features are built once per ``folder``, so later runs do not read the history tables.
    """
    portfolio = Portfolio(spark, data_dir)
    folder = folder or new_scratch_path(spark, "score-log")
    feature_table = KeyedTable(spark, child(folder, "history"), [KEY])
    if not feature_table.batches:
        feature_table.upsert(features_by_key(portfolio.histories), "all history")
    messages_df = _read_stream(portfolio, INCOMING_APPLICATIONS)
    return log_scores(
        messages_df, feature_table, portfolio.scorecard(EXTENDED), folder
    ).catch_up()


def stream_current_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the champion score of each application's latest version as messages arrive."""
    portfolio = Portfolio(spark, data_dir)
    folder = folder or new_scratch_path(spark, "current-scores")
    messages_df = _read_stream(portfolio, INCOMING_APPLICATIONS)
    return maintain_current_scores(
        messages_df, portfolio.scorecard(CHAMPION), folder
    ).catch_up()


def stream_score_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate volume, late arrivals and the champion's predicted risk per day and sales channel."""
    portfolio = Portfolio(spark, data_dir)
    folder = folder or new_scratch_path(spark, "score-monitor")
    return monitor_scores(
        _read_stream(portfolio, INCOMING_APPLICATIONS),
        portfolio.scorecard(CHAMPION),
        folder,
    ).catch_up()


def stream_outcome_match(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join champion scores to the outcomes reported within a year of the application."""
    portfolio = Portfolio(spark, data_dir)
    folder = folder or new_scratch_path(spark, "outcome-match")
    messages_df = _read_stream(portfolio, INCOMING_APPLICATIONS)
    outcomes_df = _read_stream(portfolio, LOAN_OUTCOMES)
    return match_outcomes(
        messages_df, outcomes_df, portfolio.scorecard(CHAMPION), folder
    ).catch_up()
