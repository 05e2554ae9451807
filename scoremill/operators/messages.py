"""Process new applications and their outcomes, which arrive as messages that may be updated, late or duplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, row_number, try_divide

from scoremill.functions.columns import margin_to_probability
from scoremill.operators.metrics import MARGIN_BAND_WIDTH, auc
from scoremill.operators.ordering import band_by_width
from scoremill.settings import DEFAULT_SETTINGS, KEY, LABEL, Settings

MESSAGE_ID = "message_id"
RECEIVED_AT = "received_at"
OUTCOME_ID = "outcome_id"
OBSERVED_AT = "observed_at"


def latest_per_key(df: DataFrame, *order_cols: str, key: str = KEY) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Each partition is deduplicated by key before the shuffle."""
    recency_window = Window.partitionBy(key).orderBy(*map(desc, order_cols))
    return (
        df.withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") == 1)
        .drop("recency")
    )


def latest_applications(
    messages_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest version of each application by filing time, breaking ties by highest message id."""
    return latest_per_key(
        messages_df, settings.time_column, MESSAGE_ID, key=settings.key
    )


def with_outcomes(applications_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Add the label from each application's latest outcome, or null if there is none yet."""
    return applications_df.join(
        latest_per_key(outcomes_df, OBSERVED_AT, OUTCOME_ID).select(KEY, LABEL),
        KEY,
        "left",
    )


def backtest(scored_df: DataFrame, period_col: str) -> DataFrame:
    """Compute ``n_scored, n_labelled, events, mean_probability, auc`` for each period.

    The last three metrics cover labelled rows only.
    """
    counts_df = scored_df.groupBy(period_col, "margin").agg(
        count("*").alias("n_scored"),
        count(LABEL).alias("n"),
        count_if(col(LABEL) == 1).alias("events"),
    )
    counts_df = counts_df.withColumn(
        "expected", col("n") * margin_to_probability(col("margin"))
    )
    return auc(
        band_by_width(counts_df, "margin", MARGIN_BAND_WIDTH),
        [period_col],
        also_sum=["n_scored", "expected"],
    ).select(
        period_col,
        "n_scored",
        col("n").alias("n_labelled"),
        "events",
        try_divide("expected", "n").alias("mean_probability"),
        "auc",
    )
