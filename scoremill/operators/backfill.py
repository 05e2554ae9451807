"""Backfill point-in-time application scores from the credit history delivered as of each day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead

from scoremill.operators.features import has_column, select_columns
from scoremill.operators.history import HistoryTables
from scoremill.operators.scorecard import Scorecard
from scoremill.operators.summaries import VALID_FROM, build_daily_features
from scoremill.settings import DEFAULT_SETTINGS, Settings


def score_history(
    applications: DataFrame,
    tables: HistoryTables,
    scorecard: Scorecard,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the key and ``valid_from, valid_to, score, score_change`` per constant-score interval (SCD Type 2).

    The first interval starts on the application date and has a null ``score_change``; the last has a null
    ``valid_to``. Scores can only change on delivery dates, so only those dates are scored. Only the tables used by the
    model are read.
    """
    key = settings.key
    features = [term.feature for term in scorecard.terms]
    required_tables = {
        history: df
        for history, df in tables.items()
        if set(features) & set(history.names)
    }
    static_features = select_columns(
        applications,
        [key, *(name for name in features if has_column(applications, name))],
    )
    scored = scorecard.apply(
        build_daily_features(
            applications, required_tables, key, settings.time_column
        ).join(static_features, key),
        settings,
    )
    window = Window.partitionBy(key).orderBy(VALID_FROM)
    changes = scored.select(
        key,
        VALID_FROM,
        "score",
        (col("score") - lag("score").over(window)).alias("change"),
    )
    valid_to = lead(VALID_FROM).over(window).alias("valid_to")
    score_change = col("change").alias("score_change")
    return changes.filter("NOT change <=> 0").select(
        key, VALID_FROM, valid_to, "score", score_change
    )
