"""Streaming jobs that apply the scorecard: score logs, current scores, monitoring and joining scores to outcomes.

Where the model allows, messages are scored and projected to a few columns before any shuffle or stateful operation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    make_dt_interval,
    struct,
    unix_date,
)

from scoremill.operators.features import has_column, select_columns, union_all
from scoremill.operators.lookup import grid_join, salted_join
from scoremill.operators.messages import (
    MESSAGE_ID,
    OBSERVED_AT,
    OUTCOME_ID,
    RECEIVED_AT,
)
from scoremill.operators.scorecard import Scorecard
from scoremill.session import cached
from scoremill.settings import APPLIED_AT, KEY, LABEL
from scoremill.sources.files import child
from scoremill.sources.sharded import KeyedTable, ShardedTable
from scoremill.streaming.runtime import (
    StreamJob,
    deduplicate_stream,
    make_idempotent_writer,
    get_table_path,
    create_upsert_job,
)


def log_scores(
    messages: DataFrame, history: KeyedTable, scorecard: Scorecard, folder: str
) -> StreamJob:
    """Create a job that logs each distinct message's score exactly once. Each batch prunes ``history`` by its keys."""
    spark = messages.sparkSession
    features = [term.feature for term in scorecard.terms]
    history_columns = [
        KEY,
        *(name for name in features if name in history.schema.names),
    ]
    input_df = select_columns(
        messages,
        [MESSAGE_ID, KEY, *(name for name in features if has_column(messages, name))],
    )
    schema = (
        input_df.select(MESSAGE_ID, KEY)
        .selectExpr("*", "0D AS probability", "0 AS prediction", "0 AS score")
        .schema
    )
    table = ShardedTable(spark, get_table_path(folder), [KEY], schema)

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            enriched = salted_join(
                batch_df,
                select_columns(history.rows_of(batch_df), history_columns),
                [KEY],
                spread_by=MESSAGE_ID,
            )
            table.append(scorecard.apply(enriched).select(schema.names), batch_name)

    writer = deduplicate_stream(input_df, MESSAGE_ID).writeStream.foreachBatch(
        make_idempotent_writer(table, append_batch)
    )
    return StreamJob(spark, folder, writer, table.read)


def maintain_current_scores(
    messages: DataFrame, scorecard: Scorecard, folder: str
) -> StreamJob:
    """Create a job that maintains each application's version count and the score of its latest version.

    An older version that arrives late is counted, but never replaces a newer one.
    """
    version_columns = [APPLIED_AT, MESSAGE_ID, "probability", "score"]
    latest_scores = (
        deduplicate_stream(
            scorecard.apply(messages).select(KEY, *version_columns), MESSAGE_ID
        )
        .groupBy(KEY)
        .agg(
            F.max(struct(*version_columns)).alias("latest"),
            count("*").alias("n_versions"),
        )
        .select(
            KEY,
            f"latest.{MESSAGE_ID}",
            "n_versions",
            "latest.probability",
            "latest.score",
        )
    )
    return create_upsert_job(latest_scores, [KEY], folder)


def monitor_scores(
    messages: DataFrame,
    scorecard: Scorecard,
    folder: str,
    group_by: str = "channel",
    late_after_hours: int = 24,
) -> StreamJob:
    """Create a job that aggregates volume, late arrivals and predicted risk by application date and ``group_by``.

    Late-arriving messages update the aggregates for past dates.
    """
    is_late = (
        col(RECEIVED_AT)
        > col(APPLIED_AT) + make_dt_interval(hours=lit(late_after_hours))
    ).alias("late")
    applied_on = col(APPLIED_AT).cast("date").alias("applied_on")
    scored = scorecard.apply(messages).select(
        MESSAGE_ID, applied_on, group_by, "probability", "prediction", is_late
    )
    daily_metrics = (
        deduplicate_stream(scored, MESSAGE_ID)
        .groupBy("applied_on", group_by)
        .agg(
            count("*").alias("n"),
            F.sum("prediction").alias("n_flagged"),
            count_if("late").alias("n_late"),
            avg("probability").alias("mean_probability"),
        )
    )
    return create_upsert_job(daily_metrics, ["applied_on", group_by], folder)


def match_outcomes(
    messages: DataFrame,
    outcomes: DataFrame,
    scorecard: Scorecard,
    folder: str,
    within_days: int = 365,
) -> StreamJob:
    """Create a job that joins scored messages to outcomes for the same application up to ``within_days`` later.

    Either side may arrive first, with any delay, so all input is logged and each batch appends only its new matches.
    Spark's stream-stream join would keep all rows for a hot key in one task's state and compare them one by one.
    """
    spark = messages.sparkSession
    score_columns = [MESSAGE_ID, KEY, APPLIED_AT, "probability", "prediction"]
    outcome_columns = [OUTCOME_ID, KEY, LABEL, OBSERVED_AT]
    match_columns = [MESSAGE_ID, OUTCOME_ID, KEY, LABEL, "probability", "prediction"]
    window_end = col(APPLIED_AT) + make_dt_interval(days=lit(within_days))

    def to_period(timestamp_column: str) -> Column:
        return floor(unix_date(col(timestamp_column).cast("date")) / (within_days + 1))

    def split_arrivals(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into scores and outcomes. An outcome can only match a score in the same or the previous period."""
        periods = explode(
            array(to_period(APPLIED_AT), to_period(APPLIED_AT) + 1)
        ).alias("period")
        scores = rows.filter(col(MESSAGE_ID).isNotNull()).select(
            *score_columns, periods
        )
        return scores, rows.filter(col(OUTCOME_ID).isNotNull()).select(
            *outcome_columns, to_period(OBSERVED_AT).alias("period")
        )

    def find_new_matches(new_arrivals: DataFrame, old_arrivals: DataFrame) -> DataFrame:
        """Match new scores to all outcomes, and old scores to new outcomes only, in a single join."""
        (new_scores, new_outcomes), (old_scores, old_outcomes) = split_arrivals(
            new_arrivals
        ), split_arrivals(old_arrivals)

        def union_with_flag(is_new_score: bool, *dfs: DataFrame) -> DataFrame:
            return union_all(dfs).withColumn("new_score", lit(is_new_score))

        scores_df = union_with_flag(True, new_scores).union(
            union_with_flag(False, old_scores)
        )
        outcomes_df = union_with_flag(True, new_outcomes, old_outcomes).union(
            union_with_flag(False, new_outcomes)
        )
        return (
            grid_join(
                scores_df,
                outcomes_df,
                [KEY, "period", "new_score"],
                MESSAGE_ID,
                OUTCOME_ID,
            )
            .filter(col(OBSERVED_AT).between(col(APPLIED_AT), window_end))
            .select(match_columns)
        )

    deduplicated_scores = deduplicate_stream(
        scorecard.apply(messages).select(score_columns), MESSAGE_ID
    )
    arrivals = union_all(
        [
            deduplicated_scores,
            deduplicate_stream(outcomes.select(outcome_columns), OUTCOME_ID),
        ]
    )
    arrival_log = ShardedTable(spark, child(folder, "arrivals"), [KEY], arrivals.schema)
    table = ShardedTable(
        spark, get_table_path(folder), [KEY], arrivals.select(match_columns).schema
    )

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Log the batch last so that it is not read back as old arrivals if it is replayed after a restart.
        with cached(batch_df), cached(arrival_log.rows_of(batch_df)) as old_arrivals:
            table.append(find_new_matches(batch_df, old_arrivals), batch_name)
            arrival_log.append(batch_df, batch_name)

    return StreamJob(
        spark,
        folder,
        arrivals.writeStream.foreachBatch(
            make_idempotent_writer(arrival_log, append_batch)
        ),
        table.read,
    )
