"""Data quality metrics for the history tables, to review before building features from them."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    expr,
    inline,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from scoremill.functions.columns import column
from scoremill.operators.features import fill_missing_rows, union_all
from scoremill.operators.history import (
    HistorySpec,
    HistoryTables,
    require_history_columns,
)
from scoremill.operators.lookup import HOT_KEYS
from scoremill.session import run_concurrently
from scoremill.settings import KEY

# A key is hot if its rows would fill more than this share of a shuffle partition.
_HOT_KEY_SHARE = 0.25
# With six counters for each of k keys, the sketch finds any key that accounts for 1/k of the rows.
_COUNTERS_PER_KEY = 6


def check_history(
    labelled_df: DataFrame,
    incoming_df: DataFrame,
    tables: HistoryTables,
    key: str = KEY,
) -> DataFrame:
    """Report per table: total, null-key, orphan and duplicate rows, applications without history, max rows per key.

    An orphan row has a key found in neither the labelled nor the incoming applications. Rows are aggregated to counts
    per key before the join, so neither hot keys nor null keys cause join skew.
    """
    count_tasks = (
        partial(_rows_per_key, rows, history, key) for history, rows in tables.items()
    )
    count_dfs = run_concurrently(labelled_df.sparkSession, count_tasks)
    known_keys_df = (
        labelled_df.select(key, lit(1).alias("labelled"))
        .unionByName(incoming_df.select(key, lit(0).alias("labelled")))
        .groupBy(key)
        .agg(F.sum("labelled").alias("labelled"))
    )
    # Join before the union so that each table gets its own tasks and no task holds a partition of all five tables.
    key_counts_df = union_all(
        counts_df.join(known_keys_df, key, "left") for counts_df in count_dfs
    )
    row_count = col("n_rows")
    has_key = col(key).isNotNull()
    metrics_df = key_counts_df.groupBy("table_name").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(when(~has_key, row_count)).alias("null_key_rows"),
        F.sum(when(has_key & col("labelled").isNull(), row_count)).alias("orphan_rows"),
        F.sum(row_count - col("n_distinct")).alias("repeated_rows"),
        F.sum("labelled").alias("applications_with"),
        F.max(when(has_key, row_count)).alias("max_rows_per_key"),
    )
    unmatched_count = labelled_df.select(count("*")).scalar() - col("applications_with")
    report_df = fill_missing_rows(
        metrics_df, "table_name", (history.table for history in tables)
    ).fillna(0)
    return report_df.select(
        *report_df.columns[:-2],
        unmatched_count.alias("applications_without"),
        "max_rows_per_key",
    )


def _rows_per_key(rows: DataFrame, history: HistorySpec, key: str) -> DataFrame:
    """Count the total and distinct rows per key.

    Both counts and the downstream join share one shuffle by key. Only hot keys need two shuffles: their rows are
    first grouped by all compared columns, and the resulting counts are then aggregated by key.
    """
    require_history_columns(rows, history, key)
    dedup_cols = [
        column(name) for name in rows.columns if name.lower() not in history.order
    ]
    rows, is_hot_key = rows.select(*dedup_cols), _has_hot_key(rows, key)

    # Rows with the same key are similar, so sorting by key improves shuffle compression.
    non_hot_df = rows.filter(~is_hot_key).sortWithinPartitions(key)
    key_window = Window.partitionBy(key).orderBy(*dedup_cols)
    running_counts_df = non_hot_df.select(
        key,
        row_number().over(key_window).alias("n_rows"),
        dense_rank().over(key_window).alias("n_distinct"),
        lead(lit(False), default=True).over(key_window).alias("is_last"),
    )
    non_hot_counts_df = running_counts_df.filter("is_last").drop("is_last")

    distinct_hot_df = (
        rows.filter(is_hot_key).groupBy(*dedup_cols).agg(count("*").alias("copies"))
    )
    hot_counts_df = distinct_hot_df.groupBy(key).agg(
        F.sum("copies").alias("n_rows"), count("*").alias("n_distinct")
    )
    return non_hot_counts_df.unionByName(hot_counts_df).withColumn(
        "table_name", lit(history.table)
    )


def _has_hot_key(rows: DataFrame, key: str) -> Column:
    """Build a predicate for keys, including null, that are too frequent for one task. It affects routing, not counts.

    This scans the key column. A key that is frequent in the table is also frequent in at least one partition, so each
    partition is sketched independently. At most ``HOT_KEYS`` keys are collected, regardless of table size.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    k = min(int(num_partitions / _HOT_KEY_SHARE), HOT_KEYS)
    keys_df = rows.select(col(key).alias("key"), spark_partition_id().alias("part"))
    top_k = expr(f"approx_top_k(key, {k}, {_COUNTERS_PER_KEY * k}) AS top")
    top_keys_df = (
        keys_df.groupBy("part")
        .agg(count("*").alias("n_rows"), top_k)
        .select("n_rows", inline("top"))
    )
    frequent_df = (
        top_keys_df.filter(col("count") * k > col("n_rows"))
        .groupBy("item")
        .agg(F.sum("count").alias("n"))
    )
    hot_keys = [row.item for row in frequent_df.orderBy(desc("n")).limit(k).collect()]
    is_hot_key = col(key).isNotNull() & col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    return (is_hot_key | col(key).isNull()) if None in hot_keys else is_hot_key
