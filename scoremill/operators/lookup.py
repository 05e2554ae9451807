"""Joins for large tables and skewed keys that work without adaptive query execution, which stateful streams lack."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from scoremill.sources.tables import computed

# With 64-bit keys, this uses a few dozen megabytes per executor.
MAX_BROADCAST_KEYS = 1_000_000
SALTS = 256
# Target number of rows per key and salt on each side of a grid join.
GROUP_ROWS = 128
HOT_KEYS = 10_000


def prepare_semi_join_keys(keys: DataFrame, key_count: int) -> DataFrame:
    """Broadcast a small set of semi join ``keys`` to avoid shuffling the table, or deduplicate a large one."""
    return broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys.distinct()


def semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is in ``keys_df``, preserving duplicates and handling key skew.

    Rows with the ``HOT_KEYS`` most frequent keys are filtered by a broadcast join on at most that many keys. Only the
    remaining rows are shuffled, and none of their keys can account for more than ``1 / HOT_KEYS`` of all rows.
    """
    hot_keys_df = broadcast(
        computed(
            rows.groupBy(key).count().orderBy(desc("count")).limit(HOT_KEYS).select(key)
        )
    )
    keys_df = keys_df.select(key)
    hot_matches_df = rows.join(
        broadcast(keys_df.join(hot_keys_df, key, "left_semi").distinct()),
        key,
        "left_semi",
    )
    return hot_matches_df.union(
        rows.join(hot_keys_df, key, "left_anti").join(keys_df, key, "left_semi")
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to ``table``, which has one row per key, salting on a hash of ``spread_by`` to spread hot keys.

    Each row of ``table`` is replicated only for the salts that occur with its key, avoiding needless replication of
    non-skewed keys.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALTS)))
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def grid_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    On each side, a key's rows are hashed by id into a number of groups proportional to their count, and each pair of
    groups becomes a separate join key. A non-skewed key has one group per side and is not replicated.
    """

    def compute_group_counts(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            ceil(count("*") / GROUP_ROWS).alias(f"{side}_groups")
        )

    def add_salts(
        rows: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        joined_df = salted_join(rows, grid_df, keys, id_col, "inner")
        salted_df = joined_df.withColumn(
            side, pmod(F.hash(id_col), col(f"{side}_groups"))
        )
        replicated_df = salted_df.withColumn(
            other_side, explode(sequence(lit(0), col(f"{other_side}_groups") - 1))
        )
        return replicated_df.drop(f"{side}_groups", f"{other_side}_groups")

    grid_df = compute_group_counts(left_df, "_left").join(
        compute_group_counts(right_df, "_right"), list(keys)
    )
    left_df = add_salts(left_df, left_id, "_left", "_right")
    right_df = add_salts(right_df, right_id, "_right", "_left")
    return left_df.join(right_df, [*keys, "_left", "_right"]).drop("_left", "_right")
