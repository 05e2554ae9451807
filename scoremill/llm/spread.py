"""Salted joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64


def add_salt(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Add a ``salt`` column: the hash of ``cols`` modulo the number of shuffle partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("salt", pmod(xxhash64(*cols), n_partitions).cast("int"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Rows are salted by ``spread_by``, and each lookup row is replicated only for the salt values that occur for its key.
    """
    df = add_salt(df, spread_by)
    salted_lookup_df = df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    return df.join(salted_lookup_df, [*keys, "salt"], how).drop("salt")
