"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scoremill.session import new_scratch_path
from scoremill.sources.files import resolve_hadoop_path
from scoremill.sources.tables import read_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be several megabytes, so the writer must check its buffer size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in shared storage and read it back. The table is not deleted afterwards."""
    return _write(df, new_scratch_path(df.sparkSession, purpose))


class Scratch:
    """Context manager that creates temporary tables and deletes their directories on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table."""
        path = new_scratch_path(self._spark, "scratch")
        self._folders.append(path)
        return _write(df, path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for path in self._folders:
            file_system, hadoop_path = resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)


def _write(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files without waiting for GC, since they are not reused once a table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
