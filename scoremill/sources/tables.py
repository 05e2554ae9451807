"""Helpers for Parquet tables, CSV reports, and DataFrames built from fitted state.

Rerunning a job overwrites its previous output, but these writers only ever overwrite tables written by Spark.
"""

import re
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from scoremill.errors import InputError
from scoremill.sources.files import list_entry_names, escape_glob

# Matches the output of a completed or interrupted write: data files, markers, checksums, and partition folders.
_TABLE_ENTRY_PATTERN = re.compile(r"\.?(part-|_SUCCESS|_temporary|spark-staging-)|\w+=")


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(escape_glob(path))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"there is no Parquet table at {path}") from error
        raise


def require_empty_path(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if ``path`` is not empty. Use for outputs whose full path is supplied by the user."""
    if list_entry_names(spark, path):
        raise InputError(f"{path} is already in use; choose a new path")


def _create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    entry_names = list_entry_names(frame.sparkSession, path)
    if entry_names and ":" in path.rstrip("/").rpartition("/")[2]:
        raise InputError(
            f"Spark cannot replace {path}, because its name holds a colon; choose a new output folder"
        )
    if unexpected_entries := [
        name for name in entry_names if not _TABLE_ENTRY_PATTERN.match(name)
    ]:
        raise InputError(
            f"refusing to replace {path}, because {unexpected_entries[0]} is no part of an earlier output"
        )
    return frame.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any previous output, and return the written table."""
    spark = frame.sparkSession
    writer = _create_overwrite_writer(frame, path)
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    if partition_by and not any("=" in name for name in list_entry_names(spark, path)):
        # An empty partitioned table has no data files, so write one to let downstream jobs infer the schema.
        frame.limit(0).write.mode("append").parquet(path)
    return read_table(spark, path, frame.schema)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write ``frame`` as a folder of CSV files with headers, doubling quotes and preserving whitespace."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    _create_overwrite_writer(frame, path).csv(
        path, header=True, escape='"', **whitespace_options
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. Unquoted empty fields are null and quoted ones are empty strings."""
    # The reader converts any string equal to ``nullValue`` to null, so override the default, which is the empty string.
    return spark.read.csv(
        escape_glob(path),
        schema,
        header=True,
        escape='"',
        multiLine=True,
        nullValue="\0",
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write a report as a single CSV file under ``path``. Its size must scale with the model, not the data."""
    write_csv(report.coalesce(1), path)


def write_state(state: DataFrame, path: str) -> None:
    """Write ``state`` as a single Parquet file under ``path``. Its size must scale with the model, not the data."""
    _create_overwrite_writer(state.coalesce(1), path).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from fitted state. Using Arrow produces a local relation, which needs no Python worker."""
    struct_type = _parse_schema(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def computed(state: DataFrame) -> DataFrame:
    """Materialize ``state`` on the driver to avoid recomputation. Its size must scale with the model, not the data."""
    return state.sparkSession.createDataFrame(state.toArrow(), state.schema)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(_parse_schema(ddl))


@cache
def _parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
