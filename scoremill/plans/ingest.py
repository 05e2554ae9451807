"""Ingest CSV files into Parquet tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scoremill.errors import InputError
from scoremill.session import run_concurrently
from scoremill.sources.csv import (
    COLUMN_PROFILE_SCHEMA,
    CsvTable,
    infer_csv_schemas,
    load_csv,
)
from scoremill.sources.files import child, list_file_names, is_folder
from scoremill.sources.tables import (
    require_empty_path,
    create_local_dataframe,
    write_table,
)

log = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"
CONVERTED = "converted"
FAILED = "failed"
CONVERSION_REPORT_SCHEMA = (
    "file_path string, status string, output_name string, n_rows bigint, n_nulls bigint, column_types string, "
    "error string"
)


def convert_csv_folder(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Convert each '.csv' file directly in ``folder`` to a Parquet table with the same stem, by default in ``folder``.

    Returns one ``CONVERSION_REPORT_SCHEMA`` row per file. A malformed file is reported and skipped without stopping the
    others. Cluster and storage failures do not indicate a bad file, so they are raised instead.
    """

    def convert_file(file_name: str, table: CsvTable) -> tuple:
        output_name = file_name.removesuffix(CSV_SUFFIX) + ".parquet"
        try:
            write_table(table.rows(), child(output or folder, output_name))
        except InputError as error:
            log.warning("%s failed: %s", file_name, error)
            return _failure(file_name, str(error))
        column_types = ",".join(column.data_type for column in table.columns)
        return (
            file_name,
            CONVERTED,
            output_name,
            table.n_rows,
            sum(column.n_nulls for column in table.columns),
            column_types,
            None,
        )

    tables, errors = _infer_csv_tables(spark, folder)
    rows = run_concurrently(
        spark,
        (
            partial(convert_file, file_name, table)
            for file_name, table in tables.items()
        ),
    )
    return create_local_dataframe(
        spark,
        sorted(
            rows + [_failure(file_name, error) for file_name, error in errors.items()]
        ),
        CONVERSION_REPORT_SCHEMA,
    )


def profile_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path`` and a profile of each column for the files that ``convert_csv_folder`` would convert."""
    tables, _ = _infer_csv_tables(spark, folder)
    rows = (
        (file_name, *column)
        for file_name, table in tables.items()
        for column in table.columns
    )
    return create_local_dataframe(
        spark, rows, f"file_path string, {COLUMN_PROFILE_SCHEMA}"
    )


def ingest_csv_file(
    spark: SparkSession, path: str, fields: Mapping[str, str], key: str, output: str
) -> DataFrame:
    """Load and validate a CSV file against the schema in ``fields`` in a single pass, and return all written rows.

    ``output`` is a new Parquet table partitioned by status: ``status=loaded`` holds the typed rows, and every other
    partition holds the quarantined rows for one rejection reason.
    """
    require_empty_path(spark, output)
    validated_df = load_csv(spark, path, fields, key)
    return write_table(validated_df, output, partition_by="status").select(
        validated_df.columns
    )


def _infer_csv_tables(
    spark: SparkSession, folder: str
) -> tuple[dict[str, CsvTable], dict[str, str]]:
    """Infer the schema of each '.csv' file directly in ``folder``, and return valid tables and errors by file name."""
    if not is_folder(spark, folder):
        raise NotADirectoryError(f"{folder} is not a folder")
    file_names = [
        file_name
        for file_name in list_file_names(spark, folder)
        if file_name.endswith(CSV_SUFFIX)
    ]
    tables, errors = infer_csv_schemas(spark, folder, file_names)
    for file_name, error in errors.items():
        log.warning("%s failed: %s", file_name, error)
    return tables, errors


def _failure(file_name: str, error: str) -> tuple:
    return file_name, FAILED, None, None, None, None, error
