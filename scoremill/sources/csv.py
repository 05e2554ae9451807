"""Strict CSV ingestion with an inferred or declared schema.

Each line is one record, and the first line is the header. Fields may be double-quoted, with embedded quotes escaped by
doubling. Empty lines are skipped, and empty fields and NA are read as null. Files are read as text, so a large file can
be split across many tasks.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from posixpath import basename
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnull,
    length,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from scoremill.errors import InputError
from scoremill.functions.csv_lines import (
    DOUBLE,
    STRING,
    BIGINT,
    cell_sql,
    split_line,
    typed_sql,
    unquoted_sql,
)
from scoremill.functions.sql_text import identifier
from scoremill.session import new_scratch_path
from scoremill.sources.files import (
    RAW_LOCAL_FS_OPTIONS,
    child,
    copy_files,
    escape_glob,
    is_file,
    is_hidden,
    make_folder,
)

LOADED = "loaded"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
NO_KEY = "no_key"

# Limit the number of files per scan to bound the statistics collected to the driver at once.
FILES_PER_SCAN = 1000

COLUMN_PROFILE_SCHEMA = (
    "column_no int, column_name string, data_type string, n_values bigint, n_nulls bigint, min_value double, "
    "max_value double, max_length int"
)


class ColumnProfile(NamedTuple):
    """A row of ``COLUMN_PROFILE_SCHEMA``. Numeric columns have min and max values; string columns have a max length."""

    column_no: int
    column_name: str
    data_type: str
    n_values: int
    n_nulls: int
    min_value: float | None = None
    max_value: float | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class CsvTable:
    """A well-formed CSV file whose column types were inferred from a full scan."""

    spark: SparkSession
    path: str
    n_rows: int
    columns: list[ColumnProfile]

    def rows(self, position: str | None = None) -> DataFrame:
        """Read the typed rows. Short lines are padded with nulls, and blank or duplicate column names are numbered.

        ``position`` names a column to add or replace with IDs that increase monotonically in line order.
        """
        names = _deduplicate_column_names(
            [column.column_name for column in self.columns]
        )
        casts = (
            typed_sql(f"cell_{i}", column.data_type)
            for i, column in enumerate(self.columns)
        )
        select_exprs = {
            name.lower(): f"{expr} AS {identifier(name)}"
            for expr, name in zip(casts, names, strict=True)
        }
        select_exprs |= (
            {position.lower(): f"row_id AS {identifier(position)}"} if position else {}
        )
        records_df = _drop_header(_read_lines(self.spark, self.path)).withColumn(
            "fields", split_line("value")
        )
        return _with_cell_columns(records_df, len(names)).selectExpr(
            *select_exprs.values()
        )

    def declared(self, numeric_types: Mapping[str, str]) -> "CsvTable":
        """Return a copy with the declared column names and types applied, matching names case-insensitively.

        Raises ``InputError`` if a column is missing or its values are incompatible with the declared type.
        """
        columns = list(self.columns)
        names = [column.column_name.lower() for column in self.columns]
        for name, data_type in numeric_types.items():
            if name.lower() not in names:
                raise InputError(f"the column {name} is missing")
            profile = columns[index := names.index(name.lower())]
            if profile.n_values and profile.data_type not in (BIGINT, data_type):
                raise InputError(
                    f"the column {name} holds values that are not of the type {data_type}"
                )
            columns[index] = profile._replace(column_name=name, data_type=data_type)
        return replace(self, columns=columns)


def infer_csv_schema(spark: SparkSession, path: str) -> CsvTable:
    """Validate one file and infer its schema with ``infer_csv_schemas``. Raises ``InputError`` if it is invalid."""
    folder, separator, name = path.rpartition("/")
    tables, errors = infer_csv_schemas(spark, folder if separator else ".", [name])
    if errors:
        raise InputError(errors[name])
    return tables[name]


def infer_csv_schemas(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> tuple[dict[str, CsvTable], dict[str, str]]:
    """Validate the named files in ``folder`` and infer their schemas in a single pass over the data.

    A column is bigint if all its values are integers, double if all are numeric, and string otherwise. Returns two
    dicts keyed by file name: tables for valid files, and error messages for files that are missing or empty, or have
    too many fields or an unclosed quote.
    """
    tables = {}
    paths = {name: child(folder, name) for name in names}
    errors = {
        name: f"{path} is not a file"
        for name, path in paths.items()
        if not is_file(spark, path)
    }
    existing_names = [name for name in paths if name not in errors]
    readable_paths = _ensure_readable_paths(
        spark, [paths[name] for name in existing_names]
    )
    for start in range(0, len(existing_names), FILES_PER_SCAN):
        batch_paths = {
            name: readable_paths[paths[name]]
            for name in existing_names[start : start + FILES_PER_SCAN]
        }
        stats_rows = _compute_file_stats(
            _read_lines(spark, *batch_paths.values())
        ).collect()
        stats_by_file = {unquote(basename(row.uri)): row.figures for row in stats_rows}
        for name, path in batch_paths.items():
            try:
                tables[name] = CsvTable(
                    spark,
                    path,
                    *_build_column_profiles(stats_by_file.get(basename(path), [])),
                )
            except InputError as error:
                errors[name] = str(error)
    return tables, errors


def _compute_file_stats(lines_df: DataFrame) -> DataFrame:
    """Return the URI of each non-empty file and statistics per field position, up to one past the last header field.

    Lines with an unclosed quote are counted under a null position.
    """
    fields_df = _mark_header_lines(lines_df).filter("uri IS NOT NULL OR value != ''")
    fields_df = fields_df.select(
        "file_id", "uri", posexplode_outer(split_line("value"))
    )
    cells_df = fields_df.selectExpr(
        "*", f"if(uri IS NULL, {cell_sql('col')}, NULL) AS cell"
    )
    typed_df = cells_df.selectExpr(
        "*", f"{typed_sql('cell', BIGINT)} AS whole"
    ).selectExpr("*", f"coalesce(double(whole), {typed_sql('cell', DOUBLE)}) AS number")
    stats_df = typed_df.groupBy("file_id", "pos").agg(
        # Each list has at most one value. Using max() on a string would force a sort aggregate instead of a hash one.
        collect_list(
            F.expr(f"if(uri IS NULL, NULL, struct(uri, {unquoted_sql('col')} AS name))")
        ).alias("heads"),
        count_if(isnull("uri")).alias("lines"),
        *(count(name).alias(f"{name}s") for name in ("cell", "whole", "number")),
        F.min("number").alias("least"),
        F.max("number").alias("greatest"),
        F.max(length("cell")).alias("longest"),
    )
    n_header_fields = F.sum(size("heads")).over(Window.partitionBy("file_id"))
    filtered_df = stats_df.withColumn("width", n_header_fields).filter(
        "coalesce(pos, 0) <= width"
    )
    uri = F.max(get("heads", 0).uri).alias("uri")
    return filtered_df.groupBy("file_id").agg(
        uri, collect_list(struct(*stats_df.columns)).alias("figures")
    )


def _build_column_profiles(file_stats: list[Row]) -> tuple[int, list[ColumnProfile]]:
    """Validate a file's structure from ``file_stats`` and return its row count and column profiles."""
    stats_by_pos = {row.pos: row for row in file_stats}
    names = {row.pos: row.heads[0].name for row in file_stats if row.heads}
    if names in ({}, {0: ""}):
        raise InputError("the file has no header")
    if None in names:
        raise InputError("the header has an unclosed quote")
    if None in stats_by_pos:
        raise InputError(f"lines with an unclosed quote: {stats_by_pos[None].lines}")
    if len(names) in stats_by_pos:
        raise InputError(
            f"lines with more than {len(names)} fields: {stats_by_pos[len(names)].lines}"
        )
    n_rows = stats_by_pos[0].lines

    def build_profile(pos: int) -> ColumnProfile:
        stats, name = stats_by_pos[pos], names[pos]
        if not stats.cells or stats.numbers < stats.cells:
            return ColumnProfile(
                pos + 1,
                name,
                STRING,
                stats.cells,
                n_rows - stats.cells,
                max_length=stats.longest,
            )
        data_type = BIGINT if stats.wholes == stats.cells else DOUBLE
        return ColumnProfile(
            pos + 1,
            name,
            data_type,
            stats.cells,
            n_rows - stats.cells,
            stats.least,
            stats.greatest,
        )

    return n_rows, [build_profile(pos) for pos in range(len(names))]


def load_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str], key: str
) -> DataFrame:
    """Read one file and validate its lines against the declared ``schema``. See ``parse_and_validate_lines``."""
    if not is_file(spark, path):
        raise InputError(f"{path} is not a file")
    return parse_and_validate_lines(
        _drop_header(_read_lines(spark, _ensure_readable_paths(spark, [path])[path])),
        schema,
        key,
    )


def parse_and_validate_lines(
    lines_df: DataFrame, schema: Mapping[str, str], key: str
) -> DataFrame:
    """Parse each line into the columns of ``schema``, followed by ``status`` and ``raw_line``.

    ``schema`` maps column names to types in file order. The status is the first match among 'malformed' (unclosed quote
    or wrong field count), 'bad_value', 'no_key' and 'loaded'. Loaded rows have parsed values and a null ``raw_line``;
    rejected rows have null values and keep the original line.
    """
    cells_df = _with_cell_columns(
        lines_df.select("value", split_line("value").alias("fields")), len(schema)
    )
    typed_df = cells_df.selectExpr(
        "*",
        *(
            f"{typed_sql(f'cell_{i}', data_type)} AS typed_{i}"
            for i, data_type in enumerate(schema.values())
        ),
    )
    cast_failed_sql = " OR ".join(
        f"cell_{i} IS NOT NULL AND typed_{i} IS NULL" for i in range(len(schema))
    )
    status = (
        when(~array_size("fields").eqNullSafe(len(schema)), MALFORMED)
        .when(F.expr(cast_failed_sql), BAD_VALUE)
        .when(isnull(f"typed_{list(schema).index(key)}"), NO_KEY)
        .otherwise(LOADED)
    )
    is_loaded = col("status") == LOADED
    return typed_df.withColumn("status", status).select(
        *(
            when(is_loaded, col(f"typed_{i}")).alias(name)
            for i, name in enumerate(schema)
        ),
        "status",
        when(~is_loaded, col("value")).alias("raw_line"),
    )


def without_headers(text: DataFrame) -> DataFrame:
    """Drop empty lines and each file's header from a multi-file text scan, batch or streaming."""
    return (
        _mark_header_lines(text).filter("uri IS NULL AND value != ''").select("value")
    )


def _mark_header_lines(text: DataFrame) -> DataFrame:
    """Return ``value, file_id, uri`` for each line of a text scan, with ``uri`` set only on header lines.

    A task reads a file's lines in order, so the header is the first line seen from that file's first block.
    """

    def mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_ids = np.zeros(1, np.int64)
        for batch in batches:
            in_first_block = batch["uri"].is_valid().to_numpy(zero_copy_only=False)
            masked_ids = np.concatenate(
                [previous_ids[-1:], batch["file_id"].to_numpy() * in_first_block]
            )
            yield batch.set_column(
                2,
                "uri",
                pc.if_else(masked_ids[1:] != masked_ids[:-1], batch["uri"], None),
            )
            previous_ids = masked_ids

    file_id = xxhash64("_metadata.file_path").bitwiseOR(1).alias("file_id")
    uri = when(
        col("_metadata.file_block_start") == 0, col("_metadata.file_path")
    ).alias("uri")
    return text.select("value", file_id, uri).mapInArrow(
        mark_headers, "value string, file_id long, uri string"
    )


def _ensure_readable_paths(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Map each path to one Spark can read: the original, or a scratch copy if the file is hidden."""
    copy_paths = {}
    if hidden_paths := [path for path in paths if is_hidden(basename(path))]:
        folder = new_scratch_path(spark, "visible-copies")
        copy_paths = {
            path: child(folder, f"{uuid.uuid4().hex}.csv") for path in hidden_paths
        }
        make_folder(spark, folder)
        copy_files(spark, copy_paths)
    return {path: copy_paths.get(path, path) for path in paths}


def _read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.options(**RAW_LOCAL_FS_OPTIONS).text(
        [escape_glob(path) for path in paths]
    )


def _drop_header(lines_df: DataFrame) -> DataFrame:
    """Drop the header and empty lines of a single file. Assumes the header is the first row of the scan."""
    indexed_df = lines_df.withColumn("row_id", monotonically_increasing_id())
    return indexed_df.filter((col("row_id") > 0) & (col("value") != ""))


def _parse_header(lines_df: DataFrame) -> list[str]:
    fields_df = lines_df.select(split_line("value").alias("fields"))
    header_row = fields_df.selectExpr(
        f"transform(fields, field -> {unquoted_sql('field')}) AS names"
    ).first()
    if header_row is None or header_row.names == [""]:
        raise InputError("the file has no header")
    if header_row.names is None:
        raise InputError("the header has an unclosed quote")
    return header_row.names


def _with_cell_columns(df: DataFrame, n_columns: int) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{cell_sql(f'get(fields, {i})')} AS cell_{i}" for i in range(n_columns))
    )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    unique_names: dict[str, str] = {}
    for position, name in enumerate(header, 1):
        while not name or name.lower() in unique_names:
            name = f"{name or 'column'}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())
