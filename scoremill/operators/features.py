"""Helpers to infer feature columns from an arbitrary schema and to reshape feature tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, posexplode
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from scoremill.errors import InputError
from scoremill.functions.sql_text import identifier, literal
from scoremill.settings import DEFAULT_SETTINGS, SPLIT, Settings
from scoremill.sources.tables import create_local_dataframe

NUMERIC = "numeric"
CATEGORICAL = "categorical"


def infer_feature_kind(data_type: DataType) -> str | None:
    """Classify numbers as numeric and strings and booleans as categorical. Return None for any other type."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    if isinstance(data_type, StringType | BooleanType):
        return CATEGORICAL
    return None


def feature_kinds(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> dict[str, str]:
    """Map each feature to its kind, in column order, excluding the key, label and time columns."""
    reserved = {
        settings.key.lower(),
        settings.label.lower(),
        settings.time_column.lower(),
    }
    kinds = {
        field.name: infer_feature_kind(field.dataType)
        for field in df.schema
        if field.name.lower() not in reserved
    }
    return {name: kind for name, kind in kinds.items() if kind}


def features_of_kind(
    df: DataFrame, kind: str, settings: Settings = DEFAULT_SETTINGS
) -> list[str]:
    """Return the names of the features of the given ``kind``, in column order."""
    return [
        name
        for name, feature_kind in feature_kinds(df, settings).items()
        if feature_kind == kind
    ]


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has the column ``name``. Matching is case-insensitive, as in Spark."""
    return name.lower() in map(str.lower, df.columns)


def require_columns(
    df: DataFrame,
    table_name: str,
    present: Iterable[str] = (),
    numeric: Iterable[str] = (),
) -> None:
    """Fail fast with ``InputError`` if a required column is missing or a ``numeric`` column has a non-numeric type."""
    types = {field.name.lower(): field.dataType for field in df.schema}
    numeric = list(numeric)
    missing_cols = [
        name
        for name in dict.fromkeys([*present, *numeric])
        if name.lower() not in types
    ]
    if missing_cols:
        raise InputError(f"{table_name} lacks the columns: {', '.join(missing_cols)}")
    non_numeric_cols = [
        name for name in numeric if infer_feature_kind(types[name.lower()]) != NUMERIC
    ]
    if non_numeric_cols:
        raise InputError(
            f"{table_name} must hold numbers in the columns: {', '.join(non_numeric_cols)}"
        )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(identifier, names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def modelling_matrix(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Select the features followed by the label, for export to other modelling tools."""
    return select_columns(df, [*feature_kinds(df, settings), settings.label])


def stack(
    df: DataFrame,
    exprs: Sequence[str],
    value_type: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and SQL expression in ``exprs``: ``*keep, position, value``.

    Positions are cheaper to hash and shuffle than names; ``map_positions_to_features`` restores the names afterwards.
    """
    values_array = f"CAST(array({', '.join(exprs)}) AS array<{value_type}>)"
    return df.select(*keep, posexplode(expr(values_array)).alias("position", "value"))


def map_positions_to_features(stacked_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``position`` with a leading ``feature`` column."""
    other_cols = [identifier(name) for name in stacked_df.columns if name != "position"]
    return stacked_df.selectExpr(
        f"string({literal(list(names))}[position]) AS feature", *other_cols
    )


def position_counts(
    df: DataFrame,
    exprs: Sequence[str],
    value_type: str,
    event: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the values of each SQL expression in one pass, returning ``position, *by, value, n``.

    An ``events`` column is added if an ``event`` flag is given. Counts are partially aggregated before the shuffle,
    so frequent values do not cause skew.
    """
    keep = [*by] if event is None else [*by, event.alias("event")]
    aggregates = [count("*").alias("n")] + (
        [] if event is None else [F.sum("event").alias("events")]
    )
    return (
        stack(df, exprs, value_type, keep)
        .groupBy("position", *by, "value")
        .agg(*aggregates)
    )


def value_counts(
    df: DataFrame,
    exprs: Mapping[str, str],
    value_type: str,
    event: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``position_counts`` keyed by ``feature``. ``exprs`` maps each feature name to its SQL expression."""
    return map_positions_to_features(
        position_counts(df, list(exprs.values()), value_type, event, by), list(exprs)
    )


def split_shapes(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return ``n_rows``, ``n_columns`` (excluding the split column) and ``n_features`` for each split."""
    return df.groupBy(SPLIT).agg(
        count("*").alias("n_rows"),
        lit(len(df.columns) - 1).alias("n_columns"),
        lit(len(feature_kinds(df.drop(SPLIT), settings))).alias("n_features"),
    )


def fill_missing_rows(
    report_df: DataFrame, name_col: str, names: Iterable[str]
) -> DataFrame:
    """Add a row of nulls for each name missing from ``report_df``, which must have at most one row per name."""
    expected_df = create_local_dataframe(
        report_df.sparkSession, ([name] for name in names), f"{name_col} string"
    )
    return expected_df.join(broadcast(report_df), name_col, "left")
