"""Aggregate credit history tables into one row of features per application key.

A hot key, such as a dealer's pooled account, may make up a large share of a table. Its rows are never all shuffled to
one task: sums and counts are partially aggregated, and each input partition emits only its latest few rows per key.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
)

from scoremill.functions.columns import (
    collect_top_k,
    is_floating,
    nan_to_null,
    deterministic_sum,
)
from scoremill.operators.features import require_columns, select_columns, union_all
from scoremill.settings import KEY


class Statistic(Enum):
    """SQL aggregate templates. All except ``ROWS`` ignore nulls; a count or sum over only nulls is 0."""

    ROWS = "count(*)"
    COUNT = "count({column})"
    SUM = "coalesce(sum({column}), 0)"
    MEAN = "avg({column})"
    MAX = "max({column})"
    LATEST_MEAN = "avg(if(recency <= {latest}, {column}, NULL))"


@dataclass(frozen=True)
class Measure:
    """One aggregated output column. ``LATEST_MEAN`` selects the ``latest`` rows before ignoring nulls."""

    name: str
    statistic: Statistic
    column: str
    latest: int = 0

    def aggregate(self, deterministic: bool = False) -> Column:
        """Build the aggregate expression. ``deterministic`` makes a sum or mean of doubles independent of row order."""
        if deterministic and self.statistic is Statistic.SUM:
            return coalesce(deterministic_sum(self.column), lit(0.0)).alias(self.name)
        if deterministic and self.statistic is Statistic.MEAN:
            return try_divide(deterministic_sum(self.column), count(self.column)).alias(
                self.name
            )
        return expr(
            f"{self.statistic.value.format(column=self.column, latest=self.latest)} AS {self.name}"
        )


@dataclass(frozen=True)
class HistorySpec:
    """The measures computed from one table. ``order`` must sort a key's rows from oldest to latest without ties."""

    table: str
    measures: tuple[Measure, ...]
    order: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        """The output column names."""
        return [measure.name for measure in self.measures]

    @property
    def columns(self) -> list[str]:
        """The input column names, excluding the key."""
        return list(
            dict.fromkeys([*(measure.column for measure in self.measures), *self.order])
        )

    @property
    def depth(self) -> int:
        """The longest lookback of any measure, in latest rows per key."""
        return max(measure.latest for measure in self.measures)


BUREAU = HistorySpec(
    "bureau",
    (
        Measure("bureau_loan_count", Statistic.COUNT, "days_credit"),
        Measure("avg_days_credit", Statistic.MEAN, "days_credit"),
        Measure("total_debt_amount", Statistic.SUM, "amt_credit_sum_debt"),
        Measure("avg_debt_amount", Statistic.MEAN, "amt_credit_sum_debt"),
        Measure("total_overdue_days", Statistic.SUM, "credit_day_overdue"),
        Measure("avg_overdue_days", Statistic.MEAN, "credit_day_overdue"),
    ),
)
CREDIT_CARD = HistorySpec(
    "credit_card_balance",
    (
        Measure("avg_monthly_balance", Statistic.MEAN, "amt_balance"),
        Measure("avg_credit_limit", Statistic.MEAN, "amt_credit_limit_actual"),
        Measure("sum_atm_drawings", Statistic.SUM, "amt_drawings_atm_current"),
        Measure("avg_atm_drawings", Statistic.MEAN, "amt_drawings_atm_current"),
    ),
)
INSTALLMENTS = HistorySpec(
    "installments_payments",
    (
        Measure("avg_payment_amount", Statistic.MEAN, "amt_payment"),
        Measure("avg_last_3_payments", Statistic.LATEST_MEAN, "amt_payment", latest=3),
    ),
    order=("payment_seq",),
)
POS_CASH = HistorySpec(
    "pos_cash_balance",
    (
        Measure("avg_remaining_instalments", Statistic.MEAN, "cnt_instalment_future"),
        Measure("max_dpd", Statistic.MAX, "sk_dpd"),
        Measure("avg_dpd", Statistic.MEAN, "sk_dpd"),
    ),
)
PREVIOUS_APPLICATIONS = HistorySpec(
    "previous_applications",
    (
        Measure("previous_app_count", Statistic.COUNT, "amt_application"),
        Measure("avg_previous_app_amount", Statistic.MEAN, "amt_application"),
        Measure("sum_previous_app_credit", Statistic.SUM, "amt_credit"),
        Measure("avg_previous_app_credit", Statistic.MEAN, "amt_credit"),
    ),
)

HISTORIES = (BUREAU, CREDIT_CARD, INSTALLMENTS, POS_CASH, PREVIOUS_APPLICATIONS)
HISTORY_FEATURES = tuple(name for spec in HISTORIES for name in spec.names)

# Mathematically equal sums can differ by floating-point error, so binning uses only this many decimal places.
HISTORY_DECIMALS = dict.fromkeys(HISTORY_FEATURES, 6)

HistoryTables = Mapping[HistorySpec, DataFrame]


def require_history_columns(
    df: DataFrame, spec: HistorySpec, key: str = KEY, *extra_cols: str
) -> None:
    """Validate that ``df`` has every column that ``spec`` reads and that the measure columns are numeric."""
    numeric_cols = [measure.column for measure in spec.measures]
    require_columns(
        df, spec.table, present=[key, *spec.order, *extra_cols], numeric=numeric_cols
    )


def select_history_columns(
    df: DataFrame, spec: HistorySpec, key: str = KEY, *extra_cols: str
) -> DataFrame:
    """Select the key, the ``spec`` inputs and ``extra_cols``, replacing NaN with null and dropping null-key rows."""
    require_history_columns(df, spec, key, *extra_cols)
    return nan_to_null(select_columns(df, [key, *spec.columns, *extra_cols])).filter(
        col(key).isNotNull()
    )


def filter_to_applications(
    df: DataFrame, applications_df: DataFrame, key: str = KEY
) -> DataFrame:
    """Return the rows whose key appears in ``applications_df``, preserving duplicates.

    Intended for rows already aggregated by key. For raw rows, which may have hot keys, use ``lookup.semi_join``.
    """
    return df.join(applications_df.select(key), key, "left_semi")


def latest_rows(df: DataFrame, spec: HistorySpec, *partition_cols: str) -> DataFrame:
    """Return the latest ``spec.depth`` rows per group, with a ``recency`` rank starting at 1.

    Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle.
    """
    recency_window = Window.partitionBy(*partition_cols).orderBy(
        *(desc_nulls_last(name) for name in spec.order)
    )
    return df.withColumn("recency", row_number().over(recency_window)).filter(
        col("recency") <= spec.depth
    )


def latest_features(
    df: DataFrame, spec: HistorySpec, key: str = KEY, *extra_aggregates: Column
) -> DataFrame:
    """Compute the lookback measures and ``extra_aggregates`` over each key's latest rows, returning one row per key."""
    aggregates = [measure.aggregate() for measure in spec.measures if measure.latest]
    return latest_rows(df, spec, key).groupBy(key).agg(*aggregates, *extra_aggregates)


def collect_latest_rows(spec: HistorySpec, condition: Column | None = None) -> Column:
    """Build an aggregate that collects the latest ``spec.depth`` rows into an array, latest first.

    Rows that fail the optional ``condition`` rank last and must be null in the measure columns.
    """
    columns = dict.fromkeys(
        [*spec.order, *(measure.column for measure in spec.measures if measure.latest)]
    )
    return collect_top_k(
        struct(*([] if condition is None else [condition]), *columns), spec.depth
    )


def latest_mean_sql(measure: Measure, array_col: str) -> str:
    """Return SQL that computes a ``LATEST_MEAN`` from ``array_col``, the output of ``collect_latest_rows``."""
    values = [
        f"get({array_col}, {index}).{measure.column}" for index in range(measure.latest)
    ]
    total = " + ".join(f"coalesce(double({value}), 0)" for value in values)
    return f"try_divide({total}, {' + '.join(f'int({value} IS NOT NULL)' for value in values)}) AS {measure.name}"


def history_features(df: DataFrame, spec: HistorySpec, key: str = KEY) -> DataFrame:
    """Compute the measures in ``spec`` for each non-null key in a single scan. Input rows are not deduplicated."""
    df = select_history_columns(df, spec, key)
    float_cols = {field.name for field in df.schema if is_floating(field.dataType)}
    aggregates = [
        measure.aggregate(measure.column in float_cols)
        for measure in spec.measures
        if not measure.latest
    ]
    aggregates += [collect_latest_rows(spec).alias("latest")] if spec.depth else []
    features = (
        latest_mean_sql(measure, "latest") if measure.latest else measure.name
        for measure in spec.measures
    )
    return df.groupBy(key).agg(*aggregates).selectExpr(key, *features)


def attach_history(
    applications_df: DataFrame, tables: HistoryTables, key: str = KEY
) -> DataFrame:
    """Left join the features of each history table onto ``applications_df``.

    An application with no rows in a table gets null for all of that table's features, including counts: missing
    history is informative and gets its own bucket.

    All joins reuse the aggregations' partitioning by key. Each aggregation is joined directly to the applications, so
    Spark can push their key filters down to it, and prune it if none of its columns is used.
    """
    enriched_df = nan_to_null(applications_df)
    for spec, history_df in tables.items():
        enriched_df = enriched_df.join(
            history_features(history_df, spec, key), key, "left"
        )
    return select_columns(
        enriched_df,
        [*applications_df.columns, *(name for spec in tables for name in spec.names)],
    )


def features_by_key(tables: HistoryTables, key: str = KEY) -> DataFrame:
    """Compute the features of all ``tables`` for every key that appears in any of them.

    The per-table features are unioned and merged in a single aggregation. A chain of full outer joins would reshuffle
    all the data after each join.
    """
    unioned_df = union_all(
        history_features(history_df, spec, key) for spec, history_df in tables.items()
    )
    return unioned_df.groupBy(key).agg(
        *(F.max(name).alias(name) for spec in tables for name in spec.names)
    )
