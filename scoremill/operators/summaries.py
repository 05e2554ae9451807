"""Mergeable partial aggregates for history features.

A mean cannot be updated incrementally from its value alone, so each key's *summary* stores partial aggregates (sums,
counts and maxima) and its latest few rows. Partial aggregates can be initialised from a single row and merged across
disjoint sets of rows in any order. This supports incremental updates and point-in-time features without collecting
all of a key's raw rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lead, lit, struct

from scoremill.operators.features import select_columns, union_all
from scoremill.operators.history import (
    HistorySpec,
    HistoryTables,
    Statistic,
    latest_features,
    collect_latest_rows,
    latest_mean_sql,
    latest_rows,
    select_history_columns,
)
from scoremill.settings import APPLIED_AT, KEY

LOADED_ON = "loaded_on"
VALID_FROM = "valid_from"

# Partial aggregates required by each statistic: (column suffix, SQL template for a single row, merge function).
_PARTIAL_AGGREGATES = {
    Statistic.ROWS: [("rows", "1L", "sum")],
    Statistic.COUNT: [("count", "bigint({} IS NOT NULL)", "sum")],
    Statistic.SUM: [("sum", "coalesce({}, 0)", "sum")],
    Statistic.MEAN: [
        ("sum", "double({})", "sum"),
        ("count", "bigint({} IS NOT NULL)", "sum"),
    ],
    Statistic.MAX: [("max", "{}", "max")],
    Statistic.LATEST_MEAN: [],
}


def _partial_agg_exprs(spec: HistorySpec) -> list[str]:
    """Return SQL expressions that initialise partial aggregates from a single raw row."""
    return [
        f"{sql_template.format(measure.column)} AS {measure.name}__{suffix}"
        for measure in spec.measures
        for suffix, sql_template, _ in _PARTIAL_AGGREGATES[measure.statistic]
    ]


def _merge_agg_exprs(spec: HistorySpec, predicate: str | None = None) -> list[Column]:
    """Return expressions that merge partial aggregates, optionally filtered by a SQL ``predicate``."""
    filter_clause = f"FILTER (WHERE {predicate})" if predicate else ""
    return [
        F.expr(
            f"{merge_fn}({measure.name}__{suffix}) {filter_clause} AS {measure.name}__{suffix}"
        )
        for measure in spec.measures
        for suffix, _, merge_fn in _PARTIAL_AGGREGATES[measure.statistic]
    ]


def _final_agg_exprs(spec: HistorySpec) -> list[str]:
    """Return SQL expressions that finalise partial aggregates: sum / count for means, unchanged otherwise."""
    feature_exprs = []
    for measure in (measure for measure in spec.measures if not measure.latest):
        partials_sql = ", ".join(
            f"{measure.name}__{suffix}"
            for suffix, _, _ in _PARTIAL_AGGREGATES[measure.statistic]
        )
        value_sql = (
            f"try_divide({partials_sql})"
            if measure.statistic is Statistic.MEAN
            else partials_sql
        )
        feature_exprs.append(f"{value_sql} AS {measure.name}")
    return feature_exprs


def aggregate_history(
    tables: HistoryTables,
    specs: Sequence[HistorySpec],
    key_col: str = KEY,
    previous_df: DataFrame | None = None,
    extra_aggs: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Aggregate ``tables`` into the summaries and features defined by ``specs``, with one row per key.

    ``previous_df`` is a prior result to merge in; without it, ``tables`` must cover all ``specs``. ``extra_aggs`` maps
    additional input columns to the aggregate functions that merge them.
    """
    extra_aggs = extra_aggs or {}
    new_dfs = {
        spec: select_history_columns(df, spec, key_col, *extra_aggs)
        for spec, df in tables.items()
    }
    previous_dfs = [] if previous_df is None else [previous_df]
    partial_dfs = [
        df.selectExpr(key_col, *extra_aggs, *_partial_agg_exprs(spec))
        for spec, df in new_dfs.items()
    ]
    merge_exprs = [expr for spec in specs for expr in _merge_agg_exprs(spec)]
    summary_df = (
        union_all(partial_dfs + previous_dfs)
        .groupBy(key_col)
        .agg(
            *merge_exprs,
            *(merge_fn(name).alias(name) for name, merge_fn in extra_aggs.items()),
        )
        .selectExpr("*", *(expr for spec in specs for expr in _final_agg_exprs(spec)))
    )
    for spec in (spec for spec in specs if spec.depth):
        latest_col = f"{spec.table}__latest"
        candidate_dfs = [df.select(key_col, inline(latest_col)) for df in previous_dfs]
        if spec in new_dfs:
            candidate_dfs.append(new_dfs[spec].select(key_col, *spec.columns))
        collect_expr = collect_list(struct(*spec.columns)).alias(latest_col)
        summary_df = summary_df.join(
            latest_features(union_all(candidate_dfs), spec, key_col, collect_expr),
            key_col,
            "left",
        )
    return summary_df


def build_point_in_time_features(
    applications_df: DataFrame,
    tables: HistoryTables,
    key_col: str = KEY,
    time_col: str = APPLIED_AT,
) -> DataFrame:
    """Build history features from rows loaded on or before each application date, to prevent data leakage.

    Returns the key, ``late_rows`` (the count of rows loaded after that date) and the features. Rows are pre-aggregated
    by key and load date before the join with applications, so even a hot key contributes only a few rows per day.
    """
    dates_df = applications_df.select(
        key_col, col(time_col).cast("date").alias("applied_on")
    )
    as_of_filter = f"{LOADED_ON} <= applied_on"
    result_df = dates_df.withColumn("late_rows", lit(0).cast("bigint"))
    for spec, source_df in tables.items():
        history_df = select_history_columns(source_df, spec, key_col, LOADED_ON)
        as_of_df = (
            history_df.selectExpr(key_col, LOADED_ON, *_partial_agg_exprs(spec))
            .groupBy(key_col, LOADED_ON)
            .agg(count("*").alias("delivered"), *_merge_agg_exprs(spec))
            .join(dates_df, key_col)
            .groupBy(key_col)
            .agg(
                F.expr(f"sum(delivered) FILTER (WHERE NOT {as_of_filter}) AS late"),
                *_merge_agg_exprs(spec, as_of_filter),
            )
            .selectExpr(key_col, "late", *_final_agg_exprs(spec))
        )
        result_df = result_df.join(as_of_df, key_col, "left")
        result_df = result_df.withColumn(
            "late_rows", F.expr("late_rows + coalesce(late, 0)")
        ).drop("late")
        if spec.depth:
            candidates_df = (
                latest_rows(history_df, spec, key_col, LOADED_ON)
                .join(dates_df, key_col)
                .filter(as_of_filter)
            )
            result_df = result_df.join(
                latest_features(candidates_df, spec, key_col), key_col, "left"
            )
    return select_columns(
        result_df,
        [key_col, "late_rows", *(name for spec in tables for name in spec.names)],
    )


def build_daily_features(
    applications_df: DataFrame,
    tables: HistoryTables,
    key_col: str = KEY,
    time_col: str = APPLIED_AT,
) -> DataFrame:
    """Build a feature snapshot per key for its application date and each subsequent load date.

    Returns the key, ``valid_from`` and the features. Rows are pre-aggregated by key and load date, so running totals
    need only one row per day, even for a hot key.
    """
    dates_df = applications_df.select(
        key_col, col(time_col).cast("date").alias("applied_on")
    )
    window = Window.partitionBy(key_col).orderBy(LOADED_ON)
    update_dfs = [dates_df.withColumn(LOADED_ON, col("applied_on"))]
    running_exprs = []
    feature_exprs = []
    for spec, source_df in tables.items():
        history_df, latest_col = (
            select_history_columns(source_df, spec, key_col, LOADED_ON),
            f"{spec.table}__latest",
        )
        daily = history_df.selectExpr("*", *_partial_agg_exprs(spec)).groupBy(
            key_col, LOADED_ON
        )
        merge_fns = {
            f"{m.name}__{suffix}": fn
            for m in spec.measures
            for suffix, _, fn in _PARTIAL_AGGREGATES[m.statistic]
        }
        running_exprs += [
            F.expr(f"{fn}({name})").over(window).alias(name)
            for name, fn in merge_fns.items()
        ]
        feature_exprs += _final_agg_exprs(spec)
        if not spec.depth:
            update_dfs.append(daily.agg(*_merge_agg_exprs(spec)))
            continue
        # Explode each day's latest rows. Only the first keeps the day's partial aggregates, to avoid double counting.
        daily = daily.agg(
            *_merge_agg_exprs(spec), collect_latest_rows(spec).alias(latest_col)
        )
        pos_col = f"{spec.table}__place"
        first_row_exprs = (
            f"if(place = 0, {name}, NULL) AS {name}" for name in merge_fns
        )
        exploded_df = daily.selectExpr("*", f"posexplode({latest_col}) AS (place, row)")
        update_dfs.append(
            exploded_df.selectExpr(
                key_col, LOADED_ON, f"place AS {pos_col}", "row.*", *first_row_exprs
            )
        )
        running_exprs.append(
            collect_latest_rows(spec, col(pos_col).isNotNull())
            .over(window)
            .alias(latest_col)
        )
        feature_exprs += [
            latest_mean_sql(measure, latest_col)
            for measure in spec.measures
            if measure.latest
        ]
    applied_on = F.max("applied_on").over(window)
    next_loaded_on = lead(LOADED_ON).over(window)
    is_snapshot_row = (
        applied_on.isNotNull() & ~next_loaded_on.eqNullSafe(col(LOADED_ON))
    ).alias("closes_day")
    snapshots_df = (
        union_all(update_dfs)
        .select(key_col, LOADED_ON, is_snapshot_row, *running_exprs)
        .filter("closes_day")
    )
    return snapshots_df.selectExpr(
        key_col, f"{LOADED_ON} AS {VALID_FROM}", *feature_exprs
    )
