"""Data profiling of raw columns before binning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    struct,
    when,
)
from pyspark.sql.types import StructField

from scoremill.functions.columns import event_flag, is_floating, number_sql
from scoremill.functions.sql_text import identifier
from scoremill.operators.category_prebins import category_counts
from scoremill.operators.features import (
    feature_kinds,
    fill_missing_rows,
    stack,
    union_all,
    value_counts,
)
from scoremill.operators.metrics import auc
from scoremill.operators.numeric_prebins import numeric_values
from scoremill.operators.ordering import band_by_range, running_totals
from scoremill.settings import DEFAULT_SETTINGS, Settings
from scoremill.sources.tables import create_local_dataframe

# 2 ** 14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def profile_features(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return one row of exact summary statistics per feature.

    Every feature has ``kind, n_missing, n_distinct``. Numeric features add the minimum, maximum, mean and lower median.
    Categorical features add the mode, taking the first value in byte order on a tie.
    """
    value, n = col("value"), col("n")
    counts = band_by_range(
        _exact_counts(df, settings).drop("excess"), "value", ["feature"]
    )
    numeric = (
        running_totals(
            counts.withColumn("known", when(value.isNotNull(), n)),
            "value",
            ["known"],
            ["feature"],
        )
        .groupBy("feature")
        .agg(
            *_missing_and_distinct_counts(value),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * n) / F.sum("known")).alias("mean_value"),
            F.min(when(2 * col("running_known") >= col("total_known"), value)).alias(
                "median_value"
            ),
        )
    )
    category = col("category")
    most_frequent = F.min(when(category.isNotNull(), struct(-n, category)))[
        "category"
    ].alias("top_category")
    categorical = (
        category_counts(df, settings)
        .groupBy("feature")
        .agg(*_missing_and_distinct_counts(category), most_frequent)
    )

    profiles = numeric.unionByName(categorical, allowMissingColumns=True)
    features = create_local_dataframe(
        df.sparkSession,
        feature_kinds(df, settings).items(),
        "feature string, kind string",
    )
    return features.join(broadcast(profiles), "feature", "left").fillna(
        0, ["n_missing", "n_distinct"]
    )


def _exact_counts(
    df: DataFrame, settings: Settings, event: Column | None = None
) -> DataFrame:
    """Return ``feature, value, excess, n`` per distinct numeric value, plus ``events`` if ``event`` is given.

    Large bigints lose precision when cast to double, so ``excess`` stores the difference from the nearest double.
    """
    bigint_cols = {name for name, data_type in df.dtypes if data_type == "bigint"}
    values = numeric_values(df, settings)
    excess = {
        name: (
            f"{identifier(name)} - bigint({values[name]})"
            if name in bigint_cols
            else "0L"
        )
        for name in values
    }
    struct_exprs = {
        name: f"struct({values[name]} AS value, {excess[name]} AS excess)"
        for name in values
    }
    counts = value_counts(
        df, struct_exprs, "struct<value: double, excess: bigint>", event
    )
    return counts.withColumns(
        {"excess": col("value.excess"), "value": col("value.value")}
    )


def _missing_and_distinct_counts(value: Column) -> tuple[Column, Column]:
    return F.sum(when(value.isNull(), col("n"))).alias("n_missing"), count(value).alias(
        "n_distinct"
    )


def compute_feature_gini(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``feature, n, events, auc, gini`` for each numeric feature used as a score, ignoring missing values."""
    counts = _exact_counts(df, settings, event_flag(settings.label)).filter(
        col("value").isNotNull()
    )
    counts = counts.withColumn("value", struct("value", "excess"))
    ginis = auc(band_by_range(counts, "value", ["feature"]), ["feature"], "value")
    return fill_missing_rows(ginis, "feature", numeric_values(df, settings)).fillna(
        0, ["n", "events"]
    )


def estimate_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``table_name, column_name, n_values, approx_distinct`` per column in one pass, using HyperLogLog."""

    def build_hash_sql(field: StructField) -> str:
        # Hashing gives the sketch a single input type, and adding zero normalises -0.0 to 0.0.
        value = (
            f"{number_sql(field.name)} + 0"
            if is_floating(field.dataType)
            else identifier(field.name)
        )
        return f"if({value} IS NULL, NULL, xxhash64({value}))"

    columns, hashed_dfs = [], []
    for name, df in tables.items():
        stacked = stack(df, list(map(build_hash_sql, df.schema)), "bigint")
        hashed_dfs.append(
            stacked.withColumn("position", col("position") + len(columns))
        )
        columns += [
            (position, name, column)
            for position, column in enumerate(df.columns, len(columns))
        ]
    estimate = hll_sketch_estimate(hll_sketch_agg("value", SKETCH_BITS)).alias(
        "approx_distinct"
    )
    stats = (
        union_all(hashed_dfs)
        .groupBy("position")
        .agg(count("value").alias("n_values"), estimate)
    )
    names = create_local_dataframe(
        stats.sparkSession,
        columns,
        "position int, table_name string, column_name string",
    )
    return names.join(broadcast(stats), "position", "left").drop("position").fillna(0)
