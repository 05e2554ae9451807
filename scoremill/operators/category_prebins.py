"""Prebin categorical features: index the frequent categories and group the rest into one "other" prebin.

Free-text columns can have as many categories as rows. At most ``1 / rare_share`` of them can be frequent, so each
partition emits only that many candidates per feature.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnull, lit, row_number, when

from scoremill.functions.columns import event_flag
from scoremill.functions.formulas import to_exact_fraction
from scoremill.functions.sql_text import identifier
from scoremill.operators.binning import MISSING_BUCKET, OTHER_BUCKET
from scoremill.operators.features import CATEGORICAL, features_of_kind, value_counts
from scoremill.settings import DEFAULT_SETTINGS, Settings


def category_counts(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS, event: Column | None = None
) -> DataFrame:
    """Return ``feature, category, n``, plus ``events`` if an ``event`` flag is given. Null counts as a category."""
    value_exprs = {
        name: f"string({identifier(name)})"
        for name in features_of_kind(df, CATEGORICAL, settings)
    }
    return value_counts(df, value_exprs, "string", event).withColumnRenamed(
        "value", "category"
    )


def categorical_prebins(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the non-empty prebins of each categorical feature: ``feature, kind, prebin, category, n, events``.

    Frequent categories are indexed from 0 by descending count, with ties broken by byte order. Rare categories map to
    -2 and nulls to -1; both prebins have a null category.
    """
    prebins = _pool_rare_categories(
        category_counts(df, settings, event_flag(settings.label)),
        ["n", "events"],
        settings.rare_share,
    )
    return prebins.select(
        "feature", lit(CATEGORICAL).alias("kind"), "prebin", "category", "n", "events"
    )


def number_categories(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and prebin of every non-null category: ``feature, category, n, prebin``."""
    counts = category_counts(df, settings).filter(col("category").isNotNull())
    prebins = _pool_rare_categories(counts, ["n"], settings.rare_share).select(
        "feature", "category", "prebin"
    )
    # Safe to broadcast: at most 1 / rare_share + 1 prebins per feature, regardless of row count.
    return counts.join(broadcast(prebins), ["feature", "category"], "left").fillna(
        {"prebin": OTHER_BUCKET}
    )


def _pool_rare_categories(
    counts: DataFrame, measures: list[str], rare_share: float
) -> DataFrame:
    share = to_exact_fraction(rare_share)
    is_missing = isnull("category")
    is_other = col("prebin") == OTHER_BUCKET
    is_indexed = col("prebin") >= 0
    window = Window.partitionBy("feature")
    candidates = (
        counts.withColumn(
            "rank", row_number().over(window.orderBy(is_missing, desc("n"), "category"))
        )
        .filter((col("rank") <= int(1 / share)) & ~is_missing)
        .select("feature", (col("rank") - 1).alias("prebin"), "category", *measures)
    )
    # Initialize the "other" prebin with the non-null totals, then subtract the frequent categories.
    default_prebin = (
        when(is_missing, MISSING_BUCKET).otherwise(OTHER_BUCKET).alias("prebin")
    )
    totals = counts.groupBy("feature", default_prebin).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    frequent_totals = {
        name: F.sum(when(is_indexed, col(name)).otherwise(0)).over(window)
        for name in measures
    }
    return (
        candidates.unionByName(totals, allowMissingColumns=True)
        .withColumn("non_null", F.max(when(is_other, col("n"))).over(window))
        .filter(
            ~is_indexed
            | (
                _to_decimal("n") * share.denominator
                >= _to_decimal("non_null") * share.numerator
            )
        )
        .withColumns(
            {
                name: col(name) - when(is_other, frequent_totals[name]).otherwise(0)
                for name in measures
            }
        )
        .filter(col("n") > 0)
        .drop("non_null")
    )


def _to_decimal(column: str) -> Column:
    return col(column).cast("decimal(19, 0)")
