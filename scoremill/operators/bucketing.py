"""Fit binning rules by prebinning and merging, and report on the results.

All outputs derive from one table of *merged prebins*: one row per feature and non-empty prebin, with its counts and
final bucket. Its size depends only on the number of features.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    max_by,
    min_by,
    sort_array,
    when,
)

from scoremill.operators.binning import MISSING_BUCKET, OTHER_BUCKET, Binning
from scoremill.operators.category_prebins import categorical_prebins
from scoremill.operators.evidence import add_woe
from scoremill.operators.features import CATEGORICAL, NUMERIC, union_all
from scoremill.operators.merging import merge_prebins
from scoremill.operators.numeric_prebins import numeric_prebins
from scoremill.session import run_concurrently
from scoremill.settings import DEFAULT_SETTINGS, Settings
from scoremill.sources.tables import computed, create_local_dataframe


def learn_prebins(
    df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    decimals: Mapping[str, int] | None = None,
) -> DataFrame:
    """Eagerly compute the prebins (first-stage bins) for all features in ``df``."""
    return _learn_bins(df, settings, decimals, lambda prebins: prebins)


def learn_buckets(
    df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    decimals: Mapping[str, int] | None = None,
) -> DataFrame:
    """Eagerly compute the merged prebins for all features in ``df``."""
    return _learn_bins(
        df, settings, decimals, lambda prebins: merge_prebins(prebins, settings)
    )


def _learn_bins(
    df: DataFrame,
    settings: Settings,
    decimals: Mapping[str, int] | None,
    postprocess: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Bin numeric and categorical features concurrently. They read different columns, so this adds no cost."""
    jobs = [
        lambda: computed(postprocess(numeric_prebins(df, settings, decimals))),
        lambda: computed(postprocess(categorical_prebins(df, settings))),
    ]
    return union_all(run_concurrently(df.sparkSession, jobs)).coalesce(1)


def binning_rules(
    merged: Iterable[Row],
    kinds: Mapping[str, str],
    decimals: Mapping[str, int] | None = None,
) -> list[Binning]:
    """Build one rule per feature in ``kinds``, in order. Unseen categories use the rare-category bucket, if any."""
    prebins = defaultdict(list)
    for row in sorted(merged, key=lambda row: row.prebin):
        prebins[row.feature].append(row)

    def build_rule(feature: str, kind: str) -> Binning:
        if kind == NUMERIC:
            lower_bounds = {
                row.bucket: row.lower_bound
                for row in reversed(prebins[feature])
                if row.bucket > 0
            }
            return Binning(
                feature,
                kind,
                tuple(sorted(lower_bounds.values())),
                decimals=(decimals or {}).get(feature),
            )
        categories = tuple(
            (row.category, row.bucket) for row in prebins[feature] if row.prebin >= 0
        )
        other_bucket = next(
            (row.bucket for row in prebins[feature] if row.prebin == OTHER_BUCKET),
            OTHER_BUCKET,
        )
        return Binning(feature, kind, categories=categories, other_bucket=other_bucket)

    return [build_rule(feature, kind) for feature, kind in kinds.items()]


def final_intervals(merged: DataFrame) -> DataFrame:
    """Aggregate numeric prebins into buckets: ``feature, bucket, lower_bound, upper_bound, n, events``."""
    return merged.groupBy("feature", "bucket").agg(
        min_by("lower_bound", "prebin").alias("lower_bound"),
        max_by("upper_bound", "prebin").alias("upper_bound"),
        F.sum("n").alias("n"),
        F.sum("events").alias("events"),
    )


def rule_table(merged: DataFrame) -> DataFrame:
    """Return human-readable rules: one row per final interval, frequent category or rare-category group."""
    rule_no = when(col("kind") == CATEGORICAL, col("prebin")).otherwise(col("bucket"))
    return (
        merged.filter(col("bucket") != MISSING_BUCKET)
        .groupBy("feature", rule_no.alias("rule_no"), "kind", "category", "bucket")
        .agg(
            min_by("lower_bound", "prebin").alias("lower_bound"),
            max_by("upper_bound", "prebin").alias("upper_bound"),
        )
        .select(
            "feature",
            "rule_no",
            "kind",
            "lower_bound",
            "upper_bound",
            "category",
            "bucket",
        )
    )


def bucket_summary(merged: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Summarize each feature in ``kinds``: ``kind, n_prebins, n_buckets, n, n_missing, iv, cuts``.

    Missing values contribute only to ``n_missing`` and ``iv``.
    """
    buckets = merged.groupBy("feature", "bucket").agg(
        count("*").alias("prebins"),
        min_by("lower_bound", "prebin").alias("lower_bound"),
        F.sum("n").alias("n"),
        F.sum("events").alias("events"),
    )
    has_values = col("bucket") != MISSING_BUCKET
    summary = (
        add_woe(buckets)
        .groupBy("feature")
        .agg(
            F.sum(when(has_values, col("prebins"))).cast("int").alias("n_prebins"),
            count_if(has_values).cast("int").alias("n_buckets"),
            F.sum(when(has_values, col("n"))).alias("n"),
            F.sum(when(~has_values, col("n"))).alias("n_missing"),
            F.sum("iv_part").alias("iv"),
            sort_array(collect_list("lower_bound")).alias("cuts"),
        )
    )
    features = create_local_dataframe(
        merged.sparkSession, kinds.items(), "feature string, kind string"
    )
    return features.join(broadcast(summary), "feature", "left").fillna(0)
