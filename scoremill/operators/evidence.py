"""Weight of evidence (WoE) and information value (IV), which measure how each bucket relates to default risk."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, ln

from scoremill.functions.columns import event_flag
from scoremill.functions.formulas import woe_and_iv_part
from scoremill.functions.sql_text import identifier, literal
from scoremill.operators.binning import (
    Binning,
    apply_buckets,
    require_features,
    select_lookups,
)
from scoremill.operators.features import map_positions_to_features, stack, value_counts
from scoremill.settings import LABEL
from scoremill.sources.tables import create_local_dataframe

WEIGHTS_SCHEMA = "feature string, bucket int, n bigint, events bigint, non_events bigint, woe double, iv_part double"


def bucket_counts(
    df: DataFrame,
    binnings: Sequence[Binning],
    label: str | None = LABEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per feature and bucket in one pass: ``feature, *by, bucket, n``, plus ``events`` if given a label."""
    return count_bucketed(
        apply_buckets(df, binnings, keep=[*by, label] if label else by),
        binnings,
        label,
        by,
    )


def count_bucketed(
    bucketed_df: DataFrame,
    binnings: Sequence[Binning],
    label: str | None = LABEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``bucket_counts`` for rows that are already bucketed."""
    bucket_exprs = {
        binning.feature: identifier(binning.feature) for binning in binnings
    }
    counts_df = value_counts(
        bucketed_df, bucket_exprs, "int", event_flag(label) if label else None, by
    )
    return counts_df.withColumnRenamed("value", "bucket")


def add_woe(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``non_events``, ``woe`` and ``iv_part`` to bucket counts, relative to the totals of each ``by`` group."""
    feature_window = Window.partitionBy("feature", *by)
    events = col("events")
    non_events = col("n") - col("events")
    woe, iv_part = woe_and_iv_part(
        events,
        non_events,
        F.sum(events).over(feature_window),
        F.sum(non_events).over(feature_window),
        ln,
    )
    return counts_df.withColumns(
        {"non_events": non_events, "woe": woe, "iv_part": iv_part}
    )


def add_woe_by_period(counts_df: DataFrame, period_col: str) -> DataFrame:
    """Compute WoE from bucket counts within each period, adding ``period_iv`` and each bucket's ``overall_woe``."""
    bucket_window = Window.partitionBy("feature", "bucket")
    feature_window = Window.partitionBy("feature")
    totals = (
        F.sum(name).over(w)
        for w in (bucket_window, feature_window)
        for name in ("events", "non_events")
    )
    overall_woe, _ = woe_and_iv_part(*totals, ln)
    period_iv = F.sum("iv_part").over(Window.partitionBy("feature", period_col))
    woe_df = add_woe(counts_df.repartition("feature"), [period_col])
    return woe_df.withColumns({"overall_woe": overall_woe, "period_iv": period_iv})


class BucketWeight(NamedTuple):
    """A row of ``WEIGHTS_SCHEMA``."""

    feature: str
    bucket: int
    n: int
    events: int
    non_events: int
    woe: float
    iv_part: float


@dataclass(frozen=True, eq=False)
class Weights:
    """WoE statistics for one feature on a training set. Each array has one entry per bucket of ``binning``.

    A bucket with no training rows has a WoE of 0.
    """

    binning: Binning
    n: np.ndarray
    events: np.ndarray
    woe: np.ndarray
    iv_part: np.ndarray

    @classmethod
    def from_counts(
        cls, binning: Binning, n: np.ndarray, events: np.ndarray
    ) -> "Weights":
        """Compute weights from per-bucket row and event counts."""
        woe, iv_part = woe_and_iv_part(
            events, n - events, events.sum(), (n - events).sum(), np.log
        )
        return cls(
            binning, n, events, np.where(n > 0, woe, 0.0), np.where(n > 0, iv_part, 0.0)
        )

    @property
    def feature(self) -> str:
        """The feature's name."""
        return self.binning.feature

    @property
    def iv(self) -> float:
        """The feature's information value."""
        return float(self.iv_part.sum())

    @property
    def rows(self) -> list[BucketWeight]:
        """The statistics of each non-empty bucket."""
        columns = (
            values.tolist()
            for values in (
                self.n,
                self.events,
                self.n - self.events,
                self.woe,
                self.iv_part,
            )
        )
        all_rows = (
            BucketWeight(self.feature, *values)
            for values in zip(self.binning.buckets, *columns, strict=True)
        )
        return [row for row in all_rows if row.n]

    @property
    def by_bucket(self) -> dict[int, float]:
        """The WoE of each non-empty bucket."""
        return {row.bucket: row.woe for row in self.rows}

    def woe_sql(self) -> str:
        """Return a SQL expression that maps a raw value to its bucket's WoE."""
        woe_by_bucket = self.by_bucket
        return self.binning.lookup_sql(lambda bucket: woe_by_bucket.get(bucket, 0.0))


def weights_from_counts(
    counts: Iterable[Row], binnings: Sequence[Binning]
) -> list[Weights]:
    """Compute each binning's weights from ``feature, bucket, n, events`` rows, summing rows for the same bucket."""
    bucket_totals = {}
    for row in counts:
        n, events = bucket_totals.get((row.feature, row.bucket), (0, 0))
        bucket_totals[row.feature, row.bucket] = n + row.n, events + row.events

    def build_weights(binning: Binning) -> Weights:
        n, events = np.array(
            [
                bucket_totals.get((binning.feature, bucket), (0, 0))
                for bucket in binning.buckets
            ]
        ).T
        return Weights.from_counts(binning, n, events)

    return [build_weights(binning) for binning in binnings]


def learn_weights(
    df: DataFrame, binnings: Sequence[Binning], label: str = LABEL
) -> list[Weights]:
    """Compute each binning's weights in one pass over ``df``."""
    return weights_from_counts(bucket_counts(df, binnings, label).collect(), binnings)


def weights_table(spark: SparkSession, weights: Iterable[Weights]) -> DataFrame:
    """Build a ``WEIGHTS_SCHEMA`` DataFrame with one row per feature and non-empty bucket."""
    return create_local_dataframe(
        spark, (row for w in weights for row in w.rows), WEIGHTS_SCHEMA
    )


def apply_weights(
    df: DataFrame, weights: Sequence[Weights], keep: Sequence[str] = ()
) -> DataFrame:
    """WoE-encode raw features, returning the ``keep`` columns followed by each feature under its original name."""
    require_features(df, [w.binning for w in weights])
    return select_lookups(df, {w.feature: w.woe_sql() for w in weights}, keep)


def apply_weights_to_buckets(
    bucketed_df: DataFrame, weights: Sequence[Weights], keep: Sequence[str] = ()
) -> DataFrame:
    """WoE-encode features that are already bucketed, with the same output as ``apply_weights``."""

    def build_lookup_sql(feature_weights: Weights) -> str:
        min_bucket = min(feature_weights.binning.buckets)
        max_bucket = max(feature_weights.binning.buckets)
        woe_lookup = [
            feature_weights.by_bucket.get(bucket, 0.0)
            for bucket in range(min_bucket, max_bucket + 1)
        ]
        return f"{literal(woe_lookup)}[{identifier(feature_weights.feature)} - ({min_bucket})]"

    return select_lookups(
        bucketed_df, {w.feature: build_lookup_sql(w) for w in weights}, keep
    )


def to_long_format(
    bucketed_df: DataFrame, weights: Sequence[Weights], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a bucketed table to one row per input row and feature in ``weights``: ``*keep, feature, bucket, woe``."""
    names = [w.feature for w in weights]
    woe_maps = [w.by_bucket for w in weights]
    woe = expr(
        f"coalesce(CAST({literal(woe_maps)} AS array<map<int, double>>)[position][value], 0D)"
    )
    stacked_df = stack(
        bucketed_df, list(map(identifier, names)), "int", keep
    ).withColumn("woe", woe)
    return map_positions_to_features(stacked_df, names).select(
        *keep, "feature", col("value").alias("bucket"), "woe"
    )
