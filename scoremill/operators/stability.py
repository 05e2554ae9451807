"""Drift metrics that compare recent applications with a scorecard's baseline population."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    greatest,
    lit,
    ln,
    map_contains_key,
    map_filter,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    try_divide,
)

from scoremill.functions.sql_text import literal
from scoremill.operators.binning import Binning
from scoremill.operators.evidence import bucket_counts, count_bucketed
from scoremill.operators.scorecard import Scorecard
from scoremill.settings import DEFAULT_SETTINGS, Settings

# Lower bound on bucket shares, which keeps PSI finite when a bucket is empty in one population.
MIN_BUCKET_SHARE = 0.0001


def population_stability_index(
    actual: Column, actual_total: Column, expected: Column, expected_total: Column
) -> Column:
    """Compute the population stability index (PSI) between two map columns of row counts by bucket."""

    def compute_share(count: Column, total: Column) -> Column:
        return greatest(try_divide(count, total), lit(MIN_BUCKET_SHARE))

    def compute_bucket_psi(_: Column, actual_n: Column, expected_n: Column) -> Column:
        actual_share = compute_share(actual_n, actual_total)
        expected_share = compute_share(expected_n, expected_total)
        return (actual_share - expected_share) * ln(actual_share / expected_share)

    return _sum_map_values(map_zip_with(actual, expected, compute_bucket_psi), "double")


def _sum_map_values(map_col: Column, data_type: str) -> Column:
    return aggregate(
        map_values(map_col), lit(0).cast(data_type), lambda acc, x: acc + x
    )


def _histogram() -> Column:
    return map_from_entries(sort_array(collect_list(struct("bucket", "n"))))


def compute_feature_psi(
    baseline_df: DataFrame,
    recent_df: DataFrame,
    binnings: Sequence[Binning],
    period_col: str,
) -> DataFrame:
    """Compute PSI per feature and period from two DataFrames of binned features.

    Returns ``feature``, the period column, ``n``, ``n_unseen`` and ``psi``. ``n_unseen`` counts rows in buckets that
    are empty in ``baseline_df``.
    """
    expected_df = (
        count_bucketed(baseline_df, binnings, label=None)
        .groupBy("feature")
        .agg(_histogram().alias("expected"), F.sum("n").alias("expected_total"))
    )
    actual_df = (
        count_bucketed(recent_df, binnings, label=None, by=[period_col])
        .groupBy("feature", period_col)
        .agg(_histogram().alias("actual"), F.sum("n").alias("n"))
    )
    expected_counts = coalesce("expected", create_map().cast("map<int, bigint>"))
    unseen_counts = map_filter(
        "actual", lambda bucket, _: ~map_contains_key(expected_counts, bucket)
    )
    # The baseline histograms are safe to broadcast: there is only one row per feature.
    return actual_df.join(broadcast(expected_df), "feature", "left").select(
        "feature",
        period_col,
        "n",
        _sum_map_values(unseen_counts, "bigint").alias("n_unseen"),
        population_stability_index(
            col("actual"), col("n"), expected_counts, col("expected_total")
        ).alias("psi"),
    )


def compute_score_psi(
    baseline_df: DataFrame, recent_df: DataFrame, period_col: str, num_bands: int = 10
) -> DataFrame:
    """Compute the PSI of ``score`` per period, using quantile bands from ``baseline_df``.

    Returns the period column, ``n``, ``mean_score`` and ``psi``. Scores are integers within the scorecard's range, so
    only a few hundred baseline counts are collected to the driver, regardless of input size.
    """
    counts = sorted(baseline_df.groupBy("score").count().collect())
    ranks = list(accumulate(n for _, n in counts))
    edges = [
        next(
            score
            for (score, _), rank in zip(counts, ranks, strict=True)
            if rank * num_bands >= ranks[-1] * i
        )
        for i in range(1, num_bands)
        if counts
    ]
    sizes = [
        sum(n for score, n in counts if sum(edge < score for edge in edges) == band)
        for band in range(num_bands)
    ]
    expected_counts = expr(literal(dict(enumerate(sizes))))

    band = expr(" + ".join(["0", *(f"int(score > {edge})" for edge in edges)]))
    bands_df = recent_df.groupBy(period_col, band.alias("bucket")).agg(
        F.count("*").alias("n"), F.sum("score").alias("points")
    )
    periods_df = bands_df.groupBy(period_col).agg(
        _histogram().alias("actual"),
        F.sum("points").alias("points"),
        F.sum("n").alias("n"),
    )
    psi = population_stability_index(
        col("actual"), col("n"), expected_counts, lit(sum(sizes))
    )
    return periods_df.select(
        period_col,
        "n",
        (col("points") / col("n")).alias("mean_score"),
        psi.alias("psi"),
    )


def compute_points_shift(
    baseline_df: DataFrame,
    recent_df: DataFrame,
    scorecard: Scorecard,
    period_col: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the change in mean points from the baseline for each feature and period.

    Returns ``feature``, the period column, ``n``, ``mean_points``, ``baseline_points`` and ``shift``. Scores are
    additive across features, so a period's shifts sum to the change in its mean score.
    """
    points_by_feature = {
        term.feature: {
            bucket: scorecard.points(term, bucket, settings)
            for bucket in term.binning.buckets
        }
        for term in scorecard.terms
    }
    points = expr(
        f"CAST({literal(points_by_feature)} AS map<string, map<int, int>>)[feature][bucket]"
    )
    mean_points = F.sum(col("n") * points) / F.sum("n")
    baseline_grouped = bucket_counts(
        baseline_df, scorecard.binnings, label=None
    ).groupBy("feature")
    recent_grouped = bucket_counts(
        recent_df, scorecard.binnings, label=None, by=[period_col]
    ).groupBy("feature", period_col)
    return (
        recent_grouped.agg(F.sum("n").alias("n"), mean_points.alias("mean_points"))
        .join(
            broadcast(baseline_grouped.agg(mean_points.alias("baseline_points"))),
            "feature",
            "left",
        )
        .withColumn("shift", col("mean_points") - col("baseline_points"))
    )
