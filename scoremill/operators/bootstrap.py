"""Estimate the sampling error of a Gini coefficient with the Poisson bootstrap.

Sampling each row Poisson(1) times is equivalent to drawing one Poisson(m) count for m rows with the same class and
margin. All resamples are therefore generated from the per-margin counts in one pass, without duplicating rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, stddev, when

from scoremill.operators.metrics import auc_from_segments
from scoremill.operators.ordering import BAND


def gini_interval(
    counts: DataFrame, resamples: int = 200, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Return one row with ``n``, the exact ``gini``, and the bootstrap estimates ``std_err, gini_low, gini_high``.

    Only resamples containing both classes are used. Each margin band has its own random number generator, so the
    draws are independent of partitioning.
    """

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng_by_band = {}
        for batch in batches:
            bands, margins, n, events = (
                batch[name].to_numpy() for name in (BAND, "margin", "n", "events")
            )
            for band in np.unique(bands).tolist():
                rng = rng_by_band.setdefault(
                    band, np.random.default_rng([seed % 2**64, band % 2**64])
                )
                observed = np.stack([n - events, events], axis=1)[
                    bands == band, :, None
                ]
                samples = np.concatenate(
                    [observed, rng.poisson(observed, (len(observed), 2, resamples))],
                    axis=2,
                )
                good, bad = samples[:, 0], samples[:, 1]
                yield pa.record_batch(
                    {
                        "resample": np.arange(resamples + 1),
                        "lowest": np.full(resamples + 1, margins[bands == band][0]),
                        "n": (good + bad).sum(axis=0),
                        "events": bad.sum(axis=0),
                        "pairs": (bad * (good.cumsum(axis=0) - good / 2)).sum(axis=0),
                    }
                )

    segments = (
        counts.repartition(counts.sparkSession.sparkContext.defaultParallelism, BAND)
        .sortWithinPartitions("margin")
        .mapInArrow(
            resample_partition,
            "resample bigint, lowest double, n bigint, events bigint, pairs double",
        )
    )
    is_original = col("resample") == 0
    resampled_gini = when(~is_original, col("gini"))
    tail_prob = (1 - confidence) / 2
    return auc_from_segments(segments, ["resample"], "lowest").agg(
        coalesce(F.max(when(is_original, col("n"))), lit(0)).alias("n"),
        F.max(when(is_original, col("gini"))).alias("gini"),
        stddev(resampled_gini).alias("std_err"),
        percentile(resampled_gini, tail_prob).alias("gini_low"),
        percentile(resampled_gini, 1 - tail_prob).alias("gini_high"),
    )
