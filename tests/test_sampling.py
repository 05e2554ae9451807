"""Tests for exact sampling, splits and folds, and the underlying rank search and running totals."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from scoremill.operators.ordering import (
    RankSearch,
    band_by_range,
    band_by_width,
    running_totals,
)
from scoremill.operators.sampling import (
    allocate_test_counts,
    assign_folds,
    build_sample_filter,
    sample_and_split,
)
from scoremill.queries import tables
from scoremill.settings import DEFAULT_SETTINGS
from tests.helpers import assert_same_rows, rows_of


def applications(spark, n_rows, key_expr="id"):
    return spark.range(n_rows).selectExpr(
        f"{key_expr} AS sk_id_curr", "int(id % 10 = 3) AS target"
    )


@pytest.mark.parametrize(
    ("size", "share", "drawn"),
    [(0, 0.5, 0), (1, 0.5, 0), (5, 0.5, 2), (7, 0.5, 4), (30, 1.0, 30)],
)
def test_sample_size_rounds_half_to_even(spark, size, share, drawn):
    df = applications(spark, size)
    assert (
        df.filter(
            build_sample_filter(df, replace(DEFAULT_SETTINGS, sample_share=share))
        ).count()
        == drawn
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 93, 1: 10}, {0: 19, 1: 2}),
        ({0: 2, 1: 2}, {0: 1, 1: 0}),
        ({1: 15}, {1: 3}),
        ({}, {}),
    ],
)
def test_allocates_test_counts_by_largest_remainder(sizes, quotas):
    assert allocate_test_counts(sizes, 0.2) == quotas


@pytest.mark.parametrize("key", ["id * 4096", "concat('loan-', id)"])
def test_split_sizes_are_exact_on_large_input(spark, key):
    sampled_df, unsampled_df = sample_and_split(applications(spark, 300_001, key))
    assert unsampled_df.count() == 150_001
    counts_df = sampled_df.groupBy("split").pivot("target", [0, 1]).count()
    class_counts = {
        split: (repaid, defaulted) for split, repaid, defaulted in counts_df.collect()
    }
    assert {split: sum(counts) for split, counts in class_counts.items()} == {
        "train": 120_000,
        "test": 30_000,
    }
    assert abs(class_counts["train"][1] - 4 * class_counts["test"][1]) < 5


def test_splits_depend_on_seed_but_not_row_order(spark):
    def collect_sample(df, seed):
        return sorted(
            rows_of(sample_and_split(df, replace(DEFAULT_SETTINGS, seed=seed))[0])
        )

    original_df = applications(spark, 500)
    shuffled_df = original_df.repartition(7).sortWithinPartitions(desc("sk_id_curr"))
    assert (
        collect_sample(shuffled_df, 42)
        == collect_sample(original_df, 42)
        != collect_sample(original_df, 43)
    )


def test_sample_and_split_are_unbiased_and_independent(spark, data_dir):
    is_sampled = dict(rows_of(tables.sample_fraction(spark, data_dir)))
    split_rows = sorted(rows_of(tables.stratified_split(spark, data_dir)))
    test_rows = [row for row in split_rows if row[2] == "test"]
    assert sum(is_sampled.values()) == round(len(split_rows) / 2) and len(
        test_rows
    ) == math.ceil(len(split_rows) / 5)
    assert set(Counter(row[1] for row in test_rows).items()) == {
        (row[1], row[3]) for row in split_rows
    }
    for group in (
        test_rows,
        split_rows[:200],
        split_rows[::7],
        [row for row in split_rows if row[1] == 1],
    ):
        assert abs(
            sum(is_sampled[row[0]] for row in group) - len(group) / 2
        ) <= 2 * math.sqrt(len(group))


def test_folds_are_balanced_even_with_fewer_rows_than_folds(spark):
    df = applications(spark, 23)
    sizes = Counter(rows_of(df.select("target", assign_folds(df, 5))))
    assert [sorted(sizes[label, fold] for fold in range(5)) for label in (0, 1)] == [
        [4, 4, 4, 4, 5],
        [0, 0, 0, 1, 1],
    ]


def test_rank_search_handles_clustered_tied_and_extreme_values(spark):
    values = [
        -(2**63),
        2**63 - 1,
        *[7] * 3000,
        *range(10**12, 10**12 + 5000),
        *(-(2**bit) for bit in range(62)),
    ]
    groups = [i % 2 for i in range(len(values))]
    search = RankSearch(
        spark.createDataFrame(pa.table({"v": values, "g": groups})), col("v"), col("g")
    )
    ordered = {group: sorted(values[group::2]) for group in (0, 1)}
    ranks = [
        (group, rank)
        for group in (0, 1)
        for rank in (1, 2, 20, 32, 33, 900, 1600, 3000, len(ordered[group]))
    ]
    assert search.values_at(ranks) == {
        (group, rank): ordered[group][rank - 1] for group, rank in ranks
    }
    with pytest.raises(IndexError):
        search.values_at([(0, len(values))])


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("bands", ["width", "range"])
def test_banded_running_totals_match_single_window_per_group(spark, bands, descending):
    rng = np.random.default_rng(3)
    groups = rng.choice(["a", "b", None], 900)
    columns = {"group": groups, "x": rng.normal(size=900), "n": rng.integers(0, 5, 900)}
    df = spark.createDataFrame(pa.table(columns))
    banded_df = (
        band_by_width(df, "x", 0.1)
        if bands == "width"
        else band_by_range(df, "x", ["group"], max_rows=16)
    )
    group_window = Window.partitionBy("group")
    running_window = group_window.orderBy(desc("x") if descending else asc("x"))
    assert_same_rows(
        running_totals(banded_df, "x", ["n"], ["group"], descending).select(
            *columns, "running_n", "total_n"
        ),
        df.select(
            "*",
            F.sum("n").over(running_window).alias("running"),
            F.sum("n").over(group_window).alias("total"),
        ),
    )
