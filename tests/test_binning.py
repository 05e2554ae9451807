"""Test fitting and applying binning rules."""

import math
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoremill.errors import InputError
from scoremill.operators.binning import Binning, apply_buckets
from scoremill.operators.bucketing import binning_rules, learn_buckets
from scoremill.operators.category_prebins import number_categories
from scoremill.operators.features import feature_kinds
from scoremill.operators.merging import best_cuts
from scoremill.operators.numeric_prebins import MAX_CELLS, numeric_prebins
from scoremill.operators.profiling import compute_feature_gini, profile_features
from scoremill.operators.tree import Cells, grow_tree, prune_split_candidates
from scoremill.queries import binning
from scoremill.queries.common_sql import (
    ALL_NUMERIC_FEATURES,
    FORM_NUMERIC_FEATURES,
    FORM_CATEGORICAL_FEATURES,
)
from scoremill.settings import DEFAULT_SETTINGS
from tests import brute_force
from tests.helpers import assert_same_rows, rows_of
from tests.portfolios import EDGE_CASE_TEXTS

counts_per_prebin = st.lists(
    st.tuples(st.integers(0, 6), st.integers(0, 6)).filter(any), min_size=1, max_size=11
)


def build_cells(values, labels):
    distinct, inverse = np.unique(values, return_inverse=True)
    return Cells(
        distinct,
        distinct,
        np.bincount(inverse),
        np.bincount(inverse, labels).astype(np.int64),
    )


def build_interval_rows(feature, cuts, counts):
    bounds = [None, *cuts, None]
    for bin_index, (n, events) in counts.items():
        yield feature, bin_index, *(
            bounds[bin_index : bin_index + 2] if bin_index >= 0 else (None, None)
        ), n, events


@pytest.mark.parametrize(("leaves", "cuts"), [(1, []), (2, [3.5]), (3, [3.5, 9.5])])
def test_tree_selects_best_split_first(leaves, cuts):
    cells = build_cells(np.arange(1.0, 11), np.array([0, 0, 0, 1, 0, 1, 1, 1, 1, 0]))
    assert cells.joined(grow_tree(cells, leaves, 1)).midpoints().tolist() == cuts


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 25), st.integers(0, 1)), min_size=1),
    st.integers(1, 9),
    st.integers(1, 4),
)
def test_tree_matches_brute_force(rows, max_leaves, min_leaf):
    values, labels = np.array(rows).T
    cells = build_cells(values.astype(float), labels)
    cuts = cells.joined(grow_tree(cells, max_leaves, min_leaf)).midpoints().tolist()
    assert cuts == brute_force.find_tree_cuts(
        values.astype(float), labels, max_leaves, min_leaf
    )


def test_tree_splits_are_unchanged_when_counts_scale_to_trillions():
    rng = np.random.default_rng(0)
    cells = build_cells(
        rng.integers(0, 200, 3000).astype(float), rng.integers(0, 2, 3000)
    )
    scaled_cells = cells._replace(n=cells.n * 10**9, events=cells.events * 10**9)
    assert (
        grow_tree(scaled_cells, 40, 5 * 10**9).tolist()
        == grow_tree(cells, 40, 5).tolist()
    )


def test_cut_separates_adjacent_doubles():
    values = np.array([1.0, math.nextafter(1.0, 2), 1.7e308, 1.75e308])
    cuts = build_cells(values, np.array([0, 1, 0, 1])).midpoints()
    assert ((values[:-1] < cuts) & (cuts <= values[1:])).all()


def test_pruning_preserves_totals_and_reduces_cell_count():
    rng = np.random.default_rng(1)
    cells = build_cells(rng.random(200_000), rng.random(200_000) < 0.1)
    pruned_cells = prune_split_candidates(cells, 0, 10_000, np.array([5_000]), 10)
    assert (pruned_cells.n.sum(), pruned_cells.events.sum()) == (
        cells.n.sum(),
        cells.events.sum(),
    )
    assert len(pruned_cells.n) < 600


@pytest.mark.parametrize("max_cells", [1_300, 20_000])
def test_trees_grown_on_pruned_cells_are_exact(spark, max_cells):
    rng, size = np.random.default_rng(2), 60_000
    signal = rng.normal(size=size)
    table = pa.table(
        {
            "target": (rng.random(size) < 1 / (1 + np.exp(2 - signal))).astype(
                np.int64
            ),
            "signal": signal,
            "noise": np.where(rng.random(size) < 0.1, np.nan, rng.random(size)),
            "a_third_zero": np.where(
                rng.random(size) < 1 / 3, 0.0, signal + rng.normal(size=size)
            ),
            "coarse": rng.integers(0, 9, size),
            "empty": pa.nulls(size, pa.float64()),
        }
    )
    df = spark.createDataFrame(table).repartition(5)
    config = replace(DEFAULT_SETTINGS, max_prebins=12, min_prebin_share=0.01)
    assert_same_rows(
        numeric_prebins(df, config, max_cells=max_cells),
        numeric_prebins(df, config),
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("max_buckets", "min_rows", "cuts"),
    [(5, 30, [1, 3, 4]), (3, 30, [1, 3]), (5, 180, [3])],
)
def test_merge_respects_bucket_constraints(max_buckets, min_rows, cuts):
    assert (
        best_cuts(
            np.full(6, 100), np.array([2, 6, 4, 12, 20, 18]), max_buckets, min_rows
        )
        == cuts
    )


@settings(max_examples=500, deadline=None)
@given(
    counts_per_prebin,
    st.integers(1, 5),
    st.sampled_from([Fraction(0), Fraction(1, 20), Fraction(1, 4)]),
)
def test_merge_matches_brute_force(counts, max_buckets, min_share):
    non_events, events = np.array(counts).T
    n = non_events + events
    cuts = best_cuts(n, events, max_buckets, math.ceil(min_share * int(n.sum())))
    assert cuts == brute_force.find_best_merge(n, events, max_buckets, min_share)


def test_category_at_rare_threshold_is_treated_as_frequent(spark):
    texts = ["a"] * 60 + ["b"] * 37 + ["c"] * 2 + ["d"] + [None] * 900
    indexed_df = number_categories(spark.createDataFrame(pa.table({"text": texts})))
    assert_same_rows(
        indexed_df.drop("feature"),
        [("a", 60, 0), ("b", 37, 1), ("c", 2, 2), ("d", 1, -2)],
    )


def test_binning_handles_arbitrary_column_names_and_types(spark):
    df = spark.range(200).selectExpr(
        "id AS SK_ID_CURR",
        "int(id % 10 < if(id < 100, 1, 6)) AS TARGET",
        "CAST(id AS decimal(9, 2)) AS `amount.net`",
        "float(id) AS `odd ``name```",
        "id >= 100 AS value",
        "tinyint(id div 100) AS n",
        "current_date() AS day",
        "array(id) AS nested",
    )
    rules = binning_rules(learn_buckets(df).collect(), feature_kinds(df))
    assert [rule.feature for rule in rules] == [
        "amount.net",
        "odd `name`",
        "value",
        "n",
    ]
    assert rules[2:] == [
        Binning("value", "categorical", categories=(("false", 0), ("true", 1))),
        Binning("n", "numeric", (0.5,)),
    ]
    assert rows_of(apply_buckets(df, rules))[0] == (0, 0, 0, 0)


@pytest.mark.parametrize("features", [["id AS number"], ["string(id % 3) AS text"], []])
def test_numeric_and_categorical_features_are_optional(spark, features):
    df = spark.range(50).selectExpr("id % 2 AS target", *features)
    assert {row.feature for row in learn_buckets(df).collect()} == set(
        feature_kinds(df)
    )


def test_sql_and_arrow_assign_same_buckets(spark):
    numbers = [
        None,
        math.nan,
        -math.inf,
        math.inf,
        -0.0,
        0.0,
        -5e-324,
        1e-7,
        2.5,
        math.nextafter(2.5, 0),
        3.0,
        1e300,
    ]
    texts = [*EDGE_CASE_TEXTS, None, "unseen", "IT'S"]
    rules = [
        Binning("number", "numeric", (0.0, 1e-7, 2.5)),
        Binning(
            "text",
            "categorical",
            categories=tuple((text, 3 * i) for i, text in enumerate(EDGE_CASE_TEXTS)),
        ),
    ]
    table = pa.table({"number": numbers, "text": texts})
    expected = [-1, -1, 0, 3, 1, 1, 0, 2, 3, 2, 3, 3], [*range(0, 27, 3), -1, -2, -2]
    assert rows_of(apply_buckets(spark.createDataFrame(table), rules)) == list(
        zip(*expected, strict=True)
    )
    for rule, buckets in zip(rules, expected, strict=True):
        assert [
            rule.buckets[slot]
            for slot in rule.slots(table[rule.feature].combine_chunks())
        ] == buckets


def test_rule_with_decimals_matches_rounding_before_binning(spark):
    cuts = (-1234.5678905, -1.0, -0.0000005, 0.0, 0.0078125, 0.3333335, 1.0, 98765.4321)
    base_values = [
        float(Fraction(str(cut)) + Fraction(step, 2_000_000))
        for cut in cuts
        for step in range(-3, 4)
    ]
    values = [
        neighbor
        for value in base_values
        for neighbor in (math.nextafter(value, -1e9), value, math.nextafter(value, 1e9))
    ]
    df = spark.createDataFrame(pa.table({"x": values}))
    expected_df = apply_buckets(
        df.select(F.round("x", 6).alias("x")), [Binning("x", "numeric", cuts)]
    )
    assert rows_of(
        apply_buckets(df, [Binning("x", "numeric", cuts, decimals=6)])
    ) == rows_of(expected_df)


def test_apply_buckets_rejects_missing_columns_and_wrong_types(spark):
    with pytest.raises(InputError, match="lacks the columns: income"):
        apply_buckets(spark.range(1), [Binning("income", "numeric")])
    with pytest.raises(InputError, match="must hold numbers"):
        apply_buckets(
            spark.range(1).selectExpr("'1' AS income"), [Binning("income", "numeric")]
        )


def test_numeric_prebins_and_buckets_match_brute_force(spark, data_dir):
    reference_bins = brute_force.learn_bins(data_dir)
    table = brute_force.feature_table(data_dir)
    prebins, buckets = [], []
    for name in FORM_NUMERIC_FEATURES:
        bins = reference_bins[name]
        prebins += build_interval_rows(name, bins.precuts, bins.prebins)
        buckets += build_interval_rows(
            name,
            bins.cuts,
            brute_force.count_by_code(bins.buckets(table[name]), table.target),
        )
    assert_same_rows(binning.prebin_numeric_tree(spark, data_dir), prebins, tolerance=0)
    assert_same_rows(
        binning.optimal_bins_numeric(spark, data_dir), buckets, tolerance=0
    )


def test_categorical_buckets_match_brute_force(spark, data_dir):
    reference_bins = brute_force.learn_bins(data_dir)
    expected = [
        (
            name,
            prebin,
            reference_bins[name].categories.get(prebin),
            *counts,
            reference_bins[name].bucket_of[prebin],
        )
        for name in FORM_CATEGORICAL_FEATURES
        for prebin, counts in reference_bins[name].prebins.items()
    ]
    assert_same_rows(binning.optimal_bins_categorical(spark, data_dir), expected)


@pytest.mark.parametrize("max_cells", [MAX_CELLS, 2600], ids=["whole", "thinned"])
def test_rules_and_summary_match_brute_force(spark, data_dir, monkeypatch, max_cells):
    monkeypatch.setattr("scoremill.operators.numeric_prebins.MAX_CELLS", max_cells)
    stats = brute_force.Study(
        brute_force.bucketize_features(data_dir),
        brute_force.feature_table(data_dir).target,
    )
    rules, summary = [], []
    for name, bins in brute_force.learn_bins(data_dir).items():
        kind = "categorical" if name in FORM_CATEGORICAL_FEATURES else "numeric"
        prebins, buckets = set(bins.prebins) - {-1}, set(stats.counts[name]) - {-1}
        summary.append(
            (
                name,
                kind,
                len(prebins),
                len(buckets),
                bins.prebins.get(-1, [0])[0],
                stats.iv[name],
            )
        )
        if kind == "numeric":
            rules += [
                (name, i, kind, *[None, *bins.cuts, None][i : i + 2], None, i)
                for i in buckets
            ]
        else:
            rules += [
                (name, i, kind, None, None, bins.categories.get(i), bins.bucket_of[i])
                for i in prebins
            ]
    # The reference uses naive summation, so a mean on a rounding tie at six decimal places may round either way.
    assert_same_rows(binning.fit_bucketing(spark, data_dir), rules, tolerance=1e-6)
    assert_same_rows(binning.bucket_summary(spark, data_dir), summary)


def test_quantile_cuts_are_within_rank_error_bound(spark, data_dir):
    table = brute_force.feature_table(data_dir)
    cuts = rows_of(binning.approx_quantile_prebins(spark, data_dir))
    non_empty_features = [
        name for name in FORM_NUMERIC_FEATURES if table[name].notna().any()
    ]
    assert sorted(cut[:2] for cut in cuts) == sorted(
        (name, cut_no) for name in non_empty_features for cut_no in range(1, 40)
    )
    assert sorted(cuts) == sorted(cuts, key=lambda cut: (cut[0], cut[2], cut[1]))
    for name, cut_no, value, n in cuts:
        values = table[name].dropna()
        rank_tolerance = 0.001 * n + 1
        assert n == len(values) and (values == value).any()
        assert (
            (values < value).sum() - rank_tolerance
            <= cut_no / 40 * n
            <= (values <= value).sum() + rank_tolerance
        )


def test_approx_bins_satisfy_constraints_with_near_exact_information_value(
    spark, data_dir
):
    table = brute_force.feature_table(data_dir)
    exact_stats = brute_force.Study(
        brute_force.bucketize_features(data_dir), table.target
    )
    result = rows_of(binning.approx_supervised_bins(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(ALL_NUMERIC_FEATURES)
    for name, n, *padded_cuts, iv in result:
        cuts = sorted({cut for cut in padded_cuts if cut is not None})
        assert n == table[name].count() and padded_cuts == cuts + [None] * (
            4 - len(cuts)
        )
        bucketed = table[[name]].assign(
            **{name: brute_force.assign_intervals(table[name].to_numpy(float), cuts)}
        )
        approx_stats = brute_force.Study(bucketed, table.target)
        assert (
            iv == pytest.approx(approx_stats.iv[name], abs=1e-9)
            and iv >= 0.95 * exact_stats.iv[name] - 0.01
        )
        if cuts:
            counts = [
                approx_stats.counts[name][bucket] for bucket in range(len(cuts) + 1)
            ]
            event_rates = [Fraction(events, n_rows) for n_rows, events in counts]
            assert all(
                20 * n_rows >= n and 0 < events < n_rows for n_rows, events in counts
            )
            assert event_rates in (
                sorted(event_rates),
                sorted(event_rates, reverse=True),
            )


def test_profiling_distinguishes_large_integers_and_includes_column_named_split(spark):
    columns = (
        "id AS sk_id_curr",
        "int(id >= 5) AS target",
        f"id + {2**53} AS split",
        f"{2**63 - 1} - id AS highest",
    )
    df = spark.range(10).selectExpr(*columns)
    assert_same_rows(
        profile_features(df).select("feature", "n_distinct"),
        [("split", 10), ("highest", 10)],
    )
    assert_same_rows(
        compute_feature_gini(df).select("feature", "auc"),
        [("split", 1.0), ("highest", 0.0)],
    )
