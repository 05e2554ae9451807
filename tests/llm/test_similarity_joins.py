"""Test the Jaccard join, embedding forest and connected components against brute-force references."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scoremill.llm import embedding_dedup, queries, regions
from scoremill.llm.components import connected_components
from scoremill.llm.embedding_dedup import ForestConfig, link_embeddings
from scoremill.llm.jaccard_join import ShingleSets, jaccard_join, voronoi_regions
from scoremill.llm.scratch import Scratch
from scoremill.session import get_shared_folder
from scoremill.sources.files import list_entry_names
from scoremill.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_dataframe,
    given,
    brute_force_components,
    generate_text,
    split_words,
)
from tests.test_scale import LARGE_TABLE_CONF, count_shuffled_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_similarity_join(rows, shingle_size, threshold_pct):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = []
    for words in (split_words(text) for _, text in rows):
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )

    def is_linked(a, b):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if 100 * len(shingle_sets[a]) >= threshold_pct * len(shingle_sets[b])
            else 0
        )
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    results = zip(
        ids, shingle_sets, brute_force_components(ids, is_linked), strict=True
    )
    return [
        (doc_id, len(shingles), component, n_links)
        for doc_id, shingles, (n_links, component) in results
    ]


def make_near_duplicate_corpus():
    """Build a corpus with an edit chain, a near-duplicate cluster, exact duplicates, templated texts and edge cases."""
    chain = [generate_text(0, 150)]
    for step in range(120):
        chain.append(apply_random_edits(chain[-1], step, 1))
    cluster = [apply_random_edits(generate_text(1, 120), n, n % 4) for n in range(90)]
    templates = [
        f"{generate_text(length, length)} id{n}"
        for length in (10, 14, 60)
        for n in range(5)
    ] + [generate_text(10, 10)]
    unrelated = [
        f"{generate_text(2, 30)} {generate_text(500 + n, n)}" for n in range(30)
    ]
    texts = (
        chain
        + cluster
        + templates
        + unrelated
        + EDGE_CASE_TEXTS * 2
        + [generate_text(3, 5000), apply_random_edits(generate_text(3, 5000), 0, 30)]
    )
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), (7, texts[7]), (8, texts[9]), (-(2**62), texts[0])]


@pytest.mark.parametrize(
    ("width", "percent", "region_size"),
    [(4, 85, 1024), (5, 80, 12), (2, 50, 40), (1, 100, 1024)],
)
def test_jaccard_join_is_exact_at_any_region_size(spark, width, percent, region_size):
    rows = make_near_duplicate_corpus()
    joined_df = jaccard_join(
        create_dataframe(spark, [*rows, (None, "one")]),
        width,
        percent / 100,
        region_size,
        shard_tokens=30_000,
    )
    assert_same_rows(joined_df, brute_force_similarity_join(rows, width, percent))


def test_similarity_threshold_is_inclusive(spark):
    rows = [(n, " ".join(f"w{word}" for word in range(n))) for n in (16, 17, 20, 24)]
    links_df = jaccard_join(create_dataframe(spark, rows), 1, 0.85).select(
        "doc_id", "n_links"
    )
    assert_same_rows(links_df, [(16, 1), (17, 2), (20, 1), (24, 0)])


def test_voronoi_regions_compare_close_pairs_once_and_prune_most_others():
    shingle_sets = ShingleSets(
        [np.arange(start, start + 100, dtype=np.uint64) for start in range(300)],
        np.full(300, 100),
    )
    pair_counts = Counter()
    for _, rows, sides in voronoi_regions(shingle_sets, shingle_sets.pivots(), 0.1):
        members = zip(rows, rows if np.isscalar(sides) else sides, strict=True)
        pair_counts.update(
            (a, b)
            for (a, side_a), (b, side_b) in combinations(members, 2)
            if side_a != side_b
        )
    assert all(
        pair_counts[a, b] == 1 for a, b in combinations(range(300), 2) if b - a <= 5
    )
    assert pair_counts.total() < math.comb(300, 2) / 3
    offsets = np.abs(np.subtract.outer(np.arange(300), np.arange(300)))
    assert np.array_equal(
        shingle_sets.links(Fraction(9, 10))[offsets > 0], (offsets <= 5)[offsets > 0]
    )


@pytest.fixture
def work(monkeypatch):
    """Record the number of core points and of rows sent for comparison in the most recent join."""
    metrics, original_tiles = {}, regions.tiles

    def tiles_spy(members, points, cores, region_size):
        tiles_df = original_tiles(members, points, cores, region_size)
        metrics.update(in_cores=cores.count(), compared=tiles_df.count())
        return tiles_df

    monkeypatch.setattr(regions, "tiles", tiles_spy)
    return metrics


@pytest.mark.parametrize("count_links", [True, False])
def test_two_text_clusters_with_outliers_match_brute_force(spark, work, count_links):
    originals = generate_text(4, 300), apply_random_edits(generate_text(4, 300), 0, 5)
    texts = [
        apply_random_edits(text, n, 1 + n % 2 if n % 4 else n % 13)
        for text in originals
        for n in range(160)
    ]
    rows = list(
        enumerate(texts + texts[::7] + [f"{originals[0]} id{n}" for n in range(5)])
    )
    joined_df = jaccard_join(
        create_dataframe(spark, rows), 4, 0.85, region_size=32, count_links=count_links
    )
    assert_same_rows(
        joined_df,
        [row[: 3 + count_links] for row in brute_force_similarity_join(rows, 4, 85)],
    )
    assert len(texts) / 2 < work["in_cores"] < len(texts)


def test_tight_text_cluster_skips_pairwise_comparison(spark, work):
    rows = [(n, apply_random_edits(generate_text(5, 400), n, 2)) for n in range(1500)]
    joined_df = jaccard_join(
        create_dataframe(spark, rows), 4, 0.85, region_size=64
    ).drop("n_shingles")
    assert_same_rows(joined_df, [(n, 0, 1499) for n in range(1500)])
    assert work["compared"] == 0


def test_core_is_paired_only_with_non_core_slices(spark):
    points_df = spark.range(10_000).selectExpr("id AS point", "1L AS load")
    members_df = points_df.selectExpr(
        "*",
        "0 AS region",
        "10000 AS region_load",
        "CAST(array() AS array<long>) AS marks",
    )
    cores_df = points_df.filter("point >= 5").selectExpr("point", "1L AS core")
    tile_counts_df = (
        regions.tiles(members_df, points_df, cores_df, 100).groupBy("point").count()
    )
    assert_same_rows(
        tile_counts_df, [(point, 1 if point >= 5 else 101) for point in range(10_000)]
    )


@pytest.mark.parametrize(("size", "sample_size"), [(64, 64), (65, 64), (5000, 6000)])
def test_fully_sampled_small_region_is_sent_once(spark, size, sample_size):
    def count_sample_rows(region_slice, sample):
        return pa.table(
            {
                "sent": [len(sample)],
                "used": [
                    len(regions._sorted_sample(region_slice, sample, sample_size))
                ],
            }
        )

    points_df = spark.range(size).selectExpr("id AS point", "1L AS load")
    members_df = points_df.selectExpr("*", "0L AS region", f"{size}L AS region_load")
    n_sampled = members_df.filter(regions.in_sample(sample_size)).count()
    counts_df = regions._slices_with_sample(
        members_df, points_df, sample_size
    ).applyInArrow(count_sample_rows, "sent long, used long")
    assert_same_rows(
        counts_df.distinct(), [(0 if size == 64 else n_sampled, n_sampled)]
    )


def test_document_query_matches_brute_force(spark, tiny_dir):
    expected = brute_force_similarity_join(
        given(tiny_dir, "documents", "doc_id", "text"), 4, 85
    )
    assert any(n_links for *_, n_links in expected)
    assert_same_rows(queries.similar_documents(spark, tiny_dir), expected)


def brute_force_links(rows):
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = []
    for _, vector in rows:
        is_valid = (
            vector
            and None not in vector
            and any(vector)
            and all(map(math.isfinite, vector))
        )
        unit_vectors.append(
            np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)
        )
    components = brute_force_components(
        ids,
        lambda a, b: len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.95,
    )
    return [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, (n_links, component) in zip(ids, components, strict=True)
    ]


def test_clusters_duplicates_and_edge_case_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroid = rng.standard_normal(32)
    background = rng.standard_normal((250, 32))
    cluster = centroid + 0.1 * rng.standard_normal((130, 32))
    vectors = np.vstack([background, cluster, background[:20], 3 * background[:5]])
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1e200, 1e200],
        [1e-200, 1e-200],
        [1.0],
    ]
    rows = [
        *enumerate(vectors.tolist() + edge_cases * 2),
        (3, vectors[3].tolist()),
        (4, vectors[5].tolist()),
    ]
    linked_df = link_embeddings(
        create_dataframe(spark, [*rows, (None, [1.0])], VECTOR_SCHEMA),
        forest=ForestConfig(leaf_size=48, sample_size=64),
    )
    assert_same_rows(linked_df, brute_force_links(rows))


def test_vector_cluster_with_outliers_matches_brute_force(spark, work):
    # The triangle inequality is tight on an arc, so an oversized core radius would produce false links.
    angles = np.random.default_rng(2).normal(0, 0.1, 400)
    rows = list(enumerate(np.column_stack([np.cos(angles), np.sin(angles)]).tolist()))
    linked_df = link_embeddings(
        create_dataframe(spark, rows, VECTOR_SCHEMA),
        forest=ForestConfig(spill=1, leaf_size=48, sample_size=64),
    )
    assert_same_rows(linked_df, brute_force_links(rows))
    assert len(rows) / 2 < work["in_cores"] < len(rows)


def test_tight_vector_cluster_skips_pairwise_comparison(spark, work):
    vectors = 1 + 0.01 * np.random.default_rng(3).standard_normal((3000, 32))
    linked_df = link_embeddings(
        create_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    assert_same_rows(linked_df, [(n, 2999, 0, n == 0) for n in range(3000)])
    assert work["compared"] == 0


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_cluster(rng, size, cosine):
    """Generate unit vectors with a pairwise cosine similarity of approximately `cosine`."""
    centroid = normalize_vectors(rng.standard_normal(64))
    return normalize_vectors(
        math.sqrt(cosine) * centroid
        + math.sqrt((1 - cosine) / 64) * rng.standard_normal((size, 64))
    )


def link_counts(spark, vectors, forest=ForestConfig()):
    """Return the actual and brute-force link counts for each unit vector."""
    rows = sorted(
        link_embeddings(
            create_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA),
            forest=forest,
        ).collect()
    )
    expected_counts = [
        (block @ vectors.T >= 0.95).sum(axis=1) - 1
        for block in np.array_split(vectors, 100)
    ]
    return np.array([row.n_links for row in rows]), np.concatenate(expected_counts)


@pytest.mark.parametrize(("size", "scattered"), [(5000, 5000), (20_000, 0)])
def test_loose_vector_cluster_has_full_recall(spark, work, size, scattered):
    rng = np.random.default_rng(4)
    actual, expected = link_counts(
        spark,
        np.vstack(
            [generate_cluster(rng, size, 0.96), generate_cluster(rng, scattered, 0)]
        ),
    )
    assert np.array_equal(actual, expected)
    assert (
        work["compared"] < ForestConfig().min_trees * size**2 / ForestConfig().leaf_size
    )


@pytest.mark.parametrize(
    "forest", [ForestConfig(), ForestConfig(spill=0)], ids=["default", "without spill"]
)
def test_dense_cluster_meets_target_recall(spark, forest):
    # Without spill, trees separate more pairs but are cheap enough to build a second round of them.
    rng = np.random.default_rng(5)
    cluster = generate_cluster(rng, 10_000, 0.85)
    directions = rng.standard_normal((2000, 64))
    anchors = cluster[: len(directions)]
    directions = normalize_vectors(
        directions - anchors * (anchors * directions).sum(axis=1, keepdims=True)
    )
    actual, expected = link_counts(
        spark,
        np.vstack([cluster, 0.951 * anchors + math.sqrt(1 - 0.951**2) * directions]),
        forest,
    )
    assert (actual <= expected).all()
    assert actual.sum() >= forest.recall * expected.sum()


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    cosines = np.tile([0.950001, 0.949999], 3000)[:, None]
    anchors, directions = rng.standard_normal((2, len(cosines), 64))
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    directions -= anchors * (anchors * directions).sum(axis=1, keepdims=True)
    neighbors = cosines * anchors + np.sqrt(
        1 - cosines**2
    ) * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    linked_df = link_embeddings(
        create_dataframe(
            spark, enumerate(np.vstack([anchors, neighbors]).tolist()), VECTOR_SCHEMA
        )
    ).filter("n_links > 0")
    linked_rows = linked_df.collect()
    assert all(
        row.vec_id % 2 == 0
        and row.n_links == 1
        and row.component_id == row.vec_id % 6000
        for row in linked_rows
    )
    assert len(linked_rows) >= 0.99 * 6000


def build_distinct_points(spark, vectors, scratch):
    points_df = embedding_dedup._as_points(
        create_dataframe(spark, enumerate(vectors), VECTOR_SCHEMA), np.float64
    )
    return scratch.table(regions.distinct_points(points_df))


@pytest.mark.parametrize("sample_size", [256, 0], ids=["sampled", "empty sample"])
def test_splitting_all_roots_shuffles_vectors_once(
    spark, session_settings, sample_size
):
    rng = np.random.default_rng(6)
    forest = ForestConfig(leaf_size=2000, sample_size=sample_size)
    edge_cases = [None, [], [1.0, None], [1.0], [1.0, 2.0], [1.0, 2.0], [2.0, 1.0]]
    splitter = embedding_dedup._Splitter(forest, 0.95, np.float64)

    def split_into_leaves(members_df):
        leaves_df = regions.subdivide(
            members_df,
            points_df,
            splitter.split,
            forest.leaf_size,
            sample_size,
            scratch,
        )
        return leaves_df.select("point", "region_load", "weight")

    with Scratch(spark) as scratch:
        points_df = build_distinct_points(
            spark, rng.standard_normal((5000, 16)).tolist() + edge_cases, scratch
        )
        empty_marks_expr = "CAST(array() AS array<long>) AS marks"
        trees_df = points_df.selectExpr(
            "point",
            "load",
            "length(features) AS width",
            "explode(sequence(1, 4)) AS tree",
        )
        roots_df = trees_df.selectExpr(
            "xxhash64(0, tree, width) AS region",
            "point",
            "load",
            empty_marks_expr,
            "1D AS weight",
        )
        split_roots_df = embedding_dedup._split_roots(points_df, 1, 4, splitter)
        assert_same_rows(
            split_into_leaves(split_roots_df.selectExpr("*", empty_marks_expr)),
            split_into_leaves(roots_df),
        )
        session_settings(LARGE_TABLE_CONF)
        assert sum(count_shuffled_rows(split_roots_df)) < 1.5 * 5000


def test_counts_links_only_for_vectors_with_neighbors(spark, work):
    background = np.random.default_rng(7).standard_normal((300, 32))
    edge_cases = [None, [], [0.0] * 32, [1.0, None], [1.0, math.nan], [1.0]]
    rows = list(
        enumerate(
            np.vstack([background, 3 * background[:5], background[5:10]]).tolist()
            + edge_cases * 2
        )
    )
    rows += [rows[0], (1, rows[20][1])]
    assert_same_rows(
        link_embeddings(
            create_dataframe(spark, [*rows, (None, rows[30][1])], VECTOR_SCHEMA)
        ),
        brute_force_links(rows),
    )
    assert work["compared"] == 10 * ForestConfig().min_trees


def test_tree_count_grows_with_input_size():
    assert (
        ForestConfig().trees(1000, 0.95)
        == ForestConfig().min_trees
        < ForestConfig().trees(10**10, 0.95)
        < 25
    )


def test_embedding_query_matches_brute_force(spark, tiny_dir):
    expected = brute_force_links(given(tiny_dir, "embeddings", "vec_id", "embedding"))
    assert_same_rows(queries.embedding_duplicates(spark, tiny_dir), expected)


def test_empty_input_returns_no_rows_and_cleans_up_scratch_tables(spark):
    assert jaccard_join(create_dataframe(spark, [])).isEmpty()
    assert link_embeddings(create_dataframe(spark, [], VECTOR_SCHEMA)).isEmpty()
    assert not [
        name
        for name in list_entry_names(spark, get_shared_folder(spark))
        if name.startswith("scratch")
    ]


def test_connected_components_of_long_chains(spark):
    nodes = random.Random(0).sample(range(200), 200)
    chains = [nodes[:150], nodes[150:], list(range(200, 230))]
    edges = [
        (max(pair), min(pair))
        for chain in chains
        for pair in zip(chain, chain[1:], strict=False)
    ]
    with Scratch(spark) as scratch:
        components_df = connected_components(
            create_local_dataframe(spark, edges * 2, "node long, parent long"), scratch
        )
        assert_same_rows(
            components_df,
            [
                (node, min(chain))
                for chain in chains
                for node in chain
                if node != min(chain)
            ],
        )
