"""Test the Pitman-Yor model against exact enumeration and a sequential Gibbs sampler, and on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from scoremill.llm import queries, seating
from scoremill.llm.pitman_yor import PitmanYorConfig, score_texts
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    given,
    generate_text,
    split_words,
)

SCHEMA = "doc_id long, text string, held_out boolean"
END = ""
SHORT_CHAIN = PitmanYorConfig(
    burn_in=1, samples=2, block_bytes=3000, shard_tokens=12_000
)


def enumerate_seatings(n_customers):
    """Return all seating arrangements of distinguishable customers, each as a list of table sizes."""
    if n_customers == 0:
        return [[]]
    seatings = enumerate_seatings(n_customers - 1)
    existing_table_seatings = [
        [size + (n == table_idx) for n, size in enumerate(sizes)]
        for sizes in seatings
        for table_idx in range(len(sizes))
    ]
    return existing_table_seatings + [[*sizes, 1] for sizes in seatings]


def test_table_count_distribution_matches_enumeration():
    discount = 0.7
    new_table_weight = 0.9
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            new_table_weight * math.prod(n - discount for n in range(1, size))
            for size in sizes
        )
    samples = seating.sample_table_counts(
        np.full(200_000, 6), new_table_weight, discount, np.random.default_rng(0)
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.005
    )


@pytest.mark.parametrize("pull", [0.01, 1, 10, 50, 300, 1e5])
def test_large_count_approximation_matches_exact_sampling(monkeypatch, pull):
    customer_counts = np.full(20_000, 300)
    approx_samples = seating.sample_table_counts(
        customer_counts, pull, 0.8, np.random.default_rng(0)
    )
    monkeypatch.setattr(seating, "TABULATED_CUSTOMERS", 300)
    exact_samples = seating.sample_table_counts(
        customer_counts, pull, 0.8, np.random.default_rng(0)
    )
    assert abs(approx_samples.mean() - exact_samples.mean()) < 0.3 * exact_samples.std()
    assert approx_samples.std() == pytest.approx(exact_samples.std(), rel=0.3)


class Restaurant:
    """Reference Chinese restaurant process that tracks the size of every table."""

    def __init__(self, discount, concentration, parent, rng):
        self.discount = discount
        self.concentration = concentration
        self.parent = parent
        self.chance = rng
        self.tables = defaultdict(list)
        self.n_tables = 0
        self.n_customers = 0

    def new_table(self, word):
        parent_probability = (
            self.parent.probability(word)
            if isinstance(self.parent, Restaurant)
            else self.parent
        )
        return (self.concentration + self.discount * self.n_tables) * parent_probability

    def probability(self, word):
        discounted_count = sum(self.tables[word]) - self.discount * len(
            self.tables[word]
        )
        return (discounted_count + self.new_table(word)) / (
            self.concentration + self.n_customers
        )

    def move(self, word, delta):
        """Add a customer for ``word`` if ``delta`` is 1, or remove one if it is -1."""
        tables = self.tables[word]
        weights = (
            [*(size - self.discount for size in tables), self.new_table(word)]
            if delta > 0
            else tables
        )
        [table_idx] = self.chance.choices(range(len(weights)), weights)
        self.tables[word] = [
            size + delta * (n == table_idx)
            for n, size in enumerate([*tables, 0])
            if size + delta * (n == table_idx)
        ]
        self.n_customers += delta
        if len(self.tables[word]) != len(tables):
            self.n_tables += delta
            if isinstance(self.parent, Restaurant):
                self.parent.move(word, delta)


def extract_bigrams(text):
    return list(zip([END, *split_words(text)], [*split_words(text), END], strict=True))


def test_scores_match_sequential_gibbs_sampler(spark):
    rows = [
        (n, generate_text(n % 45, 60, vocabulary=80), n % 5 == 0 and n < 40)
        for n in range(70)
    ]
    config = PitmanYorConfig(concentration=2, parent_concentration=2, shard_tokens=2000)
    rng = random.Random(1)
    training_bigrams = [
        bigram
        for _, text, held_out in rows
        if not held_out
        for bigram in extract_bigrams(text)
    ]
    parent = Restaurant(
        config.parent_discount,
        2,
        1 / (len({word for _, word in training_bigrams}) + 1),
        rng,
    )
    restaurants = defaultdict(lambda: Restaurant(config.discount, 2, parent, rng))
    mean_probabilities = Counter()
    for sweep in range(60):
        for context, word in training_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                restaurants[context].move(word, delta)
        for context, word in (
            {bigram for _, text, _ in rows for bigram in extract_bigrams(text)}
            if sweep >= 30
            else ()
        ):
            mean_probabilities[context, word] += (
                restaurants[context].probability(word) / 30
            )
    expected = {
        doc_id: sum(
            math.log10(mean_probabilities[bigram]) for bigram in extract_bigrams(text)
        )
        for doc_id, text, _ in rows
    }
    scores = dict(
        score_texts(create_dataframe(spark, rows, SCHEMA), config)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(expected, rel=0.02)
    assert sum(scores.values()) == pytest.approx(sum(expected.values()), rel=0.004)


def test_edge_case_rows_have_exact_counts_regardless_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 50) for n in range(20))]
    rows = [(n, text, n % 3 == 1) for n, text in enumerate(texts)] + [
        (None, "one two", None),
        (3, "one", False),
    ] * 2
    counts = Counter(
        word
        for _, text, held_out in rows
        if not held_out
        for _, word in extract_bigrams(text)
    )
    expected = []
    for doc_id, text, held_out in rows:
        token_frequencies = [counts[word] for _, word in extract_bigrams(text)]
        base_score = math.fsum(
            math.log10((n + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for n in token_frequencies
        )
        expected.append(
            (
                doc_id,
                bool(held_out),
                len(token_frequencies),
                sum(n > 0 for n in token_frequencies),
                counts.total(),
                base_score,
            )
        )
    scores_df = score_texts(create_dataframe(spark, rows, SCHEMA), SHORT_CHAIN)
    assert_same_rows(scores_df.drop("score", "perplexity"), expected)
    assert all(
        -math.inf < row.score < 0 and row.perplexity > 1 for row in scores_df.collect()
    )
    assert_same_rows(
        score_texts(
            create_dataframe(spark, rows[::-1], SCHEMA, partitions=1), SHORT_CHAIN
        ),
        scores_df,
    )


@pytest.mark.parametrize("rows", [[], [(1, "never seen", True)]])
def test_log_probabilities_are_zero_without_training_rows(spark, rows):
    scores_df = score_texts(create_dataframe(spark, rows, SCHEMA), SHORT_CHAIN).select(
        "n_known", "base_score", "score"
    )
    assert_same_rows(scores_df, [(0, 0.0, 0.0)] * len(rows))


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, ordinary_dir):
    scores_df = queries.perplexity_scores(spark, ordinary_dir)
    assert scores_df.count() == len(given(ordinary_dir, "documents", "doc_id"))
    model_score, base_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert 0.95 * base_score < model_score < 0.6 * base_score
