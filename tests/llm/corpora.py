"""Small test corpora and helpers. All texts defined here are synthetic, including the corrupted ones."""

import random
import re
import string
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from scoremill.sources.tables import create_local_dataframe
from tests.helpers import rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é \u00a0 \x1c\x00 😀",
    "\n\nsame\nsame\n\n",
    "long " * 30_000,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "score",
    "salt",
    "point",
    "id",
    "found",
    "row",
    "lines",
    "length",
    "text_hash",
    "rule",
    "payload",
    "a.b",
]


def create_dataframe(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a repartitioned DataFrame from ``rows``, adding columns with conflicting names."""
    df = create_local_dataframe(spark, rows, schema).repartition(partitions)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Apply random word substitutions, insertions and deletions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_words = [f"edit{rng.randrange(3)}"]
        words[pos : pos + 1] = rng.choice([new_words, [], [words[pos], *new_words]])
    return " ".join(words)


def split_words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def brute_force_components(ids, is_linked):
    """Return each row's degree and the minimum ID in its connected component."""
    adjacency = [
        [j for j in range(len(ids)) if i != j and is_linked(i, j)]
        for i in range(len(ids))
    ]
    component_ids = {node_id: node_id for node_id in ids}
    changed = True
    while changed:
        changed = False
        for i, neighbors in enumerate(adjacency):
            min_id = min(
                (component_ids[ids[j]] for j in neighbors),
                default=component_ids[ids[i]],
            )
            if min_id < component_ids[ids[i]]:
                component_ids[ids[i]], changed = min_id, True
    return [
        (len(neighbors), component_ids[node_id])
        for node_id, neighbors in zip(ids, adjacency, strict=True)
    ]


@cache
def given(folder, table, *columns):
    """Read the selected columns of an input table as a list of tuples without Spark."""
    return rows_of(pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)))
