"""Save and load fitted model state as small Parquet tables that downstream jobs and other tools can read.

A model folder contains two tables: ``bins``, with one binning rule per feature, and ``terms``, with one row per model
and term containing its position, coefficient and weights of evidence.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Row, SparkSession

from scoremill.errors import InputError
from scoremill.operators.binning import Binning
from scoremill.operators.evidence import (
    WEIGHTS_SCHEMA,
    Weights,
    weights_from_counts,
    weights_table,
)
from scoremill.operators.scorecard import INTERCEPT, Scorecard, Term
from scoremill.session import run_concurrently
from scoremill.sources.files import child
from scoremill.sources.tables import read_table, create_local_dataframe, write_state

# Tables written by other tools may omit ``decimals`` and ``position``.
BINS_SCHEMA = (
    "feature string, kind string, cuts array<double>, category_map array<struct<category: string, bucket: int>>, "
    "other_bucket int, decimals int, position int"
)
TERMS_SCHEMA = "model_name string, term string, coef double, bucket_woe array<struct<bucket: int, woe: double>>, position int"
FEATURE_LIST_SCHEMA = "position int, feature string"


def save_bins(spark: SparkSession, binnings: Iterable[Binning], path: str) -> None:
    """Save binning rules, preserving their order."""
    rows = (
        (
            rule.feature,
            rule.kind,
            rule.cuts,
            rule.categories,
            rule.other_bucket,
            rule.decimals,
            position,
        )
        for position, rule in enumerate(binnings, 1)
    )
    write_state(create_local_dataframe(spark, rows, BINS_SCHEMA), path)


def load_bins(spark: SparkSession, path: str) -> dict[str, Binning]:
    """Load saved binning rules, keyed by feature."""
    return {
        row.feature: Binning(
            row.feature,
            row.kind,
            tuple(row.cuts),
            tuple(map(tuple, row.category_map)),
            row.other_bucket,
            row.decimals,
        )
        for row in _sort_by_position(
            read_table(spark, path, BINS_SCHEMA).collect(), "feature"
        )
    }


def get_binnings(bins: Mapping[str, Binning], features: Iterable[str]) -> list[Binning]:
    """Return the binning rules for ``features`` in the given order. Raises ``InputError`` if any are missing."""
    features = list(features)
    if missing_features := [feature for feature in features if feature not in bins]:
        raise InputError(f"there are no saved bins for: {', '.join(missing_features)}")
    return [bins[feature] for feature in features]


def save_weights(spark: SparkSession, weights: Iterable[Weights], path: str) -> None:
    """Save weights of evidence and the counts they were computed from."""
    write_state(weights_table(spark, weights), path)


def load_weights(
    spark: SparkSession, binnings: Sequence[Binning], path: str
) -> list[Weights]:
    """Load the saved weights of evidence for ``binnings``."""
    return weights_from_counts(
        read_table(spark, path, WEIGHTS_SCHEMA).collect(), binnings
    )


def save_feature_list(spark: SparkSession, features: Iterable[str], path: str) -> None:
    """Save an ordered list of feature names."""
    write_state(
        create_local_dataframe(spark, enumerate(features, 1), FEATURE_LIST_SCHEMA), path
    )


def load_feature_list(spark: SparkSession, path: str) -> list[str]:
    """Load a list of feature names in the order they were saved."""
    return [
        row.feature
        for row in _sort_by_position(
            read_table(spark, path, FEATURE_LIST_SCHEMA).collect(), "feature"
        )
    ]


def scorecard_to_rows(name: str | None, scorecard: Scorecard) -> Iterator[tuple]:
    """Serialize a scorecard to rows matching ``TERMS_SCHEMA``."""
    yield name, INTERCEPT, scorecard.intercept, [], 0
    for position, term in enumerate(scorecard.terms, 1):
        yield name, term.feature, term.coef, sorted(term.woe.items()), position


def save_scorecards(
    spark: SparkSession, scorecards: Mapping[str, Scorecard], folder: str
) -> None:
    """Save named scorecards with the bins and terms needed for scoring. Shared features must use the same binning."""
    binnings = dict.fromkeys(
        binning for scorecard in scorecards.values() for binning in scorecard.binnings
    )
    if len({binning.feature for binning in binnings}) < len(binnings):
        raise InputError(
            "scorecards that bin a feature differently need separate model folders"
        )
    terms_df = create_local_dataframe(
        spark,
        (row for item in scorecards.items() for row in scorecard_to_rows(*item)),
        TERMS_SCHEMA,
    )
    run_concurrently(
        spark,
        [
            lambda: save_bins(spark, binnings, child(folder, "bins")),
            lambda: write_state(terms_df, child(folder, "terms")),
        ],
    )


def load_scorecards(spark: SparkSession, folder: str) -> dict[str, Scorecard]:
    """Load the scorecards in a model folder, keyed by name."""
    return read_scorecards(spark, child(folder, "bins"), child(folder, "terms"))


def read_scorecards(
    spark: SparkSession, bins_path: str, terms_path: str
) -> dict[str, Scorecard]:
    """Read scorecards, keyed by name, from tables matching ``BINS_SCHEMA`` and ``TERMS_SCHEMA``."""
    readers = [
        lambda: load_bins(spark, bins_path),
        lambda: read_table(spark, terms_path, TERMS_SCHEMA).collect(),
    ]
    bins, term_rows = run_concurrently(spark, readers)
    rows_by_model = defaultdict(dict)
    for row in _sort_by_position(term_rows, "term"):
        rows_by_model[row.model_name][row.term] = row
    return {
        name: _scorecard_from_rows(name, rows_by_model[name], bins)
        for name in sorted(rows_by_model, key=str)
    }


def get_scorecard(
    scorecards: Mapping[str, Scorecard], name: str | None = None
) -> Scorecard:
    """Look up a scorecard by ``name``, which may be omitted if there is only one scorecard."""
    if name in scorecards:
        return scorecards[name]
    if name is None and len(scorecards) == 1:
        return next(iter(scorecards.values()))
    raise InputError(
        f"asked for the scorecard {name!r}, but the saved ones are {list(scorecards)}"
    )


def _scorecard_from_rows(
    name: str, rows: dict[str, Row], bins: Mapping[str, Binning]
) -> Scorecard:
    if INTERCEPT not in rows:
        raise InputError(f"the scorecard {name!r} has no {INTERCEPT!r} term")
    binnings = get_binnings(bins, (term for term in rows if term != INTERCEPT))
    terms = (
        Term(rule, rows[rule.feature].coef, dict(rows[rule.feature].bucket_woe))
        for rule in binnings
    )
    return Scorecard(rows[INTERCEPT].coef, tuple(terms))


def _sort_by_position(rows: Iterable[Row], tiebreak_column: str) -> list[Row]:
    return sorted(rows, key=lambda row: (row.position or 0, row[tiebreak_column]))
