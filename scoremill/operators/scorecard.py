"""A fitted scorecard, and scoring with it.

The model's numbers are compiled into column expressions. Scoring is one projection, in batch and on streams alike: no
join, no shuffle and no Python worker.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, expr

from scoremill.functions.columns import margin_to_probability
from scoremill.functions.sql_text import split_case_codegen, identifier, literal
from scoremill.operators.binning import Binning, require_features, select_lookups
from scoremill.operators.features import map_positions_to_features, stack
from scoremill.settings import DEFAULT_SETTINGS, Settings

INTERCEPT = "const"

# Margins are rounded, so that sums that are equal on paper also tie exactly.
MARGIN_DECIMALS = 9

POINTS_SCHEMA = (
    "feature string, bucket int, bucket_label string, n bigint, woe double, coef double, contribution double, "
    "points int"
)


@dataclass(frozen=True)
class Term:
    """One feature of a scorecard. A bucket that ``woe`` does not list weighs 0."""

    binning: Binning
    coef: float
    woe: Mapping[int, float]

    @property
    def feature(self) -> str:
        """The feature's name."""
        return self.binning.feature

    def contribution(self, bucket: int) -> float:
        """What ``bucket`` adds to the log-odds of default."""
        return self.coef * self.woe[bucket] if bucket in self.woe else 0.0


@dataclass(frozen=True)
class Scorecard:
    """A logistic model over weights of evidence, complete with the bins that lead to them."""

    intercept: float
    terms: tuple[Term, ...]

    @property
    def binnings(self) -> list[Binning]:
        """The rules of the model's features."""
        return [term.binning for term in self.terms]

    def margin(self) -> Column:
        """The log-odds of default of a raw row."""
        return expr(self.margin_sql())

    def margin_sql(self) -> str:
        """``margin`` as SQL."""
        contributions = split_case_codegen(
            term.binning.lookup_sql(term.contribution) for term in self.terms
        )
        return f"round({' + '.join([literal(self.intercept), *contributions])}, {MARGIN_DECIMALS})"

    def points(
        self, term: Term, bucket: int, settings: Settings = DEFAULT_SETTINGS
    ) -> int:
        """A bucket's whole points, halves to even. All features share the intercept and the base score equally.

        This is the usual scaling; see Siddiqi, "Credit Risk Scorecards" (2006). More points mean less risk.
        """
        offset, factor = _get_offset_and_factor(settings)
        features = len(self.terms)
        return round(
            offset / features
            - factor * (term.contribution(bucket) + self.intercept / features)
        )

    def score(self, settings: Settings = DEFAULT_SETTINGS) -> Column:
        """The sum of a raw row's whole points."""
        if not self.terms:
            return bround(exact_score(self.margin(), settings)).cast("int")
        points = (
            term.binning.lookup_sql(partial(self.points, term, settings=settings))
            for term in self.terms
        )
        return expr(" + ".join(split_case_codegen(points)))

    def apply(
        self, rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
    ) -> DataFrame:
        """Add ``margin``, ``score``, ``probability`` and ``prediction``. Only what is used later gets computed."""
        require_features(rows, self.binnings)
        scored = rows.withColumns(
            {"margin": self.margin(), "score": self.score(settings)}
        )
        margin = col("margin")
        return scored.withColumns(
            {
                "probability": margin_to_probability(margin),
                "prediction": predicted_class(margin),
            }
        )

    def rescaled(self, intercept: float, slope: float) -> "Scorecard":
        """The model whose log-odds are ``intercept + slope * margin``, with the same bins and weights."""
        terms = tuple(
            Term(term.binning, slope * term.coef, term.woe) for term in self.terms
        )
        return Scorecard(intercept + slope * self.intercept, terms)

    def points_table(
        self,
        counts: Mapping[tuple[str, int], int],
        total: int,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> Iterator[tuple]:
        """Rows of ``POINTS``: the intercept, then every bucket that has a weight or a count.

        ``counts`` holds the rows per feature and bucket out of ``total``.
        """
        yield INTERCEPT, 0, "every application", total, 0.0, self.intercept, 0.0, 0
        for term in self.terms:
            occupied = {
                bucket
                for bucket in term.binning.buckets
                if counts.get((term.feature, bucket))
            }
            for bucket in sorted(occupied | set(term.woe)):
                entry = (
                    term.feature,
                    bucket,
                    term.binning.describe(bucket),
                    counts.get((term.feature, bucket), 0),
                )
                weight = term.woe.get(bucket, 0.0), term.coef, term.contribution(bucket)
                yield *entry, *weight, self.points(term, bucket, settings)


def _get_offset_and_factor(settings: Settings) -> tuple[float, float]:
    factor = settings.points_to_double / math.log(2)
    return settings.base_score - factor * math.log(settings.base_odds), factor


def predicted_class(margin: Column) -> Column:
    """1 where a default is more likely than not, else 0."""
    return (margin > 0).cast("int")


def exact_score(margin: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The score at ``margin`` if no points were rounded."""
    offset, factor = _get_offset_and_factor(settings)
    return offset - factor * margin


def compute_margins_by_model(
    rows: DataFrame, scorecards: Mapping[str, Scorecard], keep: Sequence[str]
) -> DataFrame:
    """One row per input row and model, from a single scan: ``keep``, ``model_name`` and ``margin``."""
    require_features(
        rows,
        [
            binning
            for scorecard in scorecards.values()
            for binning in scorecard.binnings
        ],
    )
    columns = {
        f"margin_{at}": scorecard.margin_sql()
        for at, scorecard in enumerate(scorecards.values())
    }
    stacked = stack(select_lookups(rows, columns, keep), list(columns), "double", keep)
    named = map_positions_to_features(stacked, list(scorecards))
    return named.select(
        *keep, col("feature").alias("model_name"), col("value").alias("margin")
    )


def selected_model_margin(
    scorecards: Sequence[Scorecard | None], choice: str
) -> Column:
    """Each row's margin under the scorecard at the index in column ``choice``; null where that one is None.

    A feature is bucketed once, however many of the models use it.
    """
    terms = [
        {term.binning: term for term in scorecard.terms} if scorecard else {}
        for scorecard in scorecards
    ]

    def contributions(binning: Binning, bucket: int) -> list[float]:
        return [
            own[binning].contribution(bucket) if binning in own else 0.0
            for own in terms
        ]

    intercepts = literal(
        [scorecard.intercept if scorecard else None for scorecard in scorecards]
    )
    binnings = dict.fromkeys(binning for own in terms for binning in own)
    options = [
        intercepts,
        *(binning.lookup_sql(partial(contributions, binning)) for binning in binnings),
    ]
    chosen = split_case_codegen(
        f"double(({option})[{identifier(choice)}])" for option in options
    )
    return expr(f"round({' + '.join(chosen)}, {MARGIN_DECIMALS})")


def compute_reason_codes(
    rows: DataFrame,
    scorecard: Scorecard,
    most: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per key, the ``most`` features that lose the most points against their best listed bucket, ties by name.

    Returns the key, ``reason_no``, ``feature``, ``bucket`` and ``points_lost``. All possible reasons are ranked up
    front, so each row only sorts a short array of ranks and nothing is shuffled.
    """
    require_features(rows, scorecard.binnings)
    reasons = []
    for term in (term for term in scorecard.terms if term.woe):
        best = max(scorecard.points(term, bucket, settings) for bucket in term.woe)
        losses = (
            (bucket, best - scorecard.points(term, bucket, settings))
            for bucket in term.binning.buckets
        )
        reasons += [(term.feature, bucket, lost) for bucket, lost in losses if lost > 0]
    reasons.sort(key=lambda reason: (-reason[2], reason[0]))
    ranks = {
        (feature, bucket): rank for rank, (feature, bucket, _) in enumerate(reasons)
    }

    def rank_sql(binning: Binning) -> str:
        return binning.lookup_sql(
            lambda bucket: ranks.get((binning.feature, bucket), len(reasons))
        )

    columns = {
        f"rank_{at}": rank_sql(binning) for at, binning in enumerate(scorecard.binnings)
    }
    own_ranks = f"CAST(array({', '.join(columns)}) AS array<int>)"
    key = identifier(settings.key)
    features, buckets, losses = (
        literal([reason[field] for reason in reasons]) for field in range(3)
    )
    return (
        select_lookups(rows, columns, keep=[settings.key])
        .selectExpr(
            key,
            f"posexplode(slice(sort_array({own_ranks}), 1, {most})) AS (place, rank)",
        )
        .filter(col("rank") < len(reasons))
        .selectExpr(
            key,
            "place + 1 AS reason_no",
            f"string({features}[rank]) AS feature",
            f"int({buckets}[rank]) AS bucket",
            f"int({losses}[rank]) AS points_lost",
        )
    )
