"""L2-regularised logistic regression on weights of evidence, with coefficient statistics.

A scorecard has a few dozen inputs, so a full Hessian is cheap. Newton's method then needs about five passes over the
rows where MLlib's L-BFGS needs dozens, its last pass yields the standard errors, and many models can share each pass.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from scoremill.operators.design import Block, Cohort, Design
from scoremill.operators.evidence import Weights
from scoremill.operators.newton import LossDerivatives, minimise
from scoremill.operators.scorecard import INTERCEPT, Scorecard, Term

COEFFICIENT_STATS_SCHEMA = (
    "term string, coef double, std_err double, z double, p_value double"
)

# With WoE inputs, the coefficient is -1 in a single-feature model and 0 for a redundant feature.
_TYPICAL_COEFFICIENT = -0.5
# A matrix scaled to a unit diagonal is numerically singular if it has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class Problem:
    """Minimise the logistic loss summed over ``cohort``, plus ``penalty`` times half the squared coefficients.

    The intercept is not penalised and the inputs are not scaled. ``start`` only affects the number of passes.
    """

    cohort: Cohort
    inputs: Sequence[Weights]
    penalty: float
    start: np.ndarray | None = None


class TermStats(NamedTuple):
    """A row of ``COEFFICIENT_STATS_SCHEMA``.

    ``std_err``, ``z`` and ``p_value`` are None for all terms if the inputs are linearly dependent.
    """

    term: str
    coef: float
    std_err: float | None = None
    z: float | None = None
    p_value: float | None = None


@dataclass(frozen=True, eq=False)
class Fit:
    """A fitted model: its coefficients (intercept first) and the unpenalised Hessian at the solution."""

    problem: Problem
    coefs: np.ndarray
    information: np.ndarray

    @property
    def features(self) -> list[str]:
        """The fitted feature names, in order."""
        return [w.feature for w in self.problem.inputs]

    @property
    def scorecard(self) -> Scorecard:
        """The fitted model as a ``Scorecard`` for scoring raw rows."""
        inputs = zip(self.problem.inputs, self.coefs[1:].tolist(), strict=True)
        return Scorecard(
            float(self.coefs[0]),
            tuple(Term(w.binning, coef, w.by_bucket) for w, coef in inputs),
        )

    @cached_property
    def stats(self) -> list[TermStats]:
        """Wald statistics with two-sided p-values, intercept first."""
        terms = list(zip([INTERCEPT, *self.features], self.coefs.tolist(), strict=True))
        scale = np.sqrt(np.diag(self.information))
        if (
            not scale.all()
            or np.linalg.eigvalsh(
                scaled_hessian := self.information / np.outer(scale, scale)
            )[0]
            < _SINGULARITY_TOLERANCE
        ):
            return [TermStats(term, coef) for term, coef in terms]
        std_errs = (np.sqrt(np.diag(np.linalg.inv(scaled_hessian))) / scale).tolist()
        return [
            TermStats(
                term,
                coef,
                std_err,
                coef / std_err,
                math.erfc(abs(coef / std_err) / math.sqrt(2)),
            )
            for (term, coef), std_err in zip(terms, std_errs, strict=True)
        ]

    def insignificant(self, threshold: float) -> list[TermStats]:
        """Return the statistics of features whose p-value is defined and strictly above ``threshold``."""
        return [
            term
            for term in self.stats[1:]
            if term.p_value is not None and term.p_value > threshold
        ]

    def without(self, features: Collection[str]) -> Problem:
        """Return the same problem without ``features``, warm-started from this solution."""
        keep_mask = [feature not in features for feature in self.features]
        inputs = [w for w in self.problem.inputs if w.feature not in features]
        return replace(
            self.problem, inputs=inputs, start=self.coefs[[True, *keep_mask]]
        )


def fit_all(design: Design, problems: Sequence[Problem]) -> list[Fit | None]:
    """Fit all ``problems`` in shared passes over the data. The result is None for a cohort that is missing a class."""
    initial_coefs, encoders, penalties = {}, {}, {}
    for index, problem in enumerate(problems):
        n, events = design.totals(problem.cohort)
        if 0 < events < n:
            default_coefs = np.array(
                [
                    math.log(events / (n - events)),
                    *[_TYPICAL_COEFFICIENT] * len(problem.inputs),
                ]
            )
            initial_coefs[index] = (
                default_coefs if problem.start is None else problem.start
            )
            encoders[index] = design.encoder(
                [(w.binning, w.woe) for w in problem.inputs]
            )
            penalties[index] = np.array([0.0, *[problem.penalty] * len(problem.inputs)])
    hessians = {}

    def evaluate(iterates: dict[int, np.ndarray]) -> dict[int, LossDerivatives]:
        tasks = [
            (problems[index].cohort, _make_derivatives_fn(encoders[index], coefs))
            for index, coefs in iterates.items()
        ]
        derivatives = {}
        for (index, coefs), sums in zip(
            iterates.items(), design.sums(tasks), strict=True
        ):
            size, penalty = len(coefs), penalties[index]
            hessians[index] = sums[1 + size :].reshape(size, size)
            derivatives[index] = LossDerivatives(
                sums[0] + penalty @ coefs**2 / 2,
                sums[1 : 1 + size] + penalty * coefs,
                hessians[index] + np.diag(penalty),
            )
        return derivatives

    solutions = minimise(initial_coefs, evaluate)
    return [
        (
            Fit(problem, solutions[index][0], hessians[index])
            if index in solutions
            else None
        )
        for index, problem in enumerate(problems)
    ]


def _make_derivatives_fn(
    encode: Callable[[Block], np.ndarray], coefs: np.ndarray
) -> Callable[[Block], np.ndarray]:
    """Return a function that computes a block's loss, gradient and Hessian, concatenated into one flat array."""

    def compute_derivatives(block: Block) -> np.ndarray:
        inputs = np.vstack([np.ones(len(block.events)), encode(block)])
        margin = coefs @ inputs
        log_normaliser = np.logaddexp(0, margin)
        weighted_inputs = inputs * np.exp(margin / 2 - log_normaliser)
        loss = (log_normaliser - block.events * margin).sum()
        gradient = inputs @ (np.exp(margin - log_normaliser) - block.events)
        return np.concatenate(
            [[loss], gradient, (weighted_inputs @ weighted_inputs.T).ravel()]
        )

    return compute_derivatives
