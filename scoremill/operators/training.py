"""Scorecard training on binned data: compute WoE, select features, fit models and drop insignificant features."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from scoremill.operators.binning import Binning
from scoremill.operators.design import WHOLE, Block, Cohort, Design
from scoremill.operators.logistic import Fit, Problem, fit_all
from scoremill.operators.metrics import auc, margin_counts
from scoremill.operators.scorecard import MARGIN_DECIMALS
from scoremill.operators.selection import (
    Selection,
    compute_correlation_matrices,
    informative,
)
from scoremill.settings import DEFAULT_SETTINGS, SPLIT, TEST, TRAIN, Settings

# The training cohort of a design whose part IDs come from ``split_to_part_id``.
TRAIN_COHORT: Cohort = frozenset({0})

# Maps (model index, part ID) to the part's split name for that model, or None to exclude the part.
SplitResolver = Callable[[int, int], str | None]


def split_to_part_id(split: Column) -> Column:
    """Map a split name to its part ID: 0 for 'train', 1 for 'test' and null otherwise."""
    return when(split == TRAIN, 0).when(split == TEST, 1)


def split_of_part(_model: int, part: int) -> str:
    """Map a part ID to its split name, regardless of model. Inverse of ``split_to_part_id``."""
    return (TRAIN, TEST)[part]


@dataclass(frozen=True)
class Trial:
    """Training configuration for one scorecard: its cohort, settings and binning rules (None uses all rules)."""

    cohort: Cohort = WHOLE
    settings: Settings = DEFAULT_SETTINGS
    binnings: Sequence[Binning] | None = None


def select_features(design: Design, trials: Sequence[Trial]) -> list[Selection]:
    """Compute WoE and select features for each trial using only its cohort. All trials share two data passes."""
    weights = [design.weights(trial.cohort, trial.binnings) for trial in trials]
    candidates = [
        informative(w, trial.settings.iv_threshold)
        for w, trial in zip(weights, trials, strict=True)
    ]
    corr_matrices = compute_correlation_matrices(
        design, [(trial.cohort, w) for w, trial in zip(candidates, trials, strict=True)]
    )
    corr_limits = [trial.settings.corr_limit for trial in trials]
    return list(map(Selection.prune, weights, candidates, corr_matrices, corr_limits))


def train(
    design: Design, trials: Sequence[Trial]
) -> tuple[list[Selection], list[Fit | None]]:
    """Select features and fit one model per trial. The fit is None if the trial's cohort is missing a class."""
    selections = select_features(design, trials)
    trial_selections = zip(trials, selections, strict=True)
    problems = [
        Problem(trial.cohort, selection.kept, trial.settings.penalty)
        for trial, selection in trial_selections
    ]
    return selections, fit_all(design, problems)


def refit_significant_features(
    design: Design, fits: Sequence[Fit | None], p_value_threshold: float
) -> list[Fit | None]:
    """Drop all insignificant features from each model and refit once. Significance is not rechecked afterwards."""
    reduced_problems = {
        fit: fit.without({term.term for term in insignificant_terms})
        for fit in fits
        if fit and (insignificant_terms := fit.insignificant(p_value_threshold))
    }
    refits = dict(
        zip(
            reduced_problems,
            fit_all(design, list(reduced_problems.values())),
            strict=True,
        )
    )
    return [refits.get(fit, fit) for fit in fits]


def run_backward_elimination(
    design: Design, problem: Problem, p_value_threshold: float
) -> list[Fit]:
    """Drop the least significant feature and refit until all remaining features are significant.

    Returns the fit from every step. If p-values tie, the later column is dropped.
    """
    fits = [fit for fit in fit_all(design, [problem]) if fit]
    while fits and (insignificant_terms := fits[-1].insignificant(p_value_threshold)):
        max_p_value = max(term.p_value for term in insignificant_terms)
        to_drop = [
            term
            for term in insignificant_terms
            if math.isclose(term.p_value, max_p_value, rel_tol=1e-12)
        ][-1]
        fits += fit_all(design, [fits[-1].without({to_drop.term})])
    return fits


def predict_margins(
    design: Design,
    fits: Sequence[Fit | None],
    resolve_split: SplitResolver = split_of_part,
) -> DataFrame:
    """Score the rows of ``design`` with every fitted model in a single pass.

    Returns ``model`` (the index into ``fits``), ``split``, ``margin`` and ``event``.
    """
    models = [
        (
            model_idx,
            fit.coefs,
            design.encoder([(w.binning, w.woe) for w in fit.problem.inputs]),
        )
        for model_idx, fit in enumerate(fits)
        if fit
    ]

    def score_blocks(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            for model_idx, coefs, encode in models:
                if split := resolve_split(model_idx, block.part):
                    margin = coefs[0] + (coefs[1:, None] * encode(block)).sum(axis=0)
                    yield pa.record_batch(
                        {
                            "model": np.full(len(margin), model_idx, np.int32),
                            SPLIT: pa.repeat(split, len(margin)),
                            "margin": margin.round(MARGIN_DECIMALS),
                            "event": block.events.astype(np.int8),
                        }
                    )

    return design.map_blocks(
        score_blocks, f"model int, {SPLIT} string, margin double, event tinyint"
    )


def compute_fit_aucs(
    design: Design,
    fits: Sequence[Fit | None],
    resolve_split: SplitResolver = split_of_part,
) -> dict[tuple[int, str], float | None]:
    """Compute the exact AUC for each (fit index, split) pair."""
    group_cols = ["model", SPLIT]
    counts_df = margin_counts(
        predict_margins(design, fits, resolve_split), col("event"), group_cols
    )
    return {
        (row.model, row[SPLIT]): row.auc for row in auc(counts_df, group_cols).collect()
    }
