"""Feature selection: filter by information value (IV), then drop highly correlated features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from scoremill.operators.design import Block, Cohort, Design
from scoremill.operators.evidence import Weights

KEPT = "kept"
LOW_IV = "low_iv"
CORRELATED = "correlated"
INSIGNIFICANT = "insignificant"
SELECTION_RESULT_SCHEMA = "term string, iv double, verdict string, dropped_by string"

# A feature is treated as collinear with the others if its unexplained variance ratio is at or below this value.
_COLLINEARITY_TOLERANCE = 1e-9


def informative(weights: Sequence[Weights], iv_threshold: float) -> list[Weights]:
    """Return the features whose information value is strictly above the threshold, preserving order."""
    return [w for w in weights if w.iv > iv_threshold]


def compute_correlation_matrices(
    design: Design, requests: Sequence[tuple[Cohort, Sequence[Weights]]]
) -> list[np.ndarray]:
    """Compute the Pearson correlation matrix of each list of WoE-encoded features in a single pass.

    Each request pairs the features with the cohort their WoE was computed on. A feature with constant WoE gets NaN
    for its entire row and column, including the diagonal.
    """
    nonconstant_masks = [
        [len(set(w.by_bucket.values())) > 1 for w in weights] for _, weights in requests
    ]
    indices_to_compute = [
        i for i, mask in enumerate(nonconstant_masks) if sum(mask) > 1
    ]
    tasks = [
        (requests[i][0], _make_scatter_matrix_fn(design, requests[i][1]))
        for i in indices_to_compute
    ]
    scatter_matrices = dict(zip(indices_to_compute, design.sums(tasks), strict=True))

    def build_correlation_matrix(request_idx: int, mask: list[bool]) -> np.ndarray:
        scatter = scatter_matrices.get(request_idx, np.eye(len(mask))).reshape(
            len(mask), len(mask)
        )
        sum_squares = np.where(mask, np.diag(scatter), np.nan)
        return np.clip(
            (scatter + scatter.T) / 2 / np.sqrt(np.outer(sum_squares, sum_squares)),
            -1,
            1,
        )

    return [
        build_correlation_matrix(i, mask) for i, mask in enumerate(nonconstant_masks)
    ]


def _make_scatter_matrix_fn(
    design: Design, weights: Sequence[Weights]
) -> Callable[[Block], np.ndarray]:
    """Return a function that computes a block's scatter matrix.

    Means are already known from the bucket counts, so values are centred first to avoid precision loss.
    """
    encode = design.encoder(
        [(w.binning, w.woe - np.average(w.woe, weights=w.n)) for w in weights]
    )

    def compute_scatter_matrix(block: Block) -> np.ndarray:
        centred = encode(block)
        return centred @ centred.T

    return compute_scatter_matrix


def find_correlated_features(
    corr_matrix: np.ndarray, corr_limit: float
) -> dict[int, int]:
    """Map each feature index to drop to the first retained one whose absolute correlation exceeds ``corr_limit``.

    Earlier columns take precedence regardless of predictive power. Dropped features and NaN correlations never
    cause another feature to be dropped.
    """
    dropped_by: dict[int, int] = {}
    exceeds_limit = np.tril(np.abs(corr_matrix) > corr_limit, k=-1)
    for feature_idx, is_correlated in enumerate(exceeds_limit):
        if is_correlated.any():
            dropped_by[feature_idx] = int(is_correlated.argmax())
            exceeds_limit[:, feature_idx] = False
    return dropped_by


class FeatureSelectionResult(NamedTuple):
    """A feature's selection outcome, as a row of ``SELECTION_RESULT_SCHEMA``.

    If the correlation filter dropped the feature, ``dropped_by`` names the earlier feature it correlates with.
    """

    term: str
    iv: float | None
    verdict: str = KEPT
    dropped_by: str | None = None


@dataclass(frozen=True)
class Selection:
    """The result of the IV and correlation filters.

    ``dropped_by`` maps each feature dropped for correlation to a (retained feature, correlation) pair.
    """

    weights: Sequence[Weights]
    informative: Sequence[Weights]
    dropped_by: dict[str, tuple[str, float]]

    @classmethod
    def prune(
        cls,
        weights: Sequence[Weights],
        candidates: Sequence[Weights],
        corr_matrix: np.ndarray,
        corr_limit: float,
    ) -> "Selection":
        """Drop correlated features from ``candidates``, the subset of ``weights`` that passed the IV filter."""
        dropped_by = {
            candidates[dropped_idx].feature: (
                candidates[kept_idx].feature,
                float(corr_matrix[dropped_idx, kept_idx]),
            )
            for dropped_idx, kept_idx in find_correlated_features(
                corr_matrix, corr_limit
            ).items()
        }
        return cls(weights, candidates, dropped_by)

    @property
    def kept(self) -> list[Weights]:
        """The features that pass both filters, in their original order."""
        return [w for w in self.informative if w.feature not in self.dropped_by]

    @property
    def verdicts(self) -> list[FeatureSelectionResult]:
        """The selection results for all features, in their original order."""
        correlated_with = {
            feature: kept_feature
            for feature, (kept_feature, _) in self.dropped_by.items()
        }
        return [
            FeatureSelectionResult(
                w.feature, w.iv, self.verdict(w), correlated_with.get(w.feature)
            )
            for w in self.weights
        ]

    def verdict(self, weights: Weights) -> str:
        """Return a feature's selection status: ``LOW_IV``, ``CORRELATED`` or ``KEPT``."""
        if weights not in self.informative:
            return LOW_IV
        return CORRELATED if weights.feature in self.dropped_by else KEPT


def compute_vif(corr_matrix: np.ndarray) -> list[float | None]:
    """Return each feature's variance inflation factor, 1 / (1 - R2), or None if it is infinite or undefined."""
    if len(corr_matrix) == 1:
        return [1.0]
    nonconstant_indices = np.flatnonzero(~np.isnan(np.diag(corr_matrix)))

    def compute_feature_vif(feature_idx: int) -> float | None:
        others = nonconstant_indices[nonconstant_indices != feature_idx]
        cross_corr = corr_matrix[others, feature_idx]
        unexplained = (
            1
            - cross_corr
            @ np.linalg.lstsq(
                corr_matrix[np.ix_(others, others)], cross_corr, rcond=1e-12
            )[0]
        )
        return (
            float(1 / min(unexplained, 1.0))
            if unexplained > _COLLINEARITY_TOLERANCE
            else None
        )

    return [
        compute_feature_vif(i) if i in nonconstant_indices else None
        for i in range(len(corr_matrix))
    ]
