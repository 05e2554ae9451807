"""Logistic recalibration: fit a new intercept and slope to scorecard log-odds using observed outcomes."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from scoremill.functions.columns import log_loss, margin_to_probability
from scoremill.functions.sql_text import literal
from scoremill.operators.newton import LossDerivatives, minimise
from scoremill.session import cached

RECALIBRATIONS = (
    "model_name string, n bigint, events bigint, intercept double, slope double, log_loss_before double, "
    "log_loss_after double"
)


class Recalibration(NamedTuple):
    """A row of ``RECALIBRATIONS``.

    ``intercept``, ``slope`` and ``log_loss_after`` are None when there is no unique finite fit.
    """

    model_name: str
    n: int = 0
    events: int = 0
    intercept: float | None = None
    slope: float | None = None
    log_loss_before: float | None = None
    log_loss_after: float | None = None


def recalibrate(counts: DataFrame, model_names: Iterable[str]) -> list[Recalibration]:
    """Fit an unpenalised ``intercept + slope * margin`` per model from ``model_name, margin, n, events`` counts."""
    margin = col("margin")
    n = col("n")
    events = col("events")
    event_margin = when(events > 0, margin)
    non_event_margin = when(events < n, margin)
    # A unique finite minimum exists if and only if no threshold on the margin separates the classes.
    overlap = (F.min(event_margin) < F.max(non_event_margin)) & (
        F.min(non_event_margin) < F.max(event_margin)
    )
    results = {name: Recalibration(name) for name in model_names}
    with cached(counts):
        initial = {}
        summary = counts.groupBy("model_name").agg(
            *map(F.sum, [n, events, log_loss(margin, n, events)]), overlap
        )
        for name, n_rows, n_events, loss, solvable in summary.collect():
            results[name] = Recalibration(
                name, n_rows, n_events, log_loss_before=loss / n_rows
            )
            if solvable:
                base_rate = n_events / n_rows
                null_loss = -n_events * np.log(base_rate) - (
                    n_rows - n_events
                ) * np.log1p(-base_rate)
                initial[name] = np.array(
                    [0.0, 1.0]
                    if loss < null_loss
                    else [np.log(base_rate / (1 - base_rate)), 0.0]
                )
        for name, (point, derivs) in minimise(
            initial, lambda points: _compute_loss_derivatives(counts, points)
        ).items():
            intercept, slope = point.tolist()
            loss_after = min(
                derivs.loss / results[name].n, results[name].log_loss_before
            )
            results[name] = results[name]._replace(
                intercept=intercept, slope=slope, log_loss_after=loss_after
            )
    return list(results.values())


def _compute_loss_derivatives(
    counts: DataFrame, points: dict[str, np.ndarray]
) -> dict[str, LossDerivatives]:
    coefs_by_model = expr(
        literal({name: point.tolist() for name, point in points.items()})
    )
    margin = col("margin")
    n = col("n")
    events = col("events")
    coefs = coefs_by_model[col("model_name")]
    adjusted = coefs[0] + coefs[1] * margin
    residual = n * margin_to_probability(adjusted) - events
    weight = n * margin_to_probability(adjusted) * margin_to_probability(-adjusted)
    terms = (
        log_loss(adjusted, n, events),
        residual,
        residual * margin,
        weight,
        weight * margin,
        weight * margin**2,
    )
    sums = (
        counts.filter(col("model_name").isin(list(points)))
        .groupBy("model_name")
        .agg(*map(F.sum, terms))
    )
    return {
        name: LossDerivatives(
            loss,
            np.array([grad_intercept, grad_slope]),
            np.array([[h00, h01], [h01, h11]]),
        )
        for name, loss, grad_intercept, grad_slope, h00, h01, h11 in sums.collect()
    }
