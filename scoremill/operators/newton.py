"""Batched Newton's method for convex problems, evaluating all of them in one Spark job per iteration."""

from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple, TypeVar

import numpy as np

from scoremill.errors import ConvergenceError

Name = TypeVar("Name", bound=Hashable)

MAX_PASSES = 100
# Stop after a step whose predicted relative loss decrease is below this. Such a step moves the point by about 1e-9.
_CONVERGENCE_TOLERANCE = 1e-18
# Relative loss increase that floating-point summation order alone can cause.
_LOSS_TOLERANCE = 1e-12


class LossDerivatives(NamedTuple):
    """The loss, gradient and Hessian at one point."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def minimise(
    initial: Mapping[Name, np.ndarray],
    evaluate: Callable[[dict[Name, np.ndarray]], Mapping[Name, LossDerivatives]],
) -> dict[Name, tuple[np.ndarray, LossDerivatives]]:
    """Return each problem's minimiser and its last evaluated loss and derivatives.

    Uses backtracking: a step that increases the loss is halved until it no longer does.
    """
    pending = dict(initial)
    accepted = {}
    converged = {}
    for _ in range(MAX_PASSES):
        if not pending:
            break
        for name, derivatives in evaluate(dict(pending)).items():
            point = pending.pop(name)
            last_point, last_loss = accepted.get(name, (point, np.inf))
            if not derivatives.loss <= last_loss * (1 + _LOSS_TOLERANCE):
                pending[name] = (last_point + point) / 2
                continue
            step = _newton_step(derivatives)
            if derivatives.gradient @ step <= _CONVERGENCE_TOLERANCE * derivatives.loss:
                converged[name] = point - step, derivatives
            else:
                accepted[name], pending[name] = (point, derivatives.loss), point - step
    if pending:
        raise ConvergenceError(
            f"{len(pending)} fits did not converge in {MAX_PASSES} passes; try a larger penalty"
        )
    return converged


def _newton_step(derivs: LossDerivatives) -> np.ndarray:
    """Solve for the Newton step with diagonal scaling and least squares, to handle badly scaled or collinear inputs."""
    scale = np.sqrt(np.diag(derivs.hessian))
    scale[scale == 0] = 1.0
    return (
        np.linalg.lstsq(
            derivs.hessian / np.outer(scale, scale), derivs.gradient / scale, rcond=None
        )[0]
        / scale
    )
