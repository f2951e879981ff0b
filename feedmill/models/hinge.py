"""Distributed hinge loss minimization over the full dataset in a few Spark passes.

Every SVM objective is half a squared norm plus a sum of hinge losses. Following Chapelle (2007), the
hinges are smoothed and the primal is minimized with Newton's method: executors aggregate the gradient
and the Hessian, whose size depends only on the basis. The smoothing width is reduced until its effect
is negligible. Multiple optimization problems share each pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from feedmill.models.kernels import NystromBasis
from feedmill.models.passes import RowMatrices

# Training continues at least until the relative optimality gap falls below this value.
OBJECTIVE_GAP = 0.001

# Line search: the fractions of a proposed step at which each pass evaluates the loss. The last is a zero step.
_STEP_FRACTIONS = np.r_[0.5 ** np.arange(0, 4, 0.5), 0.25 ** np.arange(2, 10), 0.0]
_WIDTH_SHRINK_FACTOR = 4

# If the accepted fraction is below this, the Hessian at the full step is unreliable, so the next pass recomputes it.
_MIN_TRUSTED_STEP_FRACTION = 0.05


class ConvergenceError(RuntimeError):
    """Raised when training does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class HingeLoss:
    """``cost * sum(max(0, u)) + bias_price * b + margin_price * m`` for a decision function f with bias b.

    With a ``positive`` class, u = m - y * f, where y = 1 for that class and -1 otherwise. Without one, the
    label is a regression target and each row has two hinges, u = m +/- (label - f). The margin m is learned
    if ``margin_price`` is set and fixed otherwise. ``tolerance`` bounds each row's violation of its
    optimality condition by bounding the smoothing width.
    """

    basis: NystromBasis
    cost: float
    margin: float
    positive: float | None = None
    bias_price: float = 0.0
    margin_price: float | None = None
    tolerance: float | None = None

    def measure(
        self, design: np.ndarray, labels: np.ndarray, trial: _TrialStep
    ) -> np.ndarray:
        """Compute the smoothed loss, smoothing error and gradient per step fraction, and the full-step Hessian."""
        start_and_step = np.column_stack([trial.start, trial.step])
        decisions = design @ start_and_step[:-2] + start_and_step[-2]
        if self.positive is None:
            row_indices = np.tile(np.arange(len(labels)), 2)
            sign = np.repeat([1.0, -1.0], len(labels))
        else:
            row_indices = np.arange(len(labels))
            sign = np.where(labels == self.positive, 1.0, -1.0)
        start, delta = (start_and_step[-1] - sign[:, None] * decisions[row_indices]).T
        start = start + sign * labels[row_indices] if self.positive is None else start

        violations = start + _STEP_FRACTIONS[:, None] * delta
        width = trial.next_width
        losses = np.maximum(violations, 0).sum(axis=1) + _smoothing_error(
            violations, trial.width
        )
        slopes = np.clip((violations + width) / (2 * width), 0, 1)
        decision_grads = (
            (-sign * slopes).reshape(len(violations), -1, len(labels)).sum(axis=1)
        )
        gradients = np.column_stack(
            [decision_grads @ design, decision_grads.sum(axis=1), slopes.sum(axis=1)]
        )

        # Rows that cross the entire smoothed region also add curvature, which keeps the next step from overshooting.
        secant_curvature = (
            np.abs(slopes[0] - slopes[-1]) // 1 / np.maximum(np.abs(delta), width)
        )
        curvature = np.where(
            np.abs(violations[0]) < width, 1 / (2 * width), secant_curvature
        )
        has_curvature = curvature > 0
        hessian_factor = np.column_stack(
            [
                design[row_indices[has_curvature]],
                np.ones(has_curvature.sum()),
                -sign[has_curvature],
            ]
        )
        hessian_factor *= np.sqrt(curvature[has_curvature, None])
        return self.cost * np.concatenate(
            [
                losses,
                _smoothing_error(violations, width),
                gradients.ravel(),
                (hessian_factor.T @ hessian_factor).ravel(),
            ]
        )


@dataclass(frozen=True)
class _TrialStep:
    start: np.ndarray
    step: np.ndarray
    width: float
    next_width: float


def minimize_hinge_losses(
    matrices: RowMatrices, losses: Sequence[HingeLoss], width: float, max_passes: int
) -> list[np.ndarray]:
    """Minimize each loss and return its landmark coefficients, followed by the bias and the margin.

    Each row holds the features, then the label. ``width`` is the initial smoothing width, on the scale of the labels.
    """
    solvers = [_NewtonSolver(loss, width) for loss in losses]
    for _ in range(max_passes):
        active_solvers = [solver for solver in solvers if not solver.done]
        trials = [(solver.loss, solver.trial()) for solver in active_solvers]

        def evaluate_trials(
            matrix: np.ndarray, trials: list[tuple[HingeLoss, _TrialStep]] = trials
        ) -> np.ndarray:
            designs = {
                basis: basis(matrix[:, :-1])
                for basis in {loss.basis for loss, _ in trials}
            }
            return np.concatenate(
                [
                    loss.measure(designs[loss.basis], matrix[:, -1], trial)
                    for loss, trial in trials
                ]
            )

        totals = matrices.total(evaluate_trials)
        for solver in active_solvers:
            totals = solver.advance(totals)
        if all(solver.done for solver in active_solvers):
            return [solver.trial().start for solver in solvers]
    raise ConvergenceError(
        f"training did not reach its tolerance in {max_passes} passes"
    )


class _NewtonSolver:
    """Newton solver for one loss. The parameter vector holds the whitened weights, then the bias and the margin."""

    def __init__(self, loss: HingeLoss, width: float):
        self.loss, self.done = loss, False
        self._width = self._next_width = width
        whitening = loss.basis.whitening()
        self._expand = np.pad(whitening, (0, 2))
        self._expand[-2:, -2:] = np.eye(2)
        self._penalty = np.r_[np.ones(whitening.shape[1]), 0, 0]
        self._prices = np.r_[
            np.zeros(whitening.shape[1]), loss.bias_price, loss.margin_price or 0
        ]
        self._point = np.r_[np.zeros(whitening.shape[1] + 1), loss.margin]
        self._step = np.zeros_like(self._point)
        self._curvature = 0.0

    def trial(self) -> _TrialStep:
        return _TrialStep(
            self._expand @ self._point,
            self._expand @ self._step,
            self._width,
            self._next_width,
        )

    def advance(self, totals: np.ndarray) -> np.ndarray:
        """Run one iteration using this solver's slice of the aggregated totals, and return the remainder."""
        n_params = len(self._expand)
        n_steps = len(_STEP_FRACTIONS)
        losses, smoothing_errors, gradients, hessian, remainder = np.split(
            totals, np.cumsum([n_steps, n_steps, n_steps * n_params, n_params**2])
        )
        candidates = self._point + _STEP_FRACTIONS[:, None] * self._step
        objectives = (
            losses + candidates**2 @ self._penalty / 2 + candidates @ self._prices
        )
        best_index = objectives.argmin()
        self._point, self._width = candidates[best_index], self._next_width
        if _STEP_FRACTIONS[best_index] < _MIN_TRUSTED_STEP_FRACTION:
            self._step = np.zeros_like(self._point)
            return remainder
        gradient = (
            self._expand.T @ gradients.reshape(n_steps, n_params)[best_index]
            + self._penalty * self._point
            + self._prices
        )
        loss_hessian = (
            self._expand.T @ hessian.reshape(n_params, n_params) @ self._expand
        )
        # The Hessian was evaluated at the full step, so a partial step retains part of the previous estimate.
        self._curvature = (
            loss_hessian + (1 - _STEP_FRACTIONS[best_index]) * self._curvature
        )
        # Bias and margin are unregularized, so add light damping in case no row contributes curvature.
        hessian = self._curvature + np.diag(
            np.where(self._penalty > 0, 1, self.loss.cost / self._width / 100)
        )
        trainable = slice(None, -1 if self.loss.margin_price is None else None)
        self._step = np.zeros_like(self._point)
        self._step[trainable] = -np.linalg.solve(
            hessian[trainable, trainable], gradient[trainable]
        )
        expected_decrease = -gradient @ self._step / 2
        self._narrow_or_stop(
            expected_decrease,
            smoothing_errors[best_index],
            OBJECTIVE_GAP * max(abs(objectives[best_index]), 1e-6),
        )
        return remainder

    def _narrow_or_stop(
        self, expected_decrease: float, smoothing_error: float, max_gap: float
    ) -> None:
        is_solved = expected_decrease <= smoothing_error + max_gap * 1e-6
        meets_tolerance = self.loss.tolerance is None or (
            is_solved and self._width <= self.loss.tolerance
        )
        self.done = meets_tolerance and expected_decrease + smoothing_error <= max_gap
        if is_solved and (smoothing_error > max_gap / 2 or not meets_tolerance):
            self._next_width = self._width / _WIDTH_SHRINK_FACTOR


def _smoothing_error(violations: np.ndarray, width: float) -> np.ndarray:
    """Return the total loss added by replacing each hinge with a quadratic within ``width`` of its kink."""
    overlap = np.maximum(width - np.abs(violations), 0)
    return (overlap * overlap).sum(axis=-1) / (4 * width)
