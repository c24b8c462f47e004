"""Gradient descent shared by linear and logistic regression."""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

# Maps the 1-based iteration number and the coefficients to the mean gradient of the loss, or to
# None if that iteration has no rows. The intercept is the last coefficient.
Gradient = Callable[[int, np.ndarray], np.ndarray | None]


@dataclass(frozen=True)
class GradientDescent:
    """Gradient descent with an L2 penalty and a step size that decays as ``step / sqrt(t)``.

    Weights start at 0. The intercept, if enabled, starts at 1 and is penalised like a weight.
    From the second iteration on, the descent stops once the L2 norm of an update is less than
    ``tolerance * max(norm(new_coefficients), 1)``.
    """

    iterations: int
    step: float = 1.0
    reg: float = 0.1
    intercept: bool = True
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        if self.iterations < 1 or self.step <= 0 or self.reg < 0:
            raise ValueError(
                f"iterations and step must be positive and reg not negative: {self}"
            )

    def start(self, width: int) -> np.ndarray:
        """Return the initial coefficients."""
        return np.append(np.zeros(width), float(self.intercept))

    def path(
        self, gradient_fn: Gradient, initial: np.ndarray, done: int = 0
    ) -> list[np.ndarray]:
        """Return the coefficients after each update, resuming after ``done`` iterations."""
        history, coefficients = [], initial
        with np.errstate(all="ignore"):
            for t in range(done + 1, done + self.iterations + 1):
                gradient = gradient_fn(t, coefficients)
                if gradient is None:
                    continue
                update = self.step / math.sqrt(t) * (gradient + self.reg * coefficients)
                if not self.intercept:
                    update[-1] = 0.0
                coefficients = coefficients - update
                history.append(coefficients)
                threshold = self.tolerance * max(math.hypot(*coefficients), 1.0)
                if t >= 2 and math.hypot(*update) < threshold:
                    break
        return history


class LookAhead:
    """A caching ``Gradient`` for smooth losses that avoids a data scan on most iterations.

    Each call to ``compute_derivatives`` makes one pass over the data and returns the gradient and
    Hessian at several coefficient vectors (anchors). Anchors are chosen by simulating upcoming
    descent steps with the cached derivatives. An iteration within ``_NEAR`` of an anchor uses a
    first-order approximation of the gradient, whose error is quadratic in that distance. Any other
    iteration triggers a new pass, so a poor forecast affects runtime but not accuracy.
    """

    _NEAR = 1e-6
    _HORIZON = 32

    def __init__(
        self,
        descent: GradientDescent,
        compute_derivatives: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        margin_norms: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        """``margin_norms`` maps each row of coefficient deltas to the size of the margin change."""
        self._forecast = replace(
            descent, iterations=min(descent.iterations, self._HORIZON)
        )
        self._measure = compute_derivatives
        self._lengths = margin_norms
        self._measured: deque[tuple[np.ndarray, ...]] = deque(maxlen=16 * self._HORIZON)

    def __call__(self, t: int, coefficients: np.ndarray) -> np.ndarray:
        forecast = []
        if self._measured:
            distance, gradient = self._tangent(coefficients)
            if distance <= self._NEAR:
                return gradient
            forecast = self._forecast.path(
                lambda _, x: self._tangent(x)[1], coefficients, t - 1
            )
        anchors = np.array([coefficients, *forecast])
        gradients, hessians = self._measure(anchors)
        self._measured.extend(zip(anchors, gradients, hessians))
        return gradients[0]

    def _tangent(self, coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the distance to the nearest anchor and the gradient extrapolated from it."""
        anchors = np.array([anchor for anchor, *_ in self._measured])
        distances = np.nan_to_num(self._lengths(coefficients - anchors), nan=math.inf)
        anchor, gradient, hessian = self._measured[distances.argmin()]
        estimate = gradient + hessian @ (coefficients - anchor)
        return distances.min() if np.isfinite(estimate).all() else math.inf, estimate
