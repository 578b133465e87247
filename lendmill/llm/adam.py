"""Adam optimizer (Kingma and Ba, 2015) for models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

# Decay rates for the moving averages of the gradient and squared gradient (beta1 and beta2).
MOMENTUM, SCALE_MOMENTUM = 0.9, 0.99


class Adam:
    """Updates the parameter arrays ``parts`` in place. The learning ``rate`` decays linearly to 0 over ``steps``."""

    def __init__(self, parts: Sequence[np.ndarray], steps: int, rate: float) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parts
        ]
        self._strides = (
            rate
            * (1 - (step - 1) / steps)
            * (1 - SCALE_MOMENTUM**step) ** 0.5
            / (1 - MOMENTUM**step)
            for step in range(1, steps + 1)
        )

    def step(self, grads: Iterable[np.ndarray]) -> None:
        """Apply one optimization step, given a gradient for each parameter array."""
        step_size = next(self._strides)
        for (param, exp_avg, exp_avg_sq), grad in zip(self._state, grads):
            exp_avg += (1 - MOMENTUM) * (grad - exp_avg)
            exp_avg_sq += (1 - SCALE_MOMENTUM) * (np.square(grad) - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
