"""Adam optimizer for the small models that are trained on bounded samples."""

from collections.abc import Callable, Sequence

import numpy as np

_FIRST_DECAY, _SECOND_DECAY = 0.9, 0.99


def minimize(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - _SECOND_DECAY**step)
            / (1 - _FIRST_DECAY**step)
        )
        for weight, gradient, first_moment, second_moment in zip(
            weights, gradient_fn(), first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _FIRST_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SECOND_DECAY) * (gradient * gradient - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
