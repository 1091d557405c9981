"""In-place Adam optimizer update (Kingma and Ba, 2015).

The moments are stored as unnormalized decayed sums. Their normalization is folded into the
step size, which saves two passes over the parameters on every step.
"""

import numpy as np

_BETA1 = np.array(0.9, np.float32)
_BETA2 = np.array(0.999, np.float32)
_EPSILON = np.array(1e-7 / np.sqrt(1 - _BETA2), np.float32)


def compute_step_sizes(step_numbers: np.ndarray, learning_rate: float) -> np.ndarray:
    """Return the bias-corrected step size for each 1-based step number."""
    first_moment_weight = (1 - _BETA1**step_numbers) / (1 - _BETA1)
    second_moment_weight = (1 - _BETA2**step_numbers) / (1 - _BETA2)
    return (learning_rate * np.sqrt(second_moment_weight) / first_moment_weight).astype(
        np.float32
    )


def update(
    parameters: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    gradient: np.ndarray,
    step_size: np.ndarray,
) -> None:
    """Apply one Adam step in place. ``gradient`` is used as scratch space and is overwritten."""
    first_moment *= _BETA1
    first_moment += gradient
    second_moment *= _BETA2
    second_moment += np.square(gradient, gradient)
    step = np.sqrt(second_moment, gradient)
    step += _EPSILON
    np.divide(first_moment, step, step)
    step *= step_size
    parameters -= step
