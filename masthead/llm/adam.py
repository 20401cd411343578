"""The Adam optimizer (Kingma and Ba, 2015), for small networks trained in NumPy."""

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Optimizer that updates a set of named weights in place."""

    def __init__(
        self, weights: Weights, beta1: float = 0.9, beta2: float = 0.99
    ) -> None:
        self._weights = weights
        self._decay = beta1
        self._square_decay = beta2
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected Adam update, with a step size of about ``learning_rate``."""
        self._steps += 1
        for name, gradient in gradients.items():
            mean = self._means[name]
            mean_square = self._squares[name]
            mean += (1 - self._decay) * (gradient - mean)
            mean_square += (1 - self._square_decay) * (gradient**2 - mean_square)
            scale = np.sqrt(mean_square / (1 - self._square_decay**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * mean / (1 - self._decay**self._steps) / scale
            )
