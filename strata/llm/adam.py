"""Gradient steps for the classifiers that are trained in numpy."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam steps over a dictionary of parameter arrays, changed in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.means = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.squares = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            mean, square = self.means[name], self.squares[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
            self.parameters[name] -= (scale * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
