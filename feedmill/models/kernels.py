"""Kernel functions and the Nystrom landmark basis used by kernel models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KERNELS = ("linear", "poly", "rbf", "sigmoid")


@dataclass(frozen=True, eq=False)
class NystromBasis:
    """Maps rows to their kernel values against fixed landmarks (the Nystrom method; Williams and Seeger, 2001).

    An exact kernel machine evaluates the kernel on all pairs of rows. In this basis it is a linear model of fixed
    dimension, so training takes one pass per iteration regardless of the row count. The linear kernel is exact.
    """

    kernel: str
    gamma: float
    coef0: float
    degree: int
    landmarks: np.ndarray

    def __call__(self, features: np.ndarray, repeatable: bool = False) -> np.ndarray:
        """Compute the kernel matrix. With ``repeatable``, a row's values are bitwise identical at any batch position."""
        values = (
            np.einsum("ij,kj->ik", features, self.landmarks)
            if repeatable
            else features @ self.landmarks.T
        )
        if self.kernel == "linear":
            return values
        if self.kernel == "rbf":
            values *= 2 * self.gamma
            values -= self.gamma * (features**2).sum(axis=1)[:, None]
            values -= self.gamma * (self.landmarks**2).sum(axis=1)
            return np.exp(values, out=values)
        values *= self.gamma
        values += self.coef0
        if self.kernel == "sigmoid":
            return np.tanh(values, out=values)
        power = values.copy()
        for _ in range(self.degree - 1):
            power *= values
        return power

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps whitened weights, whose L2 norm is the model's norm, to landmark coefficients.

        Eigenvectors with negative or near-zero eigenvalues are dropped, which also makes the sigmoid kernel usable.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self(self.landmarks))
        is_positive = eigenvalues > max(eigenvalues.max() * 1e-8, 0)
        return eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])
