"""Online logistic regression with FTRL-Proximal (McMahan et al., "Ad Click Prediction", 2013)."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# A sparse training example: (feature indices, feature values, label).
Example = tuple[np.ndarray, np.ndarray, int]


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that cannot overflow."""
    return np.exp(-np.logaddexp(0.0, -margin))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with the per-coordinate learning rate ``alpha / (beta + sqrt(n))``.

    The optimizer *state* has two rows: ``z``, the accumulated adjusted gradients, and ``n``, the sum of squared
    gradients. Its last column is the bias, which is exempt from the L1 penalty. Any other weight stays exactly 0 until
    ``abs(z)`` exceeds ``l1`` times the number of epochs started.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 5

    def learn(
        self, state: np.ndarray, epoch: int, examples: Iterable[Example]
    ) -> np.ndarray:
        """Train for one epoch (1-based) and return the new state. Examples are streamed one at a time."""
        z, n = state = state.copy()
        for indices, values, label in examples:
            active = np.append(indices, -1)
            features = np.append(values, 1.0)
            n_old = n[active]
            weights = self.weights(state[:, active], epoch)
            gradient = (sigmoid(weights @ features) - label) * features
            n[active] = n_new = n_old + gradient**2
            z[active] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )
        return state

    def weights(self, state: np.ndarray, epoch: int) -> np.ndarray:
        """Compute the model weights from the state during or after ``epoch``, with the bias last."""
        z, n = state
        thresholded_z = z - z.clip(-epoch * self.l1, epoch * self.l1)
        thresholded_z[-1] = z[-1]
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
