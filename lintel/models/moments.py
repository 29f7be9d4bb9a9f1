"""Per-fold Gram matrices of the features and label: sufficient statistics for standardisation and least squares."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lintel.models.base import Trial
from lintel.models.training_set import TrainingSet

# A variance below this fraction of the mean square is floating-point noise, so the column is treated as constant.
_CONSTANT_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Row count, means and uncentred Gram matrix of the columns (features..., label)."""

    size: float
    mean: np.ndarray
    products: np.ndarray

    @property
    def centred(self) -> np.ndarray:
        """The mean-centred Gram matrix, with entries of exactly zero for constant columns."""
        centred = self.products - self.size * np.outer(self.mean, self.mean)
        has_variance = np.diag(centred) > _CONSTANT_TOLERANCE * np.diag(self.products)
        return centred * np.outer(has_variance, has_variance)

    @property
    def varies(self) -> np.ndarray:
        return np.diag(self.centred) > 0

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, with 1 substituted for constant columns."""
        return np.where(
            self.varies, np.sqrt(np.diag(self.centred) / max(self.size, 1)), 1.0
        )


def compute_trial_moments(
    data: TrainingSet, trials: Sequence[Trial], folds: int
) -> list[Moments]:
    """Return the moments of each trial's training rows, excluding its held-out fold."""
    fold_grams = data.fold_products(folds)
    trial_grams = [
        fold_grams[np.arange(folds) != trial.held_out].sum(axis=0) for trial in trials
    ]
    return [
        Moments(gram[0, 0], gram[0, 1:] / max(gram[0, 0], 1), gram[1:, 1:])
        for gram in trial_grams
    ]
