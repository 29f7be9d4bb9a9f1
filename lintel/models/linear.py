"""OLS and ridge regression, solved in closed form from a single scan for any number of penalties and folds."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.literals import sql_double
from lintel.models.base import ArrayModel, SharedScanLearner, Trial
from lintel.models.moments import Moments, compute_trial_moments
from lintel.models.training_set import TrainingSet

# Singular values below this fraction of the largest indicate exact collinearity, such as rooms = beds + baths.
_COLLINEARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel(ArrayModel):
    """A linear model scored in the JVM. If fitted on no rows, it has no intercept and predicts null."""

    coefficients: np.ndarray
    intercept: float | None

    def scores(self, features: np.ndarray) -> np.ndarray:
        return (features @ self.coefficients + self.intercept)[:, None]

    def predict(self, df: DataFrame) -> DataFrame:
        terms = [
            f"features[{index}] * {sql_double(weight)}"
            for index, weight in enumerate(self.coefficients)
        ]
        return df.withColumn(
            "prediction", F.expr(" + ".join([*terms, sql_double(self.intercept)]))
        )

    def importances(self) -> np.ndarray:
        return np.abs(self.coefficients)


class LinearLearner(SharedScanLearner):
    """Minimises squared error plus an L2 penalty weighted by `alpha`. The intercept is never penalised."""

    def fit_trials(
        self, data: TrainingSet, trials: Sequence[Trial], folds: int
    ) -> list[LinearModel]:
        return [
            solve_normal_equations(moments, **trial.settings)
            for trial, moments in zip(
                trials, compute_trial_moments(data, trials, folds)
            )
        ]


def solve_normal_equations(
    moments: Moments,
    alpha: float = 0.0,
    intercept: bool = True,
    omit: Sequence[int] = (),
) -> LinearModel:
    """Solve the normal equations. Constant features, and those whose index is in `omit`, get a coefficient of 0."""
    gram = moments.centred if intercept else moments.products
    coefficients = np.zeros(len(gram) - 1)
    active = np.setdiff1d(np.flatnonzero(np.diag(gram)[:-1]), omit)
    if active.size:
        lhs = gram[np.ix_(active, active)] + alpha * np.eye(active.size)
        # Outliers make feature scales differ by factors of millions; scaling to a unit diagonal keeps the solve stable.
        scale = 1 / np.sqrt(np.diag(lhs))
        scaled_lhs = lhs * np.outer(scale, scale)
        scaled_rhs = gram[active, -1] * scale
        coefficients[active] = (
            np.linalg.lstsq(scaled_lhs, scaled_rhs, rcond=_COLLINEARITY_TOLERANCE)[0]
            * scale
        )
    return LinearModel(
        coefficients,
        moments.mean[-1] - moments.mean[:-1] @ coefficients if intercept else 0.0,
    )
