"""Support vector regression and classification with a Gaussian (RBF) kernel, in time linear in the row count.

An exact kernel machine compares all pairs of rows. Here the decision function is spanned by a fixed number of landmark
rows (the Nystroem method of Williams and Seeger, 2001), while the loss is still computed over every row. Both losses
are sums of absolute values, so they are minimised by iteratively reweighted least squares (Groenen, Nalbantov and
Bioch, 2008). Each iteration aggregates one small weighted linear system per trial across the cluster.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import numpy as np

from lintel.models.base import (
    ArrayModel,
    CrossValidationResult,
    Settings,
    SharedScanLearner,
    Trial,
)
from lintel.models.moments import Moments, compute_trial_moments
from lintel.models.training_set import Target, TrainingSet
from lintel.operators.ranking import sample_rows
from lintel.support.arrays import sum_over_partitions

# Spark conf keys that override a search's landmark count and iteration limit.
SPARK_CONF_KEYS = {
    "landmarks": "spark.lintel.kernelLandmarks",
    "max_passes": "spark.lintel.kernelPasses",
}

# Lower bound on the distance to a hinge point of the loss, which keeps the least-squares weights bounded.
_MIN_DISTANCE = 0.01
# Default `tolerance`: a fit stops when an iteration's relative improvement in the objective is below this value.
_TOLERANCE = 0.002
_JITTER = 1e-8
# Rows per chunk of the basis matrix held in memory, and rows per strip computed at once to fit in the CPU cache.
_ROWS_PER_STEP, _ROWS_PER_STRIP = 4096, 64
# Rows per chunk of Taylor series coefficients held in memory.
_ROWS_PER_SERIES = 512
# Number of Taylor terms for exp(x), and the largest |x| for which they are accurate to rounding error.
_SERIES_TERMS, _SERIES_REACH = 13, 0.5
# Maximum increase in the exponent for which a kernel value that was too small to compute remains negligible.
_MAX_INCREASE_FACTOR = 2.0


def _split_into_chunks(
    rows: np.ndarray, chunk_size: int = _ROWS_PER_STEP
) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // chunk_size + 1)


def _split_into_strips(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_PER_STRIP]
        for start in range(0, max(len(rows), 1), _ROWS_PER_STRIP)
    ]


@dataclass(frozen=True)
class KernelModel(ArrayModel):
    """RBF kernel model whose kernel is exp(-squared distance) on the scaled inputs `(features - centre) / width`."""

    centre: np.ndarray
    width: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.width

    @cached_property
    def _to_exponents(self) -> np.ndarray:
        """Matrix mapping `[scaled row, 1, squared norm]` to kernel exponents. The last (intercept) column is zero."""
        landmarks = self.scaled(self.landmarks)
        projection = np.zeros((landmarks.shape[1] + 2, len(landmarks) + 1))
        projection[:, :-1] = np.vstack(
            [2 * landmarks.T, -(landmarks**2).sum(axis=1), -np.ones(len(landmarks))]
        )
        return projection

    def basis(self, features: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between rows and landmarks, with a final column of ones for the intercept."""
        points = self.scaled(features)
        squared_norms = np.minimum((points**2).sum(axis=1), sys.float_info.max)
        augmented = np.column_stack([points, np.ones(len(points)), squared_norms])
        basis = np.empty((len(points), len(self.landmarks) + 1))
        for strip, exponents in zip(
            _split_into_strips(augmented), _split_into_strips(basis)
        ):
            np.matmul(strip, self._to_exponents, out=exponents)
            np.exp(exponents.clip(-60.0, 0.0, out=exponents), out=exponents)
        return basis

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.vstack(
            [self.basis(strip) @ self.weights for strip in _split_into_strips(features)]
        )

    @cached_property
    def _to_series(self) -> np.ndarray:
        """Tensor mapping a row's kernel values to Taylor coefficients, indexed by term, feature and output."""
        doubled_landmarks = 2 * self.scaled(self.landmarks)
        terms = np.stack(
            [
                doubled_landmarks**power / math.factorial(power)
                for power in range(_SERIES_TERMS)
            ],
            axis=1,
        )
        return terms[..., None] * self.weights[:-1, None, None, :]

    def swapped_scores(
        self, features: np.ndarray, replacements: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return scores per row and feature with only that feature taken from `replacements`, plus a validity mask.

        Shifting a feature multiplies each kernel value by a common factor and by exp(2 * shift * landmark coordinate).
        Expanding this as a Taylor series in the shift lets all features reuse the row's kernel values. Shifts outside
        the series' accurate range are marked invalid.
        """
        points = self.scaled(features)
        replacement_points = self.scaled(replacements)
        max_abs_coords = np.abs(self.scaled(self.landmarks)).max(axis=0, initial=0.0)
        shifts, log_factors = replacement_points - points, (
            points - replacement_points
        ) * (points + replacement_points)
        is_valid = (2 * np.abs(shifts) * max_abs_coords <= _SERIES_REACH) & (
            np.abs(log_factors) <= _MAX_INCREASE_FACTOR
        )
        shifts, log_factors = (
            np.where(is_valid, values, 0.0)[..., None]
            for values in (shifts, log_factors)
        )
        series_sums = []
        for chunk, chunk_shifts in zip(
            _split_into_chunks(features, _ROWS_PER_SERIES),
            _split_into_chunks(shifts, _ROWS_PER_SERIES),
        ):
            coefficients = np.tensordot(
                self.basis(chunk)[:, :-1], self._to_series, axes=1
            )
            series_sums.append(
                np.polynomial.polynomial.polyval(
                    chunk_shifts, coefficients.swapaxes(0, 1), tensor=False
                )
            )
        return (
            np.exp(log_factors) * np.concatenate(series_sums) + self.weights[-1],
            is_valid,
        )


class KernelLearner(SharedScanLearner):
    """Minimises `C` times the loss plus half the squared kernel norm, on features standardised within each trial.

    Price regression uses the `epsilon`-insensitive loss. Tier classification uses the one-vs-rest hinge loss.
    """

    def compare(
        self, data: TrainingSet, candidates: Sequence[Settings], folds: int
    ) -> CrossValidationResult:
        conf_values = {
            name: data.rows.sparkSession.conf.get(conf_key, None)
            for name, conf_key in SPARK_CONF_KEYS.items()
        }
        overrides = {
            name: int(value) for name, value in conf_values.items() if value is not None
        }
        return super().compare(
            data, [settings | overrides for settings in candidates], folds
        )

    def fit_trials(
        self, data: TrainingSet, trials: Sequence[Trial], folds: int
    ) -> list[KernelModel]:
        # Oversample landmarks by 2x so that enough remain after excluding any held-out fold.
        pool_size = 2 * max(trial.settings["landmarks"] for trial in trials)
        pool = sample_rows(data.rows, pool_size, "landmarks").collect()
        models = []
        for trial, moments in zip(trials, compute_trial_moments(data, trials, folds)):
            eligible_landmarks = [
                row.features for row in pool if row.draw % folds != trial.held_out
            ]
            models.append(
                _init_model(
                    eligible_landmarks[: trial.settings["landmarks"]],
                    moments,
                    trial,
                    data.target,
                )
            )

        objectives = dict.fromkeys(range(len(trials)), np.inf)
        with data.turns.long:
            for _ in range(max(trial.settings["max_passes"] for trial in trials)):
                active_indices = list(objectives)
                systems = _build_weighted_systems(
                    data,
                    [(trials[index], models[index]) for index in active_indices],
                    folds,
                )
                for index, system in zip(active_indices, systems):
                    previous_objective = objectives.pop(index)
                    models[index], objective = _update_model(
                        models[index], system, trials[index].settings["C"]
                    )
                    if (
                        objective
                        < (1 - trials[index].settings.get("tolerance", _TOLERANCE))
                        * previous_objective
                    ):
                        objectives[index] = objective
                if not objectives:
                    break
        return models


def _init_model(
    landmarks: list[list[float]], moments: Moments, trial: Trial, target: Target
) -> KernelModel:
    mean = moments.mean[:-1]
    std = moments.deviation[:-1]
    # Standardised features have variance 1, or 0 if constant, so "scale" reduces to counting non-constant features.
    inverse_gamma = (
        max(moments.varies[:-1].sum(), 1)
        if trial.settings["gamma"] == "scale"
        else len(mean)
    )
    weights = np.zeros((len(landmarks) + 1, target.outputs))
    weights[-1] = 0.0 if target.classes else moments.mean[-1]
    return KernelModel(
        mean,
        std * np.sqrt(inverse_gamma),
        np.reshape(landmarks, (-1, len(mean))),
        weights,
    )


def _quadratic_upper_bound(
    scores: np.ndarray, labels: np.ndarray, epsilon: float | None
) -> tuple[np.ndarray, ...]:
    """Return, per row and output, the loss and the curvature and negated linear term of its quadratic upper bound."""
    if epsilon is None:
        sign = np.where(labels[:, None] == np.arange(scores.shape[1]), 1.0, -1.0)
        loss, hinge_points, linear_term = (
            np.maximum(1 - sign * scores, 0),
            [sign],
            sign / 2,
        )
    else:
        target = labels[:, None]
        loss, hinge_points, linear_term = (
            np.maximum(np.abs(scores - target) - epsilon, 0),
            [target - epsilon, target + epsilon],
            0.0,
        )
    curvatures = [
        0.5 / np.maximum(np.abs(scores - point), _MIN_DISTANCE)
        for point in hinge_points
    ]
    return (
        loss,
        sum(curvatures),
        linear_term
        + sum(curvature * point for curvature, point in zip(curvatures, hinge_points)),
    )


def _accumulate_systems(
    features: np.ndarray,
    labels: np.ndarray,
    fits: list[tuple[Trial, KernelModel]],
    systems: list[np.ndarray],
    scratch: np.ndarray,
) -> None:
    """Accumulate a chunk of rows into the linear systems of fits that share a basis.

    Identical curvatures, as in the first iteration, reuse one Gram matrix. `scratch` holds the basis and Gram matrix to
    avoid reallocating them for every chunk. The basis is reweighted in place for each curvature in turn.
    """
    basis_model = fits[0][1]
    basis_size = len(fits[0][1].weights)
    gram, basis = np.split(
        scratch[: (basis_size + len(features)) * basis_size].reshape(-1, basis_size),
        [basis_size],
    )
    weights = np.hstack([model.weights for _, model in fits])
    scores = []
    for strip, strip_basis in zip(
        _split_into_strips(features), _split_into_strips(basis)
    ):
        strip_basis[:] = basis_model.basis(strip)
        scores.append(strip_basis @ weights)
    scores_by_fit = zip(fits, np.hsplit(np.vstack(scores), len(fits)))
    bounds = [
        _quadratic_upper_bound(fit_scores, labels, trial.settings.get("epsilon"))
        for (trial, _), fit_scores in scores_by_fit
    ]
    losses, curvatures, linear_terms = (np.hstack(part).T for part in zip(*bounds))
    matrices_by_curvature = defaultdict(list)
    for system_row, loss, curvature, rhs in zip(
        chain(*systems), losses, curvatures, linear_terms @ basis
    ):
        system_row[: 1 + basis_size] += np.r_[loss.sum(), rhs]
        matrices_by_curvature[curvature.tobytes()].append(system_row[1 + basis_size :])
    is_upper = ~np.tri(basis_size, k=-1, dtype=bool)
    applied_curvature = 1.0
    for curvature, matrices in zip(
        map(np.frombuffer, matrices_by_curvature), matrices_by_curvature.values()
    ):
        basis *= np.sqrt(curvature / applied_curvature)[:, None]
        gram_upper = np.matmul(basis.T, basis, out=gram)[is_upper]
        applied_curvature = curvature
        for matrix in matrices:
            matrix += gram_upper


def _build_weighted_systems(
    data: TrainingSet, fits: list[tuple[Trial, KernelModel]], folds: int
) -> list[np.ndarray]:
    """Return each fit's normal equations, packed as one row per output: loss, right-hand side, upper triangle."""
    basis_sizes = [len(model.weights) for _, model in fits]
    packed_lengths = [1 + size + size * (size + 1) // 2 for size in basis_sizes]
    num_outputs = data.target.outputs
    offsets = np.cumsum(packed_lengths)[:-1]
    # Group fits that differ only in their loss or `C`, since they share the same training rows and basis.
    fit_groups = defaultdict(list)
    for index, (trial, _) in enumerate(fits):
        fit_groups[trial.held_out, trial.settings["gamma"], basis_sizes[index]].append(
            index
        )

    def aggregate_partition(batches):
        totals = np.zeros((num_outputs, sum(packed_lengths)))
        systems = np.split(totals, offsets, axis=1)
        scratch = np.empty((max(basis_sizes) + _ROWS_PER_STEP) * max(basis_sizes))
        for batch in batches:
            for (held_out, *_), fit_indices in fit_groups.items():
                group_fits = [fits[index] for index in fit_indices]
                group_systems = [systems[index] for index in fit_indices]
                for row_indices in _split_into_chunks(
                    np.flatnonzero(batch["draw"] % folds != held_out)
                ):
                    _accumulate_systems(
                        batch["features"][row_indices],
                        batch["label"][row_indices],
                        group_fits,
                        group_systems,
                        scratch,
                    )
        return totals

    return np.split(
        sum_over_partitions(data.rows, aggregate_partition, data.partitions).reshape(
            num_outputs, -1
        ),
        offsets,
        axis=1,
    )


def _update_model(
    model: KernelModel, system: np.ndarray, cost: float
) -> tuple[KernelModel, float]:
    """Minimise the quadratic upper bound and return the updated model with the objective value before the update."""
    basis_size = len(model.weights)
    penalty = np.zeros((basis_size, basis_size))
    penalty[:-1, :-1] = model.basis(model.landmarks)[:, :-1]
    objective = cost * system[:, 0].sum() + 0.5 * np.sum(
        model.weights * (penalty @ model.weights)
    )
    weights = []
    for row in system:
        matrix = np.zeros((basis_size, basis_size))
        matrix[np.triu_indices(basis_size)] = row[1 + basis_size :]
        matrix += np.triu(matrix, 1).T + penalty / cost
        # Duplicate listings can produce identical landmarks, so add diagonal jitter to keep the matrix non-singular.
        weights.append(
            np.linalg.solve(
                matrix + _JITTER * np.diag(1 + np.diag(matrix)), row[1 : 1 + basis_size]
            )
        )
    return replace(model, weights=np.column_stack(weights)), objective
