"""A ReLU multilayer perceptron trained by parameter averaging, since MLlib has no MLP regressor.

In each Spark job, every partition runs a fixed number of Adam steps on its local rows and copy of the network, and the
copies are then averaged (local SGD: McMahan et al., 2017). Large partitions are split into portions, and each job
trains on the next one. The same job evaluates the network it started from on a 10% validation split.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.draws import SEED, random_sort_key
from lintel.models.base import ArrayModel, SharedScanLearner, Trial
from lintel.models.moments import Moments, compute_trial_moments
from lintel.models.training_set import TrainingSet
from lintel.support.arrays import (
    ColumnBatch,
    iter_column_batches,
    buffer_outputs,
    sum_over_partitions,
)

# Local Adam steps between averaging rounds, regardless of table size.
STEPS_PER_JOB = 100
# Stop early after a full epoch, and at least this many jobs, without this relative improvement in validation loss.
_PATIENCE, _TOLERANCE = 2, 0.002
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
# Portion ID reserved for the validation split.
_VALIDATION_PORTION = -1
# Rows scored per chunk, chosen so that the activations fit in the CPU cache.
_ROWS_PER_STRIP = 256


def _unpack_layers(parameters: np.ndarray, widths: np.ndarray) -> list[np.ndarray]:
    """Return per-layer views of a flat parameter vector, each with one weight row per input and a final bias row."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(widths)]
    flat_layers = np.split(
        parameters, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
    )
    return [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]


def _forward_pass(inputs: np.ndarray, layers: list[np.ndarray]) -> list[np.ndarray]:
    activations = [inputs]
    for layer in layers:
        pre_activation = activations[-1] @ layer[:-1]
        pre_activation += layer[-1]
        activations.append(
            pre_activation
            if layer is layers[-1]
            else np.maximum(pre_activation, 0, out=pre_activation)
        )
    return activations


def _loss_and_gradient(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the summed loss (half squared error for one output, else log loss) and its gradient w.r.t. the scores."""
    if scores.shape[1] == 1:
        error = scores - labels[:, None]
        return 0.5 * np.sum(error * error), error
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    probabilities = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    one_hot = labels[:, None] == np.arange(scores.shape[1])
    return -np.log(probabilities[one_hot] + 1e-30).sum(), probabilities - one_hot


@dataclass(frozen=True)
class NeuralModel(ArrayModel):
    """A fitted network: input standardisation, layer widths from input to output, and a flat parameter vector."""

    centre: np.ndarray
    deviation: np.ndarray
    widths: np.ndarray
    parameters: np.ndarray

    def standardized(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.deviation

    def scores(self, features: np.ndarray) -> np.ndarray:
        layers = _unpack_layers(self.parameters, self.widths)
        chunks = np.array_split(features, len(features) // _ROWS_PER_STRIP + 1)
        return np.vstack(
            [_forward_pass(self.standardized(chunk), layers)[-1] for chunk in chunks]
        )

    def mixed_scores(
        self, rows: np.ndarray, background: np.ndarray, masks: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each row's scores per mask and background row, taking features outside the mask from the background.

        The first layer is additive over features, so the background contribution is computed only once.
        """
        first_layer, *remaining_layers = _unpack_layers(self.parameters, self.widths)
        background_term = (
            ~masks[:, None, :] * self.standardized(background)
        ) @ first_layer[:-1] + first_layer[-1]
        pre_activation = np.empty_like(background_term)
        for row in self.standardized(rows):
            np.add(
                background_term,
                ((masks * row) @ first_layer[:-1])[:, None, :],
                out=pre_activation,
            )
            activation = (
                np.maximum(pre_activation, 0, out=pre_activation)
                if remaining_layers
                else pre_activation
            )
            yield _forward_pass(
                activation.reshape(-1, first_layer.shape[1]), remaining_layers
            )[-1].reshape(*background_term.shape[:2], self.widths[-1])


@dataclass
class _Training:
    """Training state of one trial. The rows of `state` are the parameters and Adam's two moment estimates."""

    trial: Trial
    best: NeuralModel
    state: np.ndarray
    jobs_per_pass: float
    jobs: int = 0
    best_loss: float = math.inf
    stale_jobs: int = 0

    @classmethod
    def start(cls, trial: Trial, moments: Moments, data: TrainingSet) -> "_Training":
        widths = np.array(
            [len(data.features), *trial.settings["hidden_layers"], data.target.outputs]
        )
        state = np.zeros(
            (3, sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths)))
        )
        *hidden_layers, output_layer = _unpack_layers(state[0], widths)
        rng = np.random.default_rng(SEED)
        for layer in hidden_layers:
            layer[:-1] = rng.uniform(-1, 1, layer[:-1].shape) * math.sqrt(
                6 / sum(layer.shape)
            )
        output_layer[-1] = 0.0 if data.target.classes else moments.mean[-1]
        steps_per_epoch = max(
            moments.size / data.partitions / trial.settings["batch_size"], 1
        )
        model = NeuralModel(moments.mean[:-1], moments.deviation[:-1], widths, state[0])
        return cls(trial, model, state, steps_per_epoch / STEPS_PER_JOB)

    @property
    def current(self) -> NeuralModel:
        return replace(self.best, parameters=self.state[0])

    def descended(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the state after one job's Adam steps on these rows, reshuffling them whenever they are exhausted."""
        settings = self.trial.settings
        inputs = self.best.standardized(features)
        state = self.state.copy()
        parameters, first_moment, second_moment = state
        gradient = np.zeros_like(parameters)
        layers = _unpack_layers(parameters, self.best.widths)
        layer_grads = _unpack_layers(gradient, self.best.widths)
        rng = np.random.default_rng([SEED, self.jobs])
        n_samples = STEPS_PER_JOB * settings["batch_size"]
        indices = np.concatenate(
            [
                rng.permutation(len(labels))
                for _ in range(math.ceil(n_samples / len(labels)))
            ]
        )
        for step, batch in enumerate(
            indices[:n_samples].reshape(STEPS_PER_JOB, -1),
            self.jobs * STEPS_PER_JOB + 1,
        ):
            *activations, scores = _forward_pass(inputs[batch], layers)
            _, delta = _loss_and_gradient(scores, labels[batch])
            for activation, layer, layer_grad in zip(
                activations[::-1], layers[::-1], layer_grads[::-1]
            ):
                layer_grad[:-1] = activation.T @ delta + settings["alpha"] * layer[:-1]
                layer_grad[-1] = delta.sum(axis=0)
                if layer is not layers[0]:
                    delta = delta @ layer[:-1].T * (activation > 0)
            gradient /= settings["batch_size"]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            bias_correction = math.sqrt(1 - _SQUARE_DECAY**step) / (
                1 - _MEAN_DECAY**step
            )
            parameters -= (
                settings["learning_rate"]
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        return state

    def absorb(self, totals: np.ndarray) -> bool:
        """Track the validation loss of a job's starting network. Return True and apply its average if not finished."""
        val_loss, n_val, n_train = totals[:3]
        self.stale_jobs = (
            0
            if val_loss < (1 - _TOLERANCE) * self.best_loss or not n_val
            else self.stale_jobs + 1
        )
        if val_loss <= self.best_loss:
            self.best, self.best_loss = self.current, val_loss
        reached_max_epochs = (
            self.jobs >= self.trial.settings["max_passes"] * self.jobs_per_pass
        )
        if (
            not n_train
            or reached_max_epochs
            or self.stale_jobs >= max(_PATIENCE, self.jobs_per_pass)
        ):
            return False
        self.state, self.jobs = (
            totals[3:].reshape(self.state.shape) / n_train,
            self.jobs + 1,
        )
        return True


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_column_batches(batches):
        matrix = np.column_stack([batch["fold"], batch["label"], batch["features"]])
        for portion_id in np.unique(batch["portion"]).tolist():
            yield pa.record_batch(
                {
                    "portion": [portion_id],
                    "matrix": [matrix[batch["portion"] == portion_id].tobytes()],
                }
            )


@contextmanager
def _cache_packed_portions(
    data: TrainingSet, folds: int, portions: int
) -> Iterator[DataFrame]:
    """Cache each partition grouped by `portion`, so that a job reads only the rows it needs.

    Each `matrix` value holds the serialised fold, label and features of rows from one portion, in their original order.
    """
    is_validation = F.expr(f"draw div {folds} % 10 = 9")
    portion_id = F.when(is_validation, _VALIDATION_PORTION).otherwise(
        F.pmod(random_sort_key("portions", "listing_id"), portions)
    )
    helper_cols = {
        "portion": portion_id,
        "place": F.monotonically_increasing_id(),
        "fold": F.col("draw") % folds,
    }
    sorted_df = data.rows.withColumns(helper_cols).sortWithinPartitions(
        "portion", "place"
    )
    input_df = sorted_df.select("portion", "fold", "label", "features")
    packed_df = input_df.mapInArrow(
        lambda batches: buffer_outputs(_pack_batches(batches)),
        "portion long, matrix binary",
    )
    try:
        yield packed_df.persist()
    finally:
        packed_df.unpersist()


def _train_partition(
    blocks: Iterator[ColumnBatch], trainings: list[_Training], n_features: int
) -> np.ndarray:
    """Return each trial's validation loss, validation and training row counts, and local state weighted by the last."""
    totals = [np.zeros(3 + training.state.size) for training in trainings]
    train_chunks = []
    for portion_id, matrix_bytes in (
        pair for block in blocks for pair in zip(block["portion"], block["matrix"])
    ):
        matrix = np.frombuffer(matrix_bytes).reshape(-1, 2 + n_features)
        fold_ids = matrix[:, 0]
        labels = matrix[:, 1]
        features = matrix[:, 2:]
        if portion_id != _VALIDATION_PORTION:
            train_chunks.append((features, labels, fold_ids))
            continue
        for training, total in zip(trainings, totals):
            val_mask = fold_ids != training.trial.held_out
            total[:2] += (
                _loss_and_gradient(
                    training.current.scores(features[val_mask]), labels[val_mask]
                )[0],
                val_mask.sum(),
            )
    if train_chunks:
        features, labels, fold_ids = map(np.concatenate, zip(*train_chunks))
        for training, total in zip(trainings, totals):
            if (train_mask := fold_ids != training.trial.held_out).any():
                total[2:] = (
                    train_mask.sum()
                    * np.r_[
                        1,
                        training.descended(
                            features[train_mask], labels[train_mask]
                        ).ravel(),
                    ]
                )
    return np.concatenate(totals)


class NeuralLearner(SharedScanLearner):
    """Trains on features standardised per trial, and keeps the network with the lowest validation loss."""

    def fit_trials(
        self, data: TrainingSet, trials: Sequence[Trial], folds: int
    ) -> list[NeuralModel]:
        trial_moments = compute_trial_moments(data, trials, folds)
        active = trainings = [
            _Training.start(trial, moments, data)
            for trial, moments in zip(trials, trial_moments)
        ]
        portions = max(
            1, math.floor(min(training.jobs_per_pass for training in trainings))
        )
        with _cache_packed_portions(data, folds, portions) as packed_df:
            for job in count():
                job_df = packed_df.filter(
                    F.col("portion").isin(_VALIDATION_PORTION, job % portions)
                )
                train_fn = partial(
                    _train_partition, trainings=active, n_features=len(data.features)
                )
                offsets = np.cumsum([3 + training.state.size for training in active])[
                    :-1
                ]
                trial_totals = np.split(
                    sum_over_partitions(job_df, train_fn, data.partitions), offsets
                )
                active = [
                    training
                    for training, totals in zip(active, trial_totals)
                    if training.absorb(totals)
                ]
                if not active:
                    return [training.best for training in trainings]
