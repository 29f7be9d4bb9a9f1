"""Base classes and shared types for models and learners."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import fields
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.models.training_set import TrainingSet
from lintel.support.arrays import apply_numpy_udf
from lintel.support.storage import read_json, write_json

Settings = dict[str, Any]


class Trial(NamedTuple):
    """Hyperparameters to fit on all folds except `held_out`, or on all rows if `held_out` is None."""

    settings: Settings
    held_out: int | None = None


class CrossValidationResult(NamedTuple):
    """Candidate hyperparameters and their validation losses, with one row of losses per candidate."""

    settings: list[Settings]
    losses: np.ndarray

    @property
    def best(self) -> Settings:
        # An unscorable fold is NaN for every candidate, so ranking by sum is equivalent to ranking by mean.
        return self.settings[np.nansum(self.losses, axis=1).argmin()]


class Model(ABC):
    """A fitted model that predicts a log price or a class from the `features` array column."""

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column of type double."""

    def importances(self) -> np.ndarray | None:
        """Return the model's built-in feature importances, or None if it has none."""
        return None

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory at `path`."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by `save`."""


class Learner(ABC):
    """Base class for training and cross-validating one model family."""

    @abstractmethod
    def fit(self, data: TrainingSet, settings: Settings) -> Model:
        """Fit on all training rows."""

    @abstractmethod
    def fold_losses(
        self, data: TrainingSet, candidates: Sequence[Settings], folds: int
    ) -> np.ndarray:
        """Return validation losses with shape (candidates, folds), using NaN where a loss cannot be computed."""

    def compare(
        self, data: TrainingSet, candidates: Sequence[Settings], folds: int
    ) -> CrossValidationResult:
        """Cross-validate the candidates. Learners that fill in or override settings return the values actually used."""
        return CrossValidationResult(
            list(candidates), self.fold_losses(data, candidates, folds)
        )


class ArrayModel(Model):
    """A model stored as a dataclass of NumPy arrays that scores Arrow batches on the executors."""

    @abstractmethod
    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return raw scores: one column for a price regressor, or one per class for a classifier."""

    @staticmethod
    def decided(scores: np.ndarray) -> np.ndarray:
        """Convert raw scores along the last axis to a predicted log price or class."""
        return scores[..., 0] if scores.shape[-1] == 1 else scores.argmax(axis=-1)

    def outcome(self, features: np.ndarray) -> np.ndarray:
        return self.decided(self.scores(features))

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "prediction", apply_numpy_udf(self.outcome, "double", "features")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {
            field.name: np.asarray(getattr(self, field.name)).tolist()
            for field in fields(self)
        }
        write_json(spark, f"{path}/arrays.json", arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ArrayModel:
        arrays = read_json(spark, f"{path}/arrays.json", "saved model weights")
        return cls(
            **{
                name: None if values is None else np.asarray(values)
                for name, values in arrays.items()
            }
        )


class SharedScanLearner(Learner):
    """A learner that fits all trials in the same passes over the data, so tuning needs no extra scans."""

    @abstractmethod
    def fit_trials(
        self, data: TrainingSet, trials: Sequence[Trial], folds: int
    ) -> list[ArrayModel]:
        """Fit one model per trial."""

    def fit(self, data: TrainingSet, settings: Settings) -> ArrayModel:
        return self.fit_trials(data, [Trial(settings)], folds=1)[0]

    def fold_losses(
        self, data: TrainingSet, candidates: Sequence[Settings], folds: int
    ) -> np.ndarray:
        trials = [
            Trial(settings, fold) for settings in candidates for fold in range(folds)
        ]
        models = self.fit_trials(data, trials, folds)
        losses = np.full((len(candidates), folds), np.nan)
        shape = losses.shape

        def predict_out_of_fold(
            features: np.ndarray, fold_ids: np.ndarray
        ) -> np.ndarray:
            predictions = np.empty((len(features), shape[0]))
            for (candidate, fold), model in zip(np.ndindex(shape), models):
                predictions[fold_ids == fold, candidate] = model.outcome(
                    features[fold_ids == fold]
                )
            return predictions

        predictions_col = apply_numpy_udf(
            predict_out_of_fold, "array<double>", "features", "fold"
        )
        predictions_df = data.rows.withColumn("fold", F.col("draw") % folds).select(
            "fold",
            "label",
            F.posexplode(predictions_col).alias("candidate", "prediction"),
        )
        for candidate, fold, loss in (
            predictions_df.groupBy("candidate", "fold")
            .agg(data.target.loss())
            .collect()
        ):
            losses[candidate, fold] = loss
        return losses
