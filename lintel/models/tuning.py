"""Hyperparameter tuning by cross-validation, and the resulting tuned model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lintel.errors import require_columns
from lintel.models.base import Model, Settings
from lintel.models.catalog import CATALOG, Candidate, TuningEffort
from lintel.models.kernel import KernelModel
from lintel.models.linear import LinearModel
from lintel.models.mllib import LogisticModel, TreeModel
from lintel.models.neural import NeuralModel
from lintel.models.training_set import (
    TARGETS,
    Target,
    TrainingSet,
    build_feature_array,
    training_set,
)
from lintel.support.parallel import run_concurrently
from lintel.support.storage import read_json, write_json

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (LinearModel, LogisticModel, TreeModel, KernelModel, NeuralModel)
}


@dataclass(frozen=True)
class TunedModel:
    """A fitted model with its catalog name, hyperparameters and ordered feature columns."""

    name: str
    target: Target
    features: list[str]
    settings: Settings
    model: Model

    @property
    def best_params(self) -> str:
        """The hyperparameters as a JSON string, with a `variant` note if the model differs from the standard one."""
        variant = get_candidate(self.target, self.name).variant
        return json.dumps(
            self.settings | ({"variant": variant} if variant else {}), sort_keys=True
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the `features` array column, in the feature order used for training."""
        require_columns(df, self.features, f"the {self.name} {self.target.name} model")
        return df.withColumn("features", build_feature_array(self.features))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add or replace `predicted_log` and `predicted_price`, or `predicted_tier`."""
        predictions_df = self.model.predict(self.with_features(df))
        return predictions_df.withColumns(self.target.results()).drop(
            "features", "prediction"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, overwriting any existing one. The metadata file is written last and commits the save."""
        class_name = type(self.model).__name__
        self.model.save(spark, f"{folder}/{class_name}")
        metadata = {
            "name": self.name,
            "features": self.features,
            "settings": self.settings,
        }
        write_json(
            spark,
            f"{folder}/model.json",
            metadata | {"target": self.target.name, "kind": class_name},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TunedModel:
        metadata = read_json(spark, f"{folder}/model.json", "saved model")
        model = _MODEL_CLASSES[metadata["kind"]].load(
            spark, f"{folder}/{metadata['kind']}"
        )
        return cls(
            metadata["name"],
            TARGETS[metadata["target"]],
            metadata["features"],
            metadata["settings"],
            model,
        )


def get_candidate(target: Target, name: str) -> Candidate:
    if name not in CATALOG[target]:
        raise ValueError(
            f"unknown {target.name} model {name!r}; choose from {', '.join(CATALOG[target])}"
        )
    return CATALOG[target][name]


def tune(data: TrainingSet, name: str, effort: TuningEffort = "full") -> TunedModel:
    """Select the hyperparameters with the lowest mean held-out loss, then refit on all training rows."""
    candidate = get_candidate(data.target, name)
    search = candidate.search(effort)
    best_settings = candidate.learner.compare(
        data, search.candidates(), search.folds
    ).best | dict(search.refit)
    return TunedModel(
        name,
        data.target,
        data.features,
        best_settings,
        candidate.learner.fit(data, best_settings),
    )


def tune_concurrently(
    data: TrainingSet, names: Sequence[str] | None = None, effort: TuningEffort = "full"
) -> list[TunedModel]:
    """Tune the named models (all by default) concurrently."""
    tuning_tasks = [
        partial(tune, data, name, effort) for name in names or CATALOG[data.target]
    ]
    return run_concurrently(data.rows.sparkSession, tuning_tasks)


def tune_models(
    df: DataFrame,
    target: Target,
    names: Sequence[str] | None = None,
    effort: TuningEffort = "full",
) -> list[TunedModel]:
    """Tune the named models (all by default) concurrently on one cached copy of the training rows."""
    with training_set(df, target) as data:
        return tune_concurrently(data, names, effort)
