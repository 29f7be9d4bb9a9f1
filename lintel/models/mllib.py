"""Decision trees, random forests, gradient boosting and logistic regression, fitted with MLlib."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.draws import SEED
from lintel.models.base import (
    ArrayModel,
    CrossValidationResult,
    Learner,
    Model,
    Settings,
)
from lintel.models.training_set import TrainingSet
from lintel.support.parallel import MAX_CONCURRENT_ACTIONS, run_concurrently
from lintel.support.storage import require_path, get_shared_dir

# Trees up to this depth are small enough to serialise with every task.
SHALLOW_DEPTH = 8
# A forest stays in driver memory until it is scored. More than two trials run concurrently only if their worst-case
# total node count is within this limit.
MAX_CONCURRENT_NODES = 250_000
# A forest task passes each row through many trees, so forests with more trees than this count as long-running fits.
SMALL_ENSEMBLE_TREES = 32


def _fit_throttled(
    estimator: Estimator, rows: DataFrame, data: TrainingSet, is_long: bool = False
) -> Transformer:
    semaphore = data.turns.long if is_long else data.turns.short
    with semaphore, data.fit_slots:
        return estimator.fit(rows)


def _with_feature_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_vector", array_to_vector(F.col("features")))


@dataclass(frozen=True)
class TreeModel(Model):
    """A single MLlib tree ensemble, or one-vs-rest binary ensembles that predict the class with the largest margin."""

    ensembles: list[Transformer]

    def predict(self, rows: DataFrame) -> DataFrame:
        scored_df = _with_feature_vector(rows)
        if len(self.ensembles) == 1:
            return (
                self.ensembles[0].transform(scored_df).select(rows["*"], "prediction")
            )
        margin_cols = [f"_margin_{index}" for index in range(len(self.ensembles))]
        for name, ensemble in zip(margin_cols, self.ensembles):
            scored_df = ensemble.transform(scored_df).withColumn(
                name, vector_to_array(F.col("rawPrediction"))[1]
            )
            scored_df = scored_df.drop("rawPrediction", "probability", "prediction")
        predicted_class = (
            F.array_position(F.array(*margin_cols), F.greatest(*margin_cols)) - 1.0
        )
        return scored_df.select(rows["*"], predicted_class.alias("prediction"))

    def importances(self) -> np.ndarray:
        return np.mean(
            [ensemble.featureImportances.toArray() for ensemble in self.ensembles],
            axis=0,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        PipelineModel(self.ensembles).write().overwrite().save(f"{folder}/ensembles")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        return cls(
            PipelineModel.load(
                require_path(spark, f"{folder}/ensembles", "saved trees")
            ).stages
        )


@dataclass(frozen=True)
class LogisticModel(ArrayModel):
    """Per-class coefficients on the input feature scale, with the feature standard deviations used in fitting."""

    coefficients: np.ndarray
    intercepts: np.ndarray
    deviation: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return features @ self.coefficients.T + self.intercepts

    def importances(self) -> np.ndarray:
        return np.abs(self.coefficients * self.deviation).mean(axis=0)


class MLlibLearner(Learner):
    """Fits trials as concurrent Spark jobs over the cached rows, keeping only each trial's loss."""

    @abstractmethod
    def _fit(self, rows: DataFrame, data: TrainingSet, settings: Settings) -> Model:
        """Fit a model on `rows`, a subset of `data` with `_vector` and `label` columns."""

    def fit(self, data: TrainingSet, settings: Settings) -> Model:
        return self._fit(self._labelled(data), data, settings)

    def fold_losses(
        self, data: TrainingSet, candidates: Sequence[Settings], folds: int
    ) -> np.ndarray:
        def fit_fold(rows: DataFrame, candidate_index: int) -> Model:
            return self._fit(
                rows.filter("NOT _held_out"), data, candidates[candidate_index]
            )

        return self._cross_validate(data, candidates, folds, fit_fold)

    def _trials_at_once(self, data: TrainingSet, settings: Settings) -> int:
        return MAX_CONCURRENT_ACTIONS

    def _cross_validate(
        self,
        data: TrainingSet,
        candidates: Sequence[Settings],
        folds: int,
        fit_fold: Callable[[DataFrame, int], Model],
    ) -> np.ndarray:
        """Return the loss per candidate and fold. `fit_fold` receives all rows, with the fold flagged `_held_out`."""
        rows = self._labelled(data)
        fold_col = F.col("draw") % folds
        fold_sizes = dict(data.rows.groupBy(fold_col).count().collect())

        def evaluate_fold(candidate_index: int, fold: int) -> float:
            if fold_sizes.get(fold, 0) in (0, data.size):
                return math.nan
            model = fit_fold(
                rows.withColumn("_held_out", fold_col == fold), candidate_index
            )
            return (
                model.predict(data.rows.filter(fold_col == fold))
                .agg(data.target.loss())
                .collect()[0][0]
            )

        trials = [
            partial(evaluate_fold, index, fold)
            for index in range(len(candidates))
            for fold in range(folds)
        ]
        parallelism = min(
            self._trials_at_once(data, settings) for settings in candidates
        )
        return np.reshape(
            run_concurrently(rows.sparkSession, trials, parallelism),
            (len(candidates), folds),
        )

    @staticmethod
    def _labelled(data: TrainingSet) -> DataFrame:
        """Add `_vector` and attach feature and class counts as metadata, saving MLlib a scan for each in every fit."""
        # With a shared directory, MLlib checkpoints intermediate state, which truncates the lineage of long fits.
        get_shared_dir(data.rows.sparkSession)
        rows = _with_feature_vector(data.rows).withMetadata(
            "_vector", {"ml_attr": {"num_attrs": len(data.features)}}
        )
        if data.target.classes:
            rows = rows.withMetadata(
                "label",
                {"ml_attr": {"type": "nominal", "num_vals": data.target.classes}},
            )
        return rows


def _min_instances_per_node(settings: Settings) -> int:
    """Return the minimum leaf size. MLlib has no minimum split size, so require half of it in each child instead."""
    return max(
        settings.get("min_leaf_rows", 1),
        math.ceil(settings.get("min_split_rows", 2) / 2),
    )


def _effective_settings(settings: Settings) -> Settings:
    return settings | {"min_leaf_rows": _min_instances_per_node(settings)}


def _build_tree_params(settings: Settings) -> dict:
    is_deep = settings["depth"] > SHALLOW_DEPTH
    return {
        "featuresCol": "_vector",
        "maxDepth": settings["depth"],
        "maxBins": settings.get("bins", 32),
        "minInstancesPerNode": _min_instances_per_node(settings),
        "featureSubsetStrategy": str(settings.get("feature_share", "all")),
        "subsamplingRate": settings.get("row_share", 1.0),
        # For deep trees, executors cache each row's node ID. Every pass rewrites that cache, so minimise the passes.
        # Shallow forests instead grow a few trees per pass, so that their histograms fit in the CPU cache.
        "cacheNodeIds": is_deep,
        "maxMemoryInMB": 256 if is_deep else 16,
        "seed": SEED,
    }


class ForestLearner(MLlibLearner):
    """Fits a random forest, or a single decision tree on all rows if `trees` is not set."""

    def compare(
        self, data: TrainingSet, candidates: Sequence[Settings], folds: int
    ) -> CrossValidationResult:
        return super().compare(data, list(map(_effective_settings, candidates)), folds)

    def _trials_at_once(self, data: TrainingSet, settings: Settings) -> int:
        max_leaves = settings.get("trees", 1) * min(
            2 ** settings["depth"],
            math.ceil(data.size / _min_instances_per_node(settings)),
        )
        return max(
            2, min(MAX_CONCURRENT_ACTIONS, MAX_CONCURRENT_NODES // (2 * max_leaves))
        )

    def _fit(self, rows: DataFrame, data: TrainingSet, settings: Settings) -> TreeModel:
        estimator_cls = (
            RandomForestClassifier if data.target.classes else RandomForestRegressor
        )
        n_trees = settings.get("trees", 1)
        forest = estimator_cls(
            numTrees=n_trees, bootstrap=n_trees > 1, **_build_tree_params(settings)
        )
        return TreeModel(
            [_fit_throttled(forest, rows, data, is_long=n_trees > SMALL_ENSEMBLE_TREES)]
        )


class BoostingLearner(MLlibLearner):
    """Fits gradient-boosted trees. MLlib's classifier is binary, so tiers are classified one-vs-rest."""

    def compare(
        self, data: TrainingSet, candidates: Sequence[Settings], folds: int
    ) -> CrossValidationResult:
        """Cross-validate, stopping early once a tree's relative improvement in held-out loss is below `least_gain`.

        A candidate's `trees` is only an upper bound. It is returned as `most_trees`, and `trees` becomes the largest
        tree count that any fold reached, since a fit on all rows can use at least as many.
        """
        tree_counts = [[1] for _ in candidates]

        def fit_fold(rows: DataFrame, candidate_index: int) -> TreeModel:
            settings = candidates[candidate_index]
            early_stopping = {
                "validationIndicatorCol": "_held_out",
                "validationTol": settings["least_gain"],
            }
            model = self._fit(rows, data, settings, **early_stopping)
            tree_counts[candidate_index].extend(
                ensemble.getNumTrees for ensemble in model.ensembles
            )
            return model

        losses = self._cross_validate(data, candidates, folds, fit_fold)
        overrides = (
            {"trees": max(counts), "most_trees": candidate["trees"]}
            for candidate, counts in zip(candidates, tree_counts)
        )
        return CrossValidationResult(
            [
                _effective_settings(candidate) | override
                for candidate, override in zip(candidates, overrides)
            ],
            losses,
        )

    def _fit(
        self, rows: DataFrame, data: TrainingSet, settings: Settings, **early_stopping
    ) -> TreeModel:
        learning_rate = settings["learning_rate"]
        params = {
            "maxIter": settings["trees"],
            **_build_tree_params(settings),
            **early_stopping,
        }
        if not data.target.classes:
            # MLlib fits each tree to twice the residual, so halving the step size gives the conventional learning rate.
            return TreeModel(
                [
                    _fit_throttled(
                        GBTRegressor(stepSize=learning_rate / 2, **params), rows, data
                    )
                ]
            )

        def fit_one_vs_rest(label: int) -> Transformer:
            binary_df = rows.withColumn(
                "label", (F.col("label") == label).cast("double")
            )
            return _fit_throttled(
                GBTClassifier(stepSize=learning_rate, **params), binary_df, data
            )

        fit_tasks = [
            partial(fit_one_vs_rest, label) for label in range(data.target.classes)
        ]
        return TreeModel(run_concurrently(rows.sparkSession, fit_tasks))


class LogisticLearner(MLlibLearner):
    """Minimises `C` times the summed log loss plus half the squared coefficients on standardised features."""

    def _fit(
        self, rows: DataFrame, data: TrainingSet, settings: Settings
    ) -> LogisticModel:
        [(n_rows, sample_std)] = rows.agg(
            F.count("*"), Summarizer.std(F.col("_vector"))
        ).collect()
        # MLlib averages the loss and standardises by the sample standard deviation; `regParam` compensates for both.
        variance_correction = (n_rows - 1) / n_rows
        estimator = LogisticRegression(
            featuresCol="_vector",
            family="multinomial",
            regParam=variance_correction / (settings["C"] * n_rows),
            maxIter=1000,
            tol=settings["tolerance"],
        )
        model = _fit_throttled(estimator, rows, data)
        coefficients = model.coefficientMatrix.toArray()
        intercepts = model.interceptVector.toArray()
        return LogisticModel(
            coefficients,
            intercepts,
            sample_std.toArray() * math.sqrt(variance_correction),
        )
