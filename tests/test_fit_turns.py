"""Test that concurrent model fits are throttled on large tables without changing predictions."""

import time
from collections import Counter
from dataclasses import replace
from functools import partial
from threading import Lock
from unittest.mock import MagicMock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from lintel.models.kernel import KernelLearner
from lintel.models.mllib import BoostingLearner, ForestLearner
from lintel.models.training_set import PRICE, TIER, training_set
from lintel.support import parallel

BOOSTING_PARAMS = {"trees": 2, "depth": 1, "learning_rate": 0.3}
FOREST_PARAMS = {"trees": 40, "depth": 1}
KERNEL_PARAMS = {"C": 1.0, "gamma": "scale", "landmarks": 8, "max_passes": 2}


@pytest.fixture
def homes(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    return spark.range(300).selectExpr(
        "id listing_id",
        "true is_train",
        "sin(id) beds_rs",
        "exp(13 + beds_rs) price_value",
        "int(2 + round(beds_rs)) price_tier",
    )


@pytest.mark.parametrize(
    ("busy_rows", "forests", "boostings"), [(100, 1, 2), (1000, 3, 3)]
)
def test_fit_concurrency_is_limited_only_on_large_tables(
    spark, homes, monkeypatch, busy_rows, forests, boostings
):
    active_fits = Counter()
    peak_concurrency = Counter()
    lock = Lock()

    def fake_fit(estimator, df):
        estimator_type = type(estimator)
        with lock:
            active_fits[estimator_type] += 1
            peak_concurrency[estimator_type] = max(
                peak_concurrency[estimator_type], active_fits[estimator_type]
            )
        time.sleep(2)
        with lock:
            active_fits[estimator_type] -= 1

    monkeypatch.setattr(parallel, "BUSY_ROWS", busy_rows, raising=False)
    monkeypatch.setattr(RandomForestRegressor, "fit", fake_fit)
    monkeypatch.setattr(GBTRegressor, "fit", fake_fit)
    with training_set(homes, PRICE) as data:
        fit_tasks = [
            partial(ForestLearner().fit, data, FOREST_PARAMS),
            partial(BoostingLearner().fit, data, BOOSTING_PARAMS),
        ]
        parallel.run_concurrently(spark, 3 * fit_tasks)
    assert peak_concurrency == {RandomForestRegressor: forests, GBTRegressor: boostings}


def test_kernel_fit_acquires_long_task_semaphore(homes):
    semaphores = parallel.FitSemaphores(MagicMock(), MagicMock())
    with training_set(homes, TIER) as data:
        KernelLearner().fit(replace(data, turns=semaphores), KERNEL_PARAMS)
    assert (
        semaphores.long.__enter__.call_count,
        semaphores.short.__enter__.call_count,
    ) == (1, 0)


def test_throttling_does_not_change_predictions(spark, homes):
    def fit_and_predict(data):
        learners = {
            KernelLearner(): KERNEL_PARAMS,
            ForestLearner(): FOREST_PARAMS,
            BoostingLearner(): BOOSTING_PARAMS,
        }
        models = parallel.run_concurrently(
            spark,
            [
                partial(learner.fit, data, params)
                for learner, params in learners.items()
            ],
        )
        return [
            model.predict(data.rows).select("listing_id", "prediction").collect()
            for model in models
        ]

    with training_set(homes, TIER) as data:
        throttled_data = replace(
            data,
            turns=parallel.get_fit_semaphores(size=2_000_000, partitions=8, cores=12),
        )
        np.testing.assert_array_equal(
            fit_and_predict(throttled_data), fit_and_predict(data)
        )
