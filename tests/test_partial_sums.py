"""The amount of data collected to the driver per pass does not grow with the number of partitions."""

from dataclasses import replace

import numpy as np
import pytest

from lintel.models.neural import NeuralLearner
from lintel.models.training_set import PRICE, TIER, training_set
from lintel.support.arrays import sum_over_partitions


@pytest.fixture
def received(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of the partial sums collected to the driver on each pass."""
    dataframe_cls = type(spark.range(0))
    byte_counts = []
    original = dataframe_cls.collect

    def collect_spy(df):
        rows = original(df)
        if "total" in df.columns:
            byte_counts.append(sum(len(row.total) for row in rows))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    return byte_counts


@pytest.mark.parametrize("fan_in", [4, 32])
def test_large_arrays_are_summed_in_partition_order_and_collected_once(
    spark, received, fan_in
):
    def summarize(blocks):
        return sum(
            (np.random.default_rng(block["id"]).random(150_000) for block in blocks),
            np.zeros(150_000),
        )

    total = sum_over_partitions(
        spark.range(12, numPartitions=12), summarize, fan_in=fan_in
    )
    partials = [summarize([{"id": [i]}]) for i in range(12)]
    np.testing.assert_array_equal(
        total,
        sum(sum(partials[start : start + fan_in]) for start in range(0, 12, fan_in)),
    )
    assert received == [total.nbytes]


NETWORK_PARAMS = {
    "hidden_layers": (64, 32),
    "learning_rate": 0.005,
    "alpha": 0.01,
    "batch_size": 64,
    "max_passes": 1,
}


@pytest.fixture
def homes(spark):
    return spark.range(800).selectExpr(
        "id listing_id",
        "true is_train",
        "sin(id) beds_rs",
        "exp(13 + beds_rs) price_value",
        "id % 3 + 1 price_tier",
    )


def test_network_cross_validation_collects_one_state_per_fold(homes, received):
    with training_set(homes, TIER) as data:
        losses = NeuralLearner().fold_losses(
            replace(data, rows=data.rows.repartition(8), partitions=8),
            [NETWORK_PARAMS],
            5,
        )
    n_params = 2 * 64 + 65 * 32 + 33 * 3
    assert np.isfinite(losses).all() and max(received) == 5 * (3 + 3 * n_params) * 8


def test_network_fit_collects_one_state_per_pass(homes, received):
    with training_set(homes, PRICE) as data:
        model = NeuralLearner().fit(
            replace(data, rows=data.rows.repartition(8), partitions=8), NETWORK_PARAMS
        )
    assert max(received) == (3 + 3 * model.parameters.size) * 8
