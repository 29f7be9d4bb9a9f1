from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from lintel.models.price_metrics import (
    select_best_model,
    rank_price_models,
    regression_metrics,
)
from lintel.support.frames import create_small_df, union_by_name
from tests.helpers import column


def test_regression_metrics_match_hand_computed_values(spark):
    rows = [
        (True, 100.0, 110.0),
        (True, 200.0, 210.0),
        (True, 300.0, 310.0),
        (False, 0.1, 1.0),
        (False, 0.1, 2.0),
    ]
    predictions_df = create_small_df(
        spark, rows, "is_train boolean, price_value double, predicted_price double"
    )
    test, train = (
        regression_metrics(predictions_df, n_features=1).orderBy("is_train").collect()
    )
    assert train[1:] == pytest.approx(
        (3, 10, 10, 100 * (0.1 + 0.05 + 1 / 30) / 3, 0.985, 1, 0.97)
    )
    assert (test.mape, test.r2, test.explained_variance, test.adjusted_r2) == (
        None,
    ) * 4


def test_price_leaderboard_ranks_by_test_error(study, price_models):
    leaderboard_df, best_model = rank_price_models(
        study.table, list(price_models.values())
    )
    leaderboard = leaderboard_df.orderBy("position").toPandas()
    assert (
        leaderboard.position.tolist() == list(range(1, 9))
        and leaderboard.rmse.is_monotonic_increasing
    )
    assert (
        leaderboard.model[0]
        == best_model.name
        == select_best_model(study.table, list(price_models.values())).name
    )
    for row in leaderboard.itertuples():
        test = (
            price_models[row.model]
            .transform(study.table.where("NOT is_train"))
            .toArrow()
            .to_pandas()
        )
        assert row.rmse == pytest.approx(
            np.sqrt(np.mean((test.price_value - test.predicted_price) ** 2))
        )
        assert row.r2 == pytest.approx(1 - row.rmse**2 / test.price_value.var(ddof=0))
        assert row.adjusted_r2 == pytest.approx(
            1 - (1 - row.r2) * (row.n_test - 1) / (row.n_test - 46)
        )


def _make_confusion_counts_df(spark, model: str, train_counts: dict, test_counts: dict):
    rows = [
        (model, is_train, *tier_pair, counts.get(tier_pair, 0))
        for is_train, counts in ((True, train_counts), (False, test_counts))
        for tier_pair in product((1, 2, 3), repeat=2)
    ]
    return create_small_df(
        spark,
        rows,
        "model string, is_train boolean, actual_tier int, predicted_tier int, n bigint",
    )
