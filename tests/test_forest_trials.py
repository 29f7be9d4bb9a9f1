import time

import numpy as np
import pytest

from lintel.models.linear import LinearModel
from lintel.models.mllib import ForestLearner
from lintel.models.training_set import TIER, training_set


@pytest.mark.parametrize(("trees", "together"), [(200, 2), (16, 5)])
def test_cross_validation_limits_large_forests_to_two_concurrent_fits(
    spark, trees, together
):
    active_fits, concurrency_samples = [], []

    class InstrumentedForestLearner(ForestLearner):
        def _fit(self, df, data, params):
            active_fits.append(params)
            concurrency_samples.append(len(active_fits))
            time.sleep(2)
            active_fits.pop()
            return LinearModel(np.zeros(1), 0.0)

    listings_df = spark.range(1500).selectExpr(
        "id listing_id", "true is_train", "sin(id) beds_rs", "id % 3 + 1 price_tier"
    )
    with training_set(listings_df, TIER) as data:
        losses = InstrumentedForestLearner().fold_losses(
            data, [{"trees": trees, "depth": 8, "min_leaf_rows": 4}], 5
        )
    assert len(concurrency_samples) == 5 and max(concurrency_samples) == together
    np.testing.assert_allclose(losses, np.full((1, 5), 2 / 3))
