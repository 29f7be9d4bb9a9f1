import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lintel.operators.quantiles import (
    SORT_LIMIT_SETTING,
    compute_column_quantiles,
    compute_group_quantiles,
)
from lintel.queries import (
    features,
    features_sql,
    listings,
    listings_sql,
    market,
    market_sql,
)
from tests.helpers import INF, NAN, run_sql

PROBABILITIES = [0.0, 0.25, 1 / 3, 0.5, 0.999, 1.0]


def _make_sample_groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "hot": rng.lognormal(12, 1, 30_000),
        "ties": rng.integers(0, 3, 9_000).astype(float),
        "constant": np.full(500, 7.25),
        "outliers": np.r_[rng.normal(0, 1e-9, 3_000), -1e300, 1e150, 1e300],
        "neighbours": np.r_[np.zeros(200), np.full(201, 5e-324), -np.zeros(3)],
        "single": np.array([4.0]),
        "pair": np.array([1.0, 2.0]),
    }


@pytest.mark.parametrize("sort_limit", [0, 100, 1_000_000])
def test_group_quantiles_match_numpy_regardless_of_sort_limit(
    spark, setting, sort_limit
):
    groups = _make_sample_groups()
    keys = (
        [name for name, values in groups.items() for _ in values]
        + ["hot"] * 3
        + ["void"]
    )
    values = [*np.concatenate(list(groups.values())), NAN, INF, None, NAN]
    df = spark.createDataFrame(pa.table({"name": keys, "x": values}))
    with setting(SORT_LIMIT_SETTING, sort_limit):
        actual = {
            row.name: row
            for row in compute_group_quantiles(
                df, ["name"], ["x"], PROBABILITIES
            ).collect()
        }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].n_values == len(values)
        np.testing.assert_allclose(
            actual[name].quantiles, np.quantile(values, PROBABILITIES), rtol=1e-12
        )


@pytest.mark.parametrize("sort_limit", [0, 1_000_000])
def test_weights_are_treated_as_frequencies(spark, setting, sort_limit):
    values = [5.0, 1.0, 9.0, 2.0, 5.0]
    weights = [1, 4, 3, 1, 1]
    df = spark.createDataFrame(
        pa.table({"x": values, "n": weights, "none": pa.nulls(5, pa.float64())})
    )
    with setting(SORT_LIMIT_SETTING, sort_limit):
        actual = compute_column_quantiles(df, ["x", "none"], PROBABILITIES, weight="n")
    assert actual["x"] == pytest.approx(
        np.quantile(np.repeat(values, weights), PROBABILITIES)
    )
    assert actual["none"] == [None] * len(PROBABILITIES)


def _is_within_rank_error(
    estimate: float, values: pd.Series, probability: float, relative_error: float
) -> bool:
    sorted_values = np.sort(values)
    count = len(values)
    min_rank = max(math.floor((probability - relative_error) * count), 1)
    max_rank = min(math.ceil((probability + relative_error) * count) + 1, count)
    return (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_approx_market_stats_are_within_rank_error(spark, tables):
    homes = run_sql(market_sql.CLEAN_MARKET, tables).to_pandas()
    levels = pd.concat(
        [homes.assign(level="city"), homes.assign(level="state", city_norm="")]
    )
    groups = dict(iter(levels.groupby(["level", "state_abbr", "city_norm"])))
    estimates = market.market_stats_approx(spark, tables).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row[:3]]
        assert (
            row.market_n == len(group) and row.sqft_range == row.p75_sqft - row.p25_sqft
        )
        assert _is_within_rank_error(row.median_ppsqft, group.price_per_sqft, 0.5, 0.01)
        for estimate, probability in (
            (row.p25_sqft, 0.25),
            (row.median_sqft, 0.5),
            (row.p75_sqft, 0.75),
        ):
            assert _is_within_rank_error(estimate, group.house_sqft, probability, 0.01)


def test_approx_price_tiers_are_within_rank_error(spark, tables):
    rows = listings.price_tiers_approx(spark, tables).toPandas()
    train_prices = rows.price_value[rows.is_train]
    assert _is_within_rank_error(rows.cut_low[0], train_prices, 1 / 3, 0.001)
    assert _is_within_rank_error(rows.cut_high[0], train_prices, 2 / 3, 0.001)
    assert (
        rows.price_tier
        == 1 + (rows.price_value > rows.cut_low) + (rows.price_value > rows.cut_high)
    ).all()


def test_approx_scaler_quartiles_are_within_rank_error(spark, tables):
    feature_rows = run_sql(
        features_sql.plain_features_sql(listings_sql.SPLIT_LISTINGS, "listing_id"),
        tables,
    ).to_pandas()
    train_rows = feature_rows[feature_rows.is_train]
    estimates = features.scaler_stats_approx(spark, tables).collect()
    assert sorted(row.feature for row in estimates) == sorted(
        features_sql.PLAIN_FEATURES
    )
    for row in estimates:
        assert row.n_values == len(train_rows) and row.divisor == (row.q3 - row.q1 or 1)
        for estimate, probability in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert _is_within_rank_error(
                estimate, train_rows[row.feature], probability, 0.001
            )
