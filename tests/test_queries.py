"""Test the schema, key, row count and value invariant of each predefined model query.

The underlying operators are tested in depth elsewhere. Here all queries share one fitted query context to save time.
"""

import hashlib
import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest
from lintel.queries import features, listings, prices, requests_sql
from tests.helpers import column, compute_reference_scores, run_sql

LISTINGS, REQUESTS = "listings", "requests"


class ExpectedOutput(NamedTuple):
    """Expected query output. `size` is a row count or an expression over the clean listing and accepted request counts."""

    columns: str
    key: str
    size: int | str
    law: Callable[[pd.DataFrame], bool]


def _make_double_ddl(column_names: str) -> str:
    return ", ".join(f"{name} double" for name in column_names.split())


def _make_equation_check(equation: str) -> Callable[[pd.DataFrame], bool]:
    left, right = equation.split(" = ")
    return lambda rows: np.allclose(rows.eval(left), rows.eval(right))


def _make_descending_check(expression: str) -> Callable[[pd.DataFrame], bool]:
    return (
        lambda rows: rows.sort_values("position")
        .eval(expression)
        .is_monotonic_decreasing
    )


def _beats_mean_baseline(rows: pd.DataFrame) -> bool:
    log_price = np.log1p(rows.price_value)
    is_test = ~rows.is_train
    baseline_mae = (log_price - log_price[rows.is_train].mean())[is_test].abs().mean()
    return (np.log1p(rows.predicted_price) - log_price)[
        is_test
    ].abs().mean() <= 0.85 * baseline_mae


def _contributions_sum_to_prediction(rows: pd.DataFrame) -> bool:
    totals = rows.groupby("listing_id").contribution.transform("sum")
    return np.allclose(totals + rows.base_value, rows.predicted_log)


def _matches_reference_scores(rows: pd.DataFrame) -> bool:
    expected = compute_reference_scores(rows)
    return np.allclose(
        rows.house_score, expected.house_score
    ) and rows.value_tier.equals(expected.value_tier)


def _has_valid_ratings(rows: pd.DataFrame) -> bool:
    is_undervalued = (rows.list_price > 0) & (rows.predicted_price > rows.list_price)
    return (
        is_undervalued.equals(rows.rating == "undervalued")
        and rows.house_score.between(0, 100).all()
    )


_PRICE_PREDICTION_DDL = (
    "listing_id bigint, is_train boolean, price_value double, predicted_price double"
)
_SCORE_COMPONENTS_DDL = (
    "predicted_price double, luxury_score int, geo_desirability bigint, amenities_score int, lot_size_value double, "
    "is_new_construction int"
)
_SCORES_DDL = f"{_SCORE_COMPONENTS_DDL}, value_score double, house_score double, value_tier string"
_PRICING_GAP_DDL = "pricing_gap_pct double, investment_opportunity_score double"
_VALUATION_DDL = f"list_price double, {_SCORE_COMPONENTS_DDL}, house_score double, value_tier string, pricing_gap_pct double, rating string"
_REGRESSION_METRICS_DDL = _make_double_ddl(
    "rmse mae r2 mape adjusted_r2 explained_variance train_r2 train_rmse overfit_gap_r2"
)
_MODEL_RANKING_DDL = "model string, position int, n_train bigint, n_test bigint"
_CONTRIBUTIONS_DDL = "listing_id bigint, feature string, feature_value double, contribution double, base_value double"
_IMPORTANCE_DDL = "model string, position int, feature string, importance double"
_HOUSE_RANKING_DDL = "position int, listing_id bigint, house_score double, value_tier string, price_value double"

_PRICE_MODEL_OUTPUT = ExpectedOutput(
    f"{_PRICE_PREDICTION_DDL}, best_params string",
    "listing_id",
    LISTINGS,
    lambda rows: _beats_mean_baseline(rows)
    and all(map(json.loads, rows.best_params.unique())),
)
_TIER_MODEL_OUTPUT = ExpectedOutput(
    "listing_id bigint, is_train boolean, price_tier int, predicted_tier int, best_params string",
    "listing_id",
    LISTINGS,
    lambda rows: (rows.price_tier == rows.predicted_tier)[~rows.is_train].mean()
    >= 0.55,
)
_ATTRIBUTIONS_OUTPUT = ExpectedOutput(
    f"{_CONTRIBUTIONS_DDL}, predicted_log double",
    "listing_id feature",
    "45 * listings",
    _contributions_sum_to_prediction,
)


@pytest.fixture(scope="module")
def sizes(study) -> dict[str, int]:
    accepted_requests = run_sql(
        f"FROM ({requests_sql.VALIDATED_REQUESTS}) WHERE accepted", study.folder
    )
    return {LISTINGS: study.clean.count(), REQUESTS: len(accepted_requests)}


def test_model_selection_is_limited_to_given_candidates(spark, small_tables):
    assert set(
        column(prices.predict_prices(spark, small_tables, contenders=["tree"]), "model")
    ) == {"tree"}
