"""Interpretable baseline: an untuned, strongly regularised ridge regression on the base features."""

import numpy as np
from pyspark.sql import DataFrame

from lintel.errors import NoTrainingRowsError
from lintel.features.assembly import (
    MARKET_FEATURES,
    get_scaled_feature_names,
    scaled_name,
)
from lintel.models.base import Trial
from lintel.models.catalog import PRICE_MODELS
from lintel.models.linear import LinearLearner, LinearModel
from lintel.models.price_metrics import summarize_holdout_metrics, predict_with_models
from lintel.models.training_set import PRICE, training_set
from lintel.models.tuning import TunedModel
from lintel.support.frames import create_small_df

BASELINE_PENALTY = 500.0


def _fit_ridge_models(df: DataFrame, ablations: list[list[int]]) -> list[TunedModel]:
    """Fit one baseline per list of omitted feature indices in one scan. With no training rows, they predict null."""
    features = get_scaled_feature_names(df)
    trials = [
        Trial({"alpha": BASELINE_PENALTY, "omit": omitted_indices})
        for omitted_indices in ablations
    ]
    try:
        with training_set(df, PRICE) as data:
            models = LinearLearner().fit_trials(data, trials, folds=1)
    except NoTrainingRowsError:
        models = [LinearModel(np.zeros(len(features)), None) for _ in trials]
    return [
        TunedModel("ridge", PRICE, features, trial.settings, model)
        for trial, model in zip(trials, models)
    ]


def fit_baseline(df: DataFrame) -> TunedModel:
    """Fit the baseline on all scaled features of a processed DataFrame."""
    return _fit_ridge_models(df, [[]])[0]


def coefficients(df: DataFrame) -> DataFrame:
    """Return each feature's baseline coefficient in log-price units, with its magnitude as the importance."""
    baseline = fit_baseline(df)
    rows = zip(
        baseline.features, baseline.model.coefficients, baseline.model.importances()
    )
    return create_small_df(
        df.sparkSession, rows, "feature string, coefficient double, importance double"
    )


def cross_validate_ridge_penalties(df: DataFrame) -> DataFrame:
    """Return the five-fold mean and standard deviation of dollar RMSE per penalty. All 30 fits share one scan."""
    search = PRICE_MODELS["ridge"].full
    candidates = search.candidates()
    try:
        with training_set(df, PRICE) as data:
            losses = LinearLearner().fold_losses(data, candidates, search.folds)
    except NoTrainingRowsError:
        losses = np.full((len(candidates), search.folds), np.nan)
    best_index = losses.mean(axis=1).argmin()
    rows = []
    for index, (settings, fold_losses) in enumerate(zip(candidates, losses)):
        mean, std = (
            (None, None)
            if np.isnan(fold_losses).any()
            else (fold_losses.mean(), fold_losses.std())
        )
        rows.append((settings["alpha"], mean, std, bool(index == best_index)))
    schema = "alpha double, cv_rmse_mean double, cv_rmse_std double, is_best boolean"
    return create_small_df(df.sparkSession, rows, schema)


def compute_enrichment_lift(df: DataFrame) -> DataFrame:
    """Compare the baseline's metrics with and without the market features."""
    features = get_scaled_feature_names(df)
    market_indices = [features.index(scaled_name(name)) for name in MARKET_FEATURES]
    predictions_df = predict_with_models(
        df, _fit_ridge_models(df, [[], market_indices])
    )
    feature_sets_df = create_small_df(
        df.sparkSession,
        [
            (0, "with_market", len(features)),
            (1, "without_market", len(features) - len(market_indices)),
        ],
        "number int, feature_set string, n_features int",
    )
    summary_df = feature_sets_df.join(
        summarize_holdout_metrics(predictions_df, len(features), ["number"]),
        "number",
        "left",
    )
    return summary_df.select(
        "feature_set", "n_features", "rmse", "mae", "r2", "train_r2", "overfit_gap_r2"
    )
