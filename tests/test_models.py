import json
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from lintel.errors import MissingColumnError, NoTrainingRowsError, FeatureOverflowError
from lintel.features.assembly import get_scaled_feature_names
from lintel.models import baseline, kernel, neural
from lintel.models.catalog import CATALOG, RIDGE_PENALTIES
from lintel.models.kernel import KernelLearner
from lintel.models.mllib import ForestLearner, LogisticLearner
from lintel.models.price_metrics import select_best_model
from lintel.models.training_set import PRICE, TIER, training_set
from lintel.models.tuning import TunedModel, tune_models
from lintel.queries import listings_sql
from lintel.queries.study import REUSE_MODELS_SETTING, QueryContext
from tests.helpers import assert_same_rows, run_sql

# Price: maximum test MAE in log price, relative to predicting the training mean. Tier: minimum test accuracy.
PRICE_SCORE_THRESHOLDS = dict.fromkeys(CATALOG[PRICE], 0.7) | dict.fromkeys(
    ["tree", "kernel", "neural"], 0.85
)
TIER_SCORE_THRESHOLDS = dict.fromkeys(CATALOG[TIER], 0.55) | {
    "logistic": 0.65,
    "forest": 0.6,
    "boosting": 0.6,
}


def _collect_rows_and_features(df) -> tuple[pd.DataFrame, np.ndarray]:
    rows = df.orderBy("listing_id").toArrow().to_pandas()
    return rows, rows[get_scaled_feature_names(df)].to_numpy()


def _compute_ridge_predictions(
    features: np.ndarray, labels: pd.Series, train_mask: pd.Series, alpha: float
) -> np.ndarray:
    """Fit ridge by least squares on a penalty-augmented design matrix and predict log prices for all rows."""
    centred = features - features[train_mask].mean(axis=0)
    n_features = features.shape[1]
    design = np.vstack([centred[train_mask], np.sqrt(alpha) * np.eye(n_features)])
    scale = np.linalg.norm(design, axis=0)
    targets = np.r_[
        labels[train_mask] - labels[train_mask].mean(), np.zeros(n_features)
    ]
    return (
        centred / scale @ np.linalg.lstsq(design / scale, targets, rcond=1e-9)[0]
        + labels[train_mask].mean()
    )


def _compute_dollar_rmse(log_predictions: np.ndarray, prices: pd.Series) -> float:
    return np.sqrt(np.mean((np.expm1(log_predictions).clip(5e4, 5e7) - prices) ** 2))


@pytest.mark.parametrize("name", PRICE_SCORE_THRESHOLDS)
def test_price_models_beat_mean_baseline_on_test_set(study, price_models, name):
    rows = (
        price_models[name]
        .transform(study.table)
        .select("is_train", "log_price", "predicted_price")
        .toPandas()
    )
    test = rows[~rows.is_train]
    baseline_mae = np.abs(test.log_price - rows.log_price[rows.is_train].mean()).mean()
    assert (
        np.abs(np.log1p(test.predicted_price) - test.log_price).mean()
        <= PRICE_SCORE_THRESHOLDS[name] * baseline_mae
    )
    assert rows.predicted_price.between(5e4, 5e7).all() and json.loads(
        price_models[name].best_params
    )


@pytest.mark.parametrize("name", TIER_SCORE_THRESHOLDS)
def test_classifiers_meet_accuracy_thresholds(study, tier_models, name):
    test = (
        tier_models[name]
        .transform(study.table.where("NOT is_train"))
        .toArrow()
        .to_pandas()
    )
    assert (test.price_tier == test.predicted_tier).mean() >= TIER_SCORE_THRESHOLDS[
        name
    ]
    assert set(test.predicted_tier) == {1, 2, 3}


def test_models_round_trip_when_overwriting_same_path(
    spark, study, price_models, tier_models, tmp_path
):
    df = study.table.select("listing_id", *get_scaled_feature_names(study.table))
    for model in (*price_models.values(), *tier_models.values()):
        model.save(spark, str(tmp_path))
        reloaded = TunedModel.load(spark, str(tmp_path))
        assert reloaded.best_params == model.best_params
        assert_same_rows(reloaded.transform(df), model.transform(df), tolerance=1e-12)


@pytest.mark.parametrize("name", ["forest", "kernel", "neural"])
def test_fit_is_independent_of_partitioning_and_test_prices(study, price_models, name):
    shuffled_df = study.table.repartition(5, "city").withColumn(
        "price_value", F.expr("if(is_train, price_value, 6e4)")
    )
    [refitted] = tune_models(shuffled_df, PRICE, [name], "quick")
    columns = ["listing_id", "predicted_log"]
    assert_same_rows(
        refitted.transform(study.table)[columns],
        price_models[name].transform(study.table)[columns],
    )


@pytest.mark.parametrize("name", ["linear", "ridge"])
def test_linear_models_match_exact_least_squares_solution(study, price_models, name):
    model = price_models[name]
    rows, features = _collect_rows_and_features(model.transform(study.table))
    expected = _compute_ridge_predictions(
        features, rows.log_price, rows.is_train, model.settings.get("alpha", 0)
    )
    np.testing.assert_allclose(rows.predicted_log, expected, atol=1e-7)


def test_baseline_and_enrichment_lift_match_numpy(study):
    rows, features = _collect_rows_and_features(
        baseline.fit_baseline(study.plain_table).transform(study.plain_table)
    )
    np.testing.assert_allclose(
        rows.predicted_log,
        _compute_ridge_predictions(features, rows.log_price, rows.is_train, 500),
        atol=1e-9,
    )
    test_mask = ~rows.is_train
    for lift in baseline.compute_enrichment_lift(study.plain_table).collect():
        assert (
            lift.n_features
            == {"with_market": 23, "without_market": 18}[lift.feature_set]
        )
        predictions = _compute_ridge_predictions(
            features[:, : lift.n_features], rows.log_price, rows.is_train, 500
        )
        assert lift.rmse == pytest.approx(
            _compute_dollar_rmse(predictions[test_mask], rows.price_value[test_mask])
        )


def test_ridge_cross_validation_matches_separate_fits(study, tables):
    rows, features = _collect_rows_and_features(study.plain_table.where("is_train"))
    fold = "('0x' || md5('42:' || listing_id)[:8])::BIGINT % 5"
    folds = run_sql(
        f"SELECT {fold} FROM ({listings_sql.SPLIT_LISTINGS}) WHERE is_train ORDER BY listing_id",
        tables,
    )
    scores = np.zeros((len(RIDGE_PENALTIES), 5))
    for (i, alpha), fold in product(enumerate(RIDGE_PENALTIES), range(5)):
        validation_mask = folds[0].to_numpy() == fold
        predictions = _compute_ridge_predictions(
            features, rows.log_price, ~validation_mask, alpha
        )
        scores[i, fold] = _compute_dollar_rmse(
            predictions[validation_mask], rows.price_value[validation_mask]
        )
    actual = (
        baseline.cross_validate_ridge_penalties(study.plain_table)
        .orderBy("alpha")
        .toPandas()
    )
    np.testing.assert_allclose(
        actual[["cv_rmse_mean", "cv_rmse_std"]].T,
        [scores.mean(axis=1), scores.std(axis=1)],
    )
    assert np.flatnonzero(actual.is_best).tolist() == [scores.mean(axis=1).argmin()]


def test_baseline_without_training_rows_predicts_null(study):
    test_df = study.plain_table.where("NOT is_train")
    assert (
        baseline.fit_baseline(test_df)
        .transform(test_df)
        .where("predicted_price IS NOT NULL")
        .isEmpty()
    )
    assert baseline.coefficients(test_df).where("coefficient != 0").isEmpty()
    assert (
        baseline.cross_validate_ridge_penalties(test_df)
        .where("cv_rmse_mean IS NOT NULL")
        .isEmpty()
    )
    with pytest.raises(NoTrainingRowsError):
        tune_models(test_df, PRICE)
    with pytest.raises(MissingColumnError, match="_rs"):
        tune_models(study.clean, PRICE)


def test_logistic_regression_satisfies_optimality_condition(study):
    with training_set(study.plain_table, TIER) as data:
        model = LogisticLearner().fit(data, {"C": 0.01, "tolerance": 1e-9})
    rows, features = _collect_rows_and_features(study.plain_table.where("is_train"))
    exp_logits = np.exp(model.scores(features))
    residuals = (
        exp_logits / exp_logits.sum(axis=1, keepdims=True)
        - np.eye(3)[rows.price_tier - 1]
    )
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    np.testing.assert_allclose(
        0.01 * residuals.T @ standardized,
        -model.coefficients * model.deviation,
        atol=1e-3,
    )


@pytest.fixture(scope="module")
def curved(spark):
    """Return listings with nonlinear prices, a constant feature and a feature that is always NaN, null or -inf."""
    return spark.range(3000).selectExpr(
        "id listing_id",
        "id < 2400 is_train",
        "sin(id) beds_rs",
        "cos(id * 7) baths_rs",
        "3D is_hot_rs",
        "array(double('nan'), NULL, double('-inf'))[int(id % 3)] hoa_value_rs",
        "exp(13 + beds_rs * baths_rs) price_value",
        "int(2 + sign(round(beds_rs * baths_rs * 2))) price_tier",
    )


@pytest.mark.parametrize("name", ["kernel", "neural"])
def test_nonlinear_models_learn_feature_interaction(curved, name):
    [price_model], [tier_model] = tune_models(
        curved, PRICE, [name], "quick"
    ), tune_models(curved, TIER, [name], "quick")
    test = tier_model.transform(
        price_model.transform(curved.where("NOT is_train"))
    ).toPandas()
    assert np.abs(test.predicted_log - np.log1p(test.price_value)).mean() < 0.08
    assert (test.predicted_tier == test.price_tier).mean() > 0.93


def test_kernel_regression_ignores_errors_within_epsilon(curved):
    params = {
        "C": 5.0,
        "epsilon": 0.3,
        "gamma": "scale",
        "landmarks": 64,
        "max_passes": 60,
    }
    with training_set(curved, PRICE) as data:
        predictions = KernelLearner().fit(data, params).predict(data.rows).toPandas()
    errors = np.abs(predictions.prediction - predictions.label)
    assert 0.2 < errors.max() < 0.32


@pytest.mark.parametrize("size", [1, 7])
def test_all_models_handle_tiny_training_sets(curved, size):
    df = curved.withColumn("is_train", F.col("listing_id") < size)
    for target, output_col in ((PRICE, "predicted_price"), (TIER, "predicted_tier")):
        for model in tune_models(df, target, effort="quick"):
            assert np.isfinite(
                model.transform(df).select(output_col).toPandas()[output_col]
            ).all()


def test_full_searches_have_expected_trial_counts():
    counts = {
        target: [
            len(c.full.candidates()) * c.full.folds for c in CATALOG[target].values()
        ]
        for target in CATALOG
    }
    assert counts == {
        PRICE: [10, 30, 100, 24, 24, 30, 30, 18],
        TIER: [18, 24, 18, 15, 24, 15],
    }


@pytest.fixture(scope="module")
def large_study(spark, large_tables) -> QueryContext:
    return QueryContext(spark, large_tables)


def test_geo_clusters_and_predictions_are_independent_of_parallelism(
    spark, large_study, monkeypatch
):
    def fit_and_predict(context: QueryContext):
        [model] = tune_models(context.table, PRICE, ["neural"], "quick")
        return (
            model.transform(context.table)
            .select("listing_id", "geo_cluster", "predicted_log")
            .toArrow()
        )

    expected = fit_and_predict(large_study)
    assert large_study.table.where("is_train").count() > 16_000
    monkeypatch.setattr(
        SparkContext,
        "defaultParallelism",
        2 if spark.sparkContext.defaultParallelism > 2 else 5,
    )
    other_context = QueryContext(spark, large_study.folder)
    assert_same_rows(fit_and_predict(other_context), expected, tolerance=1e-6)
    assert other_context.features.areas.sizes == large_study.features.areas.sizes


def test_kernel_model_beats_ridge_on_large_dataset(large_study):
    models = large_study.tuned_models(PRICE, ["kernel", "ridge"])
    assert select_best_model(large_study.table, models).name == "kernel"


def test_kernel_options_are_read_from_spark_conf(curved, setting):
    with setting(kernel.SPARK_CONF_KEYS["landmarks"], 40), setting(
        kernel.SPARK_CONF_KEYS["max_passes"], 2
    ):
        [tuned] = tune_models(curved, PRICE, ["kernel"], "quick")
    assert (
        len(tuned.model.landmarks),
        tuned.settings["landmarks"],
        tuned.settings["max_passes"],
    ) == (40, 40, 2)


def test_network_learns_when_large_partitions_are_sharded(curved):
    params = {
        "hidden_layers": (32,),
        "learning_rate": 0.01,
        "alpha": 0.0,
        "batch_size": 3,
        "max_passes": 4,
    }
    with training_set(curved, PRICE) as data:
        assert (
            data.size / data.partitions
            >= 4 * neural.STEPS_PER_JOB * params["batch_size"]
        )
        predictions = (
            neural.NeuralLearner().fit(data, params).predict(data.rows).toPandas()
        )
    assert np.abs(predictions.prediction - predictions.label).mean() < 0.1


def test_boosting_stops_early_and_reports_actual_tree_count(price_models, tier_models):
    for tuned in (
        price_models["boosting"],
        price_models["regularized_boosting"],
        tier_models["boosting"],
    ):
        best_params = json.loads(tuned.best_params)
        assert {ensemble.getNumTrees for ensemble in tuned.model.ensembles} == {
            best_params["trees"]
        }
        assert (
            1 < best_params["trees"] < best_params["most_trees"] == 450
            and "first tree" in best_params["variant"]
        )
    assert (
        price_models["forest"].model.ensembles[0].getNumTrees
        == price_models["forest"].settings["trees"]
        == 200
    )


def test_reported_min_leaf_size_matches_fitted_model(curved):
    with training_set(curved, PRICE) as data:
        best_params = (
            ForestLearner()
            .compare(data, [{"depth": 2, "min_split_rows": 40, "min_leaf_rows": 4}], 2)
            .best
        )
        [tree] = ForestLearner().fit(data, best_params).ensembles
    assert tree.getMinInstancesPerNode() == best_params["min_leaf_rows"] == 20


def test_feature_overflow_fails_training_but_not_prediction(curved):
    def inject_outlier(listing_id: int):
        return curved.withColumn(
            "beds_rs", F.expr(f"if(listing_id = {listing_id}, -1e300, beds_rs)")
        )

    with pytest.raises(FeatureOverflowError, match="listing 17"):
        tune_models(inject_outlier(17), PRICE, ["ridge"])
    [model] = tune_models(inject_outlier(2999), PRICE, ["ridge"])
    assert (
        5e4
        <= model.transform(inject_outlier(2999))
        .where("listing_id = 2999")
        .first()
        .predicted_price
        <= 5e7
    )


def test_cached_model_is_reused_only_for_identical_rows(study, setting, monkeypatch):
    first_model = study.tuned(PRICE, "ridge")
    assert study.tuned(PRICE, "ridge") is first_model
    with setting(REUSE_MODELS_SETTING, "false"):
        assert study.tuned(PRICE, "ridge") is not first_model
    monkeypatch.setattr(
        QueryContext,
        "table",
        study.table.withColumn("price_value", F.col("price_value") + 1),
    )
    assert study.tuned(PRICE, "ridge") is not first_model
