"""Regression metrics for price models, computed on dollar prices, and the model leaderboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.functions.literals import collection_literal
from lintel.models.training_set import PRICE
from lintel.models.tuning import TunedModel
from lintel.operators.ranking import top_n
from lintel.support.frames import create_small_df

PRICE_LEADERBOARD_SCHEMA = (
    "model string, position int, n_train bigint, n_test bigint, rmse double, mae double, r2 double, mape double, "
    "adjusted_r2 double, explained_variance double, train_r2 double, train_rmse double, overfit_gap_r2 double, "
    "best_params string"
)


def regression_metrics(
    predictions_df: DataFrame, n_features: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics of `predicted_price` against `price_value` for each group's training and test rows."""
    errors_df = predictions_df.selectExpr(
        *keys, "is_train", "price_value AS y", "price_value - predicted_price AS error"
    )
    agg_exprs = (
        "count(*) AS n_rows",
        "avg(error * error) AS squared",
        "avg(abs(error)) AS mae",
        "100 * avg(if(abs(y) >= 1, abs(error / y), NULL)) AS mape",
        "var_pop(error) AS error_variance",
        "if(min(y) < max(y), var_pop(y), NULL) AS price_variance",
    )
    residual_dof = f"(n_rows - {n_features} - 1)"
    return (
        errors_df.groupBy(*keys, "is_train")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            *keys,
            "is_train",
            "n_rows",
            "sqrt(squared) AS rmse",
            "mae",
            "mape",
            "1 - squared / price_variance AS r2",
            "1 - error_variance / price_variance AS explained_variance",
            f"if({residual_dof} > 0, 1 - squared / price_variance * (n_rows - 1) / {residual_dof}, NULL) AS adjusted_r2",
        )
    )


def summarize_holdout_metrics(
    predictions_df: DataFrame, n_features: int, keys: Sequence[str]
) -> DataFrame:
    """Return one row per group with its test metrics, training metrics and train-test R2 gap."""
    test_metrics = ("rmse", "mae", "r2", "mape", "adjusted_r2", "explained_variance")
    pivot_exprs = (
        "zeroifnull(max(n_rows) FILTER (WHERE is_train)) AS n_train",
        "zeroifnull(max(n_rows) FILTER (WHERE NOT is_train)) AS n_test",
        *[
            f"max({name}) FILTER (WHERE NOT is_train) AS {name}"
            for name in test_metrics
        ],
        *[
            f"max({name}) FILTER (WHERE is_train) AS train_{name}"
            for name in ("r2", "rmse")
        ],
    )
    summary_df = (
        regression_metrics(predictions_df, n_features, keys)
        .groupBy(*keys)
        .agg(*map(F.expr, pivot_exprs))
    )
    return summary_df.withColumn("overfit_gap_r2", F.col("train_r2") - F.col("r2"))


def predict_with_models(df: DataFrame, models: Sequence[TunedModel]) -> DataFrame:
    """Return one row per listing and model index (`number`) in a single scan. All models must use the same features."""
    scored_df = (
        models[0].with_features(df).select("is_train", "price_value", "features")
    )
    prediction_cols = [f"prediction_{index}" for index in range(len(models))]
    for name, model in zip(prediction_cols, models):
        scored_df = model.model.predict(scored_df).withColumnRenamed("prediction", name)
    exploded_df = scored_df.select(
        "is_train",
        "price_value",
        F.posexplode(F.array(*prediction_cols)).alias("number", "prediction"),
    )
    return exploded_df.withColumns(PRICE.results())


def select_best_model(df: DataFrame, models: Sequence[TunedModel]) -> TunedModel:
    """Return the model that would rank first on the leaderboard, scoring only the test rows."""
    predictions_df = predict_with_models(df.filter("NOT is_train"), models).withColumn(
        "label", PRICE.label()
    )
    rmse_by_model = dict(predictions_df.groupBy("number").agg(PRICE.loss()).collect())
    return models[
        min(
            range(len(models)),
            key=lambda index: (rmse_by_model.get(index, 0.0), models[index].name),
        )
    ]


def rank_price_models(
    df: DataFrame, models: Sequence[TunedModel]
) -> tuple[DataFrame, TunedModel]:
    """Return the leaderboard, sorted by ascending test RMSE, and the best model."""
    summary_df = summarize_holdout_metrics(
        predict_with_models(df, models), len(models[0].features), ["number"]
    )
    model_info = F.get(
        collection_literal(
            [(model.name, model.best_params) for model in models],
            "array<array<string>>",
        ),
        "number",
    )
    named_df = summary_df.withColumns(
        {"model": model_info[0], "best_params": model_info[1]}
    )
    ranked_df = top_n(named_df, len(models), F.asc_nulls_last("rmse"), "model")
    rows = (
        ranked_df.to(StructType.fromDDL(PRICE_LEADERBOARD_SCHEMA))
        .orderBy("position")
        .collect()
    )
    best_model = next(model for model in models if model.name == rows[0].model)
    return create_small_df(df.sparkSession, rows, PRICE_LEADERBOARD_SCHEMA), best_model
