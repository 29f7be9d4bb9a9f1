"""Queries that train, compare and evaluate price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.models import baseline, price_metrics
from lintel.models.catalog import TuningEffort
from lintel.models.city_holdout import city_holdout_metrics
from lintel.models.training_set import PRICE
from lintel.operators.opportunities import top_undervalued, with_opportunity_scores
from lintel.plans import pricing
from lintel.queries.study import ModelNames, QueryContext
from lintel.support.storage import materialize

_PRICE_COLUMNS = ("listing_id", "is_train", "price_value", "predicted_price")


def train_price_models(
    spark: SparkSession,
    folder: str,
    contenders: ModelNames = None,
    effort: TuningEffort = "quick",
) -> DataFrame:
    """Tune the candidate price models (all eight by default) and return the leaderboard."""
    ctx = QueryContext(spark, folder)
    return pricing.train_price_models(ctx.workspace(ctx.table), contenders, effort)


def predict_prices(
    spark: SparkSession,
    folder: str,
    contenders: ModelNames = None,
    effort: TuningEffort = "quick",
) -> DataFrame:
    """Predict each cleaned listing's price in dollars with the best model."""
    ctx = QueryContext(spark, folder, contenders, effort)
    return ctx.priced.select(*_PRICE_COLUMNS, F.lit(ctx.winner.name).alias("model"))


def _predict_with_model(ctx: QueryContext, model_name: str) -> DataFrame:
    model = ctx.tuned(PRICE, model_name)
    return model.transform(ctx.table).select(
        *_PRICE_COLUMNS, F.lit(model.best_params).alias("best_params")
    )


def price_model_linear(
    spark: SparkSession, folder: str, effort: TuningEffort = "quick"
) -> DataFrame:
    """Predict prices with ordinary least squares on log price."""
    return _predict_with_model(QueryContext(spark, folder, effort=effort), "linear")


def price_model_ridge(
    spark: SparkSession, folder: str, effort: TuningEffort = "quick"
) -> DataFrame:
    """Predict prices with ridge regression, using a tuned L2 penalty."""
    return _predict_with_model(QueryContext(spark, folder, effort=effort), "ridge")


def price_model_tree(
    spark: SparkSession, folder: str, effort: TuningEffort = "quick"
) -> DataFrame:
    """Predict prices with a tuned decision tree."""
    return _predict_with_model(QueryContext(spark, folder, effort=effort), "tree")


def price_model_forest(
    spark: SparkSession, folder: str, effort: TuningEffort = "quick"
) -> DataFrame:
    """Predict prices with a tuned random forest."""
    return _predict_with_model(QueryContext(spark, folder, effort=effort), "forest")


def price_model_boosting(
    spark: SparkSession, folder: str, effort: TuningEffort = "quick"
) -> DataFrame:
    """Predict prices with tuned shallow gradient-boosted trees."""
    return _predict_with_model(QueryContext(spark, folder, effort=effort), "boosting")


def price_model_regularized_boosting(
    spark: SparkSession, folder: str, effort: TuningEffort = "quick"
) -> DataFrame:
    """Predict prices with deeper boosted trees, regularized by feature subsampling and a minimum leaf size."""
    return _predict_with_model(
        QueryContext(spark, folder, effort=effort), "regularized_boosting"
    )


def price_model_kernel(
    spark: SparkSession, folder: str, effort: TuningEffort = "quick"
) -> DataFrame:
    """Predict prices with support vector regression, using a Gaussian (RBF) kernel."""
    return _predict_with_model(QueryContext(spark, folder, effort=effort), "kernel")


def price_model_neural(
    spark: SparkSession, folder: str, effort: TuningEffort = "quick"
) -> DataFrame:
    """Predict prices with a tuned feed-forward neural network."""
    return _predict_with_model(QueryContext(spark, folder, effort=effort), "neural")


def baseline_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Predict log and dollar prices with the ridge baseline on the plain features."""
    features_df = QueryContext(spark, folder).plain_table
    predictions_df = baseline.fit_baseline(features_df).transform(features_df)
    return predictions_df.select(
        "listing_id", "is_train", "price_value", "predicted_log", "predicted_price"
    )


def ridge_penalty_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-validated error in dollars for each of six ridge penalties."""
    return baseline.cross_validate_ridge_penalties(
        QueryContext(spark, folder).plain_table
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline's error metrics in dollars on the training and test sets."""
    features_df = QueryContext(spark, folder).plain_table
    model = baseline.fit_baseline(features_df)
    return price_metrics.regression_metrics(
        model.transform(features_df), len(model.features)
    )


def city_holdout_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline's error metrics in dollars on held-out cities, for each of five folds grouped by city."""
    ctx = QueryContext(spark, folder)
    return city_holdout_metrics(ctx.plain_features.transform(ctx.texts))


def enrichment_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much the market statistics improve the baseline's accuracy."""
    return baseline.compute_enrichment_lift(QueryContext(spark, folder).plain_table)


def baseline_undervalued(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten listings priced furthest below the baseline's prediction."""
    opportunities_df = with_opportunity_scores(
        materialize(baseline_prices(spark, folder))
    )
    return top_undervalued(
        opportunities_df,
        columns=(*_PRICE_COLUMNS, "pricing_gap_pct", "investment_opportunity_score"),
    )
