"""Evaluate the baseline on unseen cities using grouped k-fold cross-validation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.features.assembly import scaled_name, get_unscaled_feature_names
from lintel.features.locations import LOCATION_COLUMNS, LocationEncoder
from lintel.features.scaling import Scaler
from lintel.functions.draws import split_hash
from lintel.functions.text import normalize_label
from lintel.models.baseline import fit_baseline
from lintel.models.price_metrics import summarize_holdout_metrics
from lintel.support.frames import union_by_name
from lintel.support.parallel import run_concurrently
from lintel.support.storage import materialize

NUM_FOLDS = 5


def _predict_out_of_fold(table: DataFrame, fold: int) -> DataFrame:
    """Predict every listing's price with an encoder, scaler and model fitted on all folds except `fold`."""
    split_df = table.withColumn("is_train", F.col("fold") != fold)
    encoded_df = LocationEncoder.fit(split_df.filter("is_train")).transform(split_df)
    scaler = Scaler.robust(
        encoded_df.filter("is_train"),
        {name: scaled_name(name) for name in get_unscaled_feature_names(encoded_df)},
    )
    scaled_df = scaler.transform(encoded_df)
    predictions_df = fit_baseline(scaled_df).transform(scaled_df)
    return predictions_df.select(
        F.lit(fold).alias("fold"), "is_train", "price_value", "predicted_price"
    )


def city_holdout_metrics(features_df: DataFrame) -> DataFrame:
    """Run five-fold cross-validation grouped by city on unscaled features and return per-fold errors in dollars.

    A random split gives optimistic metrics because the model learns each city's price level. Holding out whole cities
    estimates performance in a new market.
    """
    features = get_unscaled_feature_names(features_df)
    city_key = normalize_label(F.col("city"))
    fold = (1 + split_hash(city_key) % NUM_FOLDS).cast("int")
    selected_df = features_df.select(
        "listing_id", "price_value", "log_price", *LOCATION_COLUMNS, *features
    )
    folds_df = materialize(selected_df.withColumns({"place": city_key, "fold": fold}))
    prediction_dfs = run_concurrently(
        folds_df.sparkSession,
        [partial(_predict_out_of_fold, folds_df, n) for n in range(1, NUM_FOLDS + 1)],
    )
    metrics_df = summarize_holdout_metrics(
        union_by_name(prediction_dfs), len(features), ["fold"]
    )
    fold_sizes_df = folds_df.groupBy("fold").agg(
        F.count_distinct("place").alias("n_places"), F.count("*").alias("n_listings")
    )
    return fold_sizes_df.join(
        metrics_df.select(
            "fold", "rmse", "mae", "mape", "r2", "train_r2", "overfit_gap_r2"
        ),
        "fold",
    )
