"""Queries that derive individual feature groups or the full feature set."""

from pyspark.sql import DataFrame, SparkSession

from lintel.features import rows
from lintel.features.areas import AreaClusters
from lintel.features.assembly import (
    get_scaled_feature_names,
    scaled_name,
    get_unscaled_feature_names,
)
from lintel.features.locations import LocationEncoder
from lintel.features.scaling import Scaler, build_quartile_report
from lintel.features.sentiment import with_sentiment
from lintel.features.terms import SVD_COLUMNS, TextSvdModel, Vocabulary, get_top_terms
from lintel.features.word_lists import WordList
from lintel.functions.signals import FLAG_KEYWORDS, SCORE_KEYWORDS
from lintel.plans import preparation
from lintel.queries.study import QueryContext
from lintel.support.parallel import repartition_if_small

SCALER_RANK_ERROR = 0.001


def keyword_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Derive luxury and amenity scores, and renovation, view and condition flags, from each listing's text."""
    listings_df = repartition_if_small(
        QueryContext(spark, folder).listings, "listing_id"
    )
    return rows.with_keyword_signals(listings_df).select(
        "listing_id", *SCORE_KEYWORDS, *FLAG_KEYWORDS
    )


def hoa_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the homeowners' association (HOA) fee from each listing's key facts."""
    return rows.with_association_fee(QueryContext(spark, folder).listings).select(
        "listing_id", "hoa_value"
    )


def lot_and_room_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lot size in square feet and the room ratios for each clean listing."""
    features_df = rows.with_lot_and_rooms(QueryContext(spark, folder).clean)
    return features_df.select(
        "listing_id",
        "lot_size_sqft",
        "bath_bed_ratio",
        "total_rooms",
        "room_density_score",
    )


def remark_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score the sentiment of each listing's remarks, from -1 to 1."""
    ctx = QueryContext(spark, folder)
    sentiment_df = with_sentiment(
        repartition_if_small(ctx.listings, "listing_id"),
        WordList.of(ctx.read("sentiment_lexicon")),
    )
    return sentiment_df.select("listing_id", "sentiment_score")


def geo_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean listing's geographic cluster, with the cluster's centroid and listing count."""
    coordinates_df = QueryContext(spark, folder).clean.select(
        "listing_id", "is_train", "latitude", "longitude"
    )
    cluster_model = AreaClusters.fit(coordinates_df)
    clustered_df = cluster_model.with_centres(cluster_model.transform(coordinates_df))
    return clustered_df.select(
        *coordinates_df.columns,
        "geo_cluster",
        "centre_latitude",
        "centre_longitude",
        "geo_desirability",
    )


def _load_training_text(ctx: QueryContext) -> tuple[DataFrame, WordList]:
    return ctx.texts.filter("is_train"), WordList.of(ctx.read("stop_words"))


def text_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent unigrams and bigrams in the training text, with their IDF values."""
    return get_top_terms(*_load_training_text(QueryContext(spark, folder)))


def text_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each clean listing's L2-normalized TF-IDF weights over the training vocabulary."""
    ctx = QueryContext(spark, folder)
    return Vocabulary.fit(*_load_training_text(ctx)).weights_by_term(
        ctx.texts, "listing_id"
    )


def text_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Project each clean listing's text onto 20 SVD components."""
    ctx = QueryContext(spark, folder)
    return (
        TextSvdModel.fit(*_load_training_text(ctx))
        .transform(ctx.texts)
        .select("listing_id", *SVD_COLUMNS)
    )


def location_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode city and state using the smoothed mean log prices of the training listings."""
    clean_df = QueryContext(spark, folder).clean
    return LocationEncoder.fit(clean_df.filter("is_train")).transform(
        clean_df.select("listing_id", "city", "state")
    )


def robust_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base features, scaled by their training median and interquartile range."""
    features_df = QueryContext(spark, folder).plain_table
    return features_df.select(
        "listing_id", "is_train", *get_scaled_feature_names(features_df)
    )


def scaler_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate training quartiles for each base feature in a single pass."""
    ctx = QueryContext(spark, folder)
    train_df = ctx.plain_features.transform(ctx.texts.filter("is_train"))
    return build_quartile_report(
        train_df, get_unscaled_feature_names(train_df), SCALER_RANK_ERROR
    )


def standard_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the robust-scaled base features to zero mean and unit variance on the training rows."""
    features_df = QueryContext(spark, folder).plain_table
    column_mapping = {
        scaled_name(name): f"{name}_z"
        for name in get_unscaled_feature_names(features_df)
    }
    standardized_df = Scaler.standard(
        features_df.filter("is_train"), column_mapping
    ).transform(features_df)
    return standardized_df.select("listing_id", "is_train", *column_mapping.values())


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the processed table and return the split, price tier, geographic cluster and all scaled model features."""
    ctx = QueryContext(spark, folder)
    workspace = ctx.workspace()
    preparation.store_enriched_listings(workspace, ctx.listings, ctx.fit_market())
    features_df = preparation.build_features(
        workspace,
        ctx.path("listings"),
        ctx.path("sentiment_lexicon"),
        ctx.path("stop_words"),
    )
    metadata_columns = (
        "listing_id",
        "price_value",
        "is_train",
        "price_tier",
        "geo_cluster",
        "geo_desirability",
    )
    return features_df.select(*metadata_columns, *get_scaled_feature_names(features_df))
