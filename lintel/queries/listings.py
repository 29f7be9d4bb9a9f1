"""Queries that clean, split, label and summarize the listings."""

from pyspark.sql import DataFrame, SparkSession

from lintel.features.areas import AreaClusters
from lintel.features.price_tiers import PriceTiers
from lintel.features.rows import with_association_fee, with_keyword_signals
from lintel.functions.literals import double
from lintel.operators import charts, cleaning
from lintel.operators.imputation import GapFiller
from lintel.queries.study import QueryContext
from lintel.sources.schemas import LISTING_COLUMNS

TIER_RANK_ERROR = 0.001


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings that pass the completeness and range checks required for modeling."""
    clean_df = cleaning.clean_listings(QueryContext(spark, folder).listings)
    return clean_df.select(
        [name for name in LISTING_COLUMNS if name in clean_df.columns]
    )


def listing_cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listings dropped by each validation rule."""
    return cleaning.compute_listing_funnel(QueryContext(spark, folder).listings)


def impute_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing `year_built` values with the median and missing `property_type` values with the mode."""
    columns = ["year_built", "property_type"]
    listings_df = QueryContext(spark, folder).clean.select("listing_id", *columns)
    return GapFiller.fit(listings_df, columns).transform(listings_df)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean listing's deterministic 80/20 train/test assignment and its log price."""
    return QueryContext(spark, folder).clean.select(
        "listing_id", "is_train", "log_price"
    )


def _assign_price_tiers(ctx: QueryContext, rank_error: float) -> DataFrame:
    tiers = PriceTiers.fit(ctx.clean.filter("is_train"), rank_error)
    threshold_columns = double(tiers.cut_low).alias("cut_low"), double(
        tiers.cut_high
    ).alias("cut_high")
    return tiers.transform(
        ctx.clean.select("listing_id", "price_value", "is_train", *threshold_columns)
    )


def price_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign price tier 1, 2 or 3 using the exact tertiles of the training prices."""
    return _assign_price_tiers(QueryContext(spark, folder), rank_error=0.0)


def price_tiers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Assign price tiers using approximate tertiles computed in a single pass."""
    return _assign_price_tiers(QueryContext(spark, folder), TIER_RANK_ERROR)


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten cities with the most clean listings."""
    return charts.top_cities(QueryContext(spark, folder).clean)


def listing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the clean listings: row count, price statistics, and hot and new-construction counts."""
    return charts.listing_summary(QueryContext(spark, folder).clean)


def listing_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute equal-width histograms of price, log price, luxury score and HOA fee."""
    return charts.listing_histograms(
        with_association_fee(
            with_keyword_signals(QueryContext(spark, folder).texts, flags={})
        )
    )


def price_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of log price."""
    return charts.price_density(QueryContext(spark, folder).clean)


def cluster_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centroid, listing count and mean asking price of each geographic cluster."""
    clean_df = QueryContext(spark, folder).clean
    cluster_model = AreaClusters.fit(clean_df)
    prices_df = cluster_model.with_centres(
        charts.cluster_prices(cluster_model.transform(clean_df))
    )
    return prices_df.select(
        "geo_cluster",
        "centre_latitude",
        "centre_longitude",
        "n_listings",
        "cluster_mean_price",
    )


def map_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic uniform sample of 2,500 listings for the map."""
    return charts.map_sample(QueryContext(spark, folder).clean)
