"""Queries on the market feed and the market statistics used to enrich listings."""

from pyspark.sql import DataFrame, SparkSession

from lintel.operators import enrichment, market
from lintel.operators.market import CITY_KEYS, STATE_KEYS, STATISTICS
from lintel.plans import preparation
from lintel.queries.study import QueryContext
from lintel.support.storage import materialize

MARKET_RANK_ERROR = 0.01


def _read_market_listings(spark: SparkSession, folder: str) -> DataFrame:
    return QueryContext(spark, folder).read("market_listings")


def clean_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return active market listings in the supported states with a valid size and price."""
    return market.clean_market(_read_market_listings(spark, folder))


def market_cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the market rows dropped by each cleaning rule."""
    return market.market_funnel(_read_market_listings(spark, folder))


def unmapped_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent unmapped states and the number of rows with an unmapped state."""
    return market.unmapped_states(_read_market_listings(spark, folder))


def city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact living-area quartiles and the median price per square foot for each city."""
    return market.compute_market_statistics(
        materialize(clean_market(spark, folder).drop("price")), CITY_KEYS
    )


def state_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market statistics per state, used as the fallback for cities missing from the market data."""
    return market.compute_market_statistics(
        materialize(clean_market(spark, folder).drop("price", "city_norm")), STATE_KEYS
    )


def market_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate city and state statistics in a single scan, with at most 1% rank error per quantile."""
    stack_expr = "stack(2, 'city', city_norm, 'state', '') AS (level, city_norm)"
    stacked_df = clean_market(spark, folder).selectExpr(
        stack_expr, "state_abbr", *market.MEASURES
    )
    return market.compute_market_statistics(
        stacked_df, ["level", *CITY_KEYS], MARKET_RANK_ERROR
    )


def enrich_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every listing with city statistics, falling back to state statistics, then to those of all listings."""
    ctx = QueryContext(spark, folder)
    enriched_df = preparation.enrich_listings(
        ctx.workspace(), ctx.path("listings"), ctx.path("market_listings")
    )
    return enriched_df.select(
        "listing_id", "city", "state", *STATISTICS, "sqft_join_level"
    )


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listings enriched with city, state or overall statistics."""
    return enrichment.coverage(QueryContext(spark, folder).matched)


def unmatched_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing cities with no matching market statistics."""
    return enrichment.find_unmatched_cities(QueryContext(spark, folder).matched)


def enrichment_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of the asking price with each market statistic, and with beds and baths."""
    return enrichment.price_correlations(QueryContext(spark, folder).enriched)


def median_sqft_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for the `median_sqft` column of the enriched listings."""
    return enrichment.median_sqft_profile(QueryContext(spark, folder).enriched)
