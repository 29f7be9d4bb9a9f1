"""Build the processed table from raw listings and market data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lintel.features.assembly import fit_features
from lintel.features.default_words import default_lexicon, default_stop_words
from lintel.operators import enrichment, market
from lintel.operators.cleaning import (
    clean_listings,
    compute_listing_funnel,
    with_train_test_split,
)
from lintel.operators.enrichment import MarketLookups
from lintel.operators.imputation import GapFiller
from lintel.plans.workspace import Workspace
from lintel.sources.deliveries import LISTING_SOURCES
from lintel.sources.schemas import (
    LEXICON,
    LISTING_COLUMNS,
    LISTING_EXPORTS,
    LISTINGS,
    MARKET,
    STOP_WORDS,
)
from lintel.sources.tables import read_first_existing_input, read_input
from lintel.support.parallel import run_concurrently
from lintel.support.storage import materialize

ENRICHED_TABLE = "enriched_listings"
MARKET_STATE = "market"
FEATURE_STATE = "features"


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read listings from `path`, using the preferred source if `path` is a delivery folder.

    If `listing_id` is missing, IDs are generated and materialized so that they stay stable across task retries.
    """
    listings_df = read_first_existing_input(
        spark, [*(f"{path}/{name}" for name in LISTING_SOURCES), path], LISTING_EXPORTS
    )
    if "listing_id" in listings_df.columns:
        return listings_df
    return materialize(
        listings_df.selectExpr("monotonically_increasing_id() AS listing_id", "*")
    )


def enrich_listings(
    workspace: Workspace, listings_path: str, market_path: str, rank_error: float = 0.0
) -> DataFrame:
    """Write the city and state statistics and the enriched listings, preserving all listing rows and columns."""
    spark = workspace.spark
    listings_df = read_listings(spark, listings_path)
    feed = read_input(spark, market_path, MARKET)

    def enrich() -> DataFrame:
        return store_enriched_listings(
            workspace,
            listings_df,
            MarketLookups.fit(feed, listings_df, rank_error=rank_error),
        )

    enriched_df = run_concurrently(
        spark, [enrich, partial(report_on_market, workspace, feed)]
    )[0]
    write_enrichment_reports(workspace, enriched_df)
    return enriched_df


def store_enriched_listings(
    workspace: Workspace, listings_df: DataFrame, lookups: MarketLookups
) -> DataFrame:
    """Write the lookups and the enriched listings to the paths that `build_features` reads from."""
    write_tasks = [
        partial(workspace.write_table, ENRICHED_TABLE, lookups.transform(listings_df)),
        partial(lookups.save, workspace.model_path(MARKET_STATE)),
    ]
    return run_concurrently(workspace.spark, write_tasks)[0]


def write_enrichment_reports(workspace: Workspace, enriched_df: DataFrame) -> None:
    """Write reports on join coverage and the data quality of the joined market statistics."""
    workspace.write_reports(
        {
            "enrichment_coverage": partial(enrichment.coverage, enriched_df),
            "enrichment_correlations": partial(
                enrichment.price_correlations, enriched_df
            ),
            "median_sqft_profile": partial(enrichment.median_sqft_profile, enriched_df),
        }
    )


def report_on_market(workspace: Workspace, feed: DataFrame) -> None:
    """Report how many market rows were read, dropped and retained, and which states could not be mapped."""
    workspace.write_reports(
        {
            "market_funnel": partial(market.market_funnel, feed),
            "unmapped_states": partial(market.unmapped_states, feed),
        }
    )


def build_features(
    workspace: Workspace,
    listings_path: str | None = None,
    lexicon_path: str | None = None,
    stop_words_path: str | None = None,
    rank_error: float = 0.0,
) -> DataFrame:
    """Write the processed table with raw, derived and scaled columns, and save the fitted feature model.

    Reads the workspace's enriched listings if they exist, otherwise the source at `listings_path`. Listings without
    market statistics produce five fewer features. The lexicon and stop words use defaults when no path is given.
    """
    spark = workspace.spark
    enriched_path = workspace.table_path(ENRICHED_TABLE)
    if listings_path is None or workspace.is_complete(enriched_path):
        listings_df = read_input(spark, enriched_path, LISTINGS)
        load_lookups = partial(
            MarketLookups.load, spark, workspace.model_path(MARKET_STATE)
        )
    else:
        listings_df, load_lookups = read_listings(spark, listings_path), None
    lexicon = (
        read_input(spark, lexicon_path, LEXICON)
        if lexicon_path
        else default_lexicon(spark)
    )
    stop_words = (
        read_input(spark, stop_words_path, STOP_WORDS)
        if stop_words_path
        else default_stop_words(spark)
    )

    clean_df = clean_listings(listings_df)
    imputer, _ = run_concurrently(
        spark,
        [
            partial(
                GapFiller.fit,
                clean_df,
                [name for name in clean_df.columns if name not in LISTING_COLUMNS],
                rank_error,
            ),
            lambda: workspace.write_report(
                "listing_funnel", compute_listing_funnel(listings_df)
            ),
        ],
    )
    model, features_df = fit_features(
        with_train_test_split(imputer.transform(clean_df)),
        lexicon,
        stop_words,
        load_lookups,
        rank_error,
    )
    write_tasks = [
        partial(workspace.processed.replace, features_df),
        partial(model.save, workspace.model_path(FEATURE_STATE)),
    ]
    return run_concurrently(spark, write_tasks)[0]
