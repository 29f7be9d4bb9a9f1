"""Streaming job that cleans and enriches incoming listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lintel.features.rows import with_row_features
from lintel.operators.cleaning import clean_listings, compute_listing_funnel
from lintel.operators.enrichment import MarketLookups
from lintel.sources.schemas import LISTINGS
from lintel.streaming.arrivals import Arrivals, append_batch
from lintel.support.parallel import repartition_if_small

LISTING_FILE_SCHEMA = (
    "listing_id bigint, price_value double, beds double, baths double, full_baths double, lot_size_value double, "
    "latitude double, longitude double, city string, state string, zip string, listing_remarks string, "
    "key_facts_combined string, is_new_construction string, is_hot string, year_built double, property_type string"
)


def prepare_listings(
    spark: SparkSession, source: Arrivals, lookups: MarketLookups, output_dir: str
) -> StreamingQuery:
    """Append valid listings, with text features, lot size and stored market statistics, to `output_dir`/listings.

    Per-batch counts of the listings dropped by each rule are appended to `output_dir`/funnel.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = repartition_if_small(clean_listings(batch_df), "listing_id")
        append_batch(
            lookups.transform(with_row_features(valid_df)),
            f"{output_dir}/listings",
            batch_id,
        )
        append_batch(compute_listing_funnel(batch_df), f"{output_dir}/funnel", batch_id)

    return source.start(
        source.read(spark, LISTING_FILE_SCHEMA, LISTINGS), output_dir, process_batch
    )
