"""Queries that ingest delivered files and export CSV tables for downstream stages."""

from pyspark.sql import DataFrame, SparkSession

from lintel.operators.market import STATISTICS
from lintel.plans import ingestion
from lintel.queries.listings import clean_listings
from lintel.queries.study import QueryContext
from lintel.sources.schemas import LISTING_COLUMNS
from lintel.sources.tables import read_parquet


def _read_files_table(ctx: QueryContext, table_name: str) -> DataFrame:
    return read_parquet(ctx.spark, ctx.path(table_name), "delivered files")


def ingest_market_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest market CSV files with differing headers into a single typed table."""
    ctx = QueryContext(spark, folder)
    return ingestion.ingest_market(
        ctx.workspace(), _read_files_table(ctx, "market_files")
    ).drop("has_status")


def _ingest_listings(ctx: QueryContext, extension: str) -> DataFrame:
    listings_df = ingestion.ingest_listings(
        ctx.workspace(), _read_files_table(ctx, "listing_files"), extension
    )
    return listings_df.select("file_id", *LISTING_COLUMNS)


def ingest_listing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest listing CSV files using the declared schema, handling quotes and line breaks in remarks."""
    return _ingest_listings(QueryContext(spark, folder), ".csv")


def ingest_listing_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the first sheet of each listing workbook using the declared schema. Corrupt workbooks are quarantined."""
    return _ingest_listings(QueryContext(spark, folder), ".xlsx")


def load_listing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivered folder's preferred listings source and return the outcomes."""
    ctx = QueryContext(spark, folder)
    return ingestion.load_deliveries(
        ctx.workspace(), _read_files_table(ctx, "listing_files")
    )


def market_files_to_city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute city statistics directly from delivered market CSV files."""
    ctx = QueryContext(spark, folder)
    return ingestion.city_stats_from_files(
        ctx.workspace(), _read_files_table(ctx, "market_files")
    )


def enrich_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every listing in the delivered folders with statistics from the delivered market files."""
    ctx = QueryContext(spark, folder)
    file_tables = _read_files_table(ctx, "listing_files"), _read_files_table(
        ctx, "market_files"
    )
    enriched_df = ingestion.enrich_deliveries(ctx.workspace(), *file_tables)
    source_columns = ("folder", "file_id", "listing_id", "price_value", "city", "state")
    return enriched_df.select(*source_columns, *STATISTICS, "sqft_join_level")


def export_listings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean listings to a CSV staging table and read them back losslessly."""
    return (
        QueryContext(spark, folder)
        .workspace()
        .write_table("clean_listings", clean_listings(spark, folder), "csv")
    )
