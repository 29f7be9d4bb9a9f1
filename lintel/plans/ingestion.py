"""Ingest delivered files into typed tables. Invalid records are quarantined with a rejection reason."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.parsing import parse_flag
from lintel.operators import market
from lintel.operators.enrichment import MarketLookups
from lintel.operators.lookup import LookupTable
from lintel.plans.preparation import (
    write_enrichment_reports,
    report_on_market,
    store_enriched_listings,
)
from lintel.plans.workspace import Workspace, log_table
from lintel.sources import deliveries
from lintel.sources.schemas import EXTRA_LISTING_TYPES, FLAG_COLUMNS, LISTINGS, MARKET
from lintel.support.parallel import run_concurrently
from lintel.support.storage import checkpoint

# A DataFrame with `file_id`, `file_name` and `file_bytes` columns, or the path to a folder of files.
FileSource = DataFrame | str


def _resolve_files_table(workspace: Workspace, files: FileSource) -> DataFrame:
    return (
        deliveries.list_files(workspace.spark, files)
        if isinstance(files, str)
        else files
    )


def _store_ingested(
    workspace: Workspace, table_name: str, records_df: DataFrame, typed_df: DataFrame
) -> DataFrame:
    stored_df, _ = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.write_table(table_name, typed_df.drop("absent")),
            lambda: workspace.write_table(
                f"{table_name}_rejects", deliveries.get_rejected_records(records_df)
            ),
        ],
    )
    return stored_df


def _store_listings(workspace: Workspace, records_df: DataFrame) -> DataFrame:
    missing_columns = deliveries.find_columns_missing_from_all_files(
        records_df, EXTRA_LISTING_TYPES
    )
    flag_exprs = {name: parse_flag(F.col(name)) for name in FLAG_COLUMNS}
    typed_df = (
        deliveries.to_typed_records(records_df, LISTINGS)
        .drop(*missing_columns)
        .withColumns(flag_exprs)
    )
    return _store_ingested(workspace, "listings", records_df, typed_df)


def ingest_market(workspace: Workspace, files: FileSource) -> DataFrame:
    """Ingest market CSV files into the `market` table. `has_status` flags rows whose file has a status column."""
    records_df = deliveries.parse_files(
        _resolve_files_table(workspace, files), MARKET, workbooks=False
    )
    typed_df = deliveries.to_typed_records(records_df, MARKET).withColumn(
        "has_status", ~F.array_contains("absent", "status")
    )
    return _store_ingested(workspace, "market", records_df, typed_df)


def ingest_listings(
    workspace: Workspace, files: FileSource, extension: str
) -> DataFrame:
    """Ingest listing files with the given `extension` (".csv" or ".xlsx") into the `listings` table."""
    matching_files_df = _resolve_files_table(workspace, files).filter(
        F.col("file_name").endswith(extension)
    )
    return _store_listings(
        workspace, deliveries.parse_files(matching_files_df, LISTINGS)
    )


def load_deliveries(workspace: Workspace, files: FileSource) -> DataFrame:
    """Load each folder's preferred source into the `listings` table and return the outcome for each folder."""
    return _load_deliveries(workspace, files)[1]


def _load_deliveries(
    workspace: Workspace, files: FileSource
) -> tuple[DataFrame, DataFrame]:
    files = _resolve_files_table(workspace, files)
    sources_df = checkpoint(deliveries.select_preferred_sources(files))
    selected_files_df = LookupTable.stored(
        sources_df.select("file_id").dropna(), ["file_id"]
    ).join(files, "semi")
    records_df = deliveries.parse_files(selected_files_df, LISTINGS)
    listings_df, outcomes_df = run_concurrently(
        workspace.spark,
        [
            lambda: _store_listings(workspace, records_df),
            lambda: workspace.write_table(
                "delivery_outcomes",
                deliveries.summarize_delivery_outcomes(sources_df, records_df),
            ),
        ],
    )
    log_table(
        "folders without a usable source", outcomes_df.filter("outcome != 'loaded'")
    )
    return listings_df, outcomes_df


def city_stats_from_files(workspace: Workspace, files: FileSource) -> DataFrame:
    """Build the `city_stats` CSV table from market CSV files, and write the funnel and unmapped-state reports."""
    market_df = ingest_market(workspace, files)

    def write_statistics() -> DataFrame:
        stats_df = market.compute_market_statistics(
            market.clean_market(market_df), market.CITY_KEYS
        )
        return workspace.write_table("city_stats", stats_df, "csv")

    return run_concurrently(
        workspace.spark,
        [write_statistics, lambda: report_on_market(workspace, market_df)],
    )[0]


def enrich_deliveries(
    workspace: Workspace, listing_files: FileSource, market_files: FileSource
) -> DataFrame:
    """Build the enriched listings used for feature engineering from delivered listing folders and market CSV files.

    Every loaded listing is kept, valid or not, with its `folder` and `file_id`. Market statistics overwrite any
    statistics included in a delivery. Also writes the rejects, outcomes, city statistics and enrichment reports.
    """
    load_tasks = [
        partial(_load_deliveries, workspace, listing_files),
        partial(ingest_market, workspace, market_files),
    ]
    (listings_df, outcomes_df), market_df = run_concurrently(
        workspace.spark, load_tasks
    )
    folder_lookup = LookupTable.stored(
        outcomes_df.filter("outcome = 'loaded'").select("file_id", "folder"),
        ["file_id"],
    )
    write_tasks = [
        lambda: store_enriched_listings(
            workspace,
            folder_lookup.join(listings_df),
            MarketLookups.fit(market_df, listings_df),
        ),
        partial(report_on_market, workspace, market_df),
    ]
    enriched_df = run_concurrently(workspace.spark, write_tasks)[0]
    write_enrichment_reports(workspace, enriched_df)
    return enriched_df
