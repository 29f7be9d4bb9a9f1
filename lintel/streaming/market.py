"""Streaming job that incrementally updates city statistics from incoming market rows."""

from functools import partial
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lintel.operators.lookup import LookupTable
from lintel.operators.market import (
    CITY_KEYS,
    MEASURES,
    clean_market,
    market_funnel,
    compute_market_statistics,
)
from lintel.sources.replaceable import ReplaceableTable
from lintel.sources.schemas import MARKET
from lintel.streaming.arrivals import Arrivals, append_batch
from lintel.streaming.bucketed_counts import BucketedCounts
from lintel.support.parallel import run_concurrently
from lintel.support.storage import materialize

MARKET_FILE_SCHEMA = (
    "state string, city string, status string, price string, house_size string"
)


def city_stats_table(spark: SparkSession, output_dir: str) -> ReplaceableTable:
    """Return the table that `maintain_city_stats` updates."""
    return ReplaceableTable(spark, f"{output_dir}/city_stats", "city statistics")


def _add_has_status(batch_df: DataFrame) -> DataFrame:
    """Flag whether each row's source file has a status column, as an explicit schema reads a missing one as nulls."""
    if "has_status" in batch_df.columns or "status" not in batch_df.columns:
        return batch_df
    spark = batch_df.sparkSession

    def lacks_status(path: str) -> bool:
        return "status" not in map(
            MARKET.column_for, spark.read.parquet(unquote(path)).columns
        )

    status_counts_df = batch_df.groupBy("source_file").agg(
        F.count("status").alias("stated")
    )
    all_null_files = [
        row.source_file for row in status_counts_df.filter("stated = 0").collect()
    ]
    missing_mask = run_concurrently(
        spark, [partial(lacks_status, path) for path in all_null_files]
    )
    return batch_df.withColumn(
        "has_status",
        ~F.col("source_file").isin(list(compress(all_null_files, missing_mask))),
    )


def maintain_city_stats(
    spark: SparkSession,
    source: Arrivals,
    output_dir: str,
    schema: str = MARKET_FILE_SCHEMA,
    num_buckets: int = 64,
) -> StreamingQuery:
    """Recompute statistics for the cities in each batch and upsert them into the city statistics table.

    `schema` describes the input files. As in the batch job, a file without a status column is assumed to list only
    active homes. Per-batch counts of the rows dropped by each rule are appended to `output_dir`/funnel.

    Exact quantiles need every value seen so far. These are stored as counts per distinct value, hashed by city into
    `num_buckets` buckets, rather than in streaming state, where one task would hold all of a large city's values.
    """
    stats_table = city_stats_table(spark, output_dir)
    value_counts = BucketedCounts(f"{output_dir}/counts", CITY_KEYS, num_buckets)

    def upsert_stats(market_df: DataFrame, batch_id: int) -> None:
        exploded_measures = F.posexplode(F.array(*MEASURES)).alias("measure", "value")
        new_values_df = materialize(
            clean_market(market_df).select(*CITY_KEYS, exploded_measures)
        )
        changed_cities = LookupTable.computed(
            new_values_df.select(*CITY_KEYS).distinct(), CITY_KEYS
        )
        counts_df = changed_cities.join(
            value_counts.add(new_values_df, batch_id), "semi"
        )
        measure_cols = {
            name: F.when(F.col("measure") == index, F.col("value"))
            for index, name in enumerate(MEASURES)
        }
        stats_df = compute_market_statistics(
            counts_df.withColumns(measure_cols), CITY_KEYS, weight="n_rows"
        )
        if stats_table.exists():
            stats_df = stats_df.unionByName(
                changed_cities.join(stats_table.read(), "anti")
            )
        stats_table.replace(stats_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        market_df = _add_has_status(batch_df)
        write_funnel = partial(
            append_batch, market_funnel(market_df), f"{output_dir}/funnel", batch_id
        )
        run_concurrently(
            spark, [partial(upsert_stats, market_df, batch_id), write_funnel]
        )

    return source.start(
        source.read(spark, schema, MARKET, with_source=True), output_dir, process_batch
    )
