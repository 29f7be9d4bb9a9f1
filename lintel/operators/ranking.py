"""Top-k reports and fixed-size samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.draws import random_sort_key


def top_n(df: DataFrame, count: int, *sort_keys: str | Column) -> DataFrame:
    """Return the first `count` rows ordered by `sort_keys`, with a leading 1-based `position` column.

    Each task keeps only its local top rows, so only the final `count` rows are numbered in a single partition.
    """
    top_rows = (
        df.orderBy(*sort_keys).limit(count).coalesce(1).sortWithinPartitions(*sort_keys)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def sample_rows(
    df: DataFrame, count: int, salt: str, key: str = "listing_id"
) -> DataFrame:
    """Uniformly sample exactly `count` rows (or all, if there are fewer), independent of row order and partitioning."""
    return df.orderBy(random_sort_key(salt, key), key).limit(count)
