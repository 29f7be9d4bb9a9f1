"""Lookup joins that choose between broadcasting and salting based on the size of the lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.support.storage import checkpoint

BROADCAST_BYTES_SETTING = "spark.lintel.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class LookupTable:
    """A table with few rows per join key. Uses a broadcast join if small enough, and salts hot keys otherwise."""

    table: DataFrame
    keys: list[str]
    is_small: bool

    @classmethod
    def stored(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Create a lookup from a table that is already cheap to scan, estimating its size to pick the join strategy."""
        [(size_bytes,)] = table.selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        ).collect()
        return cls(
            table, list(keys), size_bytes <= get_broadcast_limit(table.sparkSession)
        )

    @classmethod
    def computed(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Checkpoint a table to avoid recomputation, then create a lookup from it."""
        return cls.stored(checkpoint(table), keys)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` (the left side) to the lookup table on its keys."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return self._salted_join(df, how)

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join with hot keys salted across all shuffle partitions, replicating only the lookup rows for those keys."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        top_keys = (
            df.groupBy(self.keys).count().orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
        )
        hot_keys = F.broadcast(
            checkpoint(
                top_keys.select(*self.keys, F.lit(num_partitions).alias("_salts"))
            )
        )
        num_salts = F.coalesce("_salts", F.lit(1))
        # Null keys never match in a join, even against `hot_keys`, but can cause just as much skew.
        has_null_key = F.array_contains(F.array(*map(F.isnull, self.keys)), True)
        salted = df.withColumn("_salt", F.spark_partition_id()).join(
            hot_keys, self.keys, "left"
        )
        salted = salted.withColumn(
            "_salt",
            F.col("_salt") % F.when(has_null_key, num_partitions).otherwise(num_salts),
        ).drop("_salts")
        replicated = self.table.join(hot_keys, self.keys, "left")
        replicated = replicated.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop("_salts")
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")
