"""Running counts of a stream, compacted into hash buckets so that each batch rewrites only the affected buckets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.support.storage import materialize, read_json, write_json


@dataclass(frozen=True)
class BucketedCounts:
    """Running count (`n_rows`) of each distinct row, hash-bucketed by `keys`.

    Each bucket alternates between two slot directories, and a JSON manifest written after each batch records the
    active slots. A batch never overwrites the previous batch's counts, so replaying it is idempotent.
    The number of `buckets` is fixed by the first batch.
    """

    path: str
    keys: Sequence[str]
    buckets: int

    def _document(self, batch_id: int) -> str:
        return f"{self.path}/_after_{batch_id % 2}.json"

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge in a batch and return all counts in the affected buckets. `batch_df` should be cheap to scan twice."""
        spark = batch_df.sparkSession
        manifest = {"buckets": self.buckets, "slots": {}}
        if batch_id:
            manifest = read_json(
                spark, self._document(batch_id - 1), "the counts of the batch before"
            )
        slots, bucket_col = manifest["slots"], F.pmod(
            F.xxhash64(*self.keys), manifest["buckets"]
        )
        affected_buckets = [
            str(bucket)
            for (bucket,) in batch_df.select(bucket_col).distinct().collect()
        ]
        counts_df = batch_df.withColumn("n_rows", F.lit(1).cast("long"))
        if existing_paths := [
            f"{self.path}/bucket={bucket}/slot={slots[bucket]}"
            for bucket in affected_buckets
            if bucket in slots
        ]:
            counts_df = counts_df.union(
                spark.read.schema(counts_df.schema).parquet(*existing_paths)
            )
        merged_df = materialize(
            counts_df.groupBy(batch_df.columns).agg(F.sum("n_rows").alias("n_rows"))
        )

        slots |= {bucket: 1 - slots.get(bucket, 1) for bucket in affected_buckets}
        slot_col = bucket_col.isin(
            [int(bucket) for bucket in affected_buckets if slots[bucket]]
        ).cast("int")
        output_df = merged_df.withColumns(
            {"bucket": bucket_col, "slot": slot_col}
        ).hint("rebalance", "bucket")
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("bucket", "slot").parquet(self.path)
        write_json(spark, self._document(batch_id), manifest)
        return merged_df
