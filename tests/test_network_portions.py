import numpy as np
from pyspark.sql import functions as F

from lintel.functions.draws import random_sort_key
from lintel.models import neural
from lintel.models.training_set import PRICE, training_set


def test_packed_shards_contain_each_row_once_and_preserve_partition_and_order(
    spark, setting
):
    listings_df = spark.range(900).selectExpr(
        "id listing_id", "true is_train", "double(id) beds_rs", "1e5 + id price_value"
    )
    with training_set(listings_df, PRICE) as data, setting(
        "spark.sql.execution.arrow.maxRecordsPerBatch", 50
    ):
        key_cols = {
            "partition": F.spark_partition_id(),
            "portion": F.pmod(random_sort_key("portions", "listing_id"), 4),
        }
        rows = data.rows.withColumns(key_cols).collect()
        with neural._cache_packed_portions(data, 3, 4) as packed_df:
            packed_rows = packed_df.select(
                F.spark_partition_id(), "portion", "matrix"
            ).collect()
    expected, actual = {}, {}
    for row in rows:
        shard = -1 if row.draw // 3 % 10 == 9 else row.portion
        expected.setdefault((row.partition, shard), []).extend(
            [row.draw % 3, row.label, *row.features]
        )
    for partition, shard, matrix in packed_rows:
        actual.setdefault((partition, shard), []).extend(np.frombuffer(matrix))
    assert (
        actual == expected
        and len(actual) == 5 * data.partitions
        and not packed_df.is_cached
    )
