"""Final streaming results must match batch results, regardless of how files arrive or where a run is interrupted."""

import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lintel.streaming.bucketed_counts import BucketedCounts
from tests.helpers import column, market, recorded_plans


def test_batch_reads_only_matching_buckets_of_compacted_state(spark, tmp_path):
    bucketed_counts = BucketedCounts(str(tmp_path), ["city"], buckets=64)
    cities = ["Elm", "Ash", "Fir"]
    for batch_id in [*range(10), 9]:
        batch_df = market(spark, *[{"city": cities[batch_id % 3]}] * 5).select(
            "city", "price"
        )
        with recorded_plans(spark) as plans:
            counts = bucketed_counts.add(batch_df, batch_id).collect()
        assert counts == [(cities[batch_id % 3], "200000", 5 * (batch_id // 3 + 1))]
        assert len(set(re.findall(r"bucket=\d+", "".join(plans)))) == (batch_id >= 3)
    assert spark.read.parquet(str(tmp_path)).count() == 2 * len(cities)
