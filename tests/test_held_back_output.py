"""Tasks with large outputs buffer them until all of their input has been consumed."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from lintel.models import neural
from lintel.support import arrays


def test_packing_consumes_entire_partition_before_yielding(spark, monkeypatch):
    df = spark.range(30).selectExpr(
        "id listing_id", "id draw", "1D label", "array(sin(id)) features"
    )
    calls, original = [], type(df).mapInArrow
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda *args: calls.append(args) or original(*args)
    )
    with neural._cache_packed_portions(SimpleNamespace(rows=df), 2, 3):
        [(input_df, pack, _)] = calls
    input_batches = iter(input_df.toArrow().to_batches(max_chunksize=2))
    next(pack(input_batches))
    assert list(input_batches) == []


@pytest.mark.parametrize("count", [0, 1, 5])
def test_buffer_outputs_preserves_batch_contents_and_order(count):
    batches = [
        pa.record_batch({"value": np.arange(1_000_000) + i}) for i in range(count)
    ]
    assert list(arrays.buffer_outputs(iter(batches))) == batches
