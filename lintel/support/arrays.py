"""Numpy inside tasks: array columns as matrices, and sums of fixed-size arrays over a whole table."""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnBatch = dict[str, np.ndarray | pa.Array]

# The most partial sums, and the most bytes of them, that are ever added up in one place.
FAN_IN, FAN_IN_BYTES = 32, 256 * 1024 * 1024
# More than two partial sums reach the calling process only if together they are as small as this.
MAX_COLLECT_BYTES = 256 * 1024
_CHUNK_SIZE = 64 * 1024
_PARTIAL_SCHEMA = "piece long, slot long, total binary"
# A task's output waits in memory up to this size, and beyond it in a temporary file.
_MAX_BUFFER_BYTES = 16 * 1024 * 1024


def _from_arrow(column: pa.Array) -> np.ndarray | pa.Array:
    """A numeric column as a vector, a column of equally long arrays as a matrix, and text as it is."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        return column
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def iter_column_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """The batches that have rows, each with its columns by name."""
    return (
        dict(zip(batch.schema.names, map(_from_arrow, batch.columns)))
        for batch in batches
        if len(batch)
    )


def _to_arrow(values: np.ndarray) -> pa.Array:
    flat = pa.array(values.astype(np.float64).ravel())
    if values.ndim == 1:
        return flat
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat
    )


def buffer_outputs(outputs: Iterator) -> Iterator:
    """A task's outputs, of which the first is released only when the last is made and so all input has been read.

    A task that sends much while much is still being sent to it can stall the connection to its executor for good.
    """
    with SpooledTemporaryFile(_MAX_BUFFER_BYTES) as waiting:
        for output in outputs:
            pickle.dump(output, waiting, pickle.HIGHEST_PROTOCOL)
        end = waiting.tell()
        waiting.seek(0)
        while waiting.tell() < end:
            yield pickle.load(waiting)


def apply_numpy_udf(
    function: Callable[..., np.ndarray], returns: str, *columns: str | Column
) -> Column:
    """Apply a numpy function to Arrow batches of `columns`. It `returns` "double" or "array<double>"."""

    def apply(*batch: pa.Array) -> pa.Array:
        return _to_arrow(function(*map(_from_arrow, batch)))

    return F.arrow_udf(apply, returns)(*columns)


def _sum_partials(partials: list[tuple[int, bytes]]) -> np.ndarray:
    return sum(np.frombuffer(total) for _, total in sorted(partials))


def _merge_partials(key: tuple, partials: pa.Table) -> pa.Table:
    total = _sum_partials(
        list(zip(partials["slot"].to_pylist(), partials["total"].to_pylist()))
    )
    return pa.table(
        {
            "piece": [key[0].as_py()],
            "slot": [key[1].as_py()],
            "total": [total.tobytes()],
        }
    )


def sum_over_partitions(
    rows: DataFrame,
    summarize: Callable[[Iterator[ColumnBatch]], np.ndarray],
    partitions: int | None = None,
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Reduce each partition to one fixed-size array with `summarize` and return the flattened sum.

    Partial sums are merged in a tree, so the memory needed in any one place does not grow with the table, and in
    partition order, so the result does not depend on which task finishes first. A long array is merged in pieces, which
    different tasks add up.
    """

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = summarize(iter_column_batches(batches)).astype(np.float64).ravel()
        slot = TaskContext.get().partitionId()
        for start in range(0, len(total), _CHUNK_SIZE):
            piece = total[start : start + _CHUNK_SIZE].tobytes()
            yield pa.record_batch({"piece": [start], "slot": [slot], "total": [piece]})

    result = summarize(iter(())).astype(np.float64).ravel()
    fan_in = max(2, min(fan_in, FAN_IN_BYTES // result.nbytes))
    collected = max(2, min(fan_in, MAX_COLLECT_BYTES // result.nbytes))
    partials = rows.mapInArrow(partial_sum, _PARTIAL_SCHEMA)
    remaining = partitions or rows.rdd.getNumPartitions()
    while remaining > collected:
        branches = partials.withColumn(
            "branch", F.floor(F.col("slot") / fan_in)
        ).groupBy("piece", "branch")
        partials = branches.applyInArrow(_merge_partials, _PARTIAL_SCHEMA)
        remaining = -(-remaining // fan_in)
    pieces = defaultdict(list)
    for start, slot, total in partials.collect():
        pieces[start].append((slot, total))
    for start, own in pieces.items():
        result[start : start + _CHUNK_SIZE] += _sum_partials(own)
    return result
