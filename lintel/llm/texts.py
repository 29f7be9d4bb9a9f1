"""Helpers for selecting document text and processing it in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.errors import require_columns

# NumPy needs tens of bytes of working memory per byte of text, so text is processed in slices of this size.
SLICE_BYTES = 256 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few slices, unless the session already sets a limit.

    Batches of long texts otherwise reach 64 MB, and both the JVM and the Python worker hold off-heap copies of them.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * SLICE_BYTES)


def _release_free_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string, substituting the Unicode replacement character for invalid UTF-8."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other columns are pruned and cannot collide with an operator's columns."""
    require_columns(docs, ["doc_id", "text"], "a corpus")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_utf8("text").alias("text"),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most `SLICE_BYTES` of `text` plus one row."""
    _release_free_memory()
    for batch in filter(len, batches):
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        slice_ids = (np.cumsum(lengths) - lengths) // SLICE_BYTES
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)
    _release_free_memory()


def map_texts(
    df: DataFrame, compute_columns: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Apply `compute_columns` to each slice of `df`, returning a DataFrame with the schema `ddl`."""
    schema = ddl_to_arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(list(compute_columns(batch)), schema=schema)

    return df.mapInArrow(map_batches, ddl)


def text_score_column(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    """Return a double column computed by applying `score_fn` to the `text` column one slice at a time."""

    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.zeros(0), *(score_fn(batch["text"]) for batch in batches)]
            )
        )

    return F.arrow_udf(score, "double")(sanitize_utf8("text"))


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Deserialize a binary column of packed NumPy arrays into one concatenated array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
