"""Sampling and holdout splitting of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.functions.draws import random_sort_key
from lintel.llm.texts import select_document_texts
from lintel.support.storage import checkpoint, materialize


def is_held_out() -> Column:
    """Return true for the 20% of `doc_id` values in the holdout test set. Returns false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled documents by a hash of their IDs, returning `doc_id`, `label` and `text`.

    Labels that are null or outside [0, 1] are ignored, and multiple labels for the same ID are averaged. If an ID has
    multiple texts, the first in sort order is used.
    """
    require_columns(labels, ["doc_id", label_col], "a table of labels")
    texts = select_document_texts(docs)
    label = F.col(label_col).cast("double")
    valid_labels = (
        labels.filter(label.between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    matched_labels = valid_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = checkpoint(
        matched_labels.orderBy(random_sort_key("examples", "doc_id"), "doc_id").limit(
            limit
        )
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id")
    return materialize(
        examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
