"""Document quality scoring by a k-nearest-neighbour vote of labelled documents in latent semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lintel.llm.examples import sample_labelled_documents
from lintel.llm.latent import fit_projection, embed_texts
from lintel.llm.texts import (
    select_document_texts,
    map_texts,
    text_score_column,
    unpack_arrays,
)
from lintel.support.parallel import repartition_if_small

# Number of documents scored at a time, which bounds the size of the cosine matrix held in memory.
BLOCK_ROWS = 32

# Cosines that differ by less than this are treated as ties.
_ROUNDING_TOLERANCE = 1e-12


def predict_knn_scores(
    vectors: np.ndarray, examples: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each vector's `k` nearest examples, including ties for the k-th.

    Falls back to the mean of all labels if no example is similar, and to 0.5 if there are no examples.
    """
    scores = np.full(len(vectors), labels.mean() if len(labels) else 0.5)
    kth_index = -min(k, len(labels))
    for start in range(0, len(vectors) if len(labels) else 0, BLOCK_ROWS):
        cosines = vectors[start : start + BLOCK_ROWS] @ examples.T
        thresholds = np.maximum(
            np.partition(cosines, kth_index, axis=1)[:, kth_index]
            - _ROUNDING_TOLERANCE,
            _ROUNDING_TOLERANCE,
        )
        rows, neighbours = np.divmod(
            np.flatnonzero(cosines >= thresholds[:, None]), len(labels)
        )
        weight_sums = np.bincount(rows, cosines[rows, neighbours], len(cosines))
        weighted_label_sums = np.bincount(
            rows, cosines[rows, neighbours] * labels[neighbours], len(cosines)
        )
        np.divide(
            weighted_label_sums,
            weight_sums,
            out=scores[start : start + BLOCK_ROWS],
            where=weight_sums > 0,
        )
    return scores


@dataclass(frozen=True)
class QualityModel:
    """A latent-space projection and the embedded, labelled `examples`. Model size is bounded by `fit`'s arguments."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 16_384,
        dimensions: int = 48,
    ) -> QualityModel:
        """Fit the model on the full texts of at most `max_examples` documents labelled in `labels.quality`.

        Null labels are ignored, and multiple labels for one id are averaged.
        """
        examples = repartition_if_small(
            sample_labelled_documents(docs, labels, "quality", max_examples), "doc_id"
        )
        projection = fit_projection(examples, dimensions)

        def embed_batch(batch: pa.RecordBatch) -> list:
            return [
                batch["doc_id"],
                batch["label"],
                [vector.tobytes() for vector in embed_texts(batch["text"], projection)],
            ]

        embedded = (
            map_texts(examples, embed_batch, "doc_id long, label double, vector binary")
            .toArrow()
            .sort_by("doc_id")
        )
        return cls(
            projection,
            unpack_arrays(embedded["vector"], np.float64).reshape(-1, dimensions),
            embedded["label"].to_numpy(),
        )

    def score(self, docs: DataFrame, num_neighbours: int = 7) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for each row, comparing every text with every example map-side.

        Only the text affects the score; other columns are ignored. A null or empty text matches only examples without
        words, and otherwise gets the mean label. Equal texts get equal scores, and an empty table returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.projection, self.examples, self.labels)
        )

        def score_batch(texts: pa.Array) -> np.ndarray:
            projection, examples, labels = broadcast_model.value
            return predict_knn_scores(
                embed_texts(texts, projection), examples, labels, num_neighbours
            )

        return repartition_if_small(select_document_texts(docs), "doc_id").select(
            "doc_id", text_score_column(score_batch).alias("score")
        )
