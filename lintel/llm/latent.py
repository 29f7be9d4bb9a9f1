"""Latent semantic analysis (LSA) embeddings: TF-IDF over lexical and structural features, reduced by truncated SVD."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lintel.llm.texts import slice_batches
from lintel.llm.words import (
    TokenizedTexts,
    differs_from_previous,
    ngram_hashes,
    ngram_starts,
    flatten_text_bytes,
)
from lintel.support.arrays import ColumnBatch, sum_over_partitions

WORD_BUCKETS, MAGNITUDES = 448, 16

# Word n-gram sizes used for the repetition features.
REPEAT_NGRAM_SIZES = (1, 4)

# Weights of the word and length features, relative to a weight of 1 for the structural features.
WORD_WEIGHT, LENGTH_WEIGHT = 0.3, 0.1

# Byte classes. Unlisted bytes are classed as symbols, and non-ASCII bytes as lowercase letters.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\n\r",
    b".?!",
    b",;:'\"()-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_TABLE = np.int16(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)

NUM_TERMS = (
    _NUM_BYTE_CLASSES**3 + WORD_BUCKETS + MAGNITUDES * (len(REPEAT_NGRAM_SIZES) + 1)
)


def _log2_bucket(values: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(values)[1], MAGNITUDES - 1)


def _normalized_frequencies(
    term_ids: np.ndarray, text_indices: np.ndarray, num_texts: int, num_terms: int
) -> np.ndarray:
    """Return square roots of relative term frequencies per text. Rows have unit norm, so feature groups are comparable."""
    counts = np.bincount(
        text_indices * num_terms + term_ids, minlength=num_texts * num_terms
    ).reshape(num_texts, num_terms)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _repeat_distances(
    tokens: TokenizedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word n-gram's distance to its previous occurrence in the same text (0 if none), and its text index."""
    starts = ngram_starts(tokens.owners, ngram_size)
    hashes = ngram_hashes(tokens.codes.astype(np.uint64), ngram_size)
    starts = starts[np.argsort(hashes[starts], kind="stable")]
    is_first_occurrence = differs_from_previous(hashes[starts]) | differs_from_previous(
        tokens.owners[starts]
    )
    return (
        np.where(is_first_occurrence, 0, np.diff(starts, prepend=0)),
        tokens.owners[starts],
    )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return `NUM_TERMS` features per text: byte-class trigrams, repeat distances, hashed words and text length."""
    num_texts = len(texts)
    tokens = TokenizedTexts.of(texts)
    byte_values, text_indices = flatten_text_bytes(texts)
    byte_classes = _BYTE_CLASS_TABLE[byte_values]
    starts = ngram_starts(text_indices, 3)
    trigram_ids = (
        byte_classes[:-2] * _NUM_BYTE_CLASSES + byte_classes[1:-1]
    ) * _NUM_BYTE_CLASSES + byte_classes[2:]
    feature_groups = [
        _normalized_frequencies(
            trigram_ids[starts], text_indices[starts], num_texts, _NUM_BYTE_CLASSES**3
        )
    ]
    for ngram_size in REPEAT_NGRAM_SIZES:
        distances, text_indices = _repeat_distances(tokens, ngram_size)
        feature_groups.append(
            _normalized_frequencies(
                _log2_bucket(distances), text_indices, num_texts, MAGNITUDES
            )
        )
    buckets = tokens.respelled(pc.utf8_lower(tokens.vocabulary)).hashes() % WORD_BUCKETS
    feature_groups.append(
        WORD_WEIGHT
        * _normalized_frequencies(
            buckets.astype(np.int64), tokens.owners, num_texts, WORD_BUCKETS
        )
    )
    feature_groups.append(
        LENGTH_WEIGHT
        * _normalized_frequencies(
            _log2_bucket(tokens.counts), np.arange(num_texts), num_texts, MAGNITUDES
        )
    )
    return np.hstack(feature_groups)


def fit_projection(texts_df: DataFrame, dimensions: int) -> np.ndarray:
    """Fit a matrix that applies IDF weights from `texts_df` and projects onto the top singular vectors."""

    def compute_partition_stats(batches: Iterator[ColumnBatch]) -> np.ndarray:
        stats = np.zeros((NUM_TERMS + 2, NUM_TERMS))
        for batch in slice_batches(map(pa.record_batch, batches)):
            frequencies = term_frequencies(batch["text"])
            stats[0] += len(frequencies)
            stats[1] += np.count_nonzero(frequencies, axis=0)
            stats[2:] += frequencies.T @ frequencies
        return stats

    stats = sum_over_partitions(
        texts_df.select("text"), compute_partition_stats, fan_in=8
    ).reshape(-1, NUM_TERMS)
    idf = 1 + np.log((1 + stats[0]) / (1 + stats[1]))
    eigenvalues, eigenvectors = np.linalg.eigh(stats[2:] * np.outer(idf, idf))
    is_significant = eigenvalues[-dimensions:] > 1e-9 * eigenvalues[-1]
    return idf[:, None] * eigenvectors[:, -dimensions:] * is_significant


def embed_texts(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Return a unit vector per text, or a zero vector if the text shares no terms with the training corpus."""
    vectors = term_frequencies(texts) @ projection
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-9)
