"""Naive Bayes language identification over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.llm.texts import slice_batches, sanitize_utf8
from lintel.llm.words import ngram_starts, flatten_text_bytes

BUCKET_BITS = 15

# Interpolation weight for smoothing each language's trigram distribution with the pooled distribution of all languages.
SMOOTHING = 0.01

# Byte translation table that maps non-letter ASCII characters to spaces and leaves all other bytes unchanged.
_LETTER_BYTE_TABLE = np.array(
    [code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)],
    np.uint32,
)
_BLANK_TRIGRAM = 0x202020
_KNUTH_MULTIPLIER = np.uint32(2654435761)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of each trigram that contains a letter."""
    byte_values, text_indices = flatten_text_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    letters = _LETTER_BYTE_TABLE[byte_values]
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    starts = ngram_starts(text_indices, 3)
    starts = starts[trigrams[starts] != _BLANK_TRIGRAM]
    return (
        trigrams[starts] * _KNUTH_MULTIPLIER >> (32 - BUCKET_BITS),
        text_indices[starts],
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in slice_batches(batches):
        buckets, text_indices = _hash_trigrams(batch["text"])
        counts = np.bincount(
            (batch["language"].to_numpy()[text_indices] << BUCKET_BITS) + buckets,
            minlength=len(totals),
        )
        counts[: len(totals)] += totals
        totals = counts
    nonzero_cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": nonzero_cells, "n": totals[nonzero_cells]})


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier. `log_likelihoods` has one row per entry in `languages` and one column per hash bucket."""

    languages: list[str]
    log_likelihoods: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = 256) -> LanguageModel:
        """Fit on trigram counts from rows with a `text` and one of the `max_languages` most frequent `lang` codes."""
        require_columns(docs, ["text", "lang"], "a language model")
        examples = docs.select(
            sanitize_utf8("text").alias("text"), F.lower("lang").alias("lang")
        ).filter("lang != ''")
        top_languages = (
            examples.groupBy("lang")
            .count()
            .orderBy(F.desc("count"), "lang")
            .limit(max_languages)
        )
        languages = sorted(row.lang for row in top_languages.collect())
        position = F.array_position(
            F.lit(languages).cast("array<string>"), F.col("lang")
        )
        indexed_examples = examples.select(
            "text", (position - 1).alias("language")
        ).filter("language >= 0")
        cell_counts = (
            indexed_examples.mapInArrow(_count_trigrams, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n"))
            .toArrow()
        )
        counts = np.zeros((len(languages), 1 << BUCKET_BITS))
        counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
        pooled_probs = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
        language_probs = (counts + pooled_probs) / (
            counts.sum(axis=1, keepdims=True) + 1
        )
        return cls(
            languages,
            np.log((1 - SMOOTHING) * language_probs + SMOOTHING * pooled_probs).astype(
                np.float32
            ),
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood per language, relative to its most likely language.

        Texts without letters score 0 for every language. Trigrams within a text are highly correlated, so n trigrams
        count as sqrt(n) observations. Otherwise even a few words would outweigh all other evidence.
        """
        buckets, text_indices = _hash_trigrams(texts)
        scores = np.array(
            [
                np.bincount(text_indices, row[buckets], len(texts))
                for row in self.log_likelihoods
            ]
        ).T
        tempered_scores = (
            scores
            / np.sqrt(np.maximum(np.bincount(text_indices, minlength=len(texts)), 1))[
                :, None
            ]
        )
        return tempered_scores - tempered_scores.max(axis=1, keepdims=True)
