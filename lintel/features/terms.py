"""TF-IDF features over the most frequent unigrams and bigrams, reduced with truncated SVD.

Tokenization is vectorized over Arrow batches. Removing stop words and building bigrams with Spark's higher-order array
functions, which are interpreted per token, takes four to five times as long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.features.rows import full_text
from lintel.features.word_lists import WordList
from lintel.functions.literals import collection_literal
from lintel.functions.text import WORD_SEPARATORS, word_tokens
from lintel.support.arrays import sum_over_partitions, apply_numpy_udf
from lintel.support.frames import with_columns_evaluated_once

VOCABULARY_SIZE = 100
MIN_DOC_FREQUENCY = 2
SVD_COLUMNS = tuple(f"nlp_dim_{number}" for number in range(1, 21))

# Squared singular values below this fraction of the largest are treated as floating-point noise.
_RANK_TOLERANCE = 1e-13


class _TermOccurrences(NamedTuple):
    """A batch's distinct `terms` and, per occurrence, the row index (`rows`) and the index into `terms` (`codes`)."""

    terms: pa.Array
    rows: np.ndarray
    codes: np.ndarray


def _tokenize(texts: pa.Array, stop_words: list[str]) -> _TermOccurrences:
    """Return tokens of two or more characters, excluding stop words. The regex runs once per distinct raw token."""
    raw_tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded_tokens = raw_tokens.flatten().dictionary_encode()
    subtokens = pc.split_pattern_regex(encoded_tokens.dictionary, WORD_SEPARATORS)
    words = subtokens.flatten().dictionary_encode()
    tokens = pa.ListArray.from_arrays(subtokens.offsets, words.indices).take(
        encoded_tokens.indices
    )
    row_indices = (
        raw_tokens.value_parent_indices().take(tokens.value_parent_indices()).to_numpy()
    )
    codes = tokens.flatten().to_numpy().astype(np.int64)
    is_stop_word = pc.is_in(
        words.dictionary, pa.array(stop_words, pa.string())
    ).to_numpy(zero_copy_only=False)
    is_valid = (~is_stop_word & (pc.utf8_length(words.dictionary).to_numpy() >= 2))[
        codes
    ]
    return _TermOccurrences(words.dictionary, row_indices[is_valid], codes[is_valid])


def _extract_terms(texts: pa.Array, stop_words: list[str]) -> _TermOccurrences:
    """Extract unigrams and space-separated bigrams."""
    words, row_indices, codes = _tokenize(texts, stop_words)
    is_same_row = row_indices[1:] == row_indices[:-1]
    bigrams = pa.array(
        (codes[:-1] * len(words) + codes[1:])[is_same_row]
    ).dictionary_encode()
    first, second = np.divmod(bigrams.dictionary.to_numpy(), len(words))
    return _TermOccurrences(
        pa.concat_arrays(
            [
                words,
                pc.binary_join_element_wise(words.take(first), words.take(second), " "),
            ]
        ),
        np.concatenate([row_indices, row_indices[1:][is_same_row]]),
        np.concatenate([codes, len(words) + bigrams.indices.to_numpy()]),
    )


def _count_terms(
    batches: Iterator[pa.RecordBatch], stop_words: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, row_indices, codes = _extract_terms(batch["_text"], stop_words)
        # Nearly all (document, term) pairs are distinct, so deduplicating by sorting is much faster than hashing.
        sorted_keys = np.sort(codes * len(batch) + row_indices)
        doc_term_codes = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0] // len(batch)
        counts = [
            np.bincount(term_codes, minlength=len(terms))
            for term_codes in (codes, doc_term_codes)
        ]
        yield pa.record_batch(
            [terms, *counts], names=["term", "term_count", "doc_count"]
        )


def _lookup_term_indices(
    texts: pa.Array, stop_words: list[str], terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each unigram and bigram, and its index in `terms` (-1 if out of vocabulary).

    Bigrams are looked up by their two word ids, which avoids building strings for the many out-of-vocabulary ones.
    """
    words, row_indices, codes = _tokenize(texts, stop_words)
    word_to_id = {
        word: word_id
        for word_id, word in enumerate(
            {word for term in terms for word in term.split(" ")}
        )
    }
    oov_id = len(word_to_id)
    unigram_slot = len(word_to_id) + 1
    term_lookup = np.full((oov_id + 1, unigram_slot + 1), -1, dtype=np.int32)
    for term_index, term in enumerate(terms):
        first, _, second = term.partition(" ")
        term_lookup[word_to_id[first], word_to_id.get(second, unigram_slot)] = (
            term_index
        )
    word_ids = (
        pc.index_in(words, pa.array(list(word_to_id), pa.string()))
        .fill_null(oov_id)
        .to_numpy()[codes]
    )
    bigram_indices = np.where(
        row_indices[1:] == row_indices[:-1],
        term_lookup[word_ids[:-1], word_ids[1:]],
        -1,
    )
    return np.concatenate([row_indices, row_indices[1:]]), np.concatenate(
        [term_lookup[:, unigram_slot][word_ids], bigram_indices]
    )


def _compute_tfidf_matrix(
    texts: pa.Array, stop_words: list[str], idf: dict[str, float]
) -> np.ndarray:
    """Return the L2-normalized TF-IDF matrix, with one row per text and one column per vocabulary term."""
    row_indices, term_indices = _lookup_term_indices(texts, stop_words, list(idf))
    counts = np.bincount(
        (row_indices * len(idf) + term_indices)[term_indices >= 0],
        minlength=len(texts) * len(idf),
    )
    weights = counts.reshape(len(texts), len(idf)) * np.array(list(idf.values()))
    norms = np.linalg.norm(weights, axis=1, keepdims=True)
    return np.divide(weights, norms, out=weights, where=norms > 0)


def _prepare_text(df: DataFrame, stop_words: WordList) -> tuple[DataFrame, list[str]]:
    """Add `_text` and return the stop words still to be removed. A list too large to inline is applied via a join."""
    if stop_words.inlined is not None:
        return df.withColumn("_text", full_text()), list(stop_words.inlined)
    lookup = stop_words.access(
        df.withColumn("_tokens", word_tokens(full_text())), "_tokens"
    )
    filtered_text = F.array_join(
        F.filter("_tokens", lambda token: ~lookup.lists(token)), " "
    )
    return (
        lookup.rows.withColumn("_text", filtered_text).drop("_tokens", "_entries"),
        [],
    )


def get_top_terms(
    df: DataFrame, stop_words: WordList, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the `size` most frequent terms that occur in at least two documents, with counts and smoothed `idf`."""
    text_df, inline_stop_words = _prepare_text(df, stop_words)
    batch_counts_df = text_df.select("_text").mapInArrow(
        lambda batches: _count_terms(batches, inline_stop_words),
        "term string, term_count bigint, doc_count bigint",
    )
    counts_df = batch_counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("term_count", "doc_count")]
    )
    top_terms_df = (
        counts_df.filter(F.col("doc_count") >= MIN_DOC_FREQUENCY)
        .orderBy(F.desc("term_count"), "term")
        .limit(size)
    )
    return top_terms_df.withColumn(
        "idf", F.log((1 + df.count()) / (1 + F.col("doc_count"))) + 1
    )


@dataclass(frozen=True)
class Vocabulary:
    """The selected terms, in a fixed order, with their inverse document frequencies."""

    stop_words: WordList
    idf: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, stop_words: WordList) -> Vocabulary:
        return cls(
            stop_words,
            {row.term: row.idf for row in get_top_terms(df, stop_words).collect()},
        )

    def weigher(
        self, df: DataFrame
    ) -> tuple[DataFrame, Callable[[pa.Array], np.ndarray]]:
        """Return `df` with a `_text` column, and a function that converts a batch of texts to a TF-IDF matrix."""
        text_df, inline_stop_words = _prepare_text(df, self.stop_words)
        return text_df, partial(
            _compute_tfidf_matrix, stop_words=inline_stop_words, idf=self.idf
        )

    def weights_by_term(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return TF-IDF weights in long format: one row per home and vocabulary term that occurs in its text."""
        text_df, vectorize = self.weigher(df)
        weights = F.posexplode_outer(
            apply_numpy_udf(vectorize, "array<double>", "_text")
        ).alias("place", "weight")
        term = F.get(collection_literal(list(self.idf), "array<string>"), "place")
        return (
            text_df.select(key_col, weights)
            .filter("weight > 0")
            .select(key_col, term.alias("term"), "weight")
        )


@dataclass(frozen=True)
class TextSvdModel:
    """Truncated SVD of the training TF-IDF matrix. The columns of `axes` are the top right singular vectors."""

    vocabulary: Vocabulary
    axes: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, stop_words: WordList) -> TextSvdModel:
        """Fit the SVD by eigendecomposition of the term-by-term Gram matrix, summed over all documents."""
        vocabulary = Vocabulary.fit(df, stop_words)
        vocab_size = len(vocabulary.idf)
        components = np.zeros((vocab_size, len(SVD_COLUMNS)))
        if vocab_size:
            text_df, vectorize = vocabulary.weigher(df)

            def compute_gram_matrix(batches):
                tfidf_matrices = (vectorize(batch["_text"]) for batch in batches)
                return sum(
                    (matrix.T @ matrix for matrix in tfidf_matrices),
                    np.zeros((vocab_size, vocab_size)),
                )

            eigenvalues, eigenvectors = np.linalg.eigh(
                sum_over_partitions(
                    text_df.select("_text"), compute_gram_matrix
                ).reshape(vocab_size, vocab_size)
            )
            top_vectors = eigenvectors[
                :, eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
            ][:, ::-1][:, : len(SVD_COLUMNS)]
            dominant_loadings = np.take_along_axis(
                top_vectors, np.abs(top_vectors).argmax(axis=0, keepdims=True), axis=0
            )
            components[:, : top_vectors.shape[1]] = top_vectors * np.sign(
                dominant_loadings
            )
        return cls(vocabulary, components)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `nlp_dim_*` columns. Dimensions beyond the rank of the training TF-IDF matrix are 0."""
        (text_df, vectorize), components = (
            self.vocabulary.weigher(df.drop(*SVD_COLUMNS)),
            self.axes,
        )
        # Unlike a BLAS product, einsum does not depend on a row's position in the batch, so equal texts get equal values.
        projected = apply_numpy_udf(
            lambda batch: np.einsum("rt,td->rd", vectorize(batch), components),
            "array<double>",
            "_text",
        )
        dimension_exprs = [
            f"_projected[{index}] AS {name}" for index, name in enumerate(SVD_COLUMNS)
        ]
        return (
            with_columns_evaluated_once(text_df, _projected=projected)
            .selectExpr("*", *dimension_exprs)
            .drop("_text", "_projected")
        )
