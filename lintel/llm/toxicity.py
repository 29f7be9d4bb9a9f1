"""Toxicity classifier using FTRL-proximal logistic regression over hashed unigrams, bigrams and skip-grams.

Features are 64-bit hashes, so even very long texts avoid accidental collisions with toxic words. Shards train in
parallel from a shared state and are averaged after each epoch. The L1 penalty keeps the model sparse, and only nonzero
weights are broadcast. Scoring is a map over the corpus that splits long texts into overlapping windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lintel.functions.draws import random_sort_key
from lintel.llm.examples import sample_labelled_documents
from lintel.llm.ftrl import FtrlOptimizer, sigmoid
from lintel.llm.texts import select_document_texts, slice_batches, text_score_column
from lintel.llm.words import (
    TokenizedTexts,
    combine_hashes,
    differs_from_previous,
    distinct,
    ngram_starts,
)
from lintel.support.parallel import repartition_if_small
from lintel.support.storage import materialize

# Target number of training examples per task.
SHARD_ROWS = 2048

# Prefix length used as a stem to match inflected forms, and the maximum number of words a skip-gram may skip.
STEM_LETTERS, MOST_SKIPPED = 5, 2

# Down-weight word pairs, which are numerous and noisy, and features of non-toxic texts, which carry little signal.
PAIR_VALUE, HARMLESS_VALUE = 0.3, 0.3

# Scoring window size in words, which keeps noise from accumulating in long texts. Labels apply to whole texts, so
# longer training examples are not windowed; their feature values are scaled by the inverse square root of their length.
LENGTH_NORM_WORDS = 200

# Minimum document frequency, across all shards, for an n-gram to be a candidate feature.
MIN_SUPPORT = 2

_BIGRAM_FLAG = np.uint64(1)
_LEADING_BITS = 22

# Most n-grams occur once, so counts are shuffled as arrays, bucketed by this many leading hash bits.
_BUCKET_BITS = 9


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, TokenizedTexts]:
    """Return the n-gram hashes (odd for word pairs), the index of each n-gram's first token, and the tokens."""
    tokens = TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    hashes = tokens.hashes()
    stems = tokens.respelled(
        pc.utf8_slice_codeunits(tokens.vocabulary, 0, STEM_LETTERS)
    ).hashes()
    ngrams = [hashes & ~_BIGRAM_FLAG, combine_hashes(stems, 0) & ~_BIGRAM_FLAG]
    token_indices = [np.arange(len(hashes))] * 2
    for distance in range(1, MOST_SKIPPED + 2):
        starts = ngram_starts(tokens.owners, distance + 1)
        ngrams.append(
            combine_hashes(
                hashes[starts] + np.uint64(distance), hashes[starts + distance]
            )
            | _BIGRAM_FLAG
        )
        token_indices.append(starts)
    return np.concatenate(ngrams), np.concatenate(token_indices), tokens


def _lookup_features(
    ngrams: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in `ngrams` and in the sorted `features`, prefiltering on leading hash bits."""
    prefix_mask = np.zeros(1 << _LEADING_BITS, bool)
    prefix_mask[features >> (64 - _LEADING_BITS)] = True
    candidates = np.flatnonzero(prefix_mask[ngrams >> (64 - _LEADING_BITS)])
    feature_indices = np.minimum(
        np.searchsorted(features, ngrams[candidates]), len(features) - 1
    )
    is_match = features[feature_indices] == ngrams[candidates]
    return candidates[is_match], feature_indices[is_match]


def _extract_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (text index, index into sorted `features`) pairs as two arrays, plus per-text length norms."""
    ngrams, token_indices, tokens = _hash_ngrams(texts)
    matches, feature_indices = _lookup_features(ngrams, features)
    length_norms = np.sqrt(
        LENGTH_NORM_WORDS / np.maximum(tokens.counts, LENGTH_NORM_WORDS)
    )
    return (
        *np.divmod(
            distinct(
                tokens.owners[token_indices[matches]] * len(features) + feature_indices
            ),
            max(len(features), 1),
        ),
        length_norms,
    )


def _compute_log_odds(
    texts: pa.Array, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each text's log-odds contribution: the log-mean-exp of its window scores, with 50% window overlap.

    The result is the highest window score minus at most log(window count), which discounts spurious peaks in long
    non-toxic texts. A text that is toxic throughout is not penalised for its length.
    """
    ngrams, token_indices, tokens = _hash_ngrams(texts)
    matches, feature_indices = _lookup_features(ngrams, features)
    stride = LENGTH_NORM_WORDS // 2
    text_indices = tokens.owners[token_indices[matches]]
    window_counts = np.maximum((tokens.counts - 1) // stride, 1)
    token_offsets = np.cumsum(tokens.counts) - tokens.counts
    window_offsets = np.cumsum(window_counts) - window_counts
    stride_indices = (token_indices[matches] - token_offsets[text_indices]) // stride
    window_pairs = window_offsets[text_indices] + np.clip(
        [stride_indices - 1, stride_indices], 0, window_counts[text_indices] - 1
    )
    windows, active_features = np.divmod(
        distinct((window_pairs * len(features) + feature_indices).ravel()),
        max(len(features), 1),
    )
    window_scores = np.bincount(windows, weights[active_features], window_counts.sum())
    return np.logaddexp.reduceat(window_scores, window_offsets, dtype=float) - np.log(
        window_counts
    )


def _count_ngrams(shard: pa.Table) -> pa.Table:
    """Count each n-gram's total (`texts`) and `toxic` document frequency in a shard, grouped by hash `bucket`."""
    ngram_batches, label_batches = [], []
    for batch in slice_batches(shard.to_batches()):
        ngrams, token_indices, tokens = _hash_ngrams(batch["text"])
        text_indices = tokens.owners[token_indices]
        unique_indices = np.unique(
            combine_hashes(ngrams, text_indices.astype(np.uint64)), return_index=True
        )[1]
        ngram_batches.append(ngrams[unique_indices])
        label_batches.append(
            batch["label"].to_numpy().astype(np.float16)[text_indices[unique_indices]]
        )
    sorted_ngrams = np.concatenate(ngram_batches)
    sorted_ngrams.sort()
    starts = np.flatnonzero(differs_from_previous(sorted_ngrams))
    features = sorted_ngrams[starts]
    doc_counts = np.diff(starts, append=len(sorted_ngrams)).astype(np.int32)
    del sorted_ngrams, starts
    toxic_counts = np.zeros(len(features))
    for ngrams, labels in zip(ngram_batches, label_batches):
        matches, feature_indices = _lookup_features(ngrams[labels > 0], features)
        toxic_counts += np.bincount(
            feature_indices, labels[labels > 0][matches], len(features)
        )
    buckets = np.arange(1 << _BUCKET_BITS, dtype=np.uint64)
    offsets = pa.array(
        np.append(
            np.searchsorted(features, buckets << (64 - _BUCKET_BITS)), len(features)
        ),
        pa.int32(),
    )
    list_columns = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (features.view(np.int64), doc_counts, toxic_counts)
    ]
    counts = pa.table(
        [buckets.astype(np.int32), *list_columns],
        ["bucket", "feature", "texts", "toxic"],
    )
    return pa.Table.from_batches(counts.to_batches(max_chunksize=16))


def _merge_ngram_counts(bucket: pa.Table) -> pa.Table:
    """Sum one bucket's n-gram counts across shards and drop n-grams below `MIN_SUPPORT`."""
    ngrams, doc_counts, toxic_counts = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("feature", "texts", "toxic")
    )
    features, feature_indices = np.unique(ngrams, return_inverse=True)
    doc_counts = np.bincount(feature_indices, doc_counts).astype(np.int64)
    toxic_counts = np.bincount(feature_indices, toxic_counts).astype(float)
    return pa.table(
        {"feature": features, "texts": doc_counts, "toxic": toxic_counts}
    ).filter(pa.array(doc_counts >= MIN_SUPPORT))


def _select_features(shards: GroupedData, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `limit` of the most discriminative n-grams and return their sorted hashes and feature values.

    Values are based on the naive Bayes log-count ratio (Wang and Manning, 2012), so a rare slur can be learned from
    only a few examples.
    """
    counts_df = shards.applyInArrow(
        _count_ngrams,
        "bucket int, feature array<long>, texts array<int>, toxic array<double>",
    )
    totals_df = materialize(
        counts_df.groupBy("bucket").applyInArrow(
            _merge_ngram_counts, "feature long, texts long, toxic double"
        )
    )
    doc_counts, toxic_counts = totals_df.agg(F.sum("texts"), F.sum("toxic")).first()
    toxic_rate = ((toxic_counts or 0) + 1) / ((doc_counts or 0) + 2)
    association_score = F.abs(F.col("toxic") - toxic_rate * F.col("texts")) / F.sqrt(
        "texts"
    )
    selected = (
        totals_df.orderBy(association_score.desc(), "feature").limit(limit).toArrow()
    )
    features, doc_counts, toxic_counts = (
        column.to_numpy() for column in selected.columns
    )
    features = features.view(np.uint64)
    log_ratio = (
        np.log(
            (toxic_counts / toxic_rate + 2)
            / ((doc_counts - toxic_counts) / (1 - toxic_rate) + 2)
        )
        / 2
    )
    feature_values = np.where(
        log_ratio > 0, log_ratio, -log_ratio * HARMLESS_VALUE
    ) * np.where(features & _BIGRAM_FLAG, PAIR_VALUE, 1)
    order = np.argsort(features)
    return features[order], feature_values[order]


def _encode_shards(shards: GroupedData, features: np.ndarray) -> DataFrame:
    """Materialize one row per shard with `labels`, length `factors` and feature indices (`held`) in a fixed order."""

    def encode_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        active_features = []
        length_norms = []
        for batch in slice_batches(shard.to_batches()):
            text_indices, feature_indices, batch_norms = _extract_features(
                batch["text"], features
            )
            active_features += np.split(
                feature_indices.astype(np.int32),
                np.searchsorted(text_indices, np.arange(1, len(batch))),
            )
            length_norms.append(batch_norms)
        return pa.table(
            {
                "labels": [shard["label"].to_numpy()],
                "factors": [np.concatenate(length_norms)],
                "held": [active_features],
            }
        )

    schema = "labels array<double>, factors array<double>, held array<array<int>>"
    return materialize(shards.applyInArrow(encode_shard, schema))


def _train_epoch(
    encoded_df: DataFrame,
    feature_values: np.ndarray,
    optimizer: FtrlOptimizer,
    state: np.ndarray,
) -> np.ndarray:
    """Train each shard from `state` and average the resulting states. The last coordinate is the intercept."""

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, length_norms, active_features in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            feature_indices = (
                example.values.to_numpy() for example in active_features.values
            )
            examples = (
                (
                    np.append(indices, len(feature_values)),
                    np.append(feature_values[indices] * norm, 1.0),
                    label,
                )
                for indices, norm, label in zip(
                    feature_indices, length_norms.as_py(), labels.as_py()
                )
            )
            optimizer.learn(shard_state := state.copy(), examples)
            yield pa.record_batch({"state": [shard_state.tobytes()]})

    # Sort so the floating-point sum does not depend on task completion order.
    shard_states = sorted(
        encoded_df.mapInArrow(train_shards, "state binary")
        .toArrow()["state"]
        .to_pylist()
    )
    return (
        sum(map(np.frombuffer, shard_states)).reshape(state.shape) / len(shard_states)
        if shard_states
        else state
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model with sorted n-gram hashes, their log-odds weights and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 32_768,
        max_features: int = 131_072,
        epochs: int = 4,
        optimizer: FtrlOptimizer = FtrlOptimizer(),
    ) -> ToxicityModel:
        """Train on the full text of up to `max_examples` labelled documents, with `labels.toxic` as the target.

        Null labels are ignored and multiple labels per id are averaged. With no labels, every text scores 0.
        """
        examples_df = sample_labelled_documents(docs, labels, "toxic", max_examples)
        if not (num_shards := math.ceil(examples_df.count() / SHARD_ROWS)):
            return cls(np.zeros(0, np.uint64), np.zeros(0), -math.inf)
        sort_key = random_sort_key("toxicity", "doc_id")
        sharded_df = examples_df.withColumns(
            {"draw": sort_key, "shard": F.pmod(sort_key, F.lit(num_shards)).cast("int")}
        )
        shards = sharded_df.repartitionById(num_shards, "shard").groupBy("shard")
        features, feature_values = _select_features(shards, max_features)
        encoded_df = _encode_shards(shards, features)
        state = np.zeros((2, len(features) + 1))
        for _ in range(epochs):
            state = _train_epoch(encoded_df, feature_values, optimizer, state)
        *weights, intercept = optimizer.weights(state)
        nonzero_indices = np.flatnonzero(weights)
        return cls(
            features[nonzero_indices],
            (feature_values * weights)[nonzero_indices],
            float(intercept),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the toxicity probability of the full text, per row. Other columns are ignored.

        Null or empty texts get the intercept-only score. Identical texts get identical scores regardless of id, and
        empty input returns no rows.
        """
        texts_df = repartition_if_small(select_document_texts(docs), "doc_id")
        return texts_df.select(
            "doc_id", self._probability(docs.sparkSession).alias("score")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter `docs` to rows that score below `threshold`, keeping all columns."""
        return docs.filter(self._probability(docs.sparkSession) < threshold)

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> np.ndarray:
            return sigmoid(intercept + _compute_log_odds(texts, *broadcast_model.value))

        return text_score_column(predict_proba)
