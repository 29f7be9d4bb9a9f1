"""Exact substring deduplication, with a count-min sketch that filters out most windows before exact comparison.

Documents are hash-partitioned into blocks of bounded size, and the window fingerprint space into as many shards.

1. Each block finds its local duplicates and sends each shard a sparse sketch of its distinct windows, at four bytes per
   window. Each shard merges the sketches and responds with one bit per window: whether its estimated count exceeds one.
2. Each block sends the 128-bit fingerprints of only those candidates. Each shard groups them exactly and responds with
   whether the window also occurs in a smaller `doc_id`. The sketch never underestimates, so no duplicate is missed.
3. Each block removes the duplicate spans from its texts.

The sketch scales with the corpus and stays on the executors. Skew is limited because a passage is sent to its shard
once per block rather than once per document, even if a third of all documents contain it.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.texts import (
    ddl_to_arrow_schema,
    select_document_texts,
    get_shuffle_partitions,
    unpack_arrays,
)
from lintel.llm.words import (
    TokenizedTexts,
    combine_hashes,
    differs_from_previous,
    ngram_hashes,
    ngram_starts,
)

SKETCH_DEPTH, COUNTERS_PER_WINDOW = 3, 6

_MESSAGE_SCHEMA = "block long, shard long, payload binary"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_WINDOW_RECORD_DTYPE = np.dtype([("fingerprint", "<u8", 2), ("doc_id", "<i8")])
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class CountMinSketch:
    """Count-min sketch whose counters saturate at 255. Up to that limit, it never underestimates a key's count."""

    def __init__(self, depth: int, width: int):
        self.counters = np.zeros((depth, max(width, 1)), np.uint8)

    def _rows(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for seed, row in enumerate(self.counters):
            yield row, (
                combine_hashes(keys.astype(np.uint64), seed) % np.uint64(len(row))
            ).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        """Increment the counters once for each element of `keys`."""
        for row, columns in self._rows(keys):
            unique_columns, counts = np.unique(columns, return_counts=True)
            row[unique_columns] = np.minimum(row[unique_columns] + counts, 255)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's estimated count, the minimum of its counters."""
        return np.min([row[columns] for row, columns in self._rows(keys)], axis=0)


class _DocumentBlock:
    """The word windows of a block of documents, ordered deterministically so that every pass sees the same order."""

    def __init__(self, docs: pa.Table, window: int, num_shards: int):
        self.number = docs["block"][0].as_py()
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = TokenizedTexts.of(self.docs["text"].combine_chunks())
        starts = ngram_starts(self.words.owners, window)
        fingerprints = ngram_hashes(self.words.wide_hashes(), window)
        self.starts = starts[np.argsort(fingerprints[starts, 0], kind="stable")]
        fingerprints = fingerprints.take(self.starts, axis=0)
        row_indices = self.words.owners[self.starts]
        ids = (
            self.docs["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[row_indices]
        )

        is_first = differs_from_previous(fingerprints[:, 0]) | differs_from_previous(
            fingerprints[:, 1]
        )
        self.claims = np.empty(is_first.sum(), _WINDOW_RECORD_DTYPE)
        self.claims["fingerprint"], self.claims["doc_id"] = (
            fingerprints[is_first],
            ids[is_first],
        )
        self.claim_of = np.cumsum(is_first) - 1
        self.repeats_locally = ~(is_first | differs_from_previous(row_indices)) | (
            ids > ids[is_first][self.claim_of]
        )

        shard_ids = (self.claims["fingerprint"][:, 0] >> np.uint64(32)) * np.uint64(
            num_shards
        ) >> np.uint64(32)
        boundaries = [
            *np.flatnonzero(differs_from_previous(shard_ids)).tolist(),
            len(shard_ids),
        ]
        self.shards = {
            int(shard_ids[start]): slice(start, end)
            for start, end in pairwise(boundaries)
        }

    def messages(self, payload: Callable[[slice], bytes]) -> pa.Table:
        """Build one message for each shard that owns any of the block's distinct windows."""
        return _build_messages(
            [self.number] * len(self.shards),
            list(self.shards),
            list(map(payload, self.shards.values())),
        )

    def flags(self, responses: pa.Table) -> np.ndarray:
        """Decode the shard responses into one flag per distinct window."""
        flags = np.zeros(len(self.claims), bool)
        for shard, payload in zip(
            responses["shard"].to_pylist(), responses["payload"].to_pylist()
        ):
            flags[self.shards[shard]], _ = _decode_flags(payload)
        return flags


def _build_messages(
    blocks: list[int], shards: list[int], payloads: list[bytes]
) -> pa.Table:
    columns = [
        pa.array(blocks, pa.int64()),
        pa.array(shards, pa.int64()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, names=["block", "shard", "payload"])


def _encode_flags(flags: np.ndarray) -> bytes:
    return len(flags).to_bytes(4) + np.packbits(flags).tobytes()


def _decode_flags(payload: bytes) -> tuple[np.ndarray, bytes]:
    """Decode the flags at the start of a payload and return them with the remaining bytes."""
    count = int.from_bytes(payload[:4])
    end = 4 + math.ceil(count / 8)
    return (
        np.unpackbits(np.frombuffer(payload[4:end], np.uint8), count=count).astype(
            bool
        ),
        payload[end:],
    )


def _build_responses(requests: pa.Table, flags: list[np.ndarray]) -> pa.Table:
    return _build_messages(
        requests["block"].to_pylist(),
        requests["shard"].to_pylist(),
        list(map(_encode_flags, flags)),
    )


def _build_sparse_sketch(block: _DocumentBlock) -> pa.Table:
    keys = block.claims["fingerprint"][:, 1].astype("<u4")
    return block.messages(lambda shard_slice: keys[shard_slice].tobytes())


def _estimate_repeats(sketches: pa.Table) -> pa.Table:
    """Merge the per-block sketches of one shard and flag the windows that may occur in more than one block."""
    keys = unpack_arrays(sketches["payload"], np.dtype("<u4"))
    merged = CountMinSketch(SKETCH_DEPTH, COUNTERS_PER_WINDOW * len(keys))
    merged.add(keys)
    end_offsets = np.cumsum(
        [len(payload) // keys.itemsize for payload in sketches["payload"].to_pylist()]
    )
    return _build_responses(
        sketches, np.split(merged.estimate(keys) > 1, end_offsets[:-1])
    )


def _emit_candidate_windows(block: _DocumentBlock, estimates: pa.Table) -> pa.Table:
    is_candidate = block.flags(estimates)
    return block.messages(
        lambda idx: _encode_flags(is_candidate[idx])
        + block.claims[idx][is_candidate[idx]].tobytes()
    )


def _confirm_duplicate_windows(messages: pa.Table) -> pa.Table:
    """Group one shard's candidate windows by fingerprint and flag only those that also occur in a smaller `doc_id`."""
    flags, packed_records = zip(*map(_decode_flags, messages["payload"].to_pylist()))
    candidates = np.frombuffer(b"".join(packed_records), _WINDOW_RECORD_DTYPE)
    (high, low), ids = candidates["fingerprint"].T, candidates["doc_id"]
    order = np.lexsort((ids, low, high))
    is_first = differs_from_previous(high[order]) | differs_from_previous(low[order])
    is_duplicate = np.concatenate(flags)
    is_duplicate[np.flatnonzero(is_duplicate)[order]] = (
        ids[order] > ids[order][is_first][np.cumsum(is_first) - 1]
    )
    return _build_responses(
        messages, np.split(is_duplicate, np.cumsum([len(mask) for mask in flags])[:-1])
    )


def _remove_spans(text: bytes, boundaries: np.ndarray) -> bytes:
    """Remove word spans from `text`. `boundaries` alternates start (inclusive) and end (exclusive) word indices."""
    in_word = ~_IS_SPACE[np.frombuffer(text, np.uint8)]
    word_offsets = np.append(
        np.flatnonzero(in_word & differs_from_previous(in_word)), len(text)
    )
    split_points = [0, *word_offsets[boundaries].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(split_points[::2], split_points[1::2])
    )


def _remove_duplicate_windows(
    block: _DocumentBlock, duplicate_flags: pa.Table, window: int
) -> list:
    starts = block.starts[
        block.repeats_locally | block.flags(duplicate_flags)[block.claim_of]
    ]
    coverage_deltas = np.zeros(len(block.words.codes) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    texts = block.docs["text"].cast(pa.binary()).to_pylist()
    n_removed = []
    spans = []
    for row, is_covered in enumerate(
        block.words.by_text(np.cumsum(coverage_deltas) > 0)
    ):
        n_removed.append(np.count_nonzero(is_covered))
        boundaries = (
            np.flatnonzero(np.diff(is_covered, prepend=False, append=False))
            if n_removed[-1]
            else ()
        )
        spans.append(list(zip(boundaries[::2], boundaries[1::2])))
        if len(boundaries):
            texts[row] = _remove_spans(texts[row], boundaries)
    return [block.docs["doc_id"], texts, block.words.counts, n_removed, spans]


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = 6 * 1024 * 1024
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier in the corpus.

    Earlier means in a smaller `doc_id`, or starting at a lower position in the same text. Duplicates are detected on
    the original input, without normalizing words. Returns one row per input row with `doc_id`, the remaining `text`
    (whitespace preserved), `n_words`, `n_removed` and the `removed` spans, as zero-based, end-exclusive word indices.
    Other columns are ignored.

    Null texts and texts shorter than a window are returned unchanged. Null ids sort last. Rows with the same id are not
    deduplicated against each other, so identical rows get identical results. An empty input returns no rows.

    Each task needs about 25 times `block_bytes` of memory. The value does not affect the result, but larger blocks
    produce fewer, larger messages, so on a very large corpus set it as high as executor memory allows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_document_texts(docs)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = max(get_shuffle_partitions(docs), math.ceil(total_bytes / block_bytes))
    num_partitions = max(get_shuffle_partitions(docs), num_blocks // 8)
    result_schema = ddl_to_arrow_schema(_RESULT_SCHEMA)

    def group_by(df: DataFrame, key: str):
        return df.repartition(num_partitions, key).groupBy(key)

    def build_sketch(table: pa.Table) -> pa.Table:
        return _build_sparse_sketch(_DocumentBlock(table, window, num_blocks))

    def emit_candidates(table: pa.Table, responses: pa.Table) -> pa.Table:
        return _emit_candidate_windows(
            _DocumentBlock(table, window, num_blocks), responses
        )

    def remove_duplicates(table: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            _remove_duplicate_windows(
                _DocumentBlock(table, window, num_blocks), responses, window
            ),
            schema=result_schema,
        )

    # All three passes reuse the same exchange, so the texts are shuffled only once.
    blocks = group_by(
        texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        ),
        "block",
    )
    estimates = group_by(
        blocks.applyInArrow(build_sketch, _MESSAGE_SCHEMA), "shard"
    ).applyInArrow(_estimate_repeats, _MESSAGE_SCHEMA)
    candidates = blocks.cogroup(group_by(estimates, "block")).applyInArrow(
        emit_candidates, _MESSAGE_SCHEMA
    )
    duplicate_flags = group_by(candidates, "shard").applyInArrow(
        _confirm_duplicate_windows, _MESSAGE_SCHEMA
    )
    return blocks.cogroup(group_by(duplicate_flags, "block")).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )
