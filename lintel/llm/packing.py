"""Bin packing of token pieces into training sequences using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, as patterns with repeat
counts. The size of the plan depends on the capacity and not on the corpus. Each piece is then assigned a slot by its
rank among pieces of the same length. The result is one global packing, however the corpus is partitioned.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lintel.functions.literals import sql_name
from lintel.llm.tokens import tokenize_into_pieces
from lintel.operators.lookup import LookupTable
from lintel.support.frames import create_small_df
from lintel.support.storage import materialize

# Minimum number of salt buckets used to rank pieces of one length, and the approximate maximum rows per bucket.
FEWEST_SALTS, RANKED_TOGETHER = 64, 1_000_000

_SLOT_RANGES_SCHEMA = "length long, _first_rank long, _slots long, _per_sequence long, _first_sequence long, _first_offset long"


def _fill_greedily(counts: np.ndarray, capacity: int) -> Counter:
    """Fill one sequence with the longest pieces that still fit, decrementing `counts` in place."""
    pattern, free_space = Counter(), capacity
    while len(fitting_lengths := np.flatnonzero(counts[: free_space + 1])):
        length = int(fitting_lengths[-1])
        pattern[length] = min(int(counts[length]), free_space // length)
        counts[length] -= pattern[length]
        free_space -= pattern[length] * length
    return pattern


def _find_best_pair(counts: np.ndarray, max_total: int) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum up to `max_total`, or an empty tuple if no pair fits.

    Ties go to the most balanced pair.
    """
    lengths = np.flatnonzero(counts[:max_total])
    available = np.repeat(lengths, np.minimum(counts[lengths], 2))
    partner_indices = (
        np.searchsorted(available, max_total - available, side="right") - 1
    )
    shorter_indices = np.flatnonzero(partner_indices > np.arange(len(available)))[::-1]
    if not len(shorter_indices):
        return ()
    best_index = shorter_indices[
        np.argmax(
            available[shorter_indices] + available[partner_indices[shorter_indices]]
        )
    ]
    return int(available[best_index]), int(available[partner_indices[best_index]])


def best_two_fit(counts: np.ndarray, capacity: int) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (pieces per length) and its repeat count, given `counts[n]` pieces of length n.

    A sequence is filled greedily. If it then holds several pieces and has free space, its smallest piece is replaced by
    two unpacked pieces, provided that they leave less free space.
    """
    counts = counts.copy()
    while counts.any():
        remaining_counts = counts.copy()
        pattern = _fill_greedily(remaining_counts, capacity)
        free_space = capacity - sum(length * n for length, n in pattern.items())
        min_length = min(pattern)
        if (
            free_space
            and pattern.total() > 1
            and sum(pair := _find_best_pair(remaining_counts, free_space + min_length))
            > min_length
        ):
            pattern = pattern - Counter([min_length]) + Counter(pair)
        repeats = min(int(counts[length]) // n for length, n in pattern.items())
        for length, n in pattern.items():
            counts[length] -= n * repeats
        yield pattern, repeats


def _generate_slot_ranges(
    counts: np.ndarray, capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_RANGES_SCHEMA` row per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in best_two_fit(counts, capacity):
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], n * repeats, n, sequence_id, offset
            next_rank[length] += n * repeats
            offset += n * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame, num_salts: int) -> DataFrame:
    """Add a zero-based `_rank` per length by numbering each salt bucket separately and adding its cumulative offset."""
    row_hash = F.xxhash64(*map(sql_name, pieces.columns))
    salted = pieces.withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salts))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("_group"))
    bucket_counts = salted.groupBy("length", "_group").count()
    bucket_offsets = bucket_counts.select(
        "length", "_group", (running_total - F.col("count")).alias("_before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "_group").orderBy(row_hash, "doc_id", "piece")
    )
    with_offsets = LookupTable.computed(bucket_offsets, ["length", "_group"]).join(
        salted
    )
    return with_offsets.withColumn("_rank", F.col("_before") + row_number - 1)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and a `length` from 1 to `capacity`.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Existing `sequence_id` and `offset` columns are
    replaced, and all others pass through. Ties between pieces of equal length are broken by a hash, which also
    randomises the order of the corpus.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, n in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{n} pieces have no length from 1 to {capacity}")
        counts[length] = n
    slot_ranges = create_small_df(
        pieces.sparkSession,
        _generate_slot_ranges(counts, capacity),
        _SLOT_RANGES_SCHEMA,
    )
    ranked = _rank_within_length(
        pieces, max(FEWEST_SALTS, math.ceil(counts.max() / RANKED_TOGETHER))
    )
    with_slots = ranked.join(F.broadcast(slot_ranges), "length").withColumn(
        "_slot", F.col("_rank") - F.col("_first_rank")
    )
    return with_slots.filter("_slot >= 0 AND _slot < _slots").select(
        *map(sql_name, pieces.columns),
        F.expr("_first_sequence + _slot div _per_sequence").alias("sequence_id"),
        F.expr("_first_offset + _slot % _per_sequence * length").alias("offset"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenise and pack documents, returning the rows of `tokenize_into_pieces` with `sequence_id` and `offset` added.

    Null and empty texts take one token, duplicate rows are each packed, and an empty table returns no rows.
    """
    return assign_pieces_to_sequences(
        tokenize_into_pieces(docs, tokenizer_path, capacity, eos_token_id), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence: `sequence_id`, concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .withColumn("ids", concatenated_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )
