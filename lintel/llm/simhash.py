"""SimHash fingerprints of word windows and a Hamming index over them, in built-in SQL functions only."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.support.frames import with_columns_evaluated_once

BLOCKS, BLOCK_BITS = 4, 16
MAX_WINDOW_SIZE = 127

# The 64 vote counts of a window are the bytes of eight numbers: byte b of lane j counts the words with bit 8b + j set.
_LANES = range(8)
_BYTE_LSB_MASK = 0x0101010101010101

# Votes are added a few words at a time, which keeps each generated method small enough for the JVM to compile.
_WORDS_PER_STEP = 9

# A word of fewer bytes is so common that it would make unrelated windows alike, so it votes together with the next.
_SHORT_WORD_BYTES = 5


def _hash_word(word: Column, position: Column) -> Column:
    return F.xxhash64(
        word,
        F.when(F.octet_length(word) < _SHORT_WORD_BYTES, F.get("words", position + 1)),
    )


def _accumulate_bit_votes(windows: DataFrame, positions: range) -> DataFrame:
    hashes = {
        f"word_{position}": F.coalesce(F.get("hashes", position), F.lit(0))
        for position in positions
    }
    votes = (
        " + ".join(f"({word} >>> {lane} & {_BYTE_LSB_MASK})" for word in hashes)
        for lane in _LANES
    )
    lanes = {
        f"lane_{lane}": F.expr(f"lane_{lane} + {added}")
        for lane, added in zip(_LANES, votes)
    }
    return with_columns_evaluated_once(windows.withColumns(hashes), **lanes).drop(
        *hashes
    )


def _majority_bits(size: int) -> Column:
    """The bits for which over half of `size` words voted. The bias makes exactly those counts reach 64."""
    bias = (64 - (size // 2 + 1)) * _BYTE_LSB_MASK
    return F.expr(
        " | ".join(
            f"shiftleft((lane_{lane} + {bias}) >>> 6 & {_BYTE_LSB_MASK}, {lane})"
            for lane in _LANES
        )
    )


def compute_window_fingerprints(
    rows: DataFrame, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Replace the array `words` by `start`, `size` and `fingerprint` of its windows, which begin every `stride` words.

    Each word votes with the bits of a hash, which may also depend on the word after it. Windows with one start are
    nested, so each word is counted once for all sizes. The work is a map: nothing is shuffled.
    """
    sizes = sorted(sizes)
    if not 1 <= sizes[0] <= sizes[-1] <= MAX_WINDOW_SIZE:
        raise ValueError(f"a window holds 1 to {MAX_WINDOW_SIZE} words")
    keys = [name for name in rows.columns if name != "words"]
    hashed = with_columns_evaluated_once(rows, hashes=F.transform("words", _hash_word))
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("hashes") - sizes[0], F.lit(0)), F.lit(stride)
    )
    windows = hashed.select(
        *keys, "hashes", F.explode(starts).alias("start")
    ).withColumns(
        {"hashes": F.slice("hashes", F.col("start") + 1, sizes[-1])}
        | {f"lane_{lane}": F.lit(0).cast("long") for lane in _LANES}
    )
    for counted, size in zip([0, *sizes], sizes):
        for first in range(counted, size, _WORDS_PER_STEP):
            windows = _accumulate_bit_votes(
                windows, range(first, min(first + _WORDS_PER_STEP, size))
            )
        windows = windows.withColumn(f"of_{size}", _majority_bits(size))
    by_size = [
        F.struct(F.lit(size).alias("size"), F.col(f"of_{size}").alias("fingerprint"))
        for size in sizes
    ]
    windows = windows.select(
        *keys, "start", F.size("hashes").alias("available"), F.inline(F.array(*by_size))
    )
    return windows.filter("size <= available").drop("available")


def with_block_keys(windows: DataFrame) -> DataFrame:
    """A row for each block of each fingerprint, whose `block_key` holds the window size, the block and its bits."""
    mask = (1 << BLOCK_BITS) - 1
    keys = (
        f"shiftleft(size * {BLOCKS} + {block}, {BLOCK_BITS}) | (fingerprint >>> {block * BLOCK_BITS} & {mask})"
        for block in range(BLOCKS)
    )
    return windows.withColumn("block_key", F.explode(F.array(*map(F.expr, keys))))


def block_flip_masks(radius: int) -> list[int]:
    """The ways in which the closest block of two fingerprints within `radius` can differ (Norouzi et al., 2012)."""
    choices = (
        combinations(range(BLOCK_BITS), flipped)
        for flipped in range(radius // BLOCKS + 1)
    )
    return [sum(1 << bit for bit in bits) for choice in choices for bits in choice]


def build_hamming_index(windows: DataFrame, radius: int) -> DataFrame:
    """`windows` under enough block keys to meet every fingerprint of the same size that lies within `radius`."""
    flipped = with_block_keys(windows).withColumn(
        "flip", F.explode(F.lit(block_flip_masks(radius)))
    )
    return flipped.withColumn("block_key", F.expr("block_key ^ flip")).drop("flip")
