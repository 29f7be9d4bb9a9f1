"""Tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two hashes element-wise. The result depends on argument order."""
    return mix64(left * GOLDEN_RATIO_64 + right)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window `hashes[i : i + size]` by repeatedly doubling the window size."""
    window_size = 1
    while window_size < size:
        step = min(window_size, size - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    sorted_values = np.sort(values)
    return sorted_values[differs_from_previous(sorted_values)]


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the text index of each byte."""
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    text_indices = np.repeat(
        np.arange(len(encoded), dtype=np.int32), [len(text) for text in encoded]
    )
    return np.frombuffer(b"".join(encoded), np.uint8), text_indices


def ngram_starts(text_indices: np.ndarray, size: int) -> np.ndarray:
    """Return the start positions of all n-grams of `size` tokens or bytes that do not cross a text boundary."""
    end_text_indices = text_indices[size - 1 :]
    return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded tokens of a batch of texts, split on ASCII whitespace. Nulls have no tokens."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize `texts`. Token `i` is `vocabulary[codes[i]]` and belongs to text `owners[i]`."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        text_indices = (
            pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy with the vocabulary replaced entry for entry."""
        return TokenizedTexts(vocabulary, self.codes, self.owners, self.counts)

    def wide_hashes(self) -> np.ndarray:
        """Return a 128-bit hash of each token as two 64-bit columns."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocabulary_bytes)), "<u8"
        )
        return digests.reshape(-1, 2).take(self.codes, axis=0)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return np.ascontiguousarray(self.wide_hashes()[:, 0])

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a per-token array into one view per text."""
        ends = np.cumsum(self.counts).tolist()
        return [values[start:end] for start, end in zip([0, *ends], ends)]
