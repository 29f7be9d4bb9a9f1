"""Word shingle sets, their MinHash signatures, and exact all-pairs Jaccard comparison within a task."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lintel.llm.words import TokenizedTexts, distinct, mix64, ngram_hashes

NUM_PERMUTATIONS = 128
MINHASH_DTYPE = np.dtype("<u2")

# Multiplying by an odd number permutes 32-bit hashes; each signature position uses its own multiplier.
_PERMUTATIONS = (mix64(np.arange(NUM_PERMUTATIONS)).astype(np.uint32) | np.uint32(1))[
    :, None
]
_COLUMN_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `shingle_size`-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words, and a text without words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    return [
        (
            distinct(ngrams[: len(doc) - shingle_size + 1])
            if len(doc) >= shingle_size
            else ngram_hashes(doc, len(doc))
        )
        for doc, ngrams in zip(
            words.by_text(hashes), words.by_text(ngram_hashes(hashes, shingle_size))
        )
    ]


def minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the low 16 bits of the minimum shingle hash under each permutation.

    The fraction of positions at which two signatures match estimates the Jaccard similarity of their sets.
    """
    min_hashes = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _COLUMN_BATCH_SIZE):
        permuted = _PERMUTATIONS * shingles[start : start + _COLUMN_BATCH_SIZE].astype(
            np.uint32
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(MINHASH_DTYPE)


def intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the matrix of exact pairwise intersection sizes as a product of membership matrices.

    Shingles that occur in exactly the same sets collapse into one weighted column, so a shared passage costs no more
    than a single word.
    """
    sizes = [len(shingles) for shingles in shingle_sets]
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    membership_hashes = np.zeros(len(doc_freqs), np.uint64)
    np.add.at(membership_hashes, shingle_ids, mix64(set_ids))
    is_shared = doc_freqs[shingle_ids] > 1
    unique_memberships, columns = np.unique(
        membership_hashes[shingle_ids[is_shared]], return_inverse=True
    )
    set_ids = set_ids[is_shared]
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, len(unique_memberships), _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, len(unique_memberships) - start)
        in_batch = (columns >= start) & (columns < start + width)
        flat_indices = set_ids[in_batch] * width + columns[in_batch] - start
        counts = (
            np.bincount(flat_indices, minlength=len(shingle_sets) * width)
            .reshape(-1, width)
            .astype(np.float64)
        )
        intersections += counts @ np.sign(counts).T
    np.fill_diagonal(intersections, sizes)
    return intersections.astype(np.int64)


def find_similar_pairs(shingle_sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return a boolean matrix marking the pairs of non-empty sets with a Jaccard similarity of at least `threshold`.

    The comparison uses integer arithmetic to avoid floating-point error.
    """
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    overlap = intersection_sizes(shingle_sets)
    sizes = overlap.diagonal()
    return (overlap > 0) & (
        overlap * ratio.denominator
        >= (sizes[:, None] + sizes - overlap) * ratio.numerator
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
