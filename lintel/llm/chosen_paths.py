"""The trees of a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

A node has several branches. Each branch picks a few minwise tokens, by a hash of the path so far, and splits the
node's documents by their values. Similar documents agree on most tokens, so some path keeps them together down to a
leaf. All trees grow in the same jobs, a level at a time, and a node is only ever counted, never gathered.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.llm.shingles import MINHASH_DTYPE, NUM_PERMUTATIONS
from lintel.llm.texts import unpack_arrays
from lintel.llm.words import combine_hashes
from lintel.operators.lookup import LookupTable
from lintel.support.frames import union_by_name
from lintel.support.storage import materialize

BRANCHES, LEVELS = 4, 8

# A node stops branching once its members are on average this close to the threshold, as it would hardly shrink.
OVERSIZED_LEAF_RATIO = 0.9


@dataclass(frozen=True)
class ChosenPathForest:
    """Enough independent trees for a pair at the `threshold` to share a leaf with probability `recall`."""

    threshold: float
    recall: float
    leaf_size: int

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in [0.5, 1] and the recall in (0, 1)"
            )

    @property
    def steps(self) -> int:
        """Tokens per level: as many as leave a pair at the threshold an even chance on each branch."""
        return max(steps for steps in range(1, 9) if self.threshold**steps >= 0.5)

    @property
    def trees(self) -> int:
        """The fewest trees that reach the recall, were every leaf on the deepest level.

        The paths that a pair shares form a branching process. Its chance of dying out is averaged over the number of
        tokens on which such a pair happens to agree.
        """
        agreed = np.arange(NUM_PERMUTATIONS + 1)
        ways = np.array(
            [math.comb(NUM_PERMUTATIONS, k) for k in range(NUM_PERMUTATIONS + 1)],
            np.float64,
        )
        chance = (
            ways
            * self.threshold**agreed
            * (1 - self.threshold) ** (NUM_PERMUTATIONS - agreed)
        )
        follows, dies = (agreed / NUM_PERMUTATIONS) ** self.steps, np.zeros(
            NUM_PERMUTATIONS + 1
        )
        for _ in range(LEVELS):
            dies = (1 - follows + follows * dies) ** BRANCHES
        return next(
            trees for trees in count(1) if chance @ dies**trees <= 1 - self.recall
        )

    def neighbourhoods(self, sketches: DataFrame) -> DataFrame:
        """Groups such that any two documents in one leaf share a group: `group`, `doc_id` and `n_shingles`.

        Many trees end in much the same leaves. Those with the same first member become one group, so that a text is
        fetched for comparison once rather than once per tree.
        """
        roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(self.trees))).alias(
            "node"
        )
        parents = sketches.select(
            "doc_id", "n_shingles", "tokens", roots, F.lit(math.inf).alias("size")
        )
        is_small = F.col("size") <= self.leaf_size
        is_crowded = (
            F.col("size")
            >= F.col("parent_size")
            * (OVERSIZED_LEAF_RATIO * self.threshold) ** self.steps
        )
        small, crowded = [], []
        for level in range(1, LEVELS + 1):
            members = self._shared_children(parents)
            stops = is_crowded | F.lit(level == LEVELS)
            small.append(members.filter(is_small))
            crowded.append(members.filter(~is_small & stops))
            growing = members.filter(~is_small & ~stops).select(
                "doc_id", "node", "size"
            )
            if growing.isEmpty():
                break
            parents = LookupTable.stored(growing, ["doc_id"]).join(sketches, "inner")
        leaves = union_by_name(small).unionByName(
            _merge_oversized_leaves(union_by_name(crowded))
        )
        return leaves.select(
            F.col("first").alias("group"), "doc_id", "n_shingles"
        ).distinct()

    def _shared_children(self, parents: DataFrame) -> DataFrame:
        """The members of the next level's nodes, with each node's `size` and `first` id. Lone members are left out."""
        steps = self.steps

        def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens = unpack_arrays(batch["tokens"], MINHASH_DTYPE).reshape(
                    -1, NUM_PERMUTATIONS
                )
                paths = combine_hashes(
                    batch["node"].to_numpy().view(np.uint64)[:, None],
                    np.arange(BRANCHES, dtype=np.uint64),
                )
                for _ in range(steps):
                    paths = combine_hashes(
                        paths,
                        np.take_along_axis(
                            tokens,
                            (paths % np.uint64(NUM_PERMUTATIONS)).astype(int),
                            axis=1,
                        ),
                    )
                members = batch.drop_columns(["tokens", "node"]).take(
                    np.repeat(np.arange(len(batch)), BRANCHES)
                )
                yield members.append_column(
                    "node", pa.array(paths.ravel().view(np.int64))
                )

        parent_size = F.col("size").cast("double").alias("parent_size")
        children = parents.select(
            "doc_id", "n_shingles", parent_size, "tokens", "node"
        ).mapInArrow(
            branch, "doc_id long, n_shingles long, parent_size double, node long"
        )
        nodes = children.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("first")
        )
        return materialize(
            LookupTable.computed(nodes.filter("size > 1"), ["node"]).join(
                children, "inner"
            )
        )


def _merge_oversized_leaves(members: DataFrame) -> DataFrame:
    """Give overlapping crowded leaves one `first` id: they are samples of the same large family of near copies."""
    if members.isEmpty():
        return members
    by_document = LookupTable.computed(
        members.groupBy("doc_id").agg(F.min("first").alias("reached")), ["doc_id"]
    )
    by_node = (
        by_document.join(members).groupBy("node").agg(F.min("reached").alias("first"))
    )
    return LookupTable.computed(by_node, ["node"]).join(members.drop("first"))
