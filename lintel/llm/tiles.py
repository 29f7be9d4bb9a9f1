"""Exact similarity comparison within candidate groups, in bounded-size tiles that emit only spanning edges.

A group of up to two blocks is a single tile. A larger group, such as a duplicate cluster that covers a third of the
corpus, avoids an all-pairs comparison:

1. Every block is compared with the first, the pivot block. Members connected to the largest pivot component are
   resolved (`settled`) and need not be compared with each other. For close duplicates no further work is needed.
2. If many members remain unresolved (`loose`), the group is split. Two members that share a shingle that is rare in the
   group are compared in that shingle's subgroup, which is at most half the size and recurses from step 1. Two that
   share no rare shingle can match only if both consist almost entirely of common shingles, so only such members remain.
3. The remaining unresolved members are compared with all other remaining members, block by block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.llm.shingles import label_components, build_shingle_sets, find_similar_pairs
from lintel.llm.texts import map_texts, get_shuffle_partitions
from lintel.operators.lookup import LookupTable
from lintel.support.storage import materialize

# Approximate maximum number of shingles per block. Each task compares two blocks.
MAX_BLOCK_SHINGLES = 500_000

# Up to this many unresolved blocks, comparing a group tile by tile is cheaper than counting its shingles to split it.
SMALL_GROUP_BLOCKS = 8

_MEMBER_COLUMNS = ("group", "doc_id", "n_shingles", "load", "settled")
_UNRESOLVED_LOAD_SQL = "sum(if(settled, 0, load))"


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id"), F.col(num_blocks_col))


@dataclass(frozen=True)
class BlockComparator:
    """Compares the documents in `texts` in blocks of up to roughly `block_size` documents."""

    texts: DataFrame
    threshold: float
    shingle_words: int
    block_size: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return (`doc_id`, `root`) edges with the same connected components as the similar pairs in each `group`."""
        block_fraction = F.greatest(
            F.col("n_shingles") / MAX_BLOCK_SHINGLES, F.lit(1 / self.block_size)
        )
        members = members.withColumn("load", block_fraction)
        block_counts = (
            members.groupBy("group")
            .agg(F.ceil(F.sum("load")).alias("blocks"))
            .filter("blocks > 2")
        )
        large_groups = LookupTable.computed(block_counts, ["group"])
        assigned = large_groups.join(members).withColumn(
            "block", _assign_block("blocks")
        )
        is_pivot = F.col("block").eqNullSafe(0)
        tiles = F.when(is_pivot, F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(
            F.array("block")
        )
        first_pass = self._compare(assigned.withColumn("is_pivot", is_pivot), tiles)
        edges = first_pass.select("doc_id", "root")
        if large_groups.table.isEmpty():
            return edges

        resolved = (
            first_pass.filter("settled").select("group", "doc_id", "settled").distinct()
        )
        remaining = assigned.filter("block > 0").join(
            resolved, ["group", "doc_id"], "left"
        )
        remaining = materialize(
            remaining.fillna({"settled": False}).select(*_MEMBER_COLUMNS)
        )
        group_stats = remaining.groupBy("group").agg(
            F.expr(_UNRESOLVED_LOAD_SQL).alias("loose"),
            F.sum("load").alias("total"),
            F.min("n_shingles").alias("fewest"),
        )
        oversized_groups = LookupTable.computed(
            group_stats.filter(F.col("loose") > SMALL_GROUP_BLOCKS), ["group"]
        )
        if not oversized_groups.table.isEmpty():
            remaining, subgroups = self._split(remaining, oversized_groups)
            edges = edges.union(self.links(subgroups))
        return edges.union(self._loose_links(remaining))

    def _split(
        self, members: DataFrame, oversized_groups: LookupTable
    ) -> tuple[DataFrame, DataFrame]:
        """Split oversized groups by rare shingle, returning the members that stay in their groups and the subgroups.

        A group is left intact unless splitting it has a lower estimated cost.
        """
        member_shingles = materialize(
            self._held_shingles(oversized_groups.join(members, "left_semi"))
        )
        shingle_stats = member_shingles.groupBy("group", "shingle").agg(
            F.count("*").alias("holders"),
            F.sum("load").alias("weight"),
            F.bool_and("settled").alias("all_settled"),
            # Shingles that occur in the same set of documents map to the same subgroup.
            F.xxhash64("group", F.count("*"), F.sum(F.hash("doc_id"))).alias(
                "subgroup"
            ),
        )
        shingles = oversized_groups.join(
            shingle_stats.filter("holders > 1")
        ).withColumn("is_common", F.expr("2 * weight > total"))
        shingles = materialize(shingles.filter("is_common OR NOT all_settled"))
        weights = (
            shingles.filter("NOT is_common")
            .groupBy("group", "subgroup")
            .agg(F.max("weight").alias("weight"))
        )
        costs = weights.groupBy("group").agg(
            F.expr("sum(weight * greatest(weight, 1)) AS cost")
        )
        cheaper_to_split = oversized_groups.table.join(costs, "group", "left").filter(
            "zeroifnull(cost) < loose * total"
        )
        split_groups = LookupTable.computed(cheaper_to_split.select("group"), ["group"])

        shared = LookupTable.stored(shingles, ["group", "shingle"]).join(
            split_groups.join(member_shingles, "left_semi"), "inner"
        )
        size = F.col("n_shingles")
        threshold = self.threshold
        min_overlap = (
            (size + F.greatest("fewest", threshold * size))
            * threshold
            / (1 + threshold)
        )
        common_counts = (
            shared.filter("is_common").groupBy(*_MEMBER_COLUMNS, "fewest").count()
        )
        retained = common_counts.filter(F.col("count") > min_overlap - 1e-6).select(
            *_MEMBER_COLUMNS
        )
        subgroups = (
            shared.filter("NOT is_common")
            .selectExpr("subgroup AS group", "doc_id", "n_shingles")
            .distinct()
        )
        return materialize(
            split_groups.join(members, "left_anti").unionByName(retained)
        ), materialize(subgroups)

    def _held_shingles(self, members: DataFrame) -> DataFrame:
        """Explode each member into one row per distinct `shingle` of its text."""
        shingle_words = self.shingle_words

        def explode_shingles(batch: pa.RecordBatch) -> list:
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            indices = np.repeat(
                np.arange(len(shingle_sets)), list(map(len, shingle_sets))
            )
            return [
                *(batch[name].take(indices) for name in _MEMBER_COLUMNS),
                np.concatenate(shingle_sets).view(np.int64),
            ]

        schema = "group long, doc_id long, n_shingles long, load double, settled boolean, shingle long"
        return map_texts(
            LookupTable.computed(members, ["doc_id"]).join(self.texts, "inner"),
            explode_shingles,
            schema,
        )

    def _loose_links(self, members: DataFrame) -> DataFrame:
        """Compare each block of unresolved members with itself, all later unresolved blocks and all resolved blocks."""
        block_counts = members.groupBy("group").agg(
            F.expr(f"ceil({_UNRESOLVED_LOAD_SQL}) AS loose_blocks"),
            F.expr("ceil(sum(if(settled, load, 0))) AS settled_blocks"),
        )
        with_counts = LookupTable.computed(
            block_counts.filter("loose_blocks > 0"), ["group"]
        ).join(members, "inner")
        n_unresolved = F.col("loose_blocks")
        is_resolved = F.col("settled")
        block = F.when(
            is_resolved, n_unresolved + _assign_block("settled_blocks")
        ).otherwise(_assign_block("loose_blocks"))
        paired_blocks = F.sequence(
            F.lit(0),
            F.when(is_resolved, n_unresolved).otherwise(
                n_unresolved + F.col("settled_blocks")
            )
            - 1,
        )
        tiles = F.transform(
            paired_blocks,
            lambda other: F.shiftleft(F.least(block, other), 32)
            + F.greatest(block, other),
        )
        return self._compare(
            with_counts.withColumn("is_pivot", F.lit(False)), tiles
        ).select("doc_id", "root")

    def _compare(self, members: DataFrame, tiles: Column) -> DataFrame:
        """Find the connected components within each tile.

        Returns one row per member and tile, with its component's `root` and a `settled` flag that is true if it is
        connected to the largest pivot component.
        """
        threshold = self.threshold
        shingle_words = self.shingle_words

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            adjacency = find_similar_pairs(
                build_shingle_sets(tile["text"].combine_chunks(), shingle_words),
                threshold,
            )
            roots = label_components(adjacency)
            pivots = np.flatnonzero(tile["is_pivot"].to_numpy())
            is_resolved = np.zeros(len(tile), bool)
            if len(pivots):
                representative = pivots[
                    np.bincount(
                        label_components(adjacency[np.ix_(pivots, pivots)])
                    ).argmax()
                ]
                is_resolved = roots == roots[representative]
            ids = tile["doc_id"]
            return pa.table(
                {
                    "group": tile["group"],
                    "doc_id": ids,
                    "root": ids.take(roots),
                    "settled": is_resolved,
                }
            )

        tile_assignments = members.select(
            "doc_id", "group", "is_pivot", F.explode(tiles).alias("tile")
        )
        tile_docs = LookupTable.computed(tile_assignments, ["doc_id"]).join(
            self.texts, "inner"
        )
        tile_docs = tile_docs.repartition(
            get_shuffle_partitions(members), "group", "tile"
        )
        schema = "group long, doc_id long, root long, settled boolean"
        return materialize(
            tile_docs.groupBy("group", "tile").applyInArrow(compare_tile, schema)
        )
