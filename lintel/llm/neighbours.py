"""Approximate nearest neighbour search by cosine similarity, using a distributed inverted multi-index.

Index entries are ordered by cell and split into equal-sized shards, so a skewed cell spans many shards. Each query is
routed only to the shards that hold the cells it probes, and is scored exactly against the entries of those cells.
Duplicate vectors have equal scores, so a search reads only as many of them as can appear in the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.functions.draws import random_sort_key
from lintel.llm.multi_index import MultiIndex
from lintel.llm.texts import ddl_to_arrow_schema, get_shuffle_partitions
from lintel.llm.words import distinct, mix64
from lintel.operators.lookup import LookupTable
from lintel.support.arrays import apply_numpy_udf
from lintel.support.frames import create_small_df
from lintel.support.parallel import repartition_if_small
from lintel.support.storage import materialize

# Target average entries per cell, and the maximum centroids per half-vector, which bounds the array of cell sizes.
CELL_ROWS, MOST_CENTROIDS = 16, 1024

# A cell with more than this many times the average number of entries is checked for duplicates before a search.
CELL_SKEW_FACTOR = 8

# Number of queries one task scores against a shard, and number of queries sampled to calibrate the search depth.
QUERY_BLOCK, CALIBRATION_QUERIES = 2048, 256

# A matrix product may round a cosine differently from the final formula, but by far less than this.
_ROUNDING_TOLERANCE = 1e-9

_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, cell long"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    require_columns(df, ["vec_id", "embedding"], "a table of vectors")
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return _rescale_vectors(column.flatten().to_numpy().reshape(len(column), -1))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which preserves cosines and avoids overflow in squares."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]


def _sample_vectors(df: DataFrame, sample_size: int, row_count: int) -> pa.Table:
    """Sample at most `sample_size` of `row_count` rows, filtering out unlikely rows before the top-N merge."""
    sort_key = random_sort_key("vectors", "vec_id", "embedding")
    sample = (
        df.where(sort_key / 2.0**64 + 0.5 <= 4 * sample_size / max(row_count, 1))
        .orderBy(sort_key)
        .limit(sample_size)
        .toArrow()
    )
    # Duplicates share a sort key, so the filter may drop every row of a table that is mostly duplicates.
    return (
        sample
        if len(sample)
        else df.distinct().orderBy(sort_key).limit(sample_size).toArrow()
    )


def _rerank(
    queries: pa.Table, entries: pa.Table, cosines: np.ndarray, k: int
) -> list[list]:
    """Return each query's top `k` entries, excluding its own id, as the columns of `_CANDIDATES_SCHEMA`.

    Entries with a cosine of -inf were not probed and are skipped.
    """
    vectors = _to_matrix(entries["embedding"])
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    candidates = []
    for query_id, query, approx_scores in zip(
        queries["vec_id"].to_pylist(), _to_matrix(queries["embedding"]), cosines
    ):
        rows = np.flatnonzero((approx_scores > -np.inf) & (ids != query_id))
        if len(rows) > k:
            shortlist = rows[
                approx_scores[rows]
                >= np.partition(approx_scores[rows], -k)[-k] - _ROUNDING_TOLERANCE
            ]
            rows = shortlist if len(distinct(ids[shortlist])) >= k else rows
        scores = (vectors[rows] * query).sum(axis=1) / (
            _l2_norms(vectors[rows]) * _l2_norms(query)
        )
        order = np.lexsort((ids[rows], -scores))
        top_k = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
        candidates += [
            (query_id, ids[row], score, cells[row])
            for row, score in zip(rows[top_k], scores[top_k])
        ]
    return [[row[column] for row in candidates] for column in range(4)]


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge the per-task candidates into each query's top `k` and add their `rank`."""
    grouped = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    deduplicated = grouped.agg(
        F.max("score").alias("score"), F.max_by("cell", "score").alias("cell")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.withColumn("rank", rank).where(F.col("rank") <= k)


def _compute_cell_sizes(entries: DataFrame, num_cells: int) -> np.ndarray:
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(num_cells, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return sizes


@dataclass(frozen=True)
class _ShardLayout:
    """Mapping from cells to shards, with entries ordered by cell and split every `shard_rows` rows."""

    sizes: np.ndarray
    starts: np.ndarray
    shard_rows: int

    def shard_of(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the shard of each entry, using its hash to pick an offset within its cell."""
        offsets = (mix64(hashes) % self.sizes[cells].astype(np.uint64)).astype(np.int64)
        return (self.starts[cells] + offsets) // self.shard_rows

    def by_shard(self, cells: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Group `cells` by shard, returning each shard with the cells that overlap it."""
        sorted_cells = np.sort(cells)
        first_shards = self.starts[sorted_cells] // self.shard_rows
        shard_counts = (
            (self.starts[sorted_cells] + self.sizes[sorted_cells] - 1)
            // self.shard_rows
            - first_shards
            + 1
        )
        shards = np.repeat(
            first_shards + shard_counts - np.cumsum(shard_counts), shard_counts
        ) + np.arange(shard_counts.sum())
        shard_ids, group_starts = np.unique(shards, return_index=True)
        return zip(
            shard_ids.tolist(),
            np.split(np.repeat(sorted_cells, shard_counts), group_starts[1:]),
        )


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of all valid vectors and their cells, plus the quantiser that assigned the cells."""

    quantiser: MultiIndex
    entries: DataFrame
    sizes: np.ndarray
    dimension: int

    @classmethod
    def build(cls, vectors: DataFrame, sample_size: int = 32_768) -> VectorIndex | None:
        """Fit the codebooks on at most `sample_size` vectors and index all valid ones. Return None if none is valid."""
        valid_df = _filter_valid_vectors(vectors)
        dimension_counts = valid_df.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        most_common = dimension_counts.orderBy(F.desc("count"), "dimension").first()
        if most_common is None:
            return None
        dimension, row_count = most_common
        valid_df = valid_df.where(F.size("embedding") == dimension)
        num_centroids = min(math.ceil(math.sqrt(row_count / CELL_ROWS)), MOST_CENTROIDS)
        quantiser = MultiIndex.fit(
            _l2_normalize(
                _to_matrix(
                    _sample_vectors(valid_df, sample_size, row_count)["embedding"]
                )
            ),
            num_centroids,
        )
        cell = apply_numpy_udf(
            lambda batch: quantiser.cell_of(_l2_normalize(_rescale_vectors(batch))),
            "double",
            "embedding",
        )
        entries = materialize(valid_df.withColumn("cell", cell.cast("long")))
        return cls(
            quantiser, entries, _compute_cell_sizes(entries, quantiser.cells), dimension
        )

    def contenders(self, k: int) -> VectorIndex:
        """Return an index with excess duplicates pruned from skewed cells, leaving every query's top `k` unchanged.

        Ties go to the smaller id, so among equal vectors only the first `k` can be returned, plus one in case the
        query's own id is among them. Without pruning, each query from a large duplicate group would scan the whole group.
        """
        is_skewed = self.sizes > CELL_SKEW_FACTOR * self.sizes.mean()
        if not is_skewed.any():
            return self
        # Safe to broadcast: there are fewer than MOST_CENTROIDS**2 / CELL_SKEW_FACTOR skewed cells.
        skewed_cells = F.broadcast(
            create_small_df(
                self.entries.sparkSession, zip(np.flatnonzero(is_skewed)), "cell long"
            )
        )
        # Spark applies the rank limit in each task before the shuffle, so no task receives a whole duplicate group.
        rank = F.dense_rank().over(
            Window.partitionBy("cell", "embedding").orderBy("vec_id")
        )
        ranked = self.entries.join(skewed_cells, "cell", "left_semi").withColumn(
            "rank", rank
        )
        retained = materialize(
            ranked.where(F.col("rank") <= k + 1).drop("rank").distinct()
        )
        entries = self.entries.join(skewed_cells, "cell", "left_anti").unionByName(
            retained
        )
        sizes = np.where(
            is_skewed, _compute_cell_sizes(retained, len(self.sizes)), self.sizes
        )
        return replace(self, entries=entries, sizes=sizes)

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).where(
            F.size("embedding") == self.dimension
        )

    def budget_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate how many entries each query must scan to reach the target `recall` of its `k` nearest neighbours.

        The estimate uses a sample of `CALIBRATION_QUERIES` queries, whose ground truth comes from one full scan.
        """
        valid_queries = self._queries(queries)
        sample = _sample_vectors(
            valid_queries, CALIBRATION_QUERIES, valid_queries.count()
        )
        schema = ddl_to_arrow_schema(_CANDIDATES_SCHEMA)
        if not len(sample):
            return k + 1
        unit_vectors = _l2_normalize(_to_matrix(sample["embedding"]))

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                cosines = unit_vectors @ _l2_normalize(_to_matrix(batch["embedding"])).T
                yield pa.record_batch(_rerank(sample, batch, cosines, k), schema=schema)

        ground_truth = (
            _merge_top_k(
                self.entries.mapInArrow(search_brute_force, _CANDIDATES_SCHEMA), k
            )
            .groupBy("query_id")
            .agg(F.collect_list("cell"))
        )
        vectors_by_id = dict(zip(sample["vec_id"].to_pylist(), unit_vectors))
        depths = [
            self.quantiser.entries_before(vectors_by_id[query_id], self.sizes, cells)
            for query_id, cells in ground_truth.collect()
        ]
        return (
            k
            + 1
            + int(np.quantile(np.concatenate(depths or [[0]]), recall, method="higher"))
        )

    def search(
        self, queries: DataFrame, k: int, budget: int, shard_rows: int = 4096
    ) -> DataFrame:
        """Probe each query's nearest cells until they cover `budget` entries, then rerank and return the top `k`."""
        quantiser = self.quantiser
        schema = ddl_to_arrow_schema(_CANDIDATES_SCHEMA)
        layout = _ShardLayout(
            self.sizes, np.cumsum(self.sizes) - self.sizes, shard_rows
        )
        valid_queries = self._queries(queries)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sizes = layout.sizes.tolist()
            for batch in filter(len, batches):
                for row, unit_vector in enumerate(
                    _l2_normalize(_to_matrix(batch["embedding"]))
                ):
                    shards, cells = zip(
                        *layout.by_shard(quantiser.probe(unit_vector, sizes, budget))
                    )
                    probes = batch.take([row] * len(shards))
                    yield probes.append_column("shard", pa.array(shards)).append_column(
                        "cells", pa.array(cells)
                    )

        def search_shard(probes: pa.Table, entries: pa.Table) -> pa.Table:
            if not len(probes) or not len(entries):
                return schema.empty_table()
            entries = entries.sort_by("cell")
            return pa.table(
                _rerank(probes, entries, _compute_probed_cosines(probes, entries), k),
                schema=schema,
            )

        probe_schema = f"{valid_queries.schema.toDDL()}, shard long, cells array<long>"
        probes = materialize(
            repartition_if_small(valid_queries, "vec_id").mapInArrow(
                route_queries, probe_schema
            )
        )
        shard = apply_numpy_udf(
            layout.shard_of, "double", "cell", F.xxhash64("vec_id", "embedding")
        ).cast("long")
        cogrouped = _cogroup_by_shard(probes, self.entries.withColumn("shard", shard))
        return _merge_top_k(
            cogrouped.applyInArrow(search_shard, _CANDIDATES_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")


def _cogroup_by_shard(probes: DataFrame, entries: DataFrame) -> PandasCogroupedOps:
    """Cogroup probes and entries by shard. Hot shards are salted, with their entries replicated per query block."""
    block_counts = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks")
    )
    block_lookup = LookupTable.computed(block_counts, ["shard"])
    salted_probes = block_lookup.join(probes).withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "embedding"), "blocks")
    )
    replicated_entries = block_lookup.join(entries, "inner").withColumn(
        "block", F.explode(F.expr("sequence(0L, blocks - 1)"))
    )
    left, right = (
        df.repartition(get_shuffle_partitions(df), "shard", "block")
        for df in (salted_probes, replicated_entries)
    )
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))


def _compute_probed_cosines(probes: pa.Table, entries: pa.Table) -> np.ndarray:
    """Compute cosines between queries and the entries they probe, one cell at a time. Unprobed entries get -inf."""
    queries = _l2_normalize(_to_matrix(probes["embedding"]))
    vectors = _l2_normalize(_to_matrix(entries["embedding"]))
    cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
    probe_mask = np.array(
        [np.isin(cells, probed_cells.values) for probed_cells in probes["cells"]]
    )
    cosines = np.full((len(queries), len(vectors)), -np.inf)
    for query_mask, start, end in zip(
        probe_mask.T, starts, [*starts[1:], len(vectors)]
    ):
        cosines[query_mask, start:end] = queries[query_mask] @ vectors[start:end].T
    return cosines


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours in `vectors`. Both tables need `vec_id` and `embedding`.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`, the exact cosine in double precision. Ties go to the
    smaller id, and a query never matches its own id. The search depth is calibrated to reach the target `recall`.

    Rows are skipped if their id or vector is null, or the vector is zero, has a null or non-finite component, or does
    not have the most common dimension. A duplicate id counts once, with its best score. Other columns are ignored. With
    fewer than `k` candidates all are returned, and an empty table on either side returns no rows.
    """
    index = VectorIndex.build(vectors)
    if index is None:
        return create_small_df(vectors.sparkSession, [], _NEIGHBOURS_SCHEMA)
    pruned_index = index.contenders(k)
    return pruned_index.search(queries, k, pruned_index.budget_for(queries, k, recall))
