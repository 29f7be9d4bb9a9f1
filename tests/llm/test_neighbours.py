import math

import numpy as np
import pytest

from lintel.llm import queries
from lintel.llm.multi_index import MultiIndex
from lintel.llm.neighbours import VectorIndex, find_nearest_neighbours
from lintel.support.frames import create_small_df
from tests.helpers import recorded_plans
from tests.llm.corpora import add_conflicting_columns


def make_embeddings_df(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def compute_cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def recall(neighbours, vectors):
    exact_scores = compute_cosine_similarities(vectors)
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id], abs=1e-14)
        for row in neighbours
    )
    return np.mean(
        [
            row.vec_id in np.argsort(-exact_scores[row.query_id])[:5]
            for row in neighbours
        ]
    )


def test_traverse_yields_each_cell_once_by_ascending_distance():
    points = np.random.default_rng(1).normal(size=(300, 7))
    index = MultiIndex.fit(points, 9)
    order = list(index.traverse(points[0]))
    centroids = np.array(
        [np.r_[first, second] for first in index.first for second in index.second]
    )
    assert order == np.argsort(((centroids - points[0]) ** 2).sum(axis=1)).tolist()
    assert order[0] == index.cell_of(points)[0]


def test_clustered_vectors_reach_target_recall_with_small_search_budget(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 16))[
        rng.integers(60, size=3000)
    ] + 0.15 * rng.normal(size=(3000, 16))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, sample_size=1000)
    budget = index.budget_for(df, 5, 0.97)
    assert index.sizes.sum() == 3000 and budget < 300
    neighbours = index.search(df, 5, budget, shard_rows=4096).collect()
    assert len(neighbours) == 5 * 3000 and recall(neighbours, vectors) >= 0.95


def test_skewed_cell_spans_shards_and_ties_break_by_lowest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 8))
    vectors[200:400] = vectors[200]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = VectorIndex.build(df).search(
        df.filter("vec_id IN (202, 399)"), 5, 6, shard_rows=32
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [
        200,
        201,
        203,
        204,
        205,
        200,
        201,
        202,
        203,
        204,
    ]


def test_pruning_excess_duplicate_vectors_preserves_results(spark):
    vectors = np.random.default_rng(4).normal(size=(900, 8))
    vectors[300:600] = vectors[300]
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings_df(spark, [*rows, *[rows[301]] * 9])
    index = VectorIndex.build(df)
    with recorded_plans(spark) as plans:
        pruned_index = index.contenders(5)
    assert any("WindowGroupLimit" in plan and "Partial" in plan for plan in plans)
    assert (
        index.sizes.sum(),
        pruned_index.sizes.sum(),
        pruned_index.entries.count(),
    ) == (909, 606, 606)
    assert sorted(pruned_index.search(df, 5, 909).collect()) == sorted(
        index.search(df, 5, 909).collect()
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 1e-300]),
    ]
    rows.append((None, [1.0, 0.0]))
    df = add_conflicting_columns(
        make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        "score",
        "cell",
        "rank",
    )
    neighbours = find_nearest_neighbours(
        df.filter("vec_id NOT IN (2, 3)"), df
    ).collect()
    assert sorted(neighbours) == [
        (1, 1, 2, pytest.approx(math.sqrt(0.5))),
        (1, 2, 3, 0.0),
    ]


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_row_df = make_embeddings_df(spark, [(1, [2.0])])
    empty_df = make_embeddings_df(spark, [])
    assert [
        find_nearest_neighbours(*inputs).collect()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [[], [], []]


def test_query_reaches_target_recall(spark, tables):
    rows = queries.table(spark, tables, "embeddings").orderBy("vec_id").collect()
    result = queries.similar_embeddings(spark, tables)
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    neighbours = result.collect()
    assert sorted(row[:2] for row in neighbours) == [
        (n, rank) for n in range(0, len(rows), 50) for rank in range(1, 6)
    ]
    assert recall(neighbours, np.array([row.embedding for row in rows])) >= 0.95
