import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lintel.llm import queries, toxicity
from lintel.llm.examples import sample_labelled_documents
from lintel.llm.ftrl import FtrlOptimizer
from lintel.llm.latent import term_frequencies
from lintel.llm.quality import QualityModel, predict_knn_scores
from lintel.llm.toxicity import ToxicityModel
from lintel.support.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    is_held_out,
    text,
    add_conflicting_columns,
)

SCORES_SCHEMA = "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"


def labels(spark, rows):
    return create_small_df(
        spark,
        [(doc_id, label, label) for doc_id, label in rows],
        "doc_id long, quality int, toxic int",
    )


def test_ftrl_update_matches_manual_calculation():
    optimizer = FtrlOptimizer(rate=1.0, damping=1.0, l1=0.6, l2=0.5)
    state = np.zeros((2, 3))
    optimizer.learn(state, [(np.array([0, 1]), np.array([2.0, 1.0]), 1.0)])
    assert state.tolist() == [[-1.0, -0.5, 0.0], [1.0, 0.25, 0.0]]
    assert optimizer.weights(state) == pytest.approx([0.4 / 2.5, 0.0, 0.0])


def test_l1_penalty_keeps_informative_weights_and_zeroes_most_noise():
    rng = np.random.default_rng(1)
    optimizer = FtrlOptimizer(rate=1.0, l1=3.0)
    state = np.zeros((2, 1000))
    noise = (rng.choice(np.arange(2, 1000), 10, replace=False) for _ in range(2000))
    optimizer.learn(
        state,
        (
            (np.r_[n % 2, noise_indices], np.ones(11), n % 2)
            for n, noise_indices in enumerate(noise)
        ),
    )
    weights = optimizer.weights(state)
    assert weights[0] < -2 < 2 < weights[1] and np.count_nonzero(weights) < 10


def test_skip_grams_capture_word_order(spark, monkeypatch):
    # Synthetic insult: the two words are toxic only in this order, with one word between them.
    def make_text(n):
        return f"{text(n, 9)} {('grub {} thou', 'thou {} grub')[n % 2].format(f'w{n}')} {text(-n, 9)}"

    monkeypatch.setattr(toxicity, "SHARD_ROWS", 150)
    docs = make_documents_df(spark, [(n, make_text(n)) for n in range(500)])
    model = ToxicityModel.fit(docs, labels(spark, [(n, n % 2) for n in range(400)]))
    assert all(
        (score >= 0.5) == n % 2
        for n, score in model.score(docs.filter("doc_id >= 400")).collect()
    )
    assert (
        model.drop_toxic(add_conflicting_columns(docs, "score"))
        .filter("score = 'clash' AND doc_id % 2 = 0")
        .count()
        == 250
    )


def test_long_text_gets_same_label_as_its_segments(spark):
    # "grub" is a synthetic insult.
    def make_text(n):
        return f"{text(n, 50)} {('thou', 'grub')[n % 2]} {text(-n, 49)}"

    docs = make_documents_df(spark, [(n, make_text(n)) for n in range(400)])
    model = ToxicityModel.fit(docs, labels(spark, [(n, n % 2) for n in range(400)]))
    seed_ranges = [
        range(1000 + label, 1000 + 2 * num_segments, 2)
        for label in (0, 1)
        for num_segments in (1, 200, 2000)
    ]
    rows = [
        (seeds[0] % 2, " ".join(map(make_text, seeds))) for seeds in seed_ranges
    ] + [(1, " ".join([make_text(401)] * 100))]
    assert all(
        (score >= 0.5) == label
        for label, score in model.score(make_documents_df(spark, rows)).collect()
    )


def test_toxic_word_is_detected_at_any_position(spark):
    # "grub" is a synthetic insult.
    model = ToxicityModel(
        toxicity._hash_ngrams(pa.array(["grub"]))[0][:1], np.array([15.0]), -5.0
    )
    paddings = [
        (before, after)
        for before in (0, 99, 100, 199, 200, 300, 20_000)
        for after in (0, 1, 20_000)
    ]
    docs = make_documents_df(
        spark,
        enumerate(
            f"{text(1, before)} grub {text(2, after)}" for before, after in paddings
        ),
    )
    assert model.drop_toxic(docs).count() == 0


def test_feature_selection_is_independent_of_sharding(spark):
    # "grub" is a synthetic insult. With three shards, it occurs once per shard.
    rows = [
        (n, float(n < 3), f"{text(n, 20)} {'grub' * (n < 3)} only{n}")
        for n in range(30)
    ]
    examples = create_small_df(spark, rows, "doc_id long, label double, text string")
    sharded = (
        examples.withColumn("shard", examples.doc_id % num_shards).groupBy("shard")
        for num_shards in (1, 3)
    )
    unsharded_features, sharded_features = (
        dict(zip(*toxicity._select_features(shards, 10_000))) for shards in sharded
    )
    rare_hash, singleton_hash = toxicity._hash_ngrams(pa.array(["grub only0"]))[0][:2]
    assert (
        rare_hash in sharded_features
        and singleton_hash not in sharded_features
        and sharded_features == unsharded_features
    )


def test_knn_scores_match_brute_force():
    rng = np.random.default_rng(2)
    query_vectors = rng.random((70, 4))
    train_vectors = rng.random((50, 4))
    train_labels = rng.integers(2, size=50)
    neighbours = [
        (np.sort(row)[-7:], train_labels[np.argsort(row)[-7:]])
        for row in query_vectors @ train_vectors.T
    ]
    expected = [
        np.average(neighbour_labels, weights=weights)
        for weights, neighbour_labels in neighbours
    ]
    assert predict_knn_scores(
        query_vectors, train_vectors, train_labels, 7
    ) == pytest.approx(expected)


def test_knn_includes_ties_and_falls_back_to_mean_label():
    train_vectors = np.array([[1.0, 0], [1, 0], [1, 0], [1, 0], [-1, 0]])
    train_labels = np.array([1.0, 0, 0, 0, 1])
    assert predict_knn_scores(
        np.array([[1.0, 0], [0, 1]]), train_vectors, train_labels, 1
    ).tolist() == [0.25, 0.4]


def test_term_frequencies_are_independent_of_batching():
    values = [text(1, 80), *EDGE_CASE_TEXTS, text(1, 80), "ka ka ka ka ka ka"]
    unbatched = np.vstack(
        [term_frequencies(pa.array([value], pa.string())) for value in values]
    )
    assert np.array_equal(term_frequencies(pa.array(values)), unbatched)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark,
        [(1, "b"), (1, "a"), (2, "c"), (3, None), *((n, "x") for n in range(10, 60))],
    )
    edge_case_labels = labels(
        spark, [(1, 0), (1, 1), (2, None), (3, 1), (4, 1), (None, 1)]
    )
    assert sorted(
        sample_labelled_documents(docs, edge_case_labels, "toxic", 9).collect()
    ) == [(1, 0.5, "a"), (3, 1.0, None)]
    many_labels = labels(spark, [(n, 1) for n in range(10, 99)])
    first, second = (
        sorted(sample_labelled_documents(df, many_labels, "toxic", 9).collect())
        for df in (docs, docs.repartition(5))
    )
    assert first == second and len(first) == 9


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_scoring_handles_edge_case_rows_and_empty_input(spark, kind):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, text(n % 20, 30)) for n in range(10, 50)),
        (60, text("long", 200_000)),
    ]
    rows += [rows[7], (None, rows[7][1])]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "score", "label", "toxic", "quality"
    )
    empty_df = make_documents_df(spark, [])
    model = kind.fit(docs, labels(spark, [(n, n % 2) for n in range(61)]))
    scores = model.score(docs).collect()
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    by_id = dict(scores)
    assert (
        by_id[0] == by_id[1]
        and math.isclose(by_id[12], by_id[32])
        and math.isclose(by_id[12], by_id[None])
    )
    assert model.score(empty_df).collect() == []
    untrained_scores = (
        kind.fit(empty_df, labels(spark, []))
        .score(docs.filter("doc_id < 12"))
        .collect()
    )
    assert {score for _, score in untrained_scores} == {
        0.5 if kind is QualityModel else 0.0
    }


@pytest.mark.parametrize(
    ("query", "column", "threshold", "rare_label", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.3, 0, 0.9),
        (queries.toxicity_scores, "toxic", 0.5, 1, 0.7),
    ],
)
def test_query_predicts_held_out_labels_without_leakage(
    spark, tables, tmp_path, query, column, threshold, rare_label, least_f1
):
    true_labels = dict(
        queries.table(spark, tables, "labels").select("doc_id", column).collect()
    )
    result = query(spark, tables)
    assert result.schema.simpleString() == SCORES_SCHEMA
    predictions = sorted(result.collect())
    assert all(
        (row.held_out, row.predicted)
        == (is_held_out(row.doc_id), row.score >= threshold)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    true_ids = {
        row.doc_id for row in held_out_rows if true_labels[row.doc_id] == rare_label
    }
    predicted_ids = {row.doc_id for row in held_out_rows if row.predicted == rare_label}
    assert (
        2 * len(true_ids & predicted_ids) / (len(true_ids) + len(predicted_ids))
        >= least_f1
    )

    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    rerun_predictions = sorted(query(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_predictions] == pytest.approx(
        [row.score for row in predictions]
    )
