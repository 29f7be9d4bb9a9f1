import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lintel.llm import queries, queries_sql
from lintel.llm.substrings import CountMinSketch, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    run_sql,
    split,
    text,
    add_conflicting_columns,
)


def deduplicate_brute_force(rows, window):
    """Remove repeated n-grams by brute force, yielding (doc_id, original word count, retained words) per row."""
    min_rank_by_ngram = {}
    for doc_id, value in rows:
        words, rank = split(value), math.inf if doc_id is None else doc_id
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            min_rank_by_ngram[ngram] = min(min_rank_by_ngram.get(ngram, rank), rank)
    for doc_id, value in rows:
        words, seen, removed_positions = split(value), set(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen or min_rank_by_ngram[ngram] < (
                math.inf if doc_id is None else doc_id
            ):
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(result, rows, window):
    actual = [(row.doc_id, row.n_words, split(row.text)) for row in result]
    assert sorted(actual, key=repr) == sorted(
        deduplicate_brute_force(rows, window), key=repr
    )
    for row in result:
        assert (
            row.n_removed
            == row.n_words - len(split(row.text))
            == sum(end - start for start, end in row.removed)
        )


@given(st.lists(st.integers(0, 40)), st.lists(st.integers(0, 40)), st.integers(1, 64))
def test_merged_sketch_never_underestimates(first, second, width):
    sketch = CountMinSketch(3, width)
    for keys in (first, second):
        sketch.add(np.array(keys, np.uint32))
    assert (
        sketch.estimate(np.arange(41))
        >= np.minimum(np.bincount(first + second, minlength=41), 255)
    ).all()


def test_sketch_counters_saturate_and_false_positive_rate_is_low():
    sketch = CountMinSketch(3, 60_000)
    unique_keys = np.arange(1, 10_001)
    sketch.add(np.concatenate([unique_keys, np.zeros(256, int)]))
    assert sketch.estimate(np.zeros(1, int)) == [255]
    assert (sketch.estimate(unique_keys) > 1).mean() < 0.01


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(1, 10_000), (4, 300), (7, 10_000_000)]
)
def test_small_vocabulary_with_edge_case_rows_matches_brute_force(
    spark, window, block_bytes
):
    rng = random.Random(window)
    rows = [
        (n - 20, " ".join(rng.choices("aAbç", k=rng.randint(0, 60))))
        for n in rng.sample(range(200), 120)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 500),
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (None, text(1, 30)),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, rows), "block", "shard", "n_words"
    )
    assert_matches_brute_force(
        remove_repeated_passages(docs, window, block_bytes).collect(), rows, window
    )


def test_frequent_passage_and_long_text_match_brute_force(spark):
    passage = text("passage", 55)
    long_text = text("long", 60_000)
    rows = [(n, f"{text(n, n % 30)} {passage} {text(-n, 5)}") for n in range(1, 300)]
    rows += [(0, f"{long_text} {passage}"), (900, f"{long_text} {long_text}")]
    assert_matches_brute_force(
        remove_repeated_passages(
            make_documents_df(spark, rows), block_bytes=50_000
        ).collect(),
        rows,
        20,
    )


def test_preserves_whitespace_and_nulls(spark):
    rows = [(1, "x y z"), (2, " one\n\ttwo x  y\nz three\n"), (3, None)]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(
            make_documents_df(spark, rows), window=3
        ).collect()
    }
    assert (result[2].text, result[2].removed, result[3].text) == (
        " one\n\ttwo three\n",
        [(2, 5)],
        None,
    )


def test_texts_are_scanned_and_shuffled_once_for_all_passes(spark, small_tables):
    result = remove_repeated_passages(queries.table(spark, small_tables, "documents"))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_returns_sha256_of_retained_words(spark, tables):
    rows = queries.table(spark, tables, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            word_count,
            word_count - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, word_count, retained_words in deduplicate_brute_force(rows, 20)
    ]
    result = queries.repeated_passages(spark, tables)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string>"
    )
    assert (
        sorted(result.collect())
        == sorted(expected)
        == run_sql(queries_sql.REPEATED_PASSAGES, tables)
    )
