import pytest

import corpus_pipeline
from lintel.llm import queries
from lintel.support.frames import create_small_df
from lintel.support.storage import materialize
from tests.llm.corpora import add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def key(setting):
    with setting(queries.PSEUDONYM_KEY_SETTING, "a key made up for tests"):
        yield


def test_each_stage_processes_previous_stage_output(spark, tables):
    benchmark_text = queries.table(spark, tables, "benchmark").first().text
    words = " ".join(f"w{n}" for n in range(150))
    # The insults and PII are synthetic test data.
    texts = {
        1: words,
        2: "you stupid worthless idiot and pathetic moron",
        3: f"{words} again",
        4: f"as the exam put it {benchmark_text}",
        5: "born May 1, 1990, write to jo@example.com",
        6: None,
        7: "",
        None: "a row without an id",
    }
    rows = [
        (doc_id, value, None, "web", value and len(value) or None)
        for doc_id, value in texts.items()
    ]
    docs = add_conflicting_columns(
        create_small_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA),
        "score",
        "kept",
        "pseudonyms",
        "row",
        "length",
    )
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, tables))
        assert docs.dtypes == input_df.dtypes
        ids_per_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_per_stage == [
        [0, 1, 1, 3, 4, 5, 6, 7],
        [0, 1, 4, 5, 6, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 5, 6, 7],
    ]
    [changed] = [row for row in docs.collect() if row.text != texts[row.doc_id]]
    assert (changed.doc_id, changed.n_chars, changed.pseudonyms) == (
        5,
        len(changed.text),
        "clash",
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, tables).collect()
    } == {None, 1, 5, 6, 7}


def test_every_stage_handles_empty_input(spark, small_tables):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, create_small_df(spark, [], DOCUMENTS_SCHEMA), small_tables
            ).collect()
            == []
        )


def test_pipeline_packs_most_documents(spark, small_tables):
    packed_df = corpus_pipeline.run(spark, small_tables)
    retention_rate = (
        packed_df.select("doc_id").distinct().count()
        / queries.table(spark, small_tables, "documents").count()
    )
    assert 0.6 < retention_rate < 0.95 and {"sequence_id", "offset", "ids"} <= set(
        packed_df.columns
    )
