import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lintel.llm import queries, tokens
from lintel.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    assign_pieces_to_sequences,
)
from lintel.llm.tokens import build_text_encoder, resolve_tokenizer_path
from lintel.support.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    text,
    add_conflicting_columns,
)

FRAGMENTS = [
    *"aZéÉßİΣς'.,!? \t\n\x0b\x1c ́̌J19漢🙂",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Word",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.TOKENIZER)


def compute_expected_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, value in rows:
        ids = np.array(
            [*tokenizer.encode(value or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, min(capacity, len(ids) - start), ids[
                start : start + capacity
            ].tobytes()


def count_contiguous_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encode = build_text_encoder(Path(resolve_tokenizer_path(name)).read_text())

    @settings(max_examples=1500, deadline=None)
    @given(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join)
        | st.text()
        | st.text(st.characters(max_codepoint=255))
    )
    def assert_token_ids_match(value):
        token_ids = np.frombuffer(encode(value.encode()), "<u4").tolist()
        assert token_ids == tokenizer.encode(value, add_special_tokens=False).ids

    assert_token_ids_match()


def test_full_word_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 80)
    value = f"{text(1, 300)}. {text(1, 300).title().replace(' ', ', ')}"
    token_ids = np.frombuffer(
        build_text_encoder(Path(vocabulary).read_text())(value.encode()), "<u4"
    ).tolist()
    assert (
        token_ids
        == Tokenizer.from_file(vocabulary).encode(value, add_special_tokens=False).ids
    )


def test_best_two_fit_swaps_smallest_chunk_for_tighter_fitting_pair():
    # Greedy packing alone pairs 50 with 40, and then needs a third sequence.
    plan = list(best_two_fit(np.bincount([50, 40, 30, 30, 25, 25], minlength=101), 100))
    assert plan == [(Counter({50: 1, 25: 2}), 1), (Counter({40: 1, 30: 2}), 1)]


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=200))
def test_packing_plan_includes_each_chunk_once(lengths):
    packed = Counter()
    for pattern, repeats in best_two_fit(np.bincount(lengths, minlength=25), 24):
        assert repeats > 0 and sum(pattern.elements()) <= 24
        packed.update(list(pattern.elements()) * repeats)
    assert packed == Counter(lengths)


def test_packing_plan_stays_small_for_billions_of_chunks():
    counts = np.r_[0, np.random.default_rng(1).integers(10**6, 10**8, 512)]
    assert sum(1 for _ in best_two_fit(counts, 512)) < 3 * 512


def test_edge_case_rows_are_chunked_packed_and_assembled(spark, vocabulary):
    rows = [(n, text(n, n % 17)) for n in range(200)] + [
        *enumerate(EDGE_CASE_TEXTS, 300)
    ]
    rows += [
        (400, "a " * 63),
        (401, "a " * 64),
        (402, text("long", 20_000)),
        rows[5],
        (None, "nameless"),
    ]
    packed_df = pack_documents(
        add_conflicting_columns(
            make_documents_df(spark, rows), "length", "offset", "ids"
        ),
        vocabulary,
        capacity=64,
    )
    packed_rows = packed_df.collect()
    assert Counter(tuple(row[:5]) for row in packed_rows) == Counter(
        compute_expected_chunks(rows, vocabulary, 64)
    )
    assert (
        count_contiguous_sequences(packed_rows, 64)
        <= math.ceil(sum(row.length for row in packed_rows) / 64) + 1
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        assign_pieces_to_sequences(
            create_small_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"),
            8,
        )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).collect() == []


def test_query_sequence_count_is_close_to_lower_bound(spark, tables, vocabulary):
    rows = queries.table(spark, tables, "documents").select("doc_id", "text").collect()
    result = queries.packed_pieces(spark, tables)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    packed_rows = result.collect()
    expected = [
        (*chunk_fields, zlib.crc32(ids))
        for *chunk_fields, ids in compute_expected_chunks(rows, vocabulary, 2048)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert count_contiguous_sequences(packed_rows, 2048) <= 1.005 * math.ceil(
        sum(row.length for row in packed_rows) / 2048
    )
