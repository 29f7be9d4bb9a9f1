import re
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lintel.llm import queries
from lintel.llm.feistel import FormatPreservingCipher, KeyedPermutation
from lintel.llm.personal_formats import passes_luhn, passes_mod_97
from lintel.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    text,
    add_conflicting_columns,
)

# The key, credentials and all PII in this file are synthetic test data.
SECRET_KEY = b"a key for tests"
PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "+1 (212) 555-0142": "phone",
    "212-555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip_address",
    "Jo.Doe7@mail.example.com": "email",
    "Zoë.Müller@example.com": "email",
    "Иван@example.com": "email",
    "ΝΊΚΟΣ@example.com": "email",
    "1990-03-05": "date",
    "05.03.1990": "date",
    "March 5, 1990": "date",
}
INVALID_PII_TEXT = "4111111111111112, 000-12-3456, 999.1.1.1, 1.2.3.4.5, 2023-02-30, id4111111111111111, GB00WEST12345698765432"


def pseudonymize_values(spark, values, key=SECRET_KEY, **options):
    docs = add_conflicting_columns(
        make_documents_df(spark, enumerate(values)), "pseudonyms", "spans"
    )
    return pseudonymize(docs, key, **options).orderBy("doc_id").collect()


def shape(value):
    return [
        (unicodedata.name(char).split()[:2], char.isascii())
        for char in re.sub(r"\d", "9", value)
    ]


def extract_digits(value):
    return re.sub(r"\D", "", value)


@settings(deadline=None, max_examples=30)
@given(st.integers(1, 300))
def test_keyed_permutation_is_invertible_for_any_domain_size(size):
    permutation = KeyedPermutation(SECRET_KEY, "test", size)
    permuted = [permutation.forward(value) for value in range(size)]
    assert (
        sorted(permuted)
        == list(map(permutation.backward, permuted))
        == list(range(size))
    )


def test_cipher_permutes_valid_values_without_fixed_points():
    def is_valid(parts):
        return sum(parts) % 3 == 0

    values = [[a, b] for a in range(10) for b in range(7) if is_valid([a, b])]
    ciphertexts = [
        FormatPreservingCipher(SECRET_KEY).replace(
            "test", value, [range(10), range(7)], is_valid
        )
        for value in values
    ]
    assert sorted(ciphertexts) == values and all(
        ciphertext != value for ciphertext, value in zip(ciphertexts, values)
    )


def test_pseudonyms_are_valid_and_preserve_format(spark):
    rows = pseudonymize_values(
        spark, [f"é see {value}. Done" for value in PII_TYPE_BY_VALUE]
    )
    pseudonyms = {}
    for (value, pii_type), row in zip(PII_TYPE_BY_VALUE.items(), rows, strict=True):
        [span] = row.pseudonyms
        pseudonyms[value] = row.text[span.start : span.end]
        assert (span.kind, row.text, row.spans) == (
            pii_type,
            f"é see {pseudonyms[value]}. Done",
            "clash",
        )
        assert pseudonyms[value] != value and (
            shape(pseudonyms[value]) == shape(value) or "March" in value
        )
    assert (
        passes_luhn(pseudonyms["4111111111111111"])
        and pseudonyms["4111111111111111"][0] == "4"
    )
    assert passes_mod_97(pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", ""))
    assert all(int(octet) < 256 for octet in pseudonyms["192.0.2.17"].split("."))
    # Different formats of the same value map to the same underlying pseudonym.
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0142"]) == "1" + extract_digits(
        pseudonyms["212-555-0142"]
    )
    day = date.fromisoformat(pseudonyms["1990-03-05"])
    assert (pseudonyms["05.03.1990"], pseudonyms["March 5, 1990"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%B} {day.day}, {day.year}",
    )


def test_pseudonymized_credentials_preserve_label_and_character_set(spark):
    hex_token = "0123abcd4567ef89" * 2
    mixed_token = "made_Up-7forThe42Test"
    values = [
        f'token = "{hex_token}"',
        f"API_KEY={hex_token.upper()};",
        f"Authorization: Bearer {mixed_token}",
    ]
    non_secrets = [
        f"commit {hex_token}",
        "token = next_token_of_utf8_input",
        "password: 1a2",
    ]
    rows = pseudonymize_values(spark, values + non_secrets)
    lower, upper, mixed = (
        row.text[span.start : span.end] for row in rows for span in row.pseudonyms
    )
    expected = [
        f'token = "{lower}"',
        f"API_KEY={upper};",
        f"Authorization: Bearer {mixed}",
        *non_secrets,
    ]
    assert [row.text for row in rows] == expected
    assert re.fullmatch("[0-9a-f]{32}", lower) and upper.lower() == lower != hex_token
    assert shape(mixed) == shape(mixed_token) and mixed != mixed_token
    assert [
        row.text
        for row in depseudonymize(
            make_documents_df(spark, enumerate(expected)), SECRET_KEY
        ).collect()
    ] == values + non_secrets


def test_long_credentials_are_fully_pseudonymized(spark):
    # These tokens are synthetic test data.
    tokens = [
        "x1y" * 67,
        "0123abcd" * 100,
        "made_Up-7forThe42Test" * 500,
        f"{'a1' * 100}{'-' * 200}{'z' * 200}",
    ]
    values = [f'token = "{token}"' for token in tokens]
    rows = pseudonymize_values(spark, values)
    pseudonyms = [
        row.text[span.start : span.end] for row in rows for span in row.pseudonyms
    ]
    assert list(map(shape, pseudonyms)) == list(map(shape, tokens))
    for original, pseudonym in zip(tokens, pseudonyms):
        assert all(
            pseudonym[match.start() : match.end()] != match[0]
            for match in re.finditer(r"\w{20}", original)
        )
    assert (
        re.fullmatch("[0-9a-f]{800}", pseudonyms[1])
        and pseudonyms[1][:200] != pseudonyms[1][200:400]
    )
    pseudonymized_df = make_documents_df(
        spark, [(row.doc_id, row.text) for row in rows]
    )
    assert [
        row.text for row in depseudonymize(pseudonymized_df, SECRET_KEY).collect()
    ] == values


def test_depseudonymize_restores_original_text(spark):
    long_text = f"{text('long', 50_000)}\n{'x' * 100_000} 192.0.2.17"
    rows = [
        (1, " ".join(PII_TYPE_BY_VALUE)),
        (2, long_text),
        (None, "\n".join(PII_TYPE_BY_VALUE)),
    ]
    pseudonymized_df = pseudonymize(
        make_documents_df(spark, [*rows, rows[0]]), SECRET_KEY
    )
    assert [len(row.pseudonyms) for row in pseudonymized_df.collect()] == [
        len(PII_TYPE_BY_VALUE),
        1,
        len(PII_TYPE_BY_VALUE),
        len(PII_TYPE_BY_VALUE),
    ]
    assert depseudonymize(pseudonymized_df, SECRET_KEY).collect() == [*rows, rows[0]]


def test_invalid_pii_and_edge_case_texts_are_unchanged(spark):
    values = [INVALID_PII_TEXT, *EDGE_CASE_TEXTS]
    assert [
        (row.text, row.pseudonyms) for row in pseudonymize_values(spark, values)
    ] == [(value, []) for value in values]


def test_output_depends_on_key_and_selected_pii_types(spark):
    values = ["4111111111111111 192.0.2.17"]
    assert (
        pseudonymize_values(spark, values)[0].text
        != pseudonymize_values(spark, values, b"another key")[0].text
    )
    assert pseudonymize_values(spark, values, kinds=["card"])[0].text.endswith(
        " 192.0.2.17"
    )
    with pytest.raises(ValueError, match="unknown kinds"):
        pseudonymize_values(spark, values, kinds=["shoe_size"])


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize_values(spark, []) == []


def test_query_replaces_all_pii_and_preserves_other_text(spark, tables, setting):
    pii_pattern = re.compile(
        r"(?i)[\w.]+@[\w.]+\.com|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b[0-9a-f]{40}\b"
    )
    before = dict(
        queries.table(spark, tables, "documents").select("doc_id", "text").collect()
    )
    with setting(queries.PSEUDONYM_KEY_SETTING, SECRET_KEY.decode()):
        after = queries.pseudonymous_documents(spark, tables).collect()
    assert len(after) == len(before) and any(row.n_replaced for row in after)
    for row in after:
        matches = pii_pattern.findall(before[row.doc_id])
        false_positives = [
            value for value in matches if value.isdigit() and not passes_luhn(value)
        ]
        pii_values = [value for value in matches if value not in false_positives]
        assert all(value in row.text for value in false_positives)
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(before[row.doc_id])
