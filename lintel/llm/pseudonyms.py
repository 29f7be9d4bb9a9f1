"""Keyed, format-preserving pseudonymisation of PII in text."""

import re
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.llm.feistel import FormatPreservingCipher
from lintel.llm.personal_formats import PII_FORMATS, PiiFormat
from lintel.llm.texts import ddl_to_arrow_schema, sanitize_utf8

PII_KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in PII_FORMATS))

# Every format contains one of these characters and never spans lines, so texts and lines without them are skipped.
_PII_HINT_CHARS = "0-9@"
_CANDIDATE_LINE_PATTERN = re.compile(
    rf"^[^\n{_PII_HINT_CHARS}]*+[{_PII_HINT_CHARS}].*", re.MULTILINE
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_RESULT_SCHEMA = f"text string, spans {_SPANS_SCHEMA}"


def _find_replacements(
    text: str, formats: Sequence[PiiFormat], cipher: FormatPreservingCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield the start, end, kind and pseudonym of each valid match, in order and without overlaps."""
    for line in _CANDIDATE_LINE_PATTERN.finditer(text):
        replaced_mask = bytearray(len(line[0]))
        replacements = []
        for kind, pattern, make_pseudonym in formats:
            for match in pattern.finditer(line[0]):
                start, end = match.span(pattern.groupindex.get("value", 0))
                if not any(replaced_mask[start:end]) and (
                    pseudonym := make_pseudonym(match, cipher)
                ):
                    replaced_mask[start:end] = b"\1" * (end - start)
                    replacements.append(
                        (line.start() + start, line.start() + end, kind, pseudonym)
                    )
        yield from sorted(replacements)


def _rewrite_text(
    text: str, formats: Sequence[PiiFormat], cipher: FormatPreservingCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, pseudonym in _find_replacements(text, formats, cipher):
        parts += [text[prev_end:start], pseudonym]
        spans.append((kind, start + shift, start + shift + len(pseudonym)))
        prev_end = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[prev_end:]]), spans


def _apply_cipher(
    docs: DataFrame, cipher: FormatPreservingCipher, kinds: Collection[str]
) -> DataFrame:
    require_columns(docs, ["text"], "pseudonymisation")
    if unknown_kinds := set(kinds) - set(PII_KINDS):
        raise ValueError(
            f"unknown kinds of personal data: {', '.join(sorted(unknown_kinds))}"
        )
    formats = [pii_format for pii_format in PII_FORMATS if pii_format.kind in kinds]
    result_type = pa.struct(ddl_to_arrow_schema(_RESULT_SCHEMA))

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        rewritten = [
            (None, []) if text is None else _rewrite_text(text, formats, cipher)
            for text in texts.to_pylist()
        ]
        return pa.array(rewritten, result_type)

    result = F.arrow_udf(rewrite_batch, _RESULT_SCHEMA)(
        F.when(F.col("text").rlike(f"[{_PII_HINT_CHARS}]"), sanitize_utf8("text"))
    )
    return docs.withColumn("pseudonyms", result).withColumns(
        {
            "text": F.coalesce("pseudonyms.text", "text"),
            "pseudonyms": F.col("pseudonyms.spans"),
        }
    )


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace each valid value of the chosen `kinds` in `text` with another valid value of the same format.

    For a given `key`, equal values get equal pseudonyms across documents and notations, distinct values never collide,
    and no value maps to itself. Cards keep their first digit and pass the Luhn check, IBANs keep their country code and
    a valid checksum, phone numbers keep their country code, e-mail addresses keep their host, and dates stay within 1900
    to 2099. A date with slashes is parsed month first where possible. A credential is 12 or more characters, with
    several runs of digits, after a label such as `token =`; a hexadecimal one stays hexadecimal. Values that fail
    validation are left unchanged.

    Adds `pseudonyms`: the `kind`, `start` and `end` of each replacement, as character offsets into the new text. An
    existing column of that name is replaced, and all others pass through. Rows are processed independently, without a
    shuffle: null and empty texts are unchanged, duplicate rows are preserved, and an empty table returns no rows.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    return _apply_cipher(docs, FormatPreservingCipher(key), kinds)


def depseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse `pseudonymize` using the same key.

    A restored date may have different zero padding, and may be wrong if it was written day first with slashes.
    """
    return _apply_cipher(docs, FormatPreservingCipher(key, direction=-1), kinds).drop(
        "pseudonyms"
    )
