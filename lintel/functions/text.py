"""Normalisation and tokenisation of listing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unlike Java's \s and \w, these character classes cover all of Unicode, including the no-break space.
SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
WORD_SEPARATORS = r"[^\p{L}\p{N}_]+"


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a city or status for use as a comparison key. Inner whitespace is preserved."""
    return F.lower(F.regexp_extract(text, rf"(?s)\A{SPACE}*+(.*[^{SPACE}])?", 1))


def listing_text(remarks: Column, facts: Column) -> Column:
    """Concatenate remarks and key facts with a space and lowercase the result. Nulls are treated as empty strings."""
    return F.lower(
        F.concat(
            F.coalesce(remarks, F.lit("")), F.lit(" "), F.coalesce(facts, F.lit(""))
        )
    )


def letter_tokens(text: Column) -> Column:
    """Tokenise text into runs of consecutive letters, preserving order."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def word_tokens(text: Column) -> Column:
    """Tokenise text into runs of two or more letters, digits or underscores, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_CHARACTER + "{2,}"), 0)
