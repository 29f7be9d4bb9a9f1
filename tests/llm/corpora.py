"""Helpers for building small synthetic test corpora."""

import random
import re
import zlib

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.support.frames import create_small_df

_SYLLABLES = "ka lo mi ren tas vu pel dor si nam gö té".split()

# Null, empty and blank strings, a single word, and every ASCII whitespace character plus a non-breaking space.
EDGE_CASE_TEXTS = (None, "", " \t\n", "solo", "a\tb\nc\x0bd\x0ce\rf g  h ")


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def text(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_random_words(words: list[str], num_edits: int, seed: object) -> str:
    """Replace `num_edits` randomly chosen words and return the joined text."""
    edit_indices = random.Random(str(seed)).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}x{index}" if index in edit_indices else word
        for index, word in enumerate(words)
    )


def split(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_documents_df(spark, rows) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("clash")))


def run_sql(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return sorted(conn.sql(query).fetchall())


def find_python_operators(plans: list[str]) -> set[str]:
    """Return the names of the operators that run Python in the given physical plans."""
    assert plans
    return set(re.findall(r"\w*(?:EvalPython|InPandas|InArrow)", "\n".join(plans)))
