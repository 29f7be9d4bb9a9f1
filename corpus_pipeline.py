"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the table directory. All stages except the last
return the `documents` schema. Null and empty texts pass through every stage, and extra columns are preserved until
packing. Rows are deduplicated by id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.literals import sql_name
from lintel.llm import queries
from lintel.llm.decontamination import drop_contaminated
from lintel.llm.near_duplicates import drop_near_duplicates
from lintel.llm.packing import pack_documents
from lintel.llm.pseudonyms import pseudonymize
from lintel.llm.tokens import resolve_tokenizer_path
from lintel.support.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`."""
    return queries.fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates (at least 80% five-word shingle overlap)."""
    return drop_near_duplicates(docs, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data and adjust `n_chars` by the change in text length."""
    original_df = docs.select(
        "text", F.struct(*map(sql_name, docs.columns)).alias("row")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return (
        pseudonymize(original_df, queries.get_pseudonym_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a position in a training sequence."""
    return pack_documents(
        docs, resolve_tokenizer_path(queries.TOKENIZER), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
