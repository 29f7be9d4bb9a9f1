"""Predefined corpus queries. Each takes a session and a folder of Parquet tables, and processes its whole input table."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm.decontamination import flag_contamination
from lintel.llm.examples import is_held_out
from lintel.llm.language_model import LanguageModel
from lintel.llm.languages import identify_languages
from lintel.llm.near_duplicates import find_near_duplicate_groups
from lintel.llm.neighbours import find_nearest_neighbours
from lintel.llm.packing import assign_pieces_to_sequences
from lintel.llm.pseudonyms import pseudonymize
from lintel.llm.quality import QualityModel
from lintel.llm.substrings import remove_repeated_passages
from lintel.llm.texts import use_small_batches
from lintel.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from lintel.llm.toxicity import ToxicityModel
from lintel.sources.tables import read_parquet

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

# Spark redacts config keys with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.lintel.pseudonymSecret"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder`, after configuring the session with small batches to suit long texts."""
    use_small_batches(spark)
    return read_parquet(spark, f"{folder}/{name}.parquet", name)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key. If it is unset, warn and return a public key meant only for testing."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key.encode()
    warnings.warn(
        f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms",
        stacklevel=2,
    )
    return b"public trial key"


def _load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").filter(~is_held_out())


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels that are not held out."""
    return ToxicityModel.fit(
        table(spark, folder, "documents"), _load_training_labels(spark, folder)
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word passage, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        table(spark, folder, "documents"), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and its prediction at a threshold of 0.3."""
    docs = table(spark, folder, "documents")
    return _scores_to_predictions(
        QualityModel.fit(docs, _load_training_labels(spark, folder)).score(docs), 0.3
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on the documents' language labels."""
    return identify_languages(
        table(spark, folder, "pages"),
        LanguageModel.fit(table(spark, folder, "documents")),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each document that contains a benchmark item, and identify the item."""
    return flag_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 85%, and flag the one to keep in each group."""
    return find_near_duplicate_groups(table(spark, folder, "documents"), threshold=0.85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic and its prediction at a threshold of 0.5."""
    return _scores_to_predictions(
        fit_toxicity_model(spark, folder).score(table(spark, folder, "documents")), 0.5
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        table(spark, folder, "documents"),
        resolve_tokenizer_path(TOKENIZER),
        SEQUENCE_TOKENS,
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, plus the count and spans of the replacements."""
    pseudonymized = pseudonymize(
        table(spark, folder, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("pseudonyms").alias("n_replaced"), "pseudonyms"
    )
