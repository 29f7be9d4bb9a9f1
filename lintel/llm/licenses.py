"""License detection from a file's own notices or its nearest ancestor license file, using only Spark SQL functions."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from lintel.llm.texts import get_shuffle_partitions, sanitize_utf8
from lintel.operators.lookup import LookupTable
from lintel.support.frames import with_columns_evaluated_once, create_small_df
from lintel.support.storage import checkpoint, materialize

# The SPDX value for a license that could not be determined.
UNKNOWN_LICENSE = "NOASSERTION"

# Substrings that usually mark the start and end of a multi-sentence notice. Text without them can still match.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "public domain",
    "unencumbered",
)

# Maximum number of other sentences between two keyword sentences of the same notice.
MAX_NOTICE_GAP = 4

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][\w-]*(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, LICENSE_KEYWORDS))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+(?:\.\d+)?"), 0)


def _unigrams_and_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.concat(
        words,
        F.transform(
            next_words, lambda word, i: F.concat(F.get(words, i), F.lit(" "), word)
        ),
    )


def _extract_notices(
    text: Column, predicate: Callable[[Column], Column] = _has_license_keyword
) -> Column:
    """Extract spans of nearby sentences matching `predicate` from lowercase text.

    The result has one sentence per line, with form feeds between notices.
    """
    sentences = F.split(text, r"[\n\f]|(?<=[.!?]) +")
    tagged_sentences = F.transform(
        sentences,
        lambda line: F.concat(F.when(predicate(line), "+").otherwise("-"), line),
    )
    notice_pattern = rf"(?md)^\+.*+(?:(?:\n-.*+){{0,{MAX_NOTICE_GAP}}}+\n\+.*+)*+"
    notices = F.regexp_extract_all(
        F.array_join(tagged_sentences, "\n"), F.lit(notice_pattern), 0
    )
    return F.regexp_replace(F.array_join(notices, "\f"), r"(^|[\n\f])[+-]", "$1")


def _extract_license_file_notices(text: Column) -> Column:
    """Like `_extract_notices`, but also emit the full text and each paragraph as separate notices."""
    paragraphs = F.transform(
        F.split(text, r"\n[ \t\r]*\n"),
        lambda paragraph: F.regexp_replace(paragraph, r"\s+", " "),
    )
    return F.concat_ws(
        "\f", F.regexp_replace(text, r"\s+", " "), paragraphs, _extract_notices(text)
    )


def _extract_candidate_notices(
    text: Column, prefilter: Callable[[Column], Column]
) -> Column:
    """Like `_extract_notices` for lines that pass `prefilter`, but also emit line-wrapped sentences as separate notices."""
    sentences = F.filter(F.split(text, r"\n[ \t\r]*\n|(?<=[.!?])\s+"), prefilter)
    return F.concat_ws("\f", _extract_notices(text, prefilter), sentences)


def _compute_term_frequencies(passages_df: DataFrame) -> DataFrame:
    """Explode `passage` into one row per distinct unigram and bigram, with a log-scaled `frequency`."""
    keys = [name for name in passages_df.columns if name != "passage"]
    tokenized_df = with_columns_evaluated_once(
        passages_df, words=_tokenize(F.col("passage"))
    )
    terms_df = tokenized_df.select(
        *keys, F.explode(_unigrams_and_bigrams(F.col("words"))).alias("term")
    )
    return terms_df.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[LookupTable, LookupTable]:
    """Build two lookups by term: `idf` across licenses, and the L2-normalized TF-IDF weight (`share`) per template."""
    rows = [
        (name, text)
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    variants = F.explode(
        F.array(F.lower("text"), _extract_notices(F.lower("text")))
    ).alias("passage")
    passages_df = (
        create_small_df(spark, rows, "license string, text string")
        .select("license", variants)
        .distinct()
    )
    tf_df = checkpoint(
        _compute_term_frequencies(
            passages_df.withColumn("template", F.xxhash64("passage"))
        )
    )
    idf_df = tf_df.groupBy("term").agg(
        (1 + F.log(len(templates) / F.count_distinct("license"))).alias("idf")
    )
    idf_lookup = LookupTable.computed(idf_df, ["term"])
    weights_df = idf_lookup.join(tf_df).withColumn(
        "weight", F.col("frequency") * F.col("idf")
    )
    norms_df = weights_df.groupBy("license", "template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    normalized_df = weights_df.join(norms_df, ["license", "template"]).withColumn(
        "share", F.col("weight") / F.col("norm")
    )
    return idf_lookup, LookupTable.computed(
        normalized_df.select("term", "license", "template", "share"), ["term"]
    )


def _build_prefilter(
    postings: LookupTable, threshold: float
) -> Callable[[Column], Column]:
    """Build a predicate that accepts any passage whose cosine similarity with a template can reach `threshold`.

    The similarity is bounded by the norm of the template's weights over the shared terms. Each template can therefore
    drop its shortest terms while their norm stays below the threshold, and a match must contain a remaining term.
    A single word is not treated as an SPDX tag, since the German word "mit" would otherwise match a license.
    """
    weights_by_template = defaultdict(dict)
    notice_terms = set()
    tag_terms = set()
    for term, name, template, weight in postings.table.collect():
        weights_by_template[name, template][term] = weight
    for weights in weights_by_template.values():
        terms = sorted(weights, key=lambda term: (len(term), term))
        prefix_norms = map(math.sqrt, accumulate(weights[term] ** 2 for term in terms))
        required_terms = tag_terms if "spdx license" in weights else notice_terms
        # The tolerance accounts for rounding of the similarity scores.
        required_terms.update(
            term for term, norm in zip(terms, prefix_norms) if norm >= threshold - 1e-6
        )
    notice_literals, tag_literals = (
        [F.lit(term) for term in sorted(terms)] for terms in (notice_terms, tag_terms)
    )

    def has_required_term(words: Column) -> Column:
        return F.exists(
            _unigrams_and_bigrams(words),
            lambda term: term.isin(notice_literals)
            | term.isin(tag_literals) & (F.size(words) > 1),
        )

    return lambda passage: F.exists(F.array(_tokenize(passage)), has_required_term)


def _find_closest_templates(
    passages_df: DataFrame, idf_lookup: LookupTable, postings: LookupTable
) -> DataFrame:
    """Find the `license` with the highest TF-IDF cosine similarity per `passage_key`, multiplying only shared terms."""
    # Out-of-vocabulary terms, such as a copyright holder's name, get the minimum IDF.
    weight = F.col("frequency") * F.coalesce("idf", F.lit(1))
    # Every aggregation below groups by passage, so repartitioning once avoids shuffling terms or products.
    tf_df = _compute_term_frequencies(
        passages_df.repartition(get_shuffle_partitions(passages_df), "passage_key")
    )
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("passage_key")))
    weights_df = idf_lookup.join(tf_df).withColumns({"weight": weight, "norm": norm})
    grouped_terms = postings.join(weights_df, "inner").groupBy(
        "passage_key", "license", "template"
    )
    dot_products_df = grouped_terms.agg(
        F.expr("round(sum(weight * share), 9) AS dot"), F.max("norm").alias("norm")
    )
    return dot_products_df.groupBy("passage_key").agg(
        F.min_by("license", F.struct(-F.col("dot"), "license")).alias("license"),
        F.max("dot").alias("dot"),
        F.expr("round(max(dot / norm), 6) AS similarity"),
    )


def _match_declared_licenses(
    notices_df: DataFrame,
    idf_lookup: LookupTable,
    postings: LookupTable,
    prefilter: Callable[[Column], Column],
    threshold: float,
) -> DataFrame:
    """Return the best match for each distinct `notice_key`, scoring both full notices and individual sentences."""
    sentences = F.filter(
        F.split("notices", r"[\f\n]"),
        lambda line: _has_license_keyword(line) | prefilter(line),
    )
    passages = F.array_remove(F.array_union(F.split("notices", r"\f"), sentences), "")
    passages_df = notices_df.distinct().select(
        "notice_key", F.explode(passages).alias("passage")
    )
    passages_df = materialize(passages_df.withColumn("passage_key", F.md5("passage")))
    closest_df = _find_closest_templates(
        passages_df.select("passage_key", "passage").distinct(), idf_lookup, postings
    )
    matches_df = LookupTable.computed(
        closest_df.filter(F.col("similarity") >= threshold), ["passage_key"]
    ).join(passages_df, "inner")
    # Prefer any license grant over "All rights reserved", and a long close match over a short one.
    score = F.col("dot") * F.col("similarity") ** 2
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED, -score, "license", "similarity"
    )
    best_match = F.min_by(F.struct("license", "similarity"), sort_key)
    return matches_df.groupBy("notice_key").agg(best_match.alias("stated"))


def _resolve_inherited_licenses(files_df: DataFrame) -> DataFrame:
    """For each `folder`, return the best license file from the nearest folder at or above it that has one."""
    license_info = F.struct(
        F.coalesce("stated.license", F.lit(UNKNOWN_LICENSE)).alias("license"),
        "stated.similarity",
        "path",
    )
    sort_key = F.struct(
        -F.coalesce("stated.similarity", F.lit(0.0)), "path", "stated.license"
    )
    license_files_by_folder = files_df.filter("is_license_file").groupBy(
        F.col("folder").alias("ancestor")
    )
    license_lookup = LookupTable.computed(
        license_files_by_folder.agg(F.min_by(license_info, sort_key).alias("terms")),
        ["ancestor"],
    )
    folders_df = files_df.filter("folder IS NOT NULL").select("folder").distinct()
    depths_df = folders_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size(F.split("folder", "/"))))
    )
    ancestors_df = depths_df.withColumn(
        "ancestor", F.expr("substring_index(folder, '/', depth)")
    )
    return (
        license_lookup.join(ancestors_df, "inner")
        .groupBy("folder")
        .agg(F.max_by("terms", "depth").alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.65,
) -> DataFrame:
    """Detect the license of each row of `files`, which has `doc_id`, `text` and a slash-separated `path`.

    Candidate notices are individual sentences, spans of nearby sentences with license wording, and the full text of
    files named like LICENSE or COPYING. A notice determines the file's license if its TF-IDF cosine similarity with a
    template reaches `threshold`. Other files inherit from the nearest folder that has a license file. If that file is
    not recognized, the license is NOASSERTION; there is no fallback to a higher folder.

    Returns `doc_id`, `path`, `license`, `similarity`, `origin` (header, license_file, inherited or none) and
    `license_path`, the file that declares the license. Other columns are ignored. Ties go to the first license and path
    in sort order. A null text declares no license and a null path inherits none. Duplicate rows each get a result, and
    empty input returns no rows. Texts are scanned once and never shuffled, and identical notices are scored once.
    """
    require_columns(files, ["doc_id", "path", "text"], "a licence scan")
    idf_lookup, postings = _build_template_index(files.sparkSession, templates)
    prefilter = _build_prefilter(postings, threshold)
    lowercased_df = with_columns_evaluated_once(
        files.select("doc_id", "path", "text"), text=F.lower(sanitize_utf8("text"))
    )
    text = F.col("text")
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN).eqNullSafe(True)
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), "path"), r"/(\.?/)+", "/")
    notices = F.when(is_license_file, _extract_license_file_notices(text)).when(
        _has_license_keyword(text), _extract_notices(text)
    )
    scanned_df = lowercased_df.select(
        "doc_id",
        "path",
        is_license_file.alias("is_license_file"),
        F.regexp_replace(normalized_path, "/[^/]*$", "").alias("folder"),
        F.concat_ws("\f", notices, _extract_candidate_notices(text, prefilter)).alias(
            "notices"
        ),
    )
    scanned_df = materialize(scanned_df).withColumn("notice_key", F.md5("notices"))
    matches_df = _match_declared_licenses(
        scanned_df.select("notice_key", "notices"),
        idf_lookup,
        postings,
        prefilter,
        threshold,
    )
    declared_df = LookupTable.computed(matches_df, ["notice_key"]).join(scanned_df)
    resolved_df = LookupTable.computed(
        _resolve_inherited_licenses(declared_df), ["folder"]
    ).join(declared_df)

    has_own_license = F.col("is_license_file") | F.isnotnull("stated")
    origin = F.when(F.col("is_license_file"), "license_file").when(
        has_own_license, "header"
    )
    own_license = F.struct(
        F.coalesce("stated.license", F.lit(UNKNOWN_LICENSE)).alias("license"),
        "stated.similarity",
        "path",
    )
    effective_license = F.when(has_own_license, own_license).otherwise(
        F.col("inherited")
    )
    return resolved_df.select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        origin.when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
        .alias("origin"),
        effective_license["path"].alias("license_path"),
    )
