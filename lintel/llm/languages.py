"""Language identification for web pages, combining text, HTML language declarations and URLs.

The posterior is proportional to:

    P(text | language) * P(declared language | language) * P(language | host, domain, suffix)

The last two factors are estimated from the input pages. Each page contributes its text-only language probabilities as
soft votes, which are aggregated by declared language and by host. The host prior is a leave-one-out estimate with
hierarchical smoothing: the host's other pages are smoothed towards the domain's other hosts, then towards the suffix's
other domains, and finally towards the whole corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.functions.literals import collection_literal
from lintel.llm.language_model import LanguageModel
from lintel.llm.texts import map_texts, sanitize_utf8
from lintel.operators.lookup import LookupTable
from lintel.support.frames import with_columns_evaluated_once
from lintel.support.parallel import repartition_if_small
from lintel.support.storage import checkpoint, materialize

# The language code for "undetermined".
UNDETERMINED = "und"

# Primary language of selected country-code TLDs.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

# Prior probability that a declared language or a country-code TLD indicates the correct language.
DECLARED_LANGUAGE_PRIOR = 0.8

_BOILERPLATE_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|(nav|footer|aside)\b.{0,20000}?</\2\s*>|!--.*?(?:-->|\z)|[^<>]*>)"
    r"|&#?\w{1,10};"
)
_HTML_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
_META_LANGUAGE_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = (
    r"(?<![^.])[^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?$"
)


def _extract_lowercase(text: Column, pattern: str, group: int = 1) -> Column:
    return F.nullif(F.lower(F.regexp_extract(text, pattern, group)), F.lit(""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _smooth_votes(
    votes_col: str, own_votes_col: str, parent_prior_col: str, prior_strength: float
) -> Column:
    """Normalize the leave-one-out votes after adding `prior_strength` pseudo-counts from the parent prior."""
    other_votes = F.zip_with(
        votes_col, own_votes_col, lambda total, own: F.greatest(total - own, F.lit(0.0))
    )
    return _normalize_array(
        F.zip_with(
            other_votes,
            parent_prior_col,
            lambda count, prior: count + prior_strength * prior,
        )
    )


def _normalize_array(values: Column) -> Column:
    return F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(values, lambda x: x / total),
    )


def _sum_votes(df: DataFrame, keys: list[str], num_languages: int) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.array(*(F.sum(F.col("votes")[i]) for i in range(num_languages))).alias(
            "votes"
        )
    )


def _extract_page_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one narrow row per page with its `host`, `declared` language, text `evidence` and derived `votes`."""
    html = sanitize_utf8("html")
    parsed_df = repartition_if_small(
        pages.select("page_id", "url", "html"), "page_id"
    ).select(
        F.col("page_id").cast("long").alias("page_id"),
        _extract_lowercase(F.lower(sanitize_utf8("url")), _HOST_PATTERN).alias("host"),
        F.coalesce(
            _extract_lowercase(html, _HTML_LANGUAGE_PATTERN),
            _extract_lowercase(html, _META_LANGUAGE_PATTERN),
        ).alias("declared"),
        F.regexp_replace(html, _BOILERPLATE_PATTERN, " ").alias("text"),
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        evidence = model.evidence(batch["text"])
        votes = (
            np.exp(evidence)
            / np.exp(evidence).sum(axis=1, keepdims=True)
            * evidence.any(axis=1, keepdims=True)
        )
        return [
            batch["page_id"],
            batch["host"],
            batch["declared"],
            evidence.tolist(),
            votes.tolist(),
        ]

    schema = "page_id long, host string, declared string, evidence array<double>, votes array<double>"
    return materialize(map_texts(parsed_df, score_batch, schema))


def _compute_host_priors(
    signals_df: DataFrame,
    languages: list[str],
    global_prior: np.ndarray,
    prior_strength: float,
) -> LookupTable:
    """Return each host's `host_votes` and the `parent` prior from its domain and suffix, excluding the host itself."""
    hierarchy_cols = {
        "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 0),
        "suffix": F.substring_index("host", ".", -1),
    }
    hosts_df = checkpoint(
        _sum_votes(
            signals_df.filter("host IS NOT NULL"), ["host"], len(languages)
        ).withColumns(hierarchy_cols)
    )
    domains_df = checkpoint(_sum_votes(hosts_df, ["domain", "suffix"], len(languages)))
    suffixes_df = _sum_votes(domains_df, ["suffix"], len(languages)).withColumnRenamed(
        "votes", "suffix_votes"
    )

    tld_priors = {
        suffix: (
            (1 - DECLARED_LANGUAGE_PRIOR) * global_prior
            + DECLARED_LANGUAGE_PRIOR * (np.array(languages) == language)
        ).tolist()
        for suffix, language in TLD_LANGUAGES.items()
        if language in languages
    }
    tld_prior = F.try_element_at(
        collection_literal(tld_priors, "map<string, array<double>>"), "suffix"
    )
    domains_df = domains_df.withColumn(
        "parent", F.coalesce(tld_prior, F.lit(global_prior.tolist()))
    )
    domains_df = LookupTable.computed(suffixes_df, ["suffix"]).join(domains_df)
    parent_prior = _smooth_votes(
        "suffix_votes", "votes", "parent", prior_strength
    ).alias("parent")
    domains_df = domains_df.select(
        "domain", F.col("votes").alias("domain_votes"), parent_prior
    )
    hosts_df = LookupTable.computed(domains_df, ["domain"]).join(hosts_df)
    parent_prior = _smooth_votes(
        "domain_votes", "votes", "parent", prior_strength
    ).alias("parent")
    return LookupTable.computed(
        hosts_df.select("host", F.col("votes").alias("host_votes"), parent_prior),
        ["host"],
    )


def _count_declaration_votes(signals_df: DataFrame, languages: list[str]) -> np.ndarray:
    """Sum votes by declared language. Row 0 covers unknown or missing declarations, then one row per language."""
    declaration_index = F.coalesce(
        F.array_position(F.lit(languages), F.col("declared")), F.lit(0)
    )
    votes = np.zeros((len(languages) + 1, len(languages)))
    for row in _sum_votes(
        signals_df.withColumn("declaration", declaration_index),
        ["declaration"],
        len(languages),
    ).collect():
        votes[row.declaration] = row.votes
    return votes


def _estimate_declaration_likelihoods(
    votes: np.ndarray, prior_strength: float
) -> np.ndarray:
    """Estimate P(declared language = row | language = column) for pages that declare a known language."""
    prior = DECLARED_LANGUAGE_PRIOR * np.eye(len(votes)) + (
        1 - DECLARED_LANGUAGE_PRIOR
    ) / len(votes)
    return (votes + prior_strength * prior) / (votes.sum(axis=0) + prior_strength)


def identify_languages(
    pages: DataFrame, model: LanguageModel, prior_strength: float = 5.0
) -> DataFrame:
    """Predict the most likely of the model's languages for each row of `pages` (`page_id`, `url`, `html`).

    Returns `page_id`, `language`, its posterior `confidence`, and the input signals: `text_language` (the text-only
    prediction), `declared` and `host`. Other columns are ignored. `prior_strength` is the weight of a parent prior,
    as a pseudo-count of pages.

    Missing signals are ignored: a page with null or empty HTML has a null `text_language` and falls back to its host
    prior, and a page without a URL uses the corpus prior. Ties go to the first language in sort order. Duplicate rows
    each vote and get a result, empty input returns no rows, and a model without languages predicts "und".
    """
    require_columns(pages, ["page_id", "url", "html"], "language identification")
    if not model.languages:
        model = LanguageModel(
            [UNDETERMINED], np.zeros((1, model.log_likelihoods.shape[1]), np.float32)
        )
    languages = model.languages
    signals_df = _extract_page_signals(pages, model)
    votes = _count_declaration_votes(signals_df, languages)
    global_prior = (votes.sum(axis=0) + 1) / (votes.sum() + len(languages))
    likelihoods_by_declaration = dict(
        zip(
            languages,
            _estimate_declaration_likelihoods(votes[1:], prior_strength).tolist(),
        )
    )

    declaration_likelihood = F.try_element_at(
        collection_literal(likelihoods_by_declaration, "map<string, array<double>>"),
        "declared",
    )
    likelihood = F.zip_with(
        "evidence",
        F.coalesce(declaration_likelihood, F.lit([1.0] * len(languages))),
        lambda log_p_text, p_declared: F.exp(log_p_text) * p_declared,
    )
    prior = F.coalesce(
        _smooth_votes("host_votes", "votes", "parent", prior_strength),
        F.lit(global_prior.tolist()),
    )
    posterior = _normalize_array(
        F.zip_with(likelihood, prior, lambda left, right: left * right)
    )
    scored_df = with_columns_evaluated_once(
        _compute_host_priors(signals_df, languages, global_prior, prior_strength).join(
            signals_df
        ),
        posterior=posterior,
    )

    def argmax_language(scores_col: str) -> Column:
        return F.get(
            F.lit(languages),
            F.array_position(scores_col, F.array_max(scores_col)).cast("int") - 1,
        )

    return scored_df.select(
        "page_id",
        argmax_language("posterior").alias("language"),
        F.round(F.array_max("posterior"), 9).alias("confidence"),
        F.when(_array_sum(F.col("votes")) > 0, argmax_language("evidence")).alias(
            "text_language"
        ),
        "declared",
        "host",
    )
