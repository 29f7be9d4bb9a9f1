"""Sentiment scoring of listing remarks, using a lexicon of polar words, intensifiers and negations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.features.word_lists import WordList
from lintel.functions.text import letter_tokens

# `_words` holds each token's lexicon entry, or null, so preceding tokens can be accessed by index. The outer transform
# binds it to a lambda variable, so it is evaluated once per row wherever the optimizer moves this expression.
_POLARITIES_SQL = """
    transform(array(_words), words -> array_compact(transform(words, (word, i) -> if(
        word.kind = 'polar',
        CASE get(words, i - 1).kind
            WHEN 'negation' THEN word.weight * get(words, i - 1).weight
            WHEN 'intensifier' THEN
                greatest(-1, least(1, word.weight * get(words, i - 1).weight))
                * if(get(words, i - 2).kind = 'negation', get(words, i - 2).weight, 1)
            ELSE word.weight
        END,
        NULL
    ))))[0]
"""
_MEAN_POLARITY_SQL = "coalesce(try_divide(aggregate(_polarities, 0D, (total, next) -> total + next), size(_polarities)), 0D)"


def with_sentiment(df: DataFrame, lexicon: WordList) -> DataFrame:
    """Add `sentiment_score`, the mean polarity of the polar words in the remarks, or 0 if there are none.

    An intensifier directly before a polar word scales its polarity, clamped to [-1, 1]. A negation directly before
    either multiplies the result by its weight. The lexicon has the columns `word`, `kind` and `weight`.
    """
    tokens = letter_tokens(F.lower(F.coalesce("listing_remarks", F.lit(""))))
    lookup = lexicon.access(df.withColumn("_tokens", tokens), "_tokens")
    entries = F.transform(
        "_tokens", lambda token: F.when(lookup.lists(token), lookup.entry(token))
    )
    return (
        lookup.rows.withColumn("_words", entries)
        .withColumn("_polarities", F.expr(_POLARITIES_SQL))
        .withColumn("sentiment_score", F.expr(_MEAN_POLARITY_SQL))
        .drop("_tokens", "_entries", "_words", "_polarities")
    )
