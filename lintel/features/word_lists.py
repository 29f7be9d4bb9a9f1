"""Token lookups against a word list, such as stop words or a sentiment lexicon."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.literals import collection_literal
from lintel.operators.lookup import LookupTable

INLINE_WORDS_SETTING = "spark.lintel.inlineWords"
DEFAULT_INLINE_WORDS = 5000


class WordLookup(NamedTuple):
    """A DataFrame prepared for lookups, with functions to test a token's membership (`lists`) and get its `entry`."""

    rows: DataFrame
    lists: Callable[[Column], Column]
    entry: Callable[[Column], Column]


@dataclass(frozen=True)
class WordList:
    """A table with one row per `word`. Small tables are inlined as query plan literals; large ones are joined."""

    table: DataFrame
    inlined: dict[str, dict] | None

    @classmethod
    def of(cls, df: DataFrame) -> WordList:
        inline_limit = int(
            df.sparkSession.conf.get(INLINE_WORDS_SETTING, str(DEFAULT_INLINE_WORDS))
        )
        entries = df.take(inline_limit + 1)
        return cls(
            df,
            (
                {entry.word: entry.asDict() for entry in entries}
                if len(entries) <= inline_limit
                else None
            ),
        )

    def access(self, df: DataFrame, tokens_col: str) -> WordLookup:
        """Prepare lookups for the words in the array column `tokens_col`. May add a helper column `_entries`."""
        if self.inlined is not None:
            entries = collection_literal(
                self.inlined, f"map<string, {self.table.schema.simpleString()}>"
            )
            return WordLookup(
                df,
                lambda token: token.isin(*self.inlined),
                lambda token: entries[token],
            )

        keyed_df = df.withColumn("_digest", F.sha2(F.array_join(tokens_col, " "), 256))
        words_df = keyed_df.select(
            "_digest", F.explode(tokens_col).alias("word")
        ).distinct()
        matched_df = LookupTable.stored(self.table, ["word"]).join(words_df, "inner")
        entry_map = F.map_from_entries(
            F.collect_list(F.struct("word", F.struct(*self.table.columns)))
        )
        entries_by_digest = LookupTable.computed(
            matched_df.groupBy("_digest").agg(entry_map.alias("_entries")), ["_digest"]
        )
        entries = F.col("_entries")
        return WordLookup(
            entries_by_digest.join(keyed_df).drop("_digest"),
            lambda token: entries[token].isNotNull(),
            lambda token: entries[token],
        )
