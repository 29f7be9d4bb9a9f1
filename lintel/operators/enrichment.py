"""Enrich homes with city-level market statistics, falling back to state-level statistics, then global medians."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.literals import sql_double
from lintel.functions.places import COVERED_STATES
from lintel.functions.text import normalize_label
from lintel.operators.lookup import LookupTable
from lintel.operators.market import (
    CITY_KEYS,
    STATE_KEYS,
    STATISTICS,
    clean_market,
    compute_market_statistics,
)
from lintel.operators.quantiles import compute_column_quantiles
from lintel.operators.statistics import correlations, label_counts, profile
from lintel.sources.tables import read_parquet, save_lookups
from lintel.support.parallel import run_concurrently
from lintel.support.storage import checkpoint, materialize, read_json, write_json

JOIN_LEVELS = ("city", "state", "global_fallback")


@dataclass(frozen=True)
class MarketLookups:
    """Lookup tables of city and state statistics, with fallback values for unmatched homes."""

    cities: LookupTable
    states: LookupTable
    fallback: dict[str, float | None]

    @classmethod
    def fit(
        cls,
        market: DataFrame,
        listings: DataFrame | None = None,
        covered_states: Sequence[str] = COVERED_STATES,
        rank_error: float = 0.0,
    ) -> MarketLookups:
        """Build the lookups from market data. Fallback values come from `listings`, or are null if it is omitted."""
        homes = materialize(clean_market(market, covered_states).drop("price"))

        def build_lookup(keys: Sequence[str]) -> LookupTable:
            return LookupTable.computed(
                compute_market_statistics(homes, keys, rank_error), keys
            )

        cities, states = run_concurrently(
            homes.sparkSession,
            [lambda: build_lookup(CITY_KEYS), lambda: build_lookup(STATE_KEYS)],
        )
        lookups = cls(cities, states, dict.fromkeys(STATISTICS))
        return (
            lookups
            if listings is None
            else replace(lookups, fallback=lookups._medians_over(listings))
        )

    def _medians_over(self, listings: DataFrame) -> dict[str, float | None]:
        """Compute each statistic's median over the matched listings, weighting each location by its listing count."""
        location_stats = checkpoint(
            self.transform(listings.groupBy("state", "city").count())
        )
        medians = compute_column_quantiles(
            location_stats, STATISTICS, [0.5], weight="count"
        )
        return {name: median for name, (median,) in medians.items()}

    def transform(self, homes: DataFrame) -> DataFrame:
        """Add the six market statistics and `sqft_join_level` without dropping or duplicating rows."""
        homes = homes.drop(*STATISTICS, "sqft_join_level")
        joined = homes.withColumns(
            {
                "_state_abbr": F.col("state"),
                "_city_norm": normalize_label(F.col("city")),
            }
        )
        for lookup, level in ((self.cities, "_city"), (self.states, "_state")):
            join_keys = [f"_{key}" for key in lookup.keys]
            nested_stats = lookup.table.select(
                *lookup.keys, F.struct(*STATISTICS)
            ).toDF(*join_keys, level)
            joined = replace(lookup, table=nested_stats, keys=join_keys).join(joined)
        stat_exprs = [
            f"coalesce(_city.{name}, _state.{name}, {sql_double(self.fallback[name])}) AS {name}"
            for name in STATISTICS
        ]
        level = "nvl2(_city, 'city', nvl2(_state, 'state', 'global_fallback')) AS sqft_join_level"
        return joined.select(homes["*"], *map(F.expr, [*stat_exprs, level]))

    def save(self, path: str) -> None:
        """Write both lookup tables and the fallback values to `path`, overwriting any existing ones."""
        spark = self.cities.table.sparkSession
        save_lookups(
            spark,
            {"city_stats": self.cities.table, "state_stats": self.states.table},
            path,
        )
        write_json(spark, f"{path}/fallback.json", self.fallback)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MarketLookups:
        """Load lookups written by `save`."""
        return cls(
            LookupTable.stored(
                read_parquet(spark, f"{path}/city_stats", "city statistics"), CITY_KEYS
            ),
            LookupTable.stored(
                read_parquet(spark, f"{path}/state_stats", "state statistics"),
                STATE_KEYS,
            ),
            read_json(spark, f"{path}/fallback.json", "fallback market statistics"),
        )


def coverage(enriched: DataFrame) -> DataFrame:
    """Count listings per join level. The city-level share is the match rate."""
    counts = label_counts(enriched, "sqft_join_level", JOIN_LEVELS)
    return counts.select("sqft_join_level", "n_listings", "share")


def find_unmatched_cities(enriched: DataFrame) -> DataFrame:
    """Count listings per unmatched city, to trace a low match rate to spelling differences or missing coverage."""
    unmatched = enriched.filter(F.col("sqft_join_level") != "city")
    by_city = unmatched.groupBy(
        "state", normalize_label(F.col("city")).alias("city_norm"), "sqft_join_level"
    )
    return by_city.agg(F.count("*").alias("n_listings"))


def price_correlations(enriched: DataFrame) -> DataFrame:
    """Correlate the asking price with each market statistic, and with beds and baths for comparison."""
    pairs = [(feature, "price_value") for feature in (*STATISTICS, "beds", "baths")]
    return correlations(enriched, pairs).select(
        F.col("column_a").alias("feature"), "n_pairs", "r"
    )


def median_sqft_profile(enriched: DataFrame) -> DataFrame:
    """Return summary statistics for `median_sqft`, rounded to whole square feet."""
    metrics = ("mean", "std", "min", "q1", "q2", "q3", "max")
    summary = profile(materialize(enriched.select("median_sqft")), "median_sqft")
    return summary.select(
        "n_values", *[F.rint(name).alias(f"{name}_sqft") for name in metrics]
    )
