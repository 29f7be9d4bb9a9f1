"""Clean the external market feed and aggregate it by city and state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.places import (
    COVERED_STATES,
    is_covered_state,
    is_recognized_state,
    state_code,
)
from lintel.functions.text import normalize_label
from lintel.operators.quantiles import QUARTILES, compute_group_quantiles
from lintel.operators.ranking import top_n
from lintel.operators.rules import Rules, compute_rule_funnel, passes_all_rules
from lintel.support.storage import checkpoint

# Valid ranges for living area (square feet), price (dollars) and price per square foot.
SIZE_RANGE = (100.0, 30_000.0)
PRICE_RANGE = (10_000.0, 30_000_000.0)
PRICE_PER_SQFT_RANGE = (5.0, 10_000.0)

# Status values for homes that are currently on the market.
ACTIVE_STATUSES = ("for_sale", "for sale", "active", "active under contract")

CITY_KEYS = ("state_abbr", "city_norm")
STATE_KEYS = ("state_abbr",)
MEASURES = ("house_sqft", "price_per_sqft")
STATISTICS = (
    "median_sqft",
    "p25_sqft",
    "p75_sqft",
    "sqft_range",
    "median_ppsqft",
    "market_n",
)


def build_market_rules(
    market: DataFrame, covered: Sequence[str] = COVERED_STATES
) -> Rules:
    """Build the validation rules for a typed market table.

    A feed without a status column is assumed to contain only active homes. For unioned feeds, the `has_status` column
    indicates whether each row's source feed had a status column.
    """
    is_active = F.lit(True)
    if "status" in market.columns:
        is_active = normalize_label(F.col("status")).isin(*ACTIVE_STATUSES)
    if "has_status" in market.columns:
        is_active |= ~F.col("has_status")
    return {
        "state": is_covered_state(F.col("state"), covered),
        "size": F.col("house_sqft").between(*SIZE_RANGE),
        "city": F.isnotnull("city"),
        "price": F.col("price").between(*PRICE_RANGE),
        "price_per_sqft": F.try_divide("price", "house_sqft").between(
            *PRICE_PER_SQFT_RANGE
        ),
        "status": is_active,
    }


def clean_market(
    market: DataFrame, covered: Sequence[str] = COVERED_STATES
) -> DataFrame:
    """Filter to active homes with a valid size and price in the covered states, and normalise the location keys."""
    return market.filter(passes_all_rules(build_market_rules(market, covered))).select(
        state_code(F.col("state"), covered).alias("state_abbr"),
        normalize_label(F.col("city")).alias("city_norm"),
        "house_sqft",
        "price",
        F.try_divide("price", "house_sqft").alias("price_per_sqft"),
    )


def market_funnel(
    market: DataFrame, covered: Sequence[str] = COVERED_STATES
) -> DataFrame:
    """Count the market rows removed by each validation rule."""
    return compute_rule_funnel(market, build_market_rules(market, covered))


def unmapped_states(
    market: DataFrame, covered: Sequence[str] = COVERED_STATES, count: int = 5
) -> DataFrame:
    """Return the most frequent unrecognised state values, with a total of unmapped rows that includes null states."""
    unmapped = market.filter(~is_recognized_state(F.col("state"), covered))
    counts = checkpoint(unmapped.groupBy("state").agg(F.count("*").alias("n_rows")))
    most_frequent = top_n(
        counts.filter(F.isnotnull("state")), count, F.desc("n_rows"), "state"
    )
    return most_frequent.withColumn(
        "total_unmapped", counts.agg(F.sum("n_rows")).scalar()
    )


def compute_market_statistics(
    homes: DataFrame,
    keys: Sequence[str],
    rank_error: float = 0.0,
    weight: str | None = None,
) -> DataFrame:
    """Aggregate cleaned market data by `keys` into living area quartiles, median price per sqft and row count."""
    quantiles = compute_group_quantiles(
        homes, keys, MEASURES, QUARTILES, rank_error=rank_error, weight=weight
    )

    def get_quartile(measure: str, index: int):
        return F.expr(
            f"max(quantiles[{index}]) FILTER (WHERE measure = {MEASURES.index(measure)})"
        )

    return quantiles.groupBy(*keys).agg(
        get_quartile("house_sqft", 1).alias("median_sqft"),
        get_quartile("house_sqft", 0).alias("p25_sqft"),
        get_quartile("house_sqft", 2).alias("p75_sqft"),
        (get_quartile("house_sqft", 2) - get_quartile("house_sqft", 0)).alias(
            "sqft_range"
        ),
        get_quartile("price_per_sqft", 1).alias("median_ppsqft"),
        F.max("n_values").alias("market_n"),
    )
