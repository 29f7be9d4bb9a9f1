"""Compute the 0 to 100 desirability score and assign value tiers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.functions.literals import sql_double
from lintel.functions.prices import assign_tier
from lintel.operators.quantiles import compute_column_quantiles
from lintel.operators.ranking import top_n
from lintel.operators.statistics import label_counts

# The weight of each min-max normalised score component, and the bonus for new construction.
WEIGHTS = {
    "predicted_price": 0.40,
    "luxury_score": 0.20,
    "geo_desirability": 0.15,
    "amenities_score": 0.10,
    "lot_size_value": 0.10,
}
NEW_CONSTRUCTION_BONUS = 0.05
COMPONENTS = (*WEIGHTS, "is_new_construction")

# The value tiers, and the score quantiles used as thresholds between them.
VALUE_TIERS = ("Budget", "Mid-Range", "Premium")
TIER_QUANTILES = (0.333, 0.667)

RESULT_COLUMNS = (
    *(f"{name}_norm" for name in WEIGHTS),
    "value_score",
    "house_score",
    "value_tier",
)

# The SQL expressions for each weighted component's minimum and maximum.
Bounds = Mapping[str, tuple[str, str]]


def compute_component_bounds(listings: DataFrame) -> Bounds:
    """Return the global minimum and maximum of each weighted component as SQL literals."""
    require_columns(listings, COMPONENTS, "scoring houses")
    [min_max_row] = listings.selectExpr(
        *[f"array(min({name}), max({name}))" for name in WEIGHTS]
    ).collect()
    return {
        name: (sql_double(low), sql_double(high))
        for name, (low, high) in zip(WEIGHTS, min_max_row)
    }


def _min_max_scale_sql(value: str, low: str, high: str) -> str:
    return f"if({high} > {low}, ({value} - {low}) / ({high} - {low}), 0D)"


def value_score(bounds: Bounds, prefix: str = "") -> Column:
    """Compute the weighted 0 to 1 score from the component columns whose names start with `prefix`.

    The score increases monotonically with each component.
    """
    terms = [
        f"{sql_double(weight)} * {_min_max_scale_sql(prefix + name, *bounds[name])}"
        for name, weight in WEIGHTS.items()
    ]
    return F.expr(
        " + ".join(
            [
                *terms,
                f"{sql_double(NEW_CONSTRUCTION_BONUS)} * {prefix}is_new_construction",
            ]
        )
    )


def house_score(score: Column) -> Column:
    """Convert a value score to a percentage with two decimal places, rounding half to even."""
    return F.rint(score * 100 * 100) / 100


def score_listings(listings: DataFrame, rank_error: float = 0.0) -> DataFrame:
    """Add or replace the normalised components, `value_score`, `house_score` and `value_tier`."""
    bounds = compute_component_bounds(listings)
    normalized = {
        f"{name}_norm": F.expr(_min_max_scale_sql(name, *bounds[name]))
        for name in WEIGHTS
    }
    scored = listings.withColumns(normalized | {"value_score": value_score(bounds)})
    thresholds = compute_column_quantiles(
        scored, ["value_score"], TIER_QUANTILES, rank_error=rank_error
    )["value_score"]
    score = F.col("value_score")
    return scored.withColumns(
        {
            "house_score": house_score(score),
            "value_tier": assign_tier(score, thresholds, VALUE_TIERS),
        }
    )


def get_top_houses(scored: DataFrame, count: int = 10) -> DataFrame:
    """Return the listings with the highest desirability score."""
    selected = scored.select(
        "listing_id",
        "house_score",
        "value_tier",
        "price_value",
        "predicted_price",
        "beds",
        "baths",
        "latitude",
        "longitude",
    )
    return top_n(selected, count, F.desc("house_score"), "listing_id")


def count_by_value_tier(scored: DataFrame) -> DataFrame:
    """Count listings per value tier, in display order."""
    return label_counts(scored, "value_tier", VALUE_TIERS).drop("share")
