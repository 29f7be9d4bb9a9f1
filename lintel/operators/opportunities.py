"""Find listings whose asking price is below the predicted price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.functions.prices import pricing_gap
from lintel.operators.ranking import top_n

RESULT_COLUMNS = (
    "pricing_gap_pct",
    "investment_opportunity_score",
    "undervalued_flag",
    "overpriced_flag",
)
LEADERBOARD_COLUMNS = (
    "listing_id",
    "house_score",
    "value_tier",
    "price_value",
    "predicted_price",
    "pricing_gap_pct",
    "investment_opportunity_score",
    "undervalued_flag",
    "beds",
    "baths",
    "lot_size_sqft",
    "latitude",
    "longitude",
    "luxury_score",
    "amenities_score",
)
UNDERVALUED_COLUMNS = (
    "listing_id",
    "pricing_gap_pct",
    "investment_opportunity_score",
    "price_value",
    "predicted_price",
    "house_score",
    "beds",
    "baths",
)


def with_opportunity_scores(predictions: DataFrame) -> DataFrame:
    """Add or replace the pricing gap, its two flags, and a 0 to 100 score min-max scaled over positive gaps only."""
    require_columns(
        predictions, ["price_value", "predicted_price"], "finding opportunities"
    )
    with_gap = predictions.withColumn(
        "pricing_gap_pct", pricing_gap(F.col("predicted_price"), F.col("price_value"))
    )
    gap = F.col("pricing_gap_pct")
    [(low, high)] = with_gap.filter(gap > 0).agg(F.min(gap), F.max(gap)).collect()
    score = (
        F.lit(0.0)
        if low == high
        else F.when(gap > 0, (gap - low) / (high - low) * 100).otherwise(0.0)
    )
    return with_gap.withColumns(
        {
            "investment_opportunity_score": score,
            "undervalued_flag": F.when(gap > 0, 1).otherwise(0),
            "overpriced_flag": F.when(gap < 0, 1).otherwise(0),
        }
    )


def _existing_columns(df: DataFrame, columns: tuple[str, ...]) -> list[str]:
    return [name for name in columns if name in df.columns]


def opportunity_leaderboard(opportunities: DataFrame, count: int = 200) -> DataFrame:
    """Return the top listings by opportunity score, breaking ties by `house_score` if that column is present."""
    sort_keys = map(
        F.desc,
        _existing_columns(
            opportunities, ("investment_opportunity_score", "house_score")
        ),
    )
    return top_n(
        opportunities.select(_existing_columns(opportunities, LEADERBOARD_COLUMNS)),
        count,
        *sort_keys,
        "listing_id"
    )


def top_undervalued(
    opportunities: DataFrame, count: int = 10, columns: tuple = UNDERVALUED_COLUMNS
) -> DataFrame:
    """Return the listings with the largest positive pricing gap."""
    undervalued = opportunities.filter("pricing_gap_pct > 0").select(
        _existing_columns(opportunities, columns)
    )
    return top_n(undervalued, count, F.desc("pricing_gap_pct"), "listing_id")
