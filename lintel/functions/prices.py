"""Log-price to dollar conversion, price tiers, and the gap between predicted and asking prices."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.literals import double

# Predictions are clamped to this range, in dollars.
MIN_PREDICTED_PRICE = 50_000.0
MAX_PREDICTED_PRICE = 50_000_000.0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_price_to_dollars(log_price: Column) -> Column:
    """Invert ln(1 + price) and clamp the result to the plausible price range."""
    return clamp(F.expm1(log_price), MIN_PREDICTED_PRICE, MAX_PREDICTED_PRICE)


def pricing_gap(predicted_price: Column, asking_price: Column) -> Column:
    """Return the prediction's relative difference from the asking price, or null if that price is null or zero."""
    return F.try_divide(predicted_price - asking_price, asking_price)


def investment_rating(gap: Column) -> Column:
    """Classify a valuation request by the sign of its pricing gap."""
    return (
        F.when(gap.isNull(), "no_list_price")
        .when(gap > 0, "undervalued")
        .when(gap < 0, "premium")
        .otherwise("aligned")
    )


def assign_tier(
    value: Column, cutoffs: Sequence[float | None], labels: Sequence[int | str]
) -> Column:
    """Bucket the value into three tiers. Upper bounds are inclusive, and equal cutoffs leave the middle tier empty."""
    low, high = map(double, cutoffs)
    return (
        F.when(value <= low, labels[0])
        .when(value <= high, labels[1])
        .when(value > high, labels[2])
    )
