"""Classification label: the tertile of the training prices that a listing falls into."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.prices import assign_tier
from lintel.operators.quantiles import compute_column_quantiles

TIERS = (1, 2, 3)


@dataclass(frozen=True)
class PriceTiers:
    """The two tier thresholds in dollars, or None if there were no training prices."""

    cut_low: float | None
    cut_high: float | None

    @classmethod
    def fit(cls, train_df: DataFrame, rank_error: float = 0.0) -> PriceTiers:
        tertiles = compute_column_quantiles(
            train_df, ["price_value"], [1 / 3, 2 / 3], rank_error=rank_error
        )
        return cls(*tertiles["price_value"])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `price_tier`."""
        thresholds = (self.cut_low, self.cut_high)
        return df.withColumn(
            "price_tier", assign_tier(F.col("price_value"), thresholds, TIERS)
        )
