"""Target encoding of city and state: the mean log price of their training listings, smoothed toward the prior."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.literals import double
from lintel.operators.lookup import LookupTable
from lintel.support.parallel import run_concurrently
from lintel.support.storage import checkpoint

LOCATION_COLUMNS = ("city", "state")

# Logistic smoothing: a location's mean has weight 0.5 at the midpoint listing count; the width scales the curve.
SMOOTHING_MIDPOINT = 20
SMOOTHING_WIDTH = 10


@dataclass(frozen=True)
class LocationEncoder:
    """Target encodings for the cities and states seen in training. Unseen values fall back to the prior."""

    prior: float | None
    encodings: dict[str, LookupTable]

    @classmethod
    def fit(cls, train_df: DataFrame) -> LocationEncoder:
        # Decimal sums are exact, so the encodings do not depend on aggregation order.
        exact_sum = F.sum(F.col("log_price").cast("decimal(28, 16)"))
        totals_df = checkpoint(
            train_df.groupBy(*LOCATION_COLUMNS).agg(
                F.count("*").alias("n"), exact_sum.alias("total")
            )
        )
        mean = F.sum("total").cast("double") / F.sum("n")
        [(prior,)] = totals_df.agg(mean).collect()
        weight = 1 / (1 + F.exp((SMOOTHING_MIDPOINT - F.sum("n")) / SMOOTHING_WIDTH))
        smoothed_mean = double(prior) + weight * (mean - double(prior))

        def build_lookup(column: str) -> LookupTable:
            return LookupTable.computed(
                totals_df.groupBy(column).agg(smoothed_mean.alias(f"{column}_te")),
                [column],
            )

        lookups = run_concurrently(
            train_df.sparkSession,
            [partial(build_lookup, column) for column in LOCATION_COLUMNS],
        )
        return cls(prior, dict(zip(LOCATION_COLUMNS, lookups)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `city_te` and `state_te`. Join keys are matched exactly, without normalization."""
        output_cols = [f"{column}_te" for column in LOCATION_COLUMNS]
        df = df.drop(*output_cols)
        joined_df = self.encodings["state"].join(self.encodings["city"].join(df))
        return joined_df.select(
            df["*"],
            *[F.coalesce(name, double(self.prior)).alias(name) for name in output_cols],
        )
