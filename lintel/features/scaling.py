"""Centring and scaling of feature columns using training set statistics."""

from __future__ import annotations

import sys
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.functions.literals import sql_double, sql_name
from lintel.operators.quantiles import (
    QUARTILES,
    compute_column_quantiles,
    compute_group_quantiles,
)
from lintel.support.frames import create_small_df


@dataclass(frozen=True)
class Scaler:
    """Maps each output column to (input column, centre, divisor). Both statistics are None if there were no values.

    MLlib's scalers are unsuitable here: RobustScaler uses approximate quartiles and zeroes out features with a zero
    interquartile range, such as rare flags, and StandardScaler uses the sample standard deviation.
    """

    scales: dict[str, tuple[str, float | None, float | None]]

    @classmethod
    def robust(
        cls,
        train_df: DataFrame,
        output_cols: Mapping[str, str],
        rank_error: float = 0.0,
    ) -> Scaler:
        """Fit using the median and IQR, treating a zero IQR as 1. `output_cols` maps input to output column names."""
        quartiles = compute_column_quantiles(
            train_df, list(output_cols), QUARTILES, rank_error=rank_error
        )
        return cls(
            {
                output_cols[name]: (
                    name,
                    median,
                    None if median is None else q3 - q1 or 1.0,
                )
                for name, (q1, median, q3) in quartiles.items()
            }
        )

    @classmethod
    def standard(cls, train_df: DataFrame, output_cols: Mapping[str, str]) -> Scaler:
        """Fit using the mean and population standard deviation. Constant columns get a divisor of 1."""
        grouped = train_df.unpivot([], list(output_cols), "name", "value").groupBy(
            "name"
        )
        divisor = F.when(
            F.min("value") < F.max("value"), F.stddev_pop("value")
        ).otherwise(1.0)
        stats = {
            row.name: tuple(row)
            for row in grouped.agg(F.avg("value"), divisor).collect()
        }
        return cls(
            {
                output_col: stats.get(name, (name, None, None))
                for name, output_col in output_cols.items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns, replacing null and non-finite results with 0."""
        scaled_exprs = [
            f"{_build_scaling_sql(*params)} AS {sql_name(output_col)}"
            for output_col, params in self.scales.items()
        ]
        return df.drop(*self.scales).selectExpr("*", *scaled_exprs)


def _build_scaling_sql(name: str, centre: float | None, divisor: float | None) -> str:
    if centre is None:
        return "0D"
    column = sql_name(name)
    overflow_limit = sys.float_info.max * min(divisor, 1.0)
    return f"if(abs({column}) < {sql_double(overflow_limit)}, ({column} - {sql_double(centre)}) / {sql_double(divisor)}, 0D)"


def build_quartile_report(
    train_df: DataFrame, features: list[str], rank_error: float = 0.0
) -> DataFrame:
    """Return one row per feature with the quartiles and divisor that the robust scaler would use."""
    feature_names_df = create_small_df(
        train_df.sparkSession, enumerate(features), "measure int, feature string"
    )
    quartiles_df = compute_group_quantiles(
        train_df, [], features, QUARTILES, rank_error=rank_error
    )
    return feature_names_df.join(quartiles_df, "measure", "left").selectExpr(
        "feature",
        "zeroifnull(n_values) AS n_values",
        "quantiles[0] AS q1",
        "quantiles[1] AS q2",
        "quantiles[2] AS q3",
        "if(quantiles[2] = quantiles[0], 1, quantiles[2] - quantiles[0]) AS divisor",
    )
