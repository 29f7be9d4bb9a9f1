"""Helpers for building small test inputs and comparing results. All home data here is synthetic."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lintel.queries.study import TABLE_SCHEMAS
from lintel.streaming.listings import LISTING_FILE_SCHEMA
from lintel.streaming.market import MARKET_FILE_SCHEMA
from lintel.support.frames import create_small_df

NAN, INF = float("nan"), float("inf")

SAMPLE_HOME = {
    "beds": 3.0,
    "baths": 2.0,
    "full_baths": 2.0,
    "lot_size_value": 5000.0,
    "latitude": 40.0,
    "longitude": -83.0,
    "city": "Elm",
    "state": "OH",
    "zip": "04321",
    "listing_remarks": "",
    "key_facts_combined": "",
}
SAMPLE_MARKET_ROW = {
    "state": "Ohio",
    "city": "Elm",
    "status": "for_sale",
    "price": "200000",
    "house_size": "1000",
}


def _make_df(spark: SparkSession, ddl: str, rows: list[dict]) -> DataFrame:
    column_names = StructType.fromDDL(ddl).names
    return create_small_df(
        spark, [[row.get(name) for name in column_names] for row in rows], ddl
    )


def listings(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one listing per dict by applying its overrides to valid defaults, with IDs starting at 1."""
    rows = [
        SAMPLE_HOME | {"listing_id": n, "price_value": 300_000.0} | override
        for n, override in enumerate(overrides, 1)
    ]
    return _make_df(spark, LISTING_FILE_SCHEMA, rows)


def market(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _make_df(
        spark,
        MARKET_FILE_SCHEMA,
        [SAMPLE_MARKET_ROW | override for override in overrides],
    )


def column(df: DataFrame, name: str, sort_key: str | None = None) -> list:
    """Collect a column's values, ordered by `sort_key` (the first column by default)."""
    return [
        row[name] for row in sorted(df.collect(), key=lambda row: row[sort_key or 0])
    ]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            # Parquet column statistics exclude NaN, so DuckDB must not rely on them to evaluate predicates.
            conn.sql(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet', can_have_nan = true)"
            )
        return conn.sql(query).to_arrow_table()


def _sort_rows(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    pdf = data.to_pandas() if isinstance(data, pa.Table) else data
    sort_columns = sorted(pdf.columns, key=lambda name: pdf[name].dtype.kind == "f")
    return pdf.sort_values(sort_columns, ignore_index=True)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match, ignoring row order."""
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=tolerance, atol=tolerance
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run inside the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    plans = []
    last_id = max((entry.executionId() for entry in list_executions()), default=-1)
    yield plans
    plans += [
        entry.physicalPlanDescription()
        for entry in list_executions()
        if entry.executionId() > last_id
    ]


def compute_reference_scores(homes: pd.DataFrame) -> pd.DataFrame:
    """Compute scores and value tiers with a simple single-machine reference implementation."""
    features = homes[
        [
            "predicted_price",
            "luxury_score",
            "geo_desirability",
            "amenities_score",
            "lot_size_value",
        ]
    ].values
    scaled = (features - features.min(axis=0)) / np.where(
        np.ptp(features, axis=0), np.ptp(features, axis=0), 1
    )
    score = (
        sum(scaled.T * [[0.4], [0.2], [0.15], [0.1], [0.1]])
        + 0.05 * homes.is_new_construction.to_numpy()
    )
    # A threshold between two adjacent doubles needs extended precision.
    thresholds = np.quantile(score.astype(np.longdouble), [0.333, 0.667])
    tier = np.array(["Budget", "Mid-Range", "Premium"])[
        np.searchsorted(thresholds, score)
    ]
    return pd.DataFrame(
        {
            "value_score": score,
            "house_score": (score * 100).round(2),
            "value_tier": tier,
        }
    )
