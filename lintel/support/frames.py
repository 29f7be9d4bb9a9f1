"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.functions.literals import sql_name


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small list of tuples, using Arrow to avoid running Python tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each only once. Use for expensive expressions reused downstream.

    The optimizer may inline a projected expression into every filter or lambda that references it, but it never
    duplicates a generator.
    """
    struct_col = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    replaced_cols = [rows[sql_name(name)] for name in columns if name in rows.columns]
    extended_df = rows.select("*", F.inline(F.array(struct_col)))
    return extended_df.drop(*replaced_cols) if replaced_cols else extended_df
