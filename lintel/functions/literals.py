"""Helpers for embedding fitted values in a query plan as literals.

Projections over dozens of features are built as SQL strings, which takes one JVM call per column, whereas the
Column API takes several per operator.
"""

import json
import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: Any, ddl: str) -> Column:
    """Convert a list or dict to a single array or map literal of type `ddl`."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def double(value: float | None) -> Column:
    """Return a literal of type double, even if the value is null."""
    return F.expr(sql_double(value))


def sql_double(value: float | None) -> str:
    """Format a double as a SQL expression without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_double_array(names: Iterable[str]) -> str:
    """Build a SQL expression that combines the named columns into an array of doubles."""
    return "array({})".format(", ".join(f"double({sql_name(name)})" for name in names))
