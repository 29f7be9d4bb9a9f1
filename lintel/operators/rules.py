"""Ordered, named validation rules, defined once and reused for filtering, rejection reasons and row counts."""

import operator
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


def passes_all_rules(rules: Rules) -> Column:
    """Return a predicate that is true when every rule passes. A rule that evaluates to null does not pass."""
    return reduce(operator.and_, rules.values())


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first failing rule, or null if all rules pass."""
    return F.coalesce(
        *[F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items()]
    )


def compute_rule_funnel(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the input, removed and remaining rows for each rule in order, using a single scan."""
    cumulative_filters = accumulate(rules.values(), operator.and_, initial=F.lit(True))
    counts = df.agg(F.array(*map(F.count_if, cumulative_filters)).alias("left"))
    return counts.select(
        "left", F.posexplode(F.lit(list(rules))).alias("index", "step")
    ).selectExpr(
        "index + 1 AS step_no",
        "step",
        "left[index] AS rows_in",
        "left[index] - left[index + 1] AS rows_removed",
        "left[index + 1] AS rows_left",
    )
