"""Exact quantiles for groups of any size.

Spark's exact `percentile` collects each group in a single task, and the data is skewed: one city or state can hold a
third of a table. Each series (one column within one group) is therefore counted first. Small series are sorted in
memory. Large series stay distributed and use iterative histogram refinement: each pass counts values in equal-width
bins and recurses into the bin that contains the target rank. Only bin counts are shuffled, and each pass narrows the
range by a factor of about 4,000. Ungrouped columns are scanned once into sorted runs of bounded length, in which later
passes locate their range by binary search.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lintel.functions.literals import sql_double, sql_double_array, sql_name
from lintel.functions.parsing import is_finite
from lintel.operators.lookup import LookupTable
from lintel.support.arrays import iter_column_batches, buffer_outputs
from lintel.support.storage import cached_on_disk, checkpoint

SORT_LIMIT_SETTING = "spark.lintel.quantileSortLimit"
DEFAULT_SORT_LIMIT = 500_000
NUM_BINS = 4096
# Number of Arrow batches sorted into one run, so that each run has many values per bin.
_BATCHES_PER_RUN = 16
_RUN_SCHEMA = "measure long, size long, least double, greatest double, run binary"
_BIN_SCHEMA = (
    "measure long, low double, cell long, size long, least double, greatest double"
)

QUARTILES = (0.25, 0.5, 0.75)

# The 0-based position of a quantile in the sorted values. Fractional positions interpolate between adjacent values.
LINEAR_POSITION = "probability * (n_values - 1)"

# Maps per-series [low, high] ranges to partial bin aggregates: count (`size`), min (`least`) and max (`greatest`).
BinCounter = Callable[[DataFrame], DataFrame]


def compute_group_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
    *,
    rank_error: float = 0.0,
    weight: str | None = None,
    position: str = LINEAR_POSITION,
) -> DataFrame:
    """Compute quantiles of the finite values of each column within each group.

    Returns the keys, `measure` (an index into `columns`), `n_values` and the `quantiles` array. Empty series are
    omitted. `weight` names a column of frequency weights, and `position` is a SQL expression like `LINEAR_POSITION`.

    Exact quantiles take several passes over `rows`, so it should be cheap to scan. If `rank_error` is positive,
    quantiles are approximated in a single pass with a mergeable sketch.
    """
    if weight and (rank_error or position != LINEAR_POSITION):
        raise ValueError(
            "weighted quantiles are always exact and linearly interpolated"
        )
    series = [*keys, "measure"]
    values = rows.selectExpr(
        *map(sql_name, keys),
        f"posexplode({sql_double_array(columns)}) AS (measure, value)",
        f"bigint({sql_name(weight) if weight else 1}) AS weight",
    ).filter(is_finite(F.col("value")))
    probs_sql = f"array({', '.join(map(sql_double, probabilities))})"
    n_values = F.sum("weight").alias("n_values")

    if rank_error:
        # Double the accuracy to allow for the error introduced by merging sketches.
        sketch = F.percentile_approx("value", F.expr(probs_sql), int(2 / rank_error))
        return values.groupBy(series).agg(n_values, sketch.alias("quantiles"))

    positions_sql = f"transform({probs_sql}, probability -> double({position}))"

    def compute_by_sorting(df: DataFrame) -> DataFrame:
        """Compute exact quantiles for series whose row counts are known to be within the sort limit."""
        if weight:
            return df.groupBy(series).agg(
                n_values, F.expr(f"percentile(value, {probs_sql}, weight) AS quantiles")
            )
        sorted_df = df.groupBy(series).agg(
            n_values, F.expr("sort_array(collect_list(value)) AS ordered")
        )
        quantile = _interpolate(
            "at", "ordered[int(floor(at))]", "ordered[int(ceil(at))]"
        )
        return sorted_df.select(
            *series,
            "n_values",
            F.expr(f"transform({positions_sql}, at -> {quantile}) AS quantiles"),
        )

    sort_limit = int(
        rows.sparkSession.conf.get(SORT_LIMIT_SETTING, str(DEFAULT_SORT_LIMIT))
    )
    if rows.count() <= sort_limit:
        return compute_by_sorting(values)

    if not keys and not weight:
        return _refine_column_quantiles(rows, columns, positions_sql)

    series_stats = values.groupBy(series).agg(
        n_values,
        F.count("*").alias("n_rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    large_series = LookupTable.computed(
        series_stats.filter(F.col("n_rows") > sort_limit).drop("n_rows"), series
    )
    small_series_quantiles = compute_by_sorting(large_series.join(values, "anti"))
    count_bins = partial(_bin_series_values, values, series)
    return small_series_quantiles.unionByName(
        _refine_large_series_quantiles(
            count_bins, large_series.table, series, positions_sql
        )
    )


def compute_column_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float], **options
) -> dict[str, list[float | None]]:
    """Return ungrouped quantiles keyed by column name. All quantiles are None for a column with no finite values.

    `options` are passed to `compute_group_quantiles`.
    """
    result = {name: [None] * len(probabilities) for name in columns}
    if columns:
        quantile_rows = compute_group_quantiles(
            rows, [], columns, probabilities, **options
        ).collect()
        result.update({columns[row.measure]: row.quantiles for row in quantile_rows})
    return result


def _interpolate(position: str, lower: str, upper: str) -> str:
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def _bin_series_values(
    values: DataFrame, series: list[str], ranges: DataFrame
) -> DataFrame:
    """Assign a bin to each value within its series' `ranges`, returning single-value partial aggregates."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    # Halve the operands to avoid overflow. A separate bin for the maximum guarantees that the range shrinks.
    scaled = F.coalesce(
        F.try_divide(value / 2 - low / 2, high / 2 - low / 2), F.lit(0.0)
    )
    bin_id = F.when(value == high, NUM_BINS + 1).otherwise(F.floor(scaled * NUM_BINS))
    in_range = (
        LookupTable.computed(ranges, series)
        .join(values, "inner")
        .filter(value.between(low, high))
    )
    return in_range.withColumns(
        {"cell": bin_id, "size": F.col("weight"), "least": value, "greatest": value}
    )


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run_batches in batched(iter_column_batches(batches), _BATCHES_PER_RUN):
        for measure, values in enumerate(
            np.hstack([batch["numbers"].T for batch in run_batches])
        ):
            if len(run := np.sort(values[np.isfinite(values)])):
                run_stats = {
                    "measure": [measure],
                    "size": [len(run)],
                    "least": run[:1],
                    "greatest": run[-1:],
                }
                yield pa.record_batch({**run_stats, "run": [run.tobytes()]})


def _bin_sorted_runs(
    batches: Iterator[pa.RecordBatch], ranges: dict[int, list]
) -> Iterator[pa.RecordBatch]:
    """Yield partial bin aggregates for each sorted run over its column's `ranges`."""
    for measure, run_bytes in (
        pair
        for batch in batches
        for pair in zip(batch["measure"].to_pylist(), batch["run"])
    ):
        run = np.frombuffer(run_bytes.as_py())
        for low, high in ranges[measure]:
            in_range = run[run.searchsorted(low) : run.searchsorted(high, "right")]
            scaled = (in_range / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
            bin_ids = np.where(
                in_range == high, NUM_BINS + 1, scaled * NUM_BINS
            ).astype(np.int64)
            starts = np.flatnonzero(np.diff(bin_ids, prepend=-1))
            sizes = np.diff(starts, append=len(in_range))
            range_keys = {
                "measure": np.full(len(starts), measure),
                "low": np.full(len(starts), low),
            }
            bin_bounds = {
                "least": in_range[starts],
                "greatest": in_range[starts + sizes - 1],
            }
            yield pa.record_batch(
                {**range_keys, "cell": bin_ids[starts], "size": sizes, **bin_bounds}
            )


def _refine_column_quantiles(
    rows: DataFrame, columns: Sequence[str], positions_sql: str
) -> DataFrame:
    """Compute ungrouped quantiles. Collects at most two ranges per column and quantile, regardless of table size."""
    arrays = rows.selectExpr(f"{sql_double_array(columns)} AS numbers")
    runs = arrays.mapInArrow(
        lambda batches: buffer_outputs(_build_sorted_runs(batches)), _RUN_SCHEMA
    )
    with cached_on_disk(runs):

        def count_bins(ranges: DataFrame) -> DataFrame:
            ranges_by_measure = defaultdict(list)
            for measure, *bounds in ranges.collect():
                ranges_by_measure[measure].append(bounds)
            active_runs = runs.filter(F.col("measure").isin(list(ranges_by_measure)))
            return active_runs.mapInArrow(
                lambda batches: buffer_outputs(
                    _bin_sorted_runs(batches, ranges_by_measure)
                ),
                _BIN_SCHEMA,
            )

        series_stats = runs.groupBy(F.col("measure").cast("int").alias("measure")).agg(
            F.sum("size").alias("n_values"),
            F.min("least").alias("low"),
            F.max("greatest").alias("high"),
        )
        return _refine_large_series_quantiles(
            count_bins, checkpoint(series_stats), ["measure"], positions_sql
        )


def _refine_large_series_quantiles(
    count_bins: BinCounter,
    series_stats: DataFrame,
    series: list[str],
    positions_sql: str,
) -> DataFrame:
    """Compute quantiles by narrowing the [low, high] range around each target rank until it converges to one value."""
    targets = series_stats.selectExpr(
        "*", f"posexplode({positions_sql}) AS (slot, position)"
    ).withColumn("rank", F.explode(F.array(F.floor("position"), F.ceil("position"))))
    is_unresolved = F.col("low") < F.col("high")
    while not targets.filter(is_unresolved).isEmpty():
        refined = _refine_ranges_once(count_bins, targets.filter(is_unresolved), series)
        targets = checkpoint(targets.filter(~is_unresolved).unionByName(refined))

    interpolated = targets.groupBy(*series, "n_values", "slot", "position").agg(
        F.expr(_interpolate("position", "min(low)", "max(low)")).alias("quantile")
    )
    sorted_by_slot = F.sort_array(F.collect_list(F.struct("slot", "quantile")))
    return interpolated.groupBy(*series, "n_values").agg(
        sorted_by_slot["quantile"].alias("quantiles")
    )


def _refine_ranges_once(
    count_bins: BinCounter, targets: DataFrame, series: list[str]
) -> DataFrame:
    """Narrow each target's range to the bin containing its rank. `rank` is always relative to the range's start."""
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*series, "low").orderBy("cell")
    )
    bins = (
        count_bins(targets.select(*series, "low", "high").distinct())
        .groupBy(*series, "low", "cell")
        .agg(
            F.sum("size").alias("size"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
        .withColumn("before", cumulative_count - F.col("size"))
    )
    rank = F.col("rank") - F.col("before")
    max_rank = F.col("size") - 1
    updates = {
        "rank": rank,
        "low": F.when(rank == max_rank, F.col("greatest")).otherwise(F.col("least")),
        "high": F.when(rank == 0, F.col("least")).otherwise(F.col("greatest")),
    }
    return (
        targets.join(bins, [*series, "low"])
        .filter(rank.between(0, max_rank))
        .withColumns(updates)
        .select(targets.columns)
    )
