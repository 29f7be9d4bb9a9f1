"""Score new homes against the stored listings, treating each home as the only addition to the dataset.

When added to N listings, a home is at or below the q-quantile of all scores if and only if at most floor(q * N)
listings score lower. A home within the stored min-max bounds causes no rescaling, so two stored thresholds determine
its tier. Each out-of-bounds home rescales every listing's score differently. To avoid a cross join, listings are
aggregated into bounding boxes on a hierarchical grid of their score components. A box is counted in full if its
maximum corner scores lower than the home, and pruned if its minimum corner does not. The remaining boxes are expanded
to the next level only while they could still change the tier.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.literals import sql_double_array
from lintel.functions.prices import assign_tier
from lintel.operators.lookup import LookupTable
from lintel.operators.quantiles import compute_column_quantiles
from lintel.operators.scoring import (
    COMPONENTS,
    TIER_QUANTILES,
    VALUE_TIERS,
    Bounds,
    compute_component_bounds,
    house_score,
    value_score,
)
from lintel.sources.tables import read_parquet, write_table
from lintel.support.frames import with_columns_evaluated_once, union_by_name
from lintel.support.storage import checkpoint, read_json, write_json

# Grid divisions per component at each level. Powers of two ensure that every box nests within a single parent.
# Resolution grows slowly at first because all components still split; at finer levels only price and lot size do.
# Below the last level, each distinct point is its own box.
RESOLUTIONS = (4, 16, 64, 1024, 32768)

# Boxes are hashed by parent into buckets (the `shelf` column) and stored sorted, so scans can skip unneeded buckets.
NUM_BUCKETS = 4096

_BOUND_AGGREGATES = (("min", "least"), ("max", "most"))


def _grid_cell(bounds: Bounds, resolution: int) -> Column:
    """Return the coordinates of the row's grid cell. At resolution 0, all rows share one cell."""
    scaled = [
        f"try_divide({name} - {low}, {high} - {low})"
        for name, (low, high) in bounds.items()
    ]
    coords = (
        f"double(floor(zeroifnull({value}) * {resolution}))"
        for value in (*scaled, "is_new_construction")
    )
    return F.expr(f"array({', '.join(coords)})")


def _parent_bucket() -> Column:
    return F.pmod(F.hash("parent"), NUM_BUCKETS)


@dataclass(frozen=True)
class Cohort:
    """A summary of the listings: bounding boxes per level, component bounds, row count and the two tier thresholds."""

    boxes: DataFrame
    bounds: Bounds
    size: int
    cuts: list[float]

    @classmethod
    def of(cls, listings: DataFrame) -> Cohort:
        """Build a cohort from the listings. `boxes` is lazily evaluated, so `save` and `load` it for repeated use."""
        bounds = compute_component_bounds(listings)
        scores = listings.select(value_score(bounds).alias("score"))
        thresholds = compute_column_quantiles(
            scores, ["score"], TIER_QUANTILES, position="floor(probability * n_values)"
        )
        cells = [
            *(_grid_cell(bounds, resolution) for resolution in (0, *RESOLUTIONS)),
            F.expr(sql_double_array(COMPONENTS)),
        ]
        cell_pairs = F.array(
            *(
                F.struct(parent.alias("parent"), box.alias("box"))
                for parent, box in pairwise(cells)
            )
        )
        exploded = listings.select(
            *COMPONENTS, F.posexplode(cell_pairs).alias("level", "place")
        )
        bound_aggs = [
            F.expr(f"{agg}({name}) AS {prefix}_{name}")
            for name in COMPONENTS
            for agg, prefix in _BOUND_AGGREGATES
        ]
        boxes = exploded.groupBy("level", "place.parent", "place.box").agg(
            F.count("*").alias("size"), *bound_aggs
        )
        return cls(
            boxes.withColumn("shelf", _parent_bucket()),
            bounds,
            listings.count(),
            thresholds["score"],
        )

    def save(self, path: str) -> None:
        """Write the cohort to `path`, overwriting any existing one."""
        sorted_boxes = (
            checkpoint(self.boxes)
            .repartitionByRange("level", "shelf")
            .sortWithinPartitions("level", "shelf")
        )
        write_table(sorted_boxes, f"{path}/boxes")
        metadata = {"bounds": self.bounds, "size": self.size, "cuts": self.cuts}
        write_json(self.boxes.sparkSession, f"{path}/cohort.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Cohort:
        """Load a cohort written by `save`. The original listings are not required."""
        metadata = read_json(
            spark, f"{path}/cohort.json", "the summary of the scored listings"
        )
        return cls(
            read_parquet(spark, f"{path}/boxes", "the boxes of the scored listings"),
            **metadata,
        )

    @property
    def _widened(self) -> Bounds:
        """The component bounds, extended to include the current row."""
        return {
            name: (f"least({name}, {low})", f"greatest({name}, {high})")
            for name, (low, high) in self.bounds.items()
        }

    def score(self, homes: DataFrame) -> DataFrame:
        """Add `value_score`, `house_score` and `value_tier`. Scans `homes` twice, so materialise it first."""
        score = F.col("value_score")
        scored = homes.withColumn("value_score", value_score(self._widened))
        tier = assign_tier(score, self.cuts, VALUE_TIERS)
        is_in_bounds = " AND ".join(
            f"{name} BETWEEN {low} AND {high}"
            for name, (low, high) in self.bounds.items()
        )
        out_of_bounds = _repartition_for_fan_out(
            scored.filter(f"NOT ({is_in_bounds})").select(*COMPONENTS, score).distinct()
        )
        if not out_of_bounds.isEmpty():
            scored = LookupTable.computed(
                self._tiers_beyond(out_of_bounds), COMPONENTS
            ).join(scored)
            tier = F.coalesce("value_tier", tier)
        return scored.withColumns(
            {"house_score": house_score(score), "value_tier": tier}
        )

    def _tiers_beyond(self, homes: DataFrame) -> DataFrame:
        """Compute the value tier for each distinct combination of components outside the stored bounds."""
        rank_cutoffs = [
            math.floor(probability * self.size) for probability in TIER_QUANTILES
        ]
        is_lower = value_score(self._widened, "most_") < F.col("value_score")
        is_ambiguous = ~is_lower & (
            value_score(self._widened, "least_") < F.col("value_score")
        )
        tier = assign_tier(F.col("n_lower"), rank_cutoffs, VALUE_TIERS)
        is_resolved = tier == assign_tier(
            F.col("n_lower") + F.col("n_unsure"), rank_cutoffs, VALUE_TIERS
        )

        frontier = with_columns_evaluated_once(
            homes, n_lower=F.lit(0), parent=_grid_cell(self.bounds, 0)
        )
        resolved = []
        for level in count():
            joined = self._boxes_within(frontier, level).join(frontier, "inner")
            counts = checkpoint(
                joined.groupBy(*COMPONENTS).agg(
                    (
                        F.max("n_lower")
                        + F.sum(F.when(is_lower, F.col("size")).otherwise(0))
                    ).alias("n_lower"),
                    F.sum(F.when(is_ambiguous, F.col("size")).otherwise(0)).alias(
                        "n_unsure"
                    ),
                )
            )
            resolved.append(
                counts.filter(is_resolved).select(*COMPONENTS, tier.alias("value_tier"))
            )
            unresolved = counts.filter(~is_resolved).drop("n_unsure")
            if unresolved.isEmpty():
                return union_by_name(resolved)
            ambiguous = joined.filter(is_ambiguous).select(
                *COMPONENTS, "value_score", F.col("box").alias("parent")
            )
            frontier = _repartition_for_fan_out(
                ambiguous.join(unresolved, list(COMPONENTS))
            )

    def _boxes_within(self, frontier: DataFrame, level: int) -> LookupTable:
        """Return the size and bounds of the frontier's child boxes at `level`, scanning only their buckets."""
        parents = LookupTable.computed(frontier.select("parent").distinct(), ["parent"])
        buckets = [
            bucket
            for (bucket,) in parents.table.select(_parent_bucket()).distinct().collect()
        ]
        candidates = self.boxes.filter(
            (F.col("level") == level) & F.col("shelf").isin(buckets)
        )
        return LookupTable.computed(
            parents.join(candidates, "semi").drop("level", "shelf"), ["parent"]
        )


def _repartition_for_fan_out(homes: DataFrame) -> DataFrame:
    """Repartition across all cores and checkpoint, even for small inputs, because each row joins to many boxes."""
    return checkpoint(
        homes.repartition(
            homes.sparkSession.sparkContext.defaultParallelism, *COMPONENTS
        )
    )
