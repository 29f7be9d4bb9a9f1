"""Exact geospatial k-nearest-neighbour search between homes and listings, without a cross join.

Listings are aggregated into the cells of a hierarchical 3D grid. For each home, the closest cells that together hold k
listings give an upper bound on the distance to its k-th neighbour, and cells beyond that bound are pruned. Remaining
dense cells are expanded at the next level, so a home is compared with a few dozen cells per level regardless of listing
density. Most homes need only one or two, because adjacent listings on a space-filling curve give a tight initial bound.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.operators.lookup import LookupTable
from lintel.support.storage import materialize

EARTH_RADIUS_KM = 6371.0

# Cells with at most BOX_LISTINGS listings are not subdivided. Cells at the finest level are under a millimetre wide.
BOX_LISTINGS, LEVELS = 64, 16

_AXES = ("x", "y", "z")
# Distances (km) that are equal to _DECIMALS decimal places are ties. _SLACK is the tolerance on unit-sphere bounds
# that allows for them.
_DECIMALS, _SLACK = 9, 1e-12
# The initial distance bound is computed from this many candidates per requested neighbour.
_CURVE_OVERSAMPLING = 4


def _project_to_unit_sphere(homes: DataFrame, *columns: str) -> DataFrame:
    valid_homes = homes.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    coords = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return valid_homes.select(
        *columns, *(coord.alias(axis) for coord, axis in zip(coords, _AXES))
    )


def _vector_norm(template: str) -> Column:
    """Return the Euclidean norm of the vector obtained by formatting the SQL `template` with each axis."""
    return F.expr(
        "sqrt({})".format(
            " + ".join(f"pow({template.format(axis)}, 2)" for axis in _AXES)
        )
    )


def _grid_cell(level: int) -> Column:
    """Return the row's grid cell. Level 0 has a single cell, and each later level splits every edge into four."""
    resolution = 4 ** (level + 1) if level else 0
    return F.array(
        F.lit(level).cast("long"),
        *(F.floor(F.col(axis) * resolution) for axis in _AXES),
    )


def _z_order_index() -> Column:
    """Return the row's Z-order index. Parsing binary digits as octal spaces out the bits for interleaving."""
    spread_bits = (
        F.conv(F.bin(F.floor((F.col(axis) + 1) * (2**20 - 1))), 8, 10).cast("long")
        for axis in _AXES
    )
    return sum(bits * 2**shift for shift, bits in enumerate(spread_bits))


def _with_initial_distance_bound(
    homes: DataFrame, points: DataFrame, key: str, count: int
) -> DataFrame:
    """Add `bound`, a radius guaranteed to contain `count` listings, or infinity if the home's batch has too few.

    Any subset of listings gives a valid upper bound, so batch boundaries affect performance but not the result.
    """

    def add_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_home = batch["is_home"].to_numpy(zero_copy_only=False)
            xyz = np.column_stack([batch[axis].to_numpy() for axis in _AXES])
            home_xyz, listing_xyz = xyz[is_home], xyz[~is_home]
            bounds, width = np.full(len(home_xyz), np.inf), min(
                _CURVE_OVERSAMPLING * count, len(listing_xyz)
            )
            if 0 < count <= width:
                starts = (np.cumsum(~is_home)[is_home] - width // 2).clip(
                    0, len(listing_xyz) - width
                )
                distances = [
                    np.linalg.norm(home_xyz - listing_xyz[starts + offset], axis=1)
                    for offset in range(width)
                ]
                bounds = np.partition(distances, count - 1, axis=0)[count - 1] + _SLACK
            yield batch.filter(is_home).drop_columns("is_home").append_column(
                "bound", pa.array(bounds)
            )

    combined = homes.withColumn("is_home", F.lit(True)).unionByName(
        points.select(*_AXES, F.lit(False).alias("is_home")), allowMissingColumns=True
    )
    sort_keys = ("curve", *_AXES, key)
    z_ordered = (
        combined.withColumn("curve", _z_order_index())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = StructType([combined.schema[name] for name in homes.columns]).add(
        "bound", "double"
    )
    return materialize(z_ordered.drop("curve").mapInArrow(add_bounds, schema))


def _build_cell_lookup(
    points: DataFrame, parents: DataFrame, level: int
) -> LookupTable:
    """Build a lookup of the listing count and bounding box of each cell at `level` whose `parent` is in `parents`."""
    parent_lookup = LookupTable.computed(
        parents.select("parent").distinct(), ["parent"]
    )
    matched_points = parent_lookup.join(
        points.select(*_AXES, _grid_cell(level - 1).alias("parent")), "semi"
    )
    bound_aggs = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    by_cell = matched_points.groupBy("parent", _grid_cell(level).alias("box"))
    return LookupTable.computed(
        by_cell.agg(F.count("*").alias("size"), *bound_aggs), ["parent"]
    )


def _within_reach(pairs: DataFrame, key: str, count: int) -> DataFrame:
    """Tighten each home's `bound` and keep the (home, cell) pairs that may hold one of its `count` nearest listings."""
    cumulative_count = F.sum("size").over(Window.partitionBy(key).orderBy("farthest"))
    new_bound = F.least(
        "bound", F.when(cumulative_count >= count, F.col("farthest") + _SLACK)
    )
    bounded = pairs.withColumn("bound", new_bound)
    return bounded.withColumn(
        "bound", F.min("bound").over(Window.partitionBy(key))
    ).filter("nearest <= bound")


def find_nearest_listings(
    homes: DataFrame, listings: DataFrame, count: int = 10, key: str = "request_id"
) -> DataFrame:
    """Find the `count` nearest listings to each home by great-circle distance. `key` must be unique in `homes`.

    Returns the key, a 1-based `position`, `listing_id`, `distance_km` and `price_value`. Ties are broken by lowest
    listing ID. Homes and listings with missing or out-of-range coordinates are excluded.
    """
    # Among listings with identical coordinates, only the `count` lowest IDs can appear in the result.
    row_number = F.row_number().over(Window.partitionBy(*_AXES).orderBy("listing_id"))
    numbered = _project_to_unit_sphere(
        listings, "listing_id", "price_value"
    ).withColumn("number", row_number)
    points = materialize(numbered.filter(F.col("number") <= count).drop("number"))

    bounded = _with_initial_distance_bound(
        _project_to_unit_sphere(homes, key), points, key, count
    )
    dense = bounded.withColumn("box", _grid_cell(0))
    sparse = None
    for level in range(1, LEVELS + 1):
        parents = dense.select(key, *_AXES, "bound", F.col("box").alias("parent"))
        children = _build_cell_lookup(points, parents, level).join(parents, "inner")
        min_distance = _vector_norm("greatest(min_{0} - {0}, {0} - max_{0}, 0D)").alias(
            "nearest"
        )
        max_distance = _vector_norm("greatest({0} - min_{0}, max_{0} - {0})").alias(
            "farthest"
        )
        pairs = children.select(
            key, *_AXES, "bound", "box", "size", min_distance, max_distance
        ).filter("nearest <= bound")
        pairs = materialize(
            _within_reach(pairs if sparse is None else pairs.union(sparse), key, count)
        )
        dense = pairs.filter(F.col("size") > BOX_LISTINGS)
        sparse = pairs.filter(F.col("size") <= BOX_LISTINGS)
        if dense.isEmpty():
            break

    enclosing_cells = F.explode(F.array(*map(_grid_cell, range(1, level + 1)))).alias(
        "box"
    )
    listing_cells = points.select(
        "listing_id", "price_value", F.struct(*_AXES).alias("there"), enclosing_cells
    )
    candidates = LookupTable.computed(pairs.select("box").distinct(), ["box"]).join(
        listing_cells, "semi"
    )
    distance = (
        2
        * EARTH_RADIUS_KM
        * F.atan2(_vector_norm("{0} - there.{0}"), _vector_norm("{0} + there.{0}"))
    )
    joined = LookupTable.stored(materialize(candidates), ["box"]).join(pairs, "inner")
    joined = joined.filter(
        _vector_norm("{0} - there.{0}") <= F.col("bound")
    ).withColumn("distance_km", distance)
    position = F.row_number().over(
        Window.partitionBy(key).orderBy(F.rint(distance * 10**_DECIMALS), "listing_id")
    )
    ranked = joined.select(
        key, position.alias("position"), "listing_id", "distance_km", "price_value"
    )
    return ranked.filter(F.col("position") <= count)
