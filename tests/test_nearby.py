import numpy as np
import pandas as pd
import pyarrow as pa

from lintel.operators import nearby
from lintel.operators.nearby import find_nearest_listings
from tests.helpers import assert_same_rows, column, listings


def _find_nearest_by_haversine(
    homes: pd.DataFrame, candidates: pd.DataFrame
) -> pd.DataFrame:
    homes, candidates = (
        rows.query("abs(latitude) <= 90 and abs(longitude) <= 180")
        for rows in (homes, candidates)
    )
    lat = np.radians(candidates.latitude)
    lon = np.radians(candidates.longitude)
    results = []
    for home in homes.itertuples():
        home_lat, home_lon = np.radians([home.latitude, home.longitude])
        lon_term = np.cos(lat) * np.cos(home_lat) * np.sin((lon - home_lon) / 2) ** 2
        distance = (
            2 * 6371 * np.arcsin(np.sqrt(np.sin((lat - home_lat) / 2) ** 2 + lon_term))
        )
        nearest = candidates.assign(distance_km=distance).iloc[
            np.lexsort((candidates.listing_id, distance.round(9)))[:10]
        ]
        results.append(
            nearest.assign(
                request_id=home.request_id,
                position=np.arange(1, len(nearest) + 1, dtype=np.int32),
            )
        )
    return pd.concat(results)[
        ["request_id", "position", "listing_id", "distance_km", "price_value"]
    ]


def test_handles_duplicate_coordinates_poles_and_antimeridian(spark):
    rng = np.random.default_rng(1)
    global_points = rng.uniform([-90, -180], [90, 180], (300, 2))
    cluster = [40.0, -83.0] + rng.normal(scale=1e-3, size=(900, 2))
    points = np.vstack(
        [
            global_points,
            cluster,
            np.tile([40.0, -83.0], (600, 1)),
            [[10, 179.99], [90, 0], [91, 0], [0, 181]],
        ]
    )
    query_points = np.vstack(
        [
            global_points[:40] + 0.1,
            cluster[:20],
            [[40, -83], [40.3, -83], [10, -179.99], [-90, 5], [0, -181]],
        ]
    )
    candidates = pd.DataFrame(points, columns=["latitude", "longitude"])
    candidates = candidates.assign(
        listing_id=rng.permutation(len(points)), price_value=rng.random(len(points))
    )
    homes = pd.DataFrame(query_points, columns=["latitude", "longitude"]).assign(
        request_id=np.arange(len(query_points))
    )
    result_df = find_nearest_listings(
        *(spark.createDataFrame(pa.table(rows)) for rows in (homes, candidates))
    )
    assert_same_rows(
        result_df, _find_nearest_by_haversine(homes, candidates), tolerance=1e-8
    )


def _make_homes_and_candidates(
    listing_count: int, home_count: int
) -> tuple[pd.DataFrame, pd.DataFrame]:
    rng = np.random.default_rng(2)
    homes, candidates = (
        pd.DataFrame(
            [40.0, -83.0] + rng.normal(scale=0.5, size=(size, 2)),
            columns=["latitude", "longitude"],
        )
        for size in (home_count, listing_count)
    )
    return homes.assign(request_id=homes.index), candidates.assign(
        listing_id=candidates.index, price_value=3e5
    )


def test_shuffles_few_bounding_boxes_per_home(spark, monkeypatch):
    pair_counts, original = [], nearby._within_reach

    def within_reach_spy(pairs, key, count):
        pair_counts.append(pairs.count())
        return original(pairs, key, count)

    monkeypatch.setattr(nearby, "_within_reach", within_reach_spy)
    homes, candidates = _make_homes_and_candidates(20_000, 100)
    result_df = find_nearest_listings(
        *(spark.createDataFrame(pa.table(rows)) for rows in (homes, candidates))
    )
    assert_same_rows(
        result_df, _find_nearest_by_haversine(homes, candidates), tolerance=1e-8
    )
    assert sum(pair_counts) <= 20 * len(homes)


def test_finds_nearest_listings_without_initial_distance_bound(spark, setting):
    homes, candidates = _make_homes_and_candidates(76, 60)
    with setting("spark.sql.adaptive.coalescePartitions.enabled", False):
        result_df = find_nearest_listings(
            *(spark.createDataFrame(pa.table(rows)) for rows in (homes, candidates))
        )
    assert_same_rows(
        result_df, _find_nearest_by_haversine(homes, candidates), tolerance=1e-8
    )
