"""Test the properties that let jobs handle very large, skewed tables and tolerate executor loss."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lintel.errors import LintelError
from lintel.operators.lookup import BROADCAST_BYTES_SETTING, LookupTable
from lintel.operators.ranking import sample_rows
from lintel.queries import features, listings, market
from lintel.support.arrays import sum_over_partitions
from lintel.support.parallel import cached_in_fixed_order, repartition_if_small
from lintel.support.storage import materialize, get_shared_dir
from tests.helpers import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(24_000, numPartitions=64).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def entries(spark):
    return spark.range(0, 24_000, 2).selectExpr("id AS key", "id * 10 AS entry")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_join_matches_plain_join(setting, skewed, entries, how):
    with setting(BROADCAST_BYTES_SETTING, 1000):
        large_lookup = LookupTable.stored(entries, ["key"])
    assert LookupTable.stored(entries, ["key"]).is_small and not large_lookup.is_small
    assert_same_rows(large_lookup.join(skewed, how), skewed.join(entries, "key", how))


def test_hot_and_null_keys_are_distributed_across_partitions(setting, skewed, entries):
    with setting("spark.sql.autoBroadcastJoinThreshold", -1), setting(
        "spark.sql.adaptive.enabled", False
    ):
        joined_df = (
            LookupTable(entries, ["key"], is_small=False)
            .join(skewed)
            .withColumn("partition", F.spark_partition_id())
        )
        max_group_size = (
            joined_df.groupBy("key", "partition").count().agg(F.max("count")).first()[0]
        )
    assert max_group_size <= 8_000 / 2


def test_tree_aggregation_merges_partial_sums(spark):
    def count_and_sum(batches):
        return sum(
            (np.array([len(batch["id"]), batch["id"].sum()]) for batch in batches),
            np.zeros(2),
        )

    df = spark.range(1000, numPartitions=11).where("id < 700")
    assert sum_over_partitions(df, count_and_sum, fan_in=3).tolist() == [
        700,
        sum(range(700)),
    ]
    assert sum_over_partitions(df.limit(0), count_and_sum).tolist() == [0, 0]


def test_cached_order_is_independent_of_input_order_and_partitioning(spark):
    layouts = []
    for df in (
        spark.range(500, numPartitions=1),
        spark.range(499, -1, -1, numPartitions=7),
    ):
        with cached_in_fixed_order(df, ["id"]) as cached:
            layouts.append(
                cached.rows.withColumn("partition", F.spark_partition_id()).collect()
            )
        assert not cached.rows.is_cached
    assert layouts[0] == layouts[1]


def test_only_small_scans_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_if_small(
            spark.range(99, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(99, numPartitions=parallelism), "id")
    )


def test_samples_are_exact_size_uniform_and_deterministic(spark):
    df = spark.range(20_000).withColumnRenamed("id", "listing_id")
    sample_df = sample_rows(df, 1000, "test")
    assert_same_rows(sample_df, sample_rows(df.repartition(3), 1000, "test"))
    decile_counts = np.bincount(sample_df.toPandas().listing_id.unique() // 2000)
    assert decile_counts.sum() == 1000 and np.abs(decile_counts - 100).max() < 40
    assert sample_rows(df.limit(10), 1000, "test").count() == 10


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(LintelError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


@pytest.mark.parametrize(
    "query",
    [
        market.clean_market,
        listings.train_test_split,
        features.hoa_fees,
        features.lot_and_room_features,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, tables, query):
    plan = get_physical_plan(query(spark, tables))
    assert "Exchange" not in plan and "Python" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, setting, tables):
    with setting("spark.sql.maxMetadataStringLength", 5000):
        market_plan = get_physical_plan(market.clean_market(spark, tables))
        cities_plan = get_physical_plan(listings.top_cities(spark, tables))
    assert "In(state" in market_plan and "prev_sold_date" not in market_plan
    assert (
        "GreaterThanOrEqual(price_value,50000.0)" in cities_plan
        and "listing_remarks" not in cities_plan
    )


def test_feature_transform_does_not_shuffle_listings(study):
    plan = get_physical_plan(study.features.transform(study.clean))
    for expensive_operator in (
        "Exchange hashpartitioning",
        "NestedLoop",
        "Cartesian",
        "Window",
        "BatchEvalPython",
    ):
        assert expensive_operator not in plan
    assert plan.count("ArrowEvalPython") == 1
