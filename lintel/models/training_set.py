"""Prediction targets and the cached training set."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import BoundedSemaphore, Lock

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.errors import (
    MissingColumnError,
    NoTrainingRowsError,
    FeatureOverflowError,
    require_columns,
)
from lintel.features.assembly import get_scaled_feature_names
from lintel.features.price_tiers import TIERS
from lintel.functions.draws import random_sort_key, split_hash
from lintel.functions.literals import sql_double, sql_name
from lintel.functions.parsing import MAX_FIT_VALUE
from lintel.functions.prices import log_price_to_dollars
from lintel.operators.lookup import LookupTable
from lintel.support.arrays import sum_over_partitions
from lintel.support.parallel import (
    MAX_CONCURRENT_ACTIONS,
    FitSemaphores,
    cached_in_fixed_order,
    get_fit_semaphores,
)

CONCURRENT_FITS_SETTING = "spark.lintel.concurrentFits"

_ROWS_PER_BLOCK, _FEWEST_BLOCKS = 100_000, 32


@dataclass(frozen=True)
class Target:
    """A prediction target. Models see it as `label`: either a log price or a zero-based class index."""

    name: str
    column: str
    classes: int = 0

    @property
    def outputs(self) -> int:
        """The number of model outputs per row."""
        return self.classes or 1

    def label(self) -> Column:
        return F.col(self.column) - 1.0 if self.classes else F.log1p(self.column)

    def loss(self) -> Column:
        """Return an aggregate over `label` and `prediction`: the misclassification rate, or the RMSE in dollars."""
        if self.classes:
            return F.avg((F.col("prediction") != F.col("label")).cast("double"))
        error = F.expm1("label") - log_price_to_dollars(F.col("prediction"))
        return F.sqrt(F.avg(error * error))

    def results(self) -> dict[str, Column]:
        """Return the output columns derived from a model's `prediction`."""
        prediction = F.col("prediction")
        if self.classes:
            return {"predicted_tier": (prediction + 1).cast("int")}
        return {
            "predicted_log": prediction,
            "predicted_price": log_price_to_dollars(prediction),
        }


PRICE = Target("price", "price_value")
TIER = Target("tier", "price_tier", classes=len(TIERS))
TARGETS = {target.name: target for target in (PRICE, TIER)}


def build_feature_array(features: Sequence[str]) -> Column:
    """Assemble the named columns into an array, replacing null and non-finite values with 0.

    Magnitudes are clipped to `MAX_FIT_VALUE`. This only affects prediction, since training rejects such values.
    """
    limit = sql_double(MAX_FIT_VALUE)
    clipped_exprs = (
        f"if(abs({name}) < double('inf'), least(greatest({name}, -{limit}), {limit}), 0D)"
        for name in map(sql_name, features)
    )
    return F.expr(f"array({', '.join(clipped_exprs)})")


@dataclass(frozen=True)
class TrainingSet:
    """Cached rows with `listing_id`, `features`, `label` and `draw`. With k folds, a row's fold is `draw` modulo k.

    Each MLlib fit caches its own copy of the data, so it holds a `fit_slots` permit while it runs. On a large table
    it first acquires one of the `turns` semaphores, as kernel fits do.
    """

    rows: DataFrame
    size: int
    partitions: int
    features: list[str]
    target: Target
    digest: str
    fit_slots: BoundedSemaphore
    turns: FitSemaphores
    _products: dict[int, np.ndarray] = field(default_factory=dict, repr=False)
    _lock: Lock = field(default_factory=Lock, repr=False)

    def fold_products(self, folds: int) -> np.ndarray:
        """Return the per-fold Gram matrices of the columns (1, features..., label).

        They are cached for subfolds that roll up to the common fold counts, so that all learners share a single scan.
        """
        n_subfolds = math.lcm(folds, 2, 3, 5)
        n_cols = len(self.features) + 2

        def compute_partition_grams(batches):
            grams = np.zeros((n_subfolds, n_cols, n_cols))
            for batch in batches:
                matrix = np.column_stack(
                    [np.ones(len(batch["label"])), batch["features"], batch["label"]]
                )
                for subfold, gram in enumerate(grams):
                    subfold_rows = matrix[batch["draw"] % n_subfolds == subfold]
                    gram += subfold_rows.T @ subfold_rows
            return grams

        with self._lock:
            if n_subfolds not in self._products:
                self._products[n_subfolds] = sum_over_partitions(
                    self.rows, compute_partition_grams, self.partitions
                )
        return self._products[n_subfolds].reshape(-1, folds, n_cols, n_cols).sum(axis=0)


def _training_rows(
    table: DataFrame, target: Target
) -> tuple[DataFrame, list[str], int, str]:
    """Return a processed table's validated training rows, feature names, row count and digest."""
    features = get_scaled_feature_names(table)
    if not features:
        raise MissingColumnError(
            "training needs scaled features, but the table has no *_rs columns"
        )
    require_columns(
        table,
        ["listing_id", "is_train", target.column],
        f"training {target.name} models",
    )
    rows = table.filter("is_train").select(
        "listing_id",
        build_feature_array(features).alias("features"),
        target.label().alias("label"),
    )
    has_overflow = (
        F.greatest(F.array_max("features"), -F.array_min("features")) >= MAX_FIT_VALUE
    )
    summary_df = rows.agg(
        F.count("*"),
        F.bit_xor(F.xxhash64(*rows.columns)),
        F.min(F.when(has_overflow, rows.listing_id)),
    )
    [(size, checksum, overflow_id)] = summary_df.collect()
    if size == 0:
        raise NoTrainingRowsError(
            f"there are no training rows to fit {target.name} models on"
        )
    if overflow_id is not None:
        raise FeatureOverflowError(
            f"listing {overflow_id} has a scaled feature of {MAX_FIT_VALUE} or more; correct it"
        )
    return rows, features, size, f"{target.name}:{size}:{checksum}"


def compute_training_digest(table: DataFrame, target: Target) -> str:
    """Return a digest that changes whenever any training row's ID, features or label changes."""
    return _training_rows(table, target)[-1]


@contextmanager
def training_set(table: DataFrame, target: Target) -> Iterator[TrainingSet]:
    """Cache the training rows of a processed table, with all its scaled features."""
    rows, features, size, digest = _training_rows(table, target)
    if target.classes:
        rows = _with_stratified_rank(rows, size)
    else:
        rows = rows.withColumn("draw", split_hash(F.col("listing_id")))
    fit_slots = BoundedSemaphore(
        int(
            table.sparkSession.conf.get(
                CONCURRENT_FITS_SETTING, str(MAX_CONCURRENT_ACTIONS)
            )
        )
    )
    with cached_in_fixed_order(rows, ["listing_id"], size) as cached:
        # Materialise the cache before fits compete for cores, so it is even across executors and stores each row once.
        cached.rows.count()
        semaphores = get_fit_semaphores(
            size, cached.partitions, table.sparkSession.sparkContext.defaultParallelism
        )
        yield TrainingSet(
            cached.rows,
            size,
            cached.partitions,
            features,
            target,
            digest,
            fit_slots,
            semaphores,
        )


def _with_stratified_rank(rows: DataFrame, size: int) -> DataFrame:
    """Add `draw`, a random rank within each class, so that a class's row counts differ by at most one across folds.

    Each class holds a third of all rows, too many for one window partition. Rows are instead ranked within random
    blocks, then offset by the cumulative row count of the preceding blocks.
    """
    sort_key = random_sort_key("folds", "listing_id")
    n_blocks = max(size // _ROWS_PER_BLOCK, _FEWEST_BLOCKS)
    salted_df = rows.withColumn("block", F.pmod(sort_key, n_blocks))
    block_offset = F.sum("count").over(
        Window.partitionBy("label").orderBy("block")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("label", "block")
        .count()
        .select("label", "block", block_offset.alias("start"))
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("label", "block").orderBy(sort_key, "listing_id")
    )
    joined_df = LookupTable.computed(offsets_df, ["label", "block"]).join(salted_df)
    return joined_df.withColumn("draw", F.col("start") + rank_in_block - 1).drop(
        "block", "start"
    )
