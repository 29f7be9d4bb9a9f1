"""Deterministic hash-based sampling on ids, stable across task retries and independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

# 80% of the unsigned 32-bit range.
TRAIN_SPLIT_THRESHOLD = 0xCCCCCCCD


def split_hash(listing_id: Column) -> Column:
    """Return the deterministic 32-bit hash that assigns a listing to its train/test split and fold."""
    digest = F.md5(F.concat(F.lit(f"{SEED}:"), listing_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_training(listing_id: Column) -> Column:
    """Return true for about 80% of ids; the rest are held out for testing."""
    return split_hash(listing_id) < TRAIN_SPLIT_THRESHOLD


def random_sort_key(salt: str, *keys: str | Column) -> Column:
    """Return a uniform 64-bit hash per key. Hashes with different salts are independent of each other and the split."""
    return F.xxhash64(F.lit(f"{SEED}:{salt}"), *keys)
