"""Stateless row-level features, derived only from a home's own columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions import signals
from lintel.functions.text import listing_text

Keywords = Mapping[str, Sequence[str]]


def full_text() -> Column:
    """Concatenate the listing remarks and key facts into one lowercase string."""
    return listing_text(F.col("listing_remarks"), F.col("key_facts_combined"))


def with_keyword_signals(
    df: DataFrame,
    scores: Keywords = signals.SCORE_KEYWORDS,
    flags: Keywords = signals.FLAG_KEYWORDS,
) -> DataFrame:
    """Add one column per keyword list: a match count for `scores` and a 0/1 indicator for `flags`."""
    text = F.col("_text")
    columns = {
        name: signals.keyword_score(text, keywords) for name, keywords in scores.items()
    }
    columns |= {
        name: signals.keyword_flag(text, keywords) for name, keywords in flags.items()
    }
    return df.withColumn("_text", full_text()).withColumns(columns).drop("_text")


def with_association_fee(df: DataFrame) -> DataFrame:
    """Add `hoa_value`, extracted from the key facts only."""
    return df.withColumn(
        "hoa_value", signals.extract_hoa_fee(F.lower("key_facts_combined"))
    )


def with_lot_and_rooms(df: DataFrame, max_acres: float | None = None) -> DataFrame:
    """Add lot size in square feet, bath-to-bed ratio, total rooms and rooms per square foot of lot."""
    lot_sqft = signals.lot_square_feet(
        F.col("lot_size_value"), F.lower("key_facts_combined"), max_acres
    )
    beds, baths = F.col("beds"), F.col("baths")
    features_df = df.withColumns(
        {
            "lot_size_sqft": lot_sqft,
            "bath_bed_ratio": signals.safe_ratio(baths, beds),
            "total_rooms": beds + baths,
        }
    )
    return features_df.withColumn(
        "room_density_score",
        signals.safe_ratio(F.col("total_rooms"), F.col("lot_size_sqft")),
    )


def with_row_features(df: DataFrame) -> DataFrame:
    """Add all row-level features in one projection, with no shuffle."""
    return with_lot_and_rooms(with_association_fee(with_keyword_signals(df)))
