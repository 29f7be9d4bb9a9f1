"""Validation and cleaning of listings, filtering out rows too incomplete or implausible to model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.functions.draws import is_training
from lintel.functions.parsing import is_finite, parse_flag
from lintel.operators.rules import Rules, compute_rule_funnel, passes_all_rules
from lintel.sources.schemas import FLAG_COLUMNS, LISTINGS, TEXT_COLUMNS

MAX_ROOMS = 15.0
PRICE_RANGE = (50_000.0, 3_000_000.0)


def build_listing_rules(listings: DataFrame) -> Rules:
    """Build the validation rules, skipping optional columns that are missing from `listings`."""
    require_columns(listings, LISTINGS.required, "cleaning listings")
    available_cols = set(listings.columns)
    beds = F.col("beds")
    baths = F.col("baths")
    lot_size = F.col("lot_size_value")
    completeness_rules = {
        name: is_finite(F.col(name))
        for name in ("full_baths", "latitude", "longitude")
        if name in available_cols
    }
    completeness_rules |= {
        name: F.isnotnull(name)
        for name in ("city", "state", "zip")
        if name in available_cols
    }
    return {
        "beds": (beds > 0) & (beds <= MAX_ROOMS),
        "baths": (baths > 0) & (baths <= MAX_ROOMS),
        "price": F.col("price_value").between(*PRICE_RANGE),
        "lot": (lot_size > 0) & is_finite(lot_size),
        "incomplete": passes_all_rules(completeness_rules),
    }


def normalize_homes(homes: DataFrame) -> DataFrame:
    """Convert flags to 0 or 1 and null text to empty strings. Applies to both listings and requests."""
    parsed_flags = {
        name: parse_flag(F.col(name)) for name in FLAG_COLUMNS if name in homes.columns
    }
    return homes.withColumns(
        parsed_flags | {name: F.coalesce(name, F.lit("")) for name in TEXT_COLUMNS}
    )


def clean_listings(listings: DataFrame) -> DataFrame:
    """Filter to valid listings and normalise them. Extra columns pass through, except the unused `url`."""
    return normalize_homes(
        listings.filter(passes_all_rules(build_listing_rules(listings)))
    ).drop("url")


def compute_listing_funnel(listings: DataFrame) -> DataFrame:
    """Count the listings removed by each validation rule."""
    return compute_rule_funnel(listings, build_listing_rules(listings))


def with_train_test_split(listings: DataFrame) -> DataFrame:
    """Add `is_train`, which depends only on `listing_id`, and the training target `log_price`."""
    return listings.withColumns(
        {
            "is_train": is_training(F.col("listing_id")),
            "log_price": F.log1p("price_value"),
        }
    )
