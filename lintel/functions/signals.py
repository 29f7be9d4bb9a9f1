"""Feature extraction from listing text. All text inputs must be lowercase."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.text import SPACE, WORD_CHARACTER

# Each distinct keyword matched adds one point to the score.
SCORE_KEYWORDS = {
    "luxury_score": (
        "luxury",
        "penthouse",
        "marble",
        "concierge",
        "doorman",
        "white-glove",
        "white glove",
        "high-end",
        "high end",
        "designer",
        "prestigious",
        "exclusive",
        "custom-built",
        "custom built",
    ),
    "amenities_score": (
        "pool",
        "gym",
        "garage",
        "parking",
        "rooftop",
        "terrace",
        "balcony",
        "spa",
        "fireplace",
        "elevator",
        "garden",
    ),
}

# A flag is set if any of its keywords match.
FLAG_KEYWORDS = {
    "renovation_flag": (
        "renovated",
        "updated",
        "remodeled",
        "modern",
        "new kitchen",
        "upgraded",
    ),
    "view_flag": (
        "waterfront",
        "ocean view",
        "skyline",
        "river view",
        "lake view",
        "city view",
    ),
    "condition_flag": (
        "move-in ready",
        "move in ready",
        "pristine",
        "mint condition",
        "turnkey",
    ),
}

# HOA fee patterns, most reliable first: "HOA dues $450" and "HOA - 450".
FEE_PATTERNS = (
    rf"hoa[^$]{{0,40}}\${SPACE}*([0-9,]+)",
    rf"hoa{SPACE}*[:\-]{SPACE}*([0-9,]+)",
)

# Patterns for detecting the lot size unit.
ACRE_PATTERN = rf"(?<!{WORD_CHARACTER})acres?(?!{WORD_CHARACTER})"
SQUARE_FOOT_PATTERN = rf"(?:sq\.?{SPACE}*ft|square{SPACE}*feet)(?!{WORD_CHARACTER})"
SQUARE_FEET_PER_ACRE = 43_560.0


def _keyword_matches(text: Column, keywords: Sequence[str]) -> Column:
    # Searching the UTF-8 bytes is faster than searching the string and gives the same matches.
    encoded = text.cast("binary")
    return F.array(
        *[
            F.contains(encoded, F.lit(keyword.encode()))
            for keyword in dict.fromkeys(keywords)
        ]
    )


def keyword_score(text: Column, keywords: Sequence[str]) -> Column:
    """Count the distinct keywords that occur as substrings, ignoring word boundaries."""
    return F.size(F.array_remove(_keyword_matches(text, keywords), False))


def keyword_flag(text: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if any keyword occurs as a substring, else 0."""
    return F.array_contains(_keyword_matches(text, keywords), True).cast("int")


def extract_hoa_fee(facts: Column) -> Column:
    """Extract the homeowners' association fee in whole dollars, ignoring the billing period. Defaults to 0."""
    amount = F.coalesce(
        *[
            F.nullif(F.regexp_extract(facts, pattern, 1), F.lit(""))
            for pattern in FEE_PATTERNS
        ]
    )
    return F.coalesce(F.replace(amount, F.lit(",")).try_cast("double"), F.lit(0.0))


def lot_square_feet(
    lot_size: Column, facts: Column, max_acres: float | None = None
) -> Column:
    """Return the lot size in square feet, converting from acres if `facts` mentions acres but not square feet.

    If `max_acres` is set, larger values are assumed to be in square feet already, regardless of `facts`.
    """
    in_acres = facts.rlike(ACRE_PATTERN) & ~facts.rlike(SQUARE_FOOT_PATTERN)
    if max_acres is not None:
        in_acres &= lot_size <= max_acres
    return F.coalesce(
        F.when(in_acres, lot_size * SQUARE_FEET_PER_ACRE), lot_size, F.lit(0.0)
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, treating a zero or null denominator as 1."""
    return F.coalesce(F.try_divide(numerator, denominator), numerator)
