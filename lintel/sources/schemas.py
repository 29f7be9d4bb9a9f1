"""Input schema definitions and helpers to conform loosely typed DataFrames to them."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.errors import require_columns
from lintel.functions.literals import sql_name
from lintel.functions.parsing import parse_date, parse_number, parse_whole_number
from lintel.support.frames import with_columns_evaluated_once


@dataclass(frozen=True)
class InputSchema:
    """Column names and types of an input dataset.

    With `loose_headers`, a header is trimmed and lower-cased, with spaces as underscores, before `aliases` apply.
    """

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    loose_headers: bool = False

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    def column_for(self, header: str) -> str:
        """Return the canonical column name for a source header."""
        name = (
            header.strip().lower().replace(" ", "_") if self.loose_headers else header
        )
        return self.aliases.get(name, name)


TEXT_COLUMNS = ("listing_remarks", "key_facts_combined")
FLAG_COLUMNS = ("is_new_construction", "is_hot")

_HOME_TYPES = {
    **dict.fromkeys(
        ("beds", "baths", "full_baths", "lot_size_value", "latitude", "longitude"),
        "double",
    ),
    **dict.fromkeys(("city", "state", "zip", *TEXT_COLUMNS, *FLAG_COLUMNS), "string"),
}
_OPTIONAL_HOME_COLUMNS = ("full_baths", "zip", "is_hot")

# Extra columns in some listing sources: two descriptive attributes and the statistics from an upstream enrichment.
EXTRA_LISTING_TYPES = {
    "year_built": "double",
    "property_type": "string",
    **dict.fromkeys(
        (
            "median_sqft",
            "p25_sqft",
            "p75_sqft",
            "sqft_range",
            "median_ppsqft",
            "market_n",
        ),
        "double",
    ),
    "sqft_join_level": "string",
}

LISTING_COLUMNS = ("listing_id", "price_value", *_HOME_TYPES)

LISTINGS = InputSchema(
    "listings",
    {
        "listing_id": "bigint",
        "price_value": "double",
        **_HOME_TYPES,
        **EXTRA_LISTING_TYPES,
    },
    optional=(*_OPTIONAL_HOME_COLUMNS, *EXTRA_LISTING_TYPES),
)

# Listing portal exports may not have IDs yet, and may use the portal's own column names.
LISTING_EXPORTS = replace(
    LISTINGS,
    optional=("listing_id", *LISTINGS.optional),
    aliases={
        "fullBaths": "full_baths",
        "lotSize_value": "lot_size_value",
        "listingRemarks": "listing_remarks",
        "keyFacts_combined": "key_facts_combined",
        "isNewConstruction": "is_new_construction",
        "isHot": "is_hot",
    },
)

REQUESTS = InputSchema(
    "valuation requests",
    {
        "request_id": "bigint",
        "submitted_at": "timestamp",
        **_HOME_TYPES,
        "list_price": "double",
    },
    optional=("submitted_at", "zip", "is_hot", "list_price"),
)

MARKET = InputSchema(
    "market listings",
    {
        **dict.fromkeys(("state", "city", "zip", "status"), "string"),
        **dict.fromkeys(
            ("price", "house_sqft", "beds", "baths", "lot_acres"), "double"
        ),
        "sold_date": "date",
    },
    optional=("zip", "status", "beds", "baths", "lot_acres", "sold_date"),
    # Alternative column names used by some market feeds.
    aliases={
        "bed": "beds",
        "bath": "baths",
        "acre_lot": "lot_acres",
        "house_size": "house_sqft",
        "zip_code": "zip",
        "prev_sold_date": "sold_date",
    },
    loose_headers=True,
)

LEXICON = InputSchema(
    "the sentiment lexicon", {"word": "string", "kind": "string", "weight": "double"}
)
STOP_WORDS = InputSchema("the stop words", {"word": "string"})

_PARSERS = {"double": parse_number, "bigint": parse_whole_number, "date": parse_date}


def _cast_column(column: Column, source_type: str, target_type: str) -> Column:
    if source_type == "string" and target_type in _PARSERS:
        return _PARSERS[target_type](column)
    if source_type in ("float", "double") and target_type == "string":
        # Strip the trailing ".0" from zip codes and flags that were stored as numbers.
        return F.regexp_replace(
            F.nanvl(column, F.lit(None)).cast("string"), r"\.0\z", ""
        )
    return column.try_cast(target_type)


def conform_to_schema(df: DataFrame, schema: InputSchema) -> DataFrame:
    """Rename and cast columns to match the schema; unparseable values become null.

    If several columns map to the same name, the first is kept. Undeclared columns pass through, missing optional
    columns are not added, and a missing required column raises `MissingColumnError`.
    """
    source_columns: dict[str, str] = {}
    for header in df.columns:
        source_columns.setdefault(schema.column_for(header), header)
    if list(source_columns) != df.columns:
        df = df.selectExpr(
            *[
                f"{sql_name(header)} AS {sql_name(name)}"
                for name, header in source_columns.items()
            ]
        )
    require_columns(df, schema.required, f"reading {schema.name}")
    cast_exprs = {
        name: _cast_column(F.col(name), source_type, schema.types[name])
        for name, source_type in df.dtypes
        if schema.types.get(name, source_type) != source_type
    }
    return (
        with_columns_evaluated_once(df, **cast_exprs).selectExpr(
            *map(sql_name, source_columns)
        )
        if cast_exprs
        else df
    )
