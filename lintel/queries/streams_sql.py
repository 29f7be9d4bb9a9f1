"""Expected final output of the listing stream, as a DuckDB SQL batch query over the full table."""

from lintel.queries.features_sql import FEE_COLUMN, KEYWORD_COLUMNS, LOT_COLUMN
from lintel.queries.listings_sql import CLEAN_LISTINGS
from lintel.queries.market_sql import join_market_stats_sql

PREPARED_LISTINGS = f"""
    SELECT listing_id, price_value, {KEYWORD_COLUMNS}, {FEE_COLUMN}, {LOT_COLUMN}, median_sqft, median_ppsqft,
           sqft_join_level
    FROM ({join_market_stats_sql(CLEAN_LISTINGS)})"""
