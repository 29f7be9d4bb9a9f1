"""DuckDB SQL equivalents of the request queries, used as an independent reference implementation."""

from lintel.queries.features_sql import PLAIN_FEATURES, plain_features_sql

_REJECTION_REASON = """
    CASE WHEN (beds BETWEEN 1 AND 15) IS NOT TRUE THEN 'beds'
         WHEN (baths BETWEEN 0.5 AND 15) IS NOT TRUE THEN 'baths'
         WHEN (full_baths BETWEEN 0 AND 15) IS NOT TRUE THEN 'full_baths'
         WHEN (lot_size_value >= 1 AND isfinite(lot_size_value)) IS NOT TRUE THEN 'lot_size_value'
         WHEN isfinite(latitude) IS NOT TRUE THEN 'latitude'
         WHEN isfinite(longitude) IS NOT TRUE THEN 'longitude'
         WHEN list_price < 0 OR NOT isfinite(list_price) THEN 'list_price' END"""

VALIDATED_REQUESTS = f"""
    SELECT request_id, count(*) AS deliveries, reason IS NULL AS accepted, reason
    FROM (SELECT request_id, {_REJECTION_REASON} AS reason FROM valuation_requests) GROUP BY request_id, reason"""

_ACCEPTED_REQUESTS = f"""
    SELECT DISTINCT * REPLACE (if(is_new_construction, 1, 0) AS is_new_construction, if(is_hot, 1, 0) AS is_hot)
    FROM valuation_requests WHERE ({_REJECTION_REASON}) IS NULL"""

REQUEST_FEATURES = f"""
    SELECT request_id, {", ".join(PLAIN_FEATURES)}, sqft_join_level
    FROM ({plain_features_sql(_ACCEPTED_REQUESTS, "request_id")})"""
