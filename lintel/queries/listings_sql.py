"""DuckDB SQL reference implementations, used to independently validate the listing queries."""

from lintel.queries.market_sql import funnel_sql

_LISTING_RULES = {
    "beds": "beds > 0 AND beds <= 15",
    "baths": "baths > 0 AND baths <= 15",
    "price": "price_value BETWEEN 50000 AND 3000000",
    "lot": "lot_size_value > 0 AND isfinite(lot_size_value)",
    "incomplete": """isfinite(full_baths) AND isfinite(latitude) AND isfinite(longitude)
                     AND city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL""",
}

LISTING_CLEANING_FUNNEL = funnel_sql("FROM listings", _LISTING_RULES)

CLEAN_LISTINGS = f"""
    SELECT listing_id, price_value, beds, baths, full_baths, lot_size_value, latitude, longitude, city, state, zip,
           coalesce(listing_remarks, '') AS listing_remarks, coalesce(key_facts_combined, '') AS key_facts_combined,
           if(lower(is_new_construction) IN ('true', '1', 'yes'), 1, 0) AS is_new_construction,
           if(lower(is_hot) IN ('true', '1', 'yes'), 1, 0) AS is_hot
    FROM listings WHERE {" AND ".join(_LISTING_RULES.values())}"""

SPLIT_LISTINGS = f"""
    SELECT *, md5('42:' || listing_id)[:8] < 'cccccccd' AS is_train, ln(1 + price_value) AS log_price
    FROM ({CLEAN_LISTINGS})"""

TRAIN_TEST_SPLIT = f"SELECT listing_id, is_train, log_price FROM ({SPLIT_LISTINGS})"

IMPUTED_LISTINGS = f"""
    WITH extras AS (
        SELECT listing_id, if(isfinite(year_built), year_built, NULL) AS built, property_type AS kind
        FROM listings SEMI JOIN ({CLEAN_LISTINGS}) USING (listing_id)),
    commonest AS (SELECT kind FROM extras WHERE kind IS NOT NULL GROUP BY kind ORDER BY count(*) DESC, kind LIMIT 1)
    SELECT listing_id, coalesce(built, (SELECT median(built) FROM extras)) AS year_built,
           coalesce(kind, (FROM commonest), '') AS property_type
    FROM extras"""

PRICE_TIERS = f"""
    SELECT *, CASE WHEN price_value <= cut_low THEN 1 WHEN price_value <= cut_high THEN 2
                   WHEN price_value > cut_high THEN 3 END AS price_tier
    FROM (SELECT listing_id, price_value, is_train,
                 quantile_cont(price_value, 1 / 3) FILTER (is_train) OVER () AS cut_low,
                 quantile_cont(price_value, 2 / 3) FILTER (is_train) OVER () AS cut_high
          FROM ({SPLIT_LISTINGS}))"""

TOP_CITIES = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, city)::INT AS position, city, count(*) AS n_listings
    FROM ({CLEAN_LISTINGS}) GROUP BY city QUALIFY position <= 10"""

LISTING_SUMMARY = f"""
    SELECT count(*) AS n_listings, avg(price_value) AS mean_price, median(price_value) AS median_price,
           min(price_value) AS min_price, max(price_value) AS max_price,
           count(*) FILTER (is_hot = 1) AS n_hot, count(*) FILTER (is_hot = 0) AS n_not_hot,
           count(*) FILTER (is_new_construction = 1) AS n_new, count(*) FILTER (is_new_construction = 0) AS n_not_new
    FROM ({CLEAN_LISTINGS})"""

PRICE_DENSITY = f"""
    WITH prices AS (
        SELECT v, min(v) OVER () AS lo, max(v) OVER () AS hi, stddev_samp(v) OVER () * pow(count(*) OVER (), -0.2) AS h
        FROM (SELECT log10(price_value) AS v FROM ({CLEAN_LISTINGS}))),
    points AS (
        SELECT *, lo + (hi - lo) * (point_no - 1) / 199 AS log10_price
        FROM (SELECT *, unnest(range(1, 201))::INT AS point_no FROM prices WHERE lo < hi))
    SELECT point_no, log10_price, avg(exp(-pow((log10_price - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM points GROUP BY point_no, log10_price"""
