"""DuckDB SQL equivalents of the market queries, used as an independent reference implementation."""

from lintel.functions.places import COVERED_STATES, STATE_NAMES
from lintel.operators.market import STATISTICS

WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"


def normalize_label_sql(expr: str) -> str:
    return f"lower(regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'))"


def _parse_number_sql(expr: str) -> str:
    pattern = r"^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$"
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"


def funnel_sql(source_sql: str, rules: dict[str, str]) -> str:
    failure_cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN {step_no}"
        for step_no, predicate in enumerate(rules.values(), 1)
    )
    steps_sql = " UNION ALL ".join(
        f"""SELECT {step_no} AS step_no, '{step}' AS step, count(*) FILTER (failed >= {step_no}) AS rows_in,
                   count(*) FILTER (failed = {step_no}) AS rows_removed, count(*) FILTER (failed > {step_no}) AS rows_left
            FROM tested"""
        for step_no, step in enumerate(rules, 1)
    )
    return f"WITH tested AS (SELECT CASE {failure_cases} ELSE {len(rules) + 1} END AS failed FROM ({source_sql})) {steps_sql}"


def _market_statistics_sql(group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, median(house_sqft) AS median_sqft, quantile_cont(house_sqft, 0.25) AS p25_sqft,
               quantile_cont(house_sqft, 0.75) AS p75_sqft, p75_sqft - p25_sqft AS sqft_range,
               median(price_per_sqft) AS median_ppsqft, count(*) AS market_n
        FROM ({CLEAN_MARKET}) GROUP BY {group_keys}"""


def join_market_stats_sql(homes_sql: str) -> str:
    """Return SQL that left-joins homes to city statistics, falling back to state statistics, then to null."""
    return f"""
        SELECT home.*, {", ".join(f"coalesce(c.{name}, s.{name})::DOUBLE AS {name}" for name in STATISTICS)},
               CASE WHEN c.market_n > 0 THEN 'city' WHEN s.market_n > 0 THEN 'state' ELSE 'global_fallback' END
                   AS sqft_join_level
        FROM ({homes_sql}) home
        LEFT JOIN ({CITY_STATS}) c ON c.state_abbr = home.state AND c.city_norm = {normalize_label_sql("home.city")}
        LEFT JOIN ({STATE_STATS}) s ON s.state_abbr = home.state"""


def enriched_sql(homes_sql: str) -> str:
    """Return `join_market_stats_sql` with null statistics imputed from the medians over all matched listings."""
    imputed_columns = ", ".join(
        f"coalesce({name}, (SELECT median({name}) FROM known)) AS {name}"
        for name in STATISTICS
    )
    return f"WITH known AS ({join_market_stats_sql('FROM listings')}) SELECT * REPLACE ({imputed_columns}) FROM ({join_market_stats_sql(homes_sql)})"


_STATE_CODE_CASES = " ".join(
    f"WHEN state IN ('{code}', '{STATE_NAMES[code]}') THEN '{code}'"
    for code in COVERED_STATES
)
_PARSED_MARKET = f"""
    SELECT *, price / house_sqft AS price_per_sqft FROM (
        SELECT CASE {_STATE_CODE_CASES} END AS state_abbr, {normalize_label_sql("city")} AS city_norm, {normalize_label_sql("status")} AS status,
               {_parse_number_sql("house_size")} AS house_sqft, {_parse_number_sql("price")} AS price
        FROM market_listings)"""
_MARKET_RULES = {
    "state": "state_abbr IS NOT NULL",
    "size": "house_sqft BETWEEN 100 AND 30000",
    "city": "city_norm IS NOT NULL",
    "price": "price BETWEEN 10000 AND 30000000",
    "price_per_sqft": "price_per_sqft BETWEEN 5 AND 10000",
    "status": "status IN ('for_sale', 'for sale', 'active', 'active under contract')",
}

CLEAN_MARKET = f"SELECT * EXCLUDE (status) FROM ({_PARSED_MARKET}) WHERE {' AND '.join(_MARKET_RULES.values())}"
MARKET_CLEANING_FUNNEL = funnel_sql(_PARSED_MARKET, _MARKET_RULES)
CITY_STATS = _market_statistics_sql("state_abbr, city_norm")
STATE_STATS = _market_statistics_sql("state_abbr")

UNMAPPED_STATES = f"""
    WITH unmapped AS (
        SELECT state FROM market_listings
        WHERE state IS NULL OR state NOT IN {(*STATE_NAMES.values(), *COVERED_STATES)})
    SELECT row_number() OVER (ORDER BY count(*) DESC, state)::INT AS position, state, count(*) AS n_rows,
           (SELECT count(*) FROM unmapped) AS total_unmapped
    FROM unmapped WHERE state IS NOT NULL GROUP BY state QUALIFY position <= 5"""

_ENRICHED = enriched_sql("FROM listings")

ENRICHED_LISTINGS = f"SELECT listing_id, city, state, {', '.join(STATISTICS)}, sqft_join_level FROM ({_ENRICHED})"

ENRICHMENT_COVERAGE = f"""
    SELECT sqft_join_level, count(listing_id) AS n_listings,
           n_listings / nullif((SELECT count(*) FROM listings), 0) AS share
    FROM (VALUES ('city'), ('state'), ('global_fallback')) levels(sqft_join_level)
    LEFT JOIN ({_ENRICHED}) USING (sqft_join_level) GROUP BY sqft_join_level"""

UNMATCHED_CITIES = f"""
    SELECT state, {normalize_label_sql("city")} AS city_norm, sqft_join_level, count(*) AS n_listings
    FROM ({_ENRICHED}) WHERE sqft_join_level != 'city' GROUP BY ALL"""

ENRICHMENT_CORRELATIONS = f"WITH enriched AS ({_ENRICHED}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS n_pairs,
               if(min({name}) < max({name}) AND min(price_value) < max(price_value),
                  corr({name}, price_value), NULL) AS r
        FROM enriched WHERE isfinite({name}) AND isfinite(price_value)"""
    for name in (*STATISTICS, "beds", "baths")
)

MEDIAN_SQFT_PROFILE = f"""
    SELECT count(x) AS n_values, round_even(avg(x), 0) AS mean_sqft, round_even(stddev_samp(x), 0) AS std_sqft,
           round_even(min(x), 0) AS min_sqft, round_even(quantile_cont(x, 0.25), 0) AS q1_sqft,
           round_even(median(x), 0) AS q2_sqft, round_even(quantile_cont(x, 0.75), 0) AS q3_sqft,
           round_even(max(x), 0) AS max_sqft
    FROM (SELECT median_sqft AS x FROM ({_ENRICHED}))"""
