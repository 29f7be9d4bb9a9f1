"""DuckDB SQL reference implementations, used to independently validate the feature queries."""

from lintel.features.assembly import FEATURES
from lintel.functions.signals import FLAG_KEYWORDS, SCORE_KEYWORDS
from lintel.queries.listings_sql import CLEAN_LISTINGS, SPLIT_LISTINGS
from lintel.queries.market_sql import WHITESPACE_PATTERN, enriched_sql

PLAIN_FEATURES = [name for name in FEATURES if not name.startswith(("geo_", "nlp_"))]

_TEXT_SQL = "lower(concat(listing_remarks, ' ', key_facts_combined))"
_FACTS_SQL = "lower(key_facts_combined)"


def _keyword_count_sql(keywords: tuple[str, ...]) -> str:
    return " + ".join(
        f"contains({_TEXT_SQL}, '{keyword}')::INT" for keyword in keywords
    )


KEYWORD_COLUMNS = ", ".join(
    [
        f"{_keyword_count_sql(keywords)} AS {name}"
        for name, keywords in SCORE_KEYWORDS.items()
    ]
    + [
        f"least(1, {_keyword_count_sql(keywords)}) AS {name}"
        for name, keywords in FLAG_KEYWORDS.items()
    ]
)

FEE_COLUMN = rf"""
    coalesce(try_cast(replace(coalesce(
        nullif(regexp_extract({_FACTS_SQL}, 'hoa[^$]{{0,40}}\${WHITESPACE_PATTERN}*([0-9,]+)', 1), ''),
        regexp_extract({_FACTS_SQL}, 'hoa{WHITESPACE_PATTERN}*[:-]{WHITESPACE_PATTERN}*([0-9,]+)', 1)), ',', '') AS DOUBLE), 0) AS hoa_value"""

LOT_COLUMN = rf"""
    lot_size_value * if(
        regexp_matches({_FACTS_SQL}, '(^|[^\pL\pN_])acres?($|[^\pL\pN_])')
        AND NOT regexp_matches({_FACTS_SQL}, '(sq\.?{WHITESPACE_PATTERN}*ft|square{WHITESPACE_PATTERN}*feet)($|[^\pL\pN_])'), 43560, 1)
    AS lot_size_sqft"""

_ROOM_COLUMNS = """
    baths / beds AS bath_bed_ratio, beds + baths AS total_rooms, total_rooms / lot_size_sqft AS room_density_score"""


def _with_sentiment_sql(source_sql: str, key: str) -> str:
    return rf"""
        WITH toned AS ({source_sql}),
        tokens AS (
            SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT {key}, regexp_extract_all(lower(listing_remarks), '\pL+') AS words FROM toned)),
        context AS (
            SELECT {key}, kind, weight, lag(kind) OVER w AS kind_1, lag(weight) OVER w AS weight_1,
                   lag(kind, 2) OVER w AS kind_2, lag(weight, 2) OVER w AS weight_2
            FROM tokens LEFT JOIN sentiment_lexicon USING (word) WINDOW w AS (PARTITION BY {key} ORDER BY place)),
        tones AS (
            SELECT {key}, avg(
                if(kind_1 = 'intensifier', greatest(-1, least(1, weight * weight_1)), weight)
                * CASE WHEN kind_1 = 'negation' THEN weight_1
                       WHEN kind_1 = 'intensifier' AND kind_2 = 'negation' THEN weight_2 ELSE 1 END) AS tone
            FROM context WHERE kind = 'polar' GROUP BY {key})
        SELECT toned.*, coalesce(tone, 0) AS sentiment_score FROM toned LEFT JOIN tones USING ({key})"""


def _with_target_encodings_sql(source_sql: str) -> str:
    prior = "(SELECT avg(log_price) FROM training)"
    weight = "(1 / (1 + exp(-(count(*) - 20) / 10)))"
    encoding_expr = f"{weight} * avg(log_price) + (1 - {weight}) * {prior} AS code"
    return f"""
        WITH training AS (FROM ({SPLIT_LISTINGS}) WHERE is_train)
        SELECT home.*, coalesce(c.code, {prior}) AS city_te, coalesce(s.code, {prior}) AS state_te
        FROM ({source_sql}) home
        LEFT JOIN (SELECT city, {encoding_expr} FROM training GROUP BY city) c USING (city)
        LEFT JOIN (SELECT state, {encoding_expr} FROM training GROUP BY state) s USING (state)"""


def plain_features_sql(source_sql: str, key: str) -> str:
    """Build SQL that adds all unscaled base features to the cleaned homes in `source_sql`."""
    row_features_sql = f"SELECT *, {KEYWORD_COLUMNS}, {FEE_COLUMN}, {LOT_COLUMN}, {_ROOM_COLUMNS} FROM ({source_sql})"
    return enriched_sql(
        _with_target_encodings_sql(_with_sentiment_sql(row_features_sql, key))
    )


KEYWORD_SIGNALS = f"SELECT listing_id, {KEYWORD_COLUMNS} FROM listings"
HOA_FEES = f"SELECT listing_id, {FEE_COLUMN} FROM listings"
LOT_AND_ROOM_FEATURES = (
    f"SELECT listing_id, {LOT_COLUMN}, {_ROOM_COLUMNS} FROM ({CLEAN_LISTINGS})"
)
REMARK_SENTIMENT = f"SELECT listing_id, sentiment_score FROM ({_with_sentiment_sql('FROM listings', 'listing_id')})"
LOCATION_ENCODING = f"SELECT listing_id, city, state, city_te, state_te FROM ({_with_target_encodings_sql(CLEAN_LISTINGS)})"

_TERM_COUNTS = rf"""
    WITH tokens AS (
        SELECT listing_id, is_train, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, regexp_extract_all({_TEXT_SQL}, '[\pL\pN_]{{2,}}') AS words FROM ({SPLIT_LISTINGS}))),
    kept AS (
        SELECT listing_id, is_train,
               [word, word || ' ' || lead(word) OVER (PARTITION BY listing_id ORDER BY place)] AS two
        FROM tokens ANTI JOIN stop_words USING (word))
    SELECT *, count(*) AS n FROM (SELECT listing_id, is_train, unnest(two) AS term FROM kept)
    WHERE term IS NOT NULL GROUP BY ALL"""

TEXT_VOCABULARY = f"""
    SELECT term, sum(n)::BIGINT AS term_count, count(*) AS doc_count,
           ln((1 + (SELECT count(*) FROM ({SPLIT_LISTINGS}) WHERE is_train)) / (1 + count(*))) + 1 AS idf
    FROM ({_TERM_COUNTS}) WHERE is_train GROUP BY term HAVING doc_count >= 2 ORDER BY term_count DESC, term LIMIT 100"""

TEXT_TERM_WEIGHTS = f"""
    SELECT listing_id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY listing_id)) AS weight
    FROM ({_TERM_COUNTS}) JOIN ({TEXT_VOCABULARY}) USING (term)"""


def _scale_features_sql(
    source_sql: str,
    column_mapping: dict[str, str],
    center_template: str,
    scale_template: str,
) -> str:
    columns = ", ".join(
        f"""coalesce(({input_col} - (SELECT {center_template.format(input_col)} FROM source WHERE is_train))
                / (SELECT coalesce(nullif({scale_template.format(input_col)}, 0), 1) FROM source WHERE is_train), 0) AS {output_col}"""
        for input_col, output_col in column_mapping.items()
    )
    return f"WITH source AS MATERIALIZED ({source_sql}) SELECT listing_id, is_train, {columns} FROM source"


ROBUST_SCALED_FEATURES = _scale_features_sql(
    plain_features_sql(SPLIT_LISTINGS, "listing_id"),
    {name: f"{name}_rs" for name in PLAIN_FEATURES},
    "median({0})",
    "quantile_cont({0}, 0.75) - quantile_cont({0}, 0.25)",
)

STANDARD_SCALED_FEATURES = _scale_features_sql(
    ROBUST_SCALED_FEATURES,
    {f"{name}_rs": f"{name}_z" for name in PLAIN_FEATURES},
    "avg({0})",
    "stddev_pop({0})",
)

LISTING_HISTOGRAMS = f"""
    WITH signals AS (SELECT price_value, {KEYWORD_COLUMNS}, {FEE_COLUMN} FROM ({CLEAN_LISTINGS})),
    measured AS (
        SELECT 'price' AS measure, 60 AS k, price_value AS x FROM signals
        UNION ALL SELECT 'log10_price', 60, log10(price_value) FROM signals
        UNION ALL SELECT 'luxury_score', 30, luxury_score FROM signals
        UNION ALL SELECT 'hoa_value', 40, hoa_value FROM signals WHERE hoa_value > 0),
    axes AS (SELECT measure, k, min(x) AS lo, max(x) AS hi FROM measured GROUP BY ALL),
    placed AS (
        SELECT measure, x, if(lo = hi, 1, least(k, floor(k * (x - lo) / (hi - lo)) + 1)) AS bin
        FROM measured JOIN axes USING (measure, k))
    SELECT bins.measure, bins.bin, lo + (hi - lo) * (bins.bin - 1) / k AS bin_start,
           lo + (hi - lo) * bins.bin / k AS bin_end, count(x) AS n_listings
    FROM (SELECT *, unnest(range(1, k + 1))::INT AS bin FROM axes) bins LEFT JOIN placed USING (measure, bin)
    GROUP BY ALL"""
