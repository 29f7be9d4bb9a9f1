"""Brute-force DuckDB SQL reference implementations of the two deduplication queries, used to verify their results."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

REPEATED_PASSAGES = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    runs AS (
        SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                              ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
        FROM placed),
    judged AS (
        SELECT *, place + 20 <= n AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
        FROM runs),
    kept AS (
        SELECT * FROM judged
        QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)),
    remains AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM split LEFT JOIN remains USING (doc_id)"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE lowered AS (
        SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents),
    split AS (SELECT doc_id, regexp_extract_all(text, '{_WORD_PATTERN}') AS words FROM lowered),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed QUALIFY place + 5 <= n OR place = 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    held AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS here, b.doc_id AS there FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, there FROM reach JOIN links ON here = reached)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""
