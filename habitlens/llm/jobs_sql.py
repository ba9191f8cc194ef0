"""DuckDB reference queries for the corpus reports, or for those report columns that have an exact definition."""

_TEXTS_SUBQUERY = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM {_TEXTS_SUBQUERY} WINDOW copies AS (PARTITION BY text)
"""

RULE_MATCH_COUNTS = f"""
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
           ),
           lambda secret: length(secret) >= 12
       )) AS n_assign,
       len(regexp_extract_all(text, 'AKIA[A-Z0-9]{{14,}}')) AS n_access,
       len(regexp_extract_all(text, '[0-9a-f]{{16,}}')) AS n_hex
FROM {_TEXTS_SUBQUERY}
"""

NAMED_LICENSES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM {_TEXTS_SUBQUERY}
), places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onwards = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onwards = 'public' AND lead(word, 2) OVER onwards = 'license'
            THEN 'gpl'
    END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY ALL
"""
