"""DuckDB SQL for the results of ``embedding``."""

from motivemap.plans.dataset_sql import (
    CATALOG,
    IS_USABLE,
    SEMANTIC_TEXT,
    VECTORS,
    lowercase_sql,
)

REQUEST_TEXTS = f"""
SELECT seq, original_id, {SEMANTIC_TEXT} AS semantic_text,
       min(seq) OVER (PARTITION BY semantic_text) AS request_seq
FROM ({CATALOG})
"""

APP_VECTORS = f"""
WITH calls AS (SELECT original_id, count(*) AS n FROM app_vectors GROUP BY 1)
SELECT seq, c.original_id,
       CASE WHEN n IS NULL THEN 'not_sent' WHEN call_id IS NULL THEN 'failed' ELSE 'embedded' END
           AS status,
       coalesce(n, 0) AS n_calls, call_id, embedding
FROM ({CATALOG}) c LEFT JOIN calls ON c.original_id IS NOT DISTINCT FROM calls.original_id
LEFT JOIN ({VECTORS}) v ON c.original_id IS NOT DISTINCT FROM v.original_id
"""

CALL_ERRORS = f"""
SELECT CASE WHEN coalesce(len(embedding), 0) = 0 THEN 'failed'
            WHEN len(embedding) != 64 THEN 'wrong_width'
            WHEN {IS_USABLE} THEN 'ok' ELSE 'not_finite' END AS status,
       len(embedding)::INT AS width, count(*) AS n_calls, count(DISTINCT [original_id]) AS n_ids,
       min(call_id) AS first_call_id
FROM app_vectors GROUP BY 1, 2
"""

TERM_WEIGHTS = rf"""
WITH c AS (SELECT seq, concat({lowercase_sql("title")}, ' ', {lowercase_sql("genre")}) AS text
    FROM ({CATALOG})),
terms AS (SELECT seq, unnest(regexp_extract_all(text, '[\pL\p{{Nd}}]+')) AS term FROM c),
raw AS (
    SELECT *, tf * (1 + ln((SELECT count(*) + 1
    FROM c) / (count(*) OVER (PARTITION BY term) + 1))) AS w
    FROM (SELECT seq, term, count(*)::INT AS tf FROM terms GROUP BY 1, 2)
)
SELECT seq, term, tf, w / sqrt(sum(w * w) OVER (PARTITION BY seq)) AS weight FROM raw
"""
