"""DuckDB equivalents of the jobs in ``queries`` that can be fully expressed in SQL."""

EXACT_COPIES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
),
groups AS (
    SELECT *,
           first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM digests
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM groups
"""

QUALITY_VERDICTS = r"""
WITH pages AS (
    SELECT doc_id, source, coalesce(text, '') AS body, md5(coalesce(text, '')) AS content,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pages
),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS triple
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (
            FROM windows WHERE triple IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
        )
    )
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_replace(lower(array_to_string(parts, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (
        SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS parts
        FROM (SELECT doc_id, source, content, unnest(split(body, chr(10))) AS line FROM pages)
    )
    WHERE len(parts) > 0
),
judged AS (
    SELECT *, holders > 10 OR holders >= 3 AND holders > 0.3::DOUBLE * on_host AS removed
    FROM (
        SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normalised) AS holders,
               count(DISTINCT content) OVER (PARTITION BY source) AS on_host
        FROM lines
    )
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           sum(len(parts)) FILTER (NOT removed) AS n_kept_words
    FROM judged GROUP BY doc_id
),
measures AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(n_kept_words, 0)::BIGINT AS n_kept_words
    FROM pages LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND n_kept_words >= 0.4::DOUBLE * n_words AS kept,
       n_removed_lines, n_kept_words
FROM measures
"""
