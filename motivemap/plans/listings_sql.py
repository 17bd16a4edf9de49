"""DuckDB SQL for the results of ``listings``."""

from motivemap.plans.dataset_sql import (
    FIELDS,
    LENIENT_INSTALLS,
    STRICT_INSTALLS,
    labelled,
)

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*),'

PARSED_LINES = rf"""
WITH split AS (
    SELECT line_id,
           if(regexp_full_match(raw_line || ',', '(?:{_FIELD}){{7}}'),
              [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
               FOR x IN regexp_extract_all(raw_line || ',', '{_FIELD}', 1)], NULL) AS f
    FROM listing_lines
),
judged AS (
    SELECT *, CASE WHEN f IS NULL THEN 'malformed'
                   WHEN f[1] = 'original_id' THEN 'header'
                   WHEN NOT regexp_full_match(f[6], '-?[0-9]{{1,18}}(\.0)?')
                     OR NOT regexp_full_match(f[7], '-?[0-9]{{1,18}}(\.[0-9]+)?') THEN 'bad_number'
                   ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS ok
    FROM split
)
SELECT line_id, status, ok[1] AS original_id, ok[2] AS title, ok[3] AS genre, ok[4] AS categories,
       ok[5] AS real_installs, replace(ok[6], '.0', '')::BIGINT AS reviews, ok[7]::DOUBLE AS score
FROM judged
"""

_TEXT_METRICS = """
    count(*) FILTER ({0} = '') AS n_empty,
    count(*) FILTER (starts_with({0}, ' ') OR ends_with({0}, ' ')) AS n_padded,
    max(length({0}))::INT AS max_length
"""
SOURCE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct,
           {"NULL, NULL, NULL" if name in ("reviews", "score") else _TEXT_METRICS.format(name)}
    FROM apps
    """ for name in FIELDS.split(", "))

FIRST_LISTINGS = """
SELECT apps.*, n_rows
FROM apps JOIN (SELECT min(seq) AS seq, count(*) AS n_rows
FROM apps GROUP BY original_id) USING (seq)
"""

DUPLICATE_IDS = f"""
SELECT original_id, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT (title, genre, categories, real_installs, reviews, score)) AS n_versions,
       count(DISTINCT motivational_driver)::INT AS n_drivers
FROM ({labelled("FROM apps")}) WHERE original_id IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""

STRICT_PARSED_INSTALLS = (
    f"SELECT seq, real_installs, {STRICT_INSTALLS} AS installs FROM apps"
)
LENIENT_PARSED_INSTALLS = (
    f"SELECT seq, real_installs, {LENIENT_INSTALLS} AS installs FROM apps"
)
