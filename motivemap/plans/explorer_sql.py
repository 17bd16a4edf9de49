"""DuckDB SQL for the results of ``explorer``."""

from motivemap.plans.dataset_sql import MAPPED, lowercase_sql

_MATCHES_FACETS = """
    class_facet IN ('ALL', m.psychographic_class) AND driver_facet IN ('ALL', m.motivational_driver)
"""
_FACET_COMBINATIONS = """
    SELECT class_facet,
           unnest(['ALL', 'Achievement', 'Connection', 'Escape', 'Growth']) AS driver_facet
    FROM unnest(['ALL', 'HEDONIC', 'PRAGMATIC']) classes (class_facet)
"""

FILTERED_LISTS = f"""
SELECT class_facet, driver_facet,
       row_number() OVER (PARTITION BY class_facet, driver_facet ORDER BY seq) - 1 AS point_index,
       seq, original_id
FROM ({_FACET_COMBINATIONS}) JOIN ({MAPPED}) m ON {_MATCHES_FACETS}
"""

FACET_RANGES = f"""
SELECT class_facet, driver_facet, count(seq) AS n_apps, min(embedding_x) AS min_x,
       max(embedding_x) AS max_x, min(embedding_y) AS min_y, max(embedding_y) AS max_y
FROM ({_FACET_COMBINATIONS}) LEFT JOIN ({MAPPED}) m ON {_MATCHES_FACETS} GROUP BY 1, 2
"""

CLICKED_APPS = f"""
SELECT request_id, m.seq, m.original_id, title, motivational_driver
FROM explorer_requests LEFT JOIN ({FILTERED_LISTS}) USING (class_facet, driver_facet, point_index)
LEFT JOIN ({MAPPED}) m USING (seq)
WHERE point_index IS NOT NULL
"""

_SPACE = r"[\t-\r\x{85}\pZ]+"
_SEARCHES = f"""
m AS MATERIALIZED (SELECT *, {lowercase_sql("title")} AS text FROM ({MAPPED})),
searches AS (
    SELECT *, regexp_replace({lowercase_sql("search_text")}, '^{_SPACE}|{_SPACE}$', '', 'g') AS needle
    FROM explorer_requests WHERE needle != ''
),
hits AS (
    SELECT request_id, min(seq) AS seq FROM searches JOIN m ON contains(text, needle) AND {_MATCHES_FACETS}
    GROUP BY 1
)
"""

SEARCH_HITS = f"""
WITH {_SEARCHES}
SELECT request_id, seq, original_id, title, embedding_x, embedding_y
FROM searches LEFT JOIN hits USING (request_id) LEFT JOIN m USING (seq)
"""

VIEWPORT_COUNTS = f"""
WITH {_SEARCHES},
views AS (
    SELECT request_id, seq, class_facet, driver_facet, motivational_driver AS hit_driver,
           embedding_x - 2 AS min_x, embedding_x + 2 AS max_x,
           embedding_y - 2 AS min_y, embedding_y + 2 AS max_y
    FROM searches JOIN hits USING (request_id) JOIN m USING (seq)
)
SELECT request_id, views.seq, min_x, max_x, min_y, max_y, count(*) AS n_visible,
       count(*) FILTER (motivational_driver = hit_driver) AS n_same_driver
FROM views JOIN m
  ON embedding_x BETWEEN min_x AND max_x AND embedding_y BETWEEN min_y AND max_y AND {_MATCHES_FACETS}
GROUP BY ALL
"""

APPS_IN_VIEW = f"""
WITH m AS ({MAPPED}),
hit AS (FROM m WHERE contains({lowercase_sql("title")}, 'talk') ORDER BY seq LIMIT 1)
SELECT m.seq, m.original_id, m.title, m.embedding_x, m.embedding_y, m.seq = hit.seq AS is_hit
FROM m JOIN hit ON m.embedding_x BETWEEN hit.embedding_x - 2 AND hit.embedding_x + 2
               AND m.embedding_y BETWEEN hit.embedding_y - 2 AND hit.embedding_y + 2
"""
