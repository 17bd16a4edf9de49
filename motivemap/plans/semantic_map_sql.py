"""DuckDB SQL for the results of ``semantic_map``. Compares all pairs, so use on small data only."""

from motivemap.plans.dataset_sql import MAPPED, POSITIONS, VECTORS

NEW_POSITIONS = f"""
WITH points AS MATERIALIZED (
    SELECT v.*, embedding_x AS x, embedding_y AS y, x IS NOT NULL AND y IS NOT NULL AS is_anchor
    FROM ({VECTORS}) v LEFT JOIN ({POSITIONS}) p ON v.original_id IS NOT DISTINCT FROM p.original_id
),
links AS (
    SELECT n.call_id, n.original_id, a.x, a.y, list_distance(n.vector, a.vector) AS distance
    FROM points n LEFT JOIN points a ON a.is_anchor WHERE NOT n.is_anchor
    QUALIFY row_number() OVER (PARTITION BY n.call_id ORDER BY distance, a.call_id) <= 5
)
SELECT call_id, original_id, median(x) AS embedding_x, median(y) AS embedding_y,
       min(distance) AS nearest_distance
FROM links GROUP BY 1, 2
"""

NEIGHBOUR_PRESERVATION = f"""
WITH m AS MATERIALIZED (
    SELECT seq, motivational_driver, vector, [embedding_x, embedding_y] AS spot
    FROM ({MAPPED}) c JOIN ({VECTORS}) v ON c.original_id IS NOT DISTINCT FROM v.original_id
),
links AS (
    SELECT a.seq, a.motivational_driver,
           row_number() OVER (app ORDER BY list_distance(a.spot, b.spot), b.seq) <= 10 AS kept
    FROM m a JOIN m b ON a.seq != b.seq WINDOW app AS (PARTITION BY a.seq)
    QUALIFY row_number() OVER (app ORDER BY list_distance(a.vector, b.vector), b.seq) <= 10
)
SELECT motivational_driver, count(DISTINCT seq) AS n_apps, count(*) AS n_links,
       count(*) FILTER (kept) AS n_kept, n_kept / n_links AS kept_share
FROM links GROUP BY 1
"""

REGIONS = f"""
WITH RECURSIVE m AS MATERIALIZED (
    SELECT seq, motivational_driver, embedding_x AS x, embedding_y AS y FROM ({MAPPED})
),
links AS MATERIALIZED (
    SELECT a.seq AS one, b.seq AS other FROM m a JOIN m b USING (motivational_driver)
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 1
),
reached AS (
    SELECT seq, seq AS start FROM m
    UNION SELECT other, start FROM reached JOIN links ON one = seq AND other > start
)
SELECT seq, motivational_driver, region_seq, count(*) OVER (PARTITION BY region_seq) AS region_size
FROM m JOIN (SELECT seq, min(start) AS region_seq FROM reached GROUP BY 1) USING (seq)
"""

DENSITY_TILES = f"""
WITH sized AS (SELECT *, unnest([1, 4, 16]) AS tile_size FROM ({MAPPED})),
counts AS (
    SELECT tile_size, floor(embedding_x / tile_size)::BIGINT AS tile_x,
           floor(embedding_y / tile_size)::BIGINT AS tile_y, motivational_driver,
           count(*) AS n, min(seq) AS seq
    FROM sized GROUP BY ALL
)
SELECT tile_size, tile_x, tile_y, sum(n)::BIGINT AS n_apps,
       first(motivational_driver ORDER BY n DESC, motivational_driver) AS top_driver,
       max(n) / n_apps AS top_share, min(seq) AS first_seq
FROM counts GROUP BY 1, 2, 3
"""
