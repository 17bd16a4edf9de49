"""DuckDB SQL for the results of ``similarity``. Compares all pairs, so use on small data only."""

from motivemap.plans.dataset_sql import EMBEDDED, VECTORS

NEAREST_NEIGHBOURS = f"""
WITH v AS MATERIALIZED ({VECTORS})
SELECT a.call_id, a.original_id,
       row_number() OVER (
           PARTITION BY a.call_id ORDER BY list_distance(a.vector, b.vector), b.call_id
       )::INT AS place,
       b.call_id AS neighbour_call_id, b.original_id AS neighbour_id,
       list_distance(a.vector, b.vector) AS distance
FROM v a JOIN v b ON a.call_id != b.call_id QUALIFY place <= 10
"""

NEIGHBOUR_DRIVERS = f"""
WITH e AS MATERIALIZED ({EMBEDDED}),
links AS (
    SELECT a.motivational_driver, b.motivational_driver AS neighbour_driver
    FROM e a JOIN e b ON a.seq != b.seq
    QUALIFY row_number() OVER (PARTITION BY a.seq
        ORDER BY list_distance(a.vector, b.vector), b.seq) <= 10
)
SELECT motivational_driver, neighbour_driver, count(*) AS n_links,
       n_links / sum(n_links) OVER (PARTITION BY motivational_driver) AS link_share
FROM links GROUP BY 1, 2
"""

OUTLIERS = f"""
WITH e AS MATERIALIZED ({EMBEDDED}),
means AS (
    SELECT motivational_driver AS driver, i, avg(x) AS mean
    FROM (SELECT motivational_driver, unnest(vector) AS x, unnest(range(64)) AS i
    FROM e) GROUP BY 1, 2
),
centres AS (SELECT driver, list(mean ORDER BY i) AS centre FROM means GROUP BY 1)
SELECT seq, original_id, motivational_driver, other.driver AS nearest_driver,
       list_distance(vector, own.centre) AS own_distance,
       list_distance(vector, other.centre) AS nearest_distance
FROM e JOIN centres own ON own.driver = motivational_driver
JOIN centres other ON other.driver != motivational_driver
WHERE nearest_distance < own_distance
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY nearest_distance, other.driver) = 1
"""
