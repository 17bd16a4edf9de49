"""Equivalent DuckDB SQL queries for the ``dashboard`` plans."""

from motivemap.plans.dataset_sql import DETAILS, LABELS, MAPPED, POSITIONED
from motivemap.plans.popularity_sql import TOP_APPS_PER_DRIVER

STATISTICS = f"""
WITH p AS ({POSITIONED}),
counts AS (
    SELECT 'total_apps' AS section, 'ALL' AS label, 0 AS place, count(*) AS n_apps FROM p
    UNION ALL SELECT 'visualized_apps', 'ALL', 0, count(embedding_x) FROM p
    UNION ALL SELECT 'class_distribution', psychographic_class, 0, count(*) FROM p GROUP BY 2
    UNION ALL SELECT 'driver_distribution', motivational_driver, 0, count(*) FROM p GROUP BY 2
)
SELECT * FROM counts UNION ALL BY NAME
SELECT 'top_apps' AS section, motivational_driver AS label, place, title, genre, real_installs
FROM ({TOP_APPS_PER_DRIVER})
"""

MAP_FEED = f"""
SELECT original_id, title, genre, real_installs, reviews, score, {LABELS}, {DETAILS},
       embedding_x, embedding_y
FROM ({MAPPED})
"""

APP_COORDINATES = (
    f"SELECT seq, original_id, title, embedding_x, embedding_y FROM ({POSITIONED})"
)

KPI_COUNTS = f"""
SELECT card, count(seq) AS n_apps, format('{{:,}}', n_apps) AS display
FROM unnest(['total', 'visualized', 'Achievement', 'Connection', 'Escape', 'Growth']) cards (card)
LEFT JOIN ({POSITIONED})
  ON card IN ('total', motivational_driver) OR card = 'visualized' AND embedding_x IS NOT NULL
GROUP BY card
"""

SCATTER_POINTS = f"""
SELECT seq, embedding_x, embedding_y,
       CASE motivational_driver WHEN 'Achievement' THEN '#00f2fe' WHEN 'Connection' THEN '#ff007f'
            WHEN 'Escape' THEN '#ff9f43' WHEN 'Growth' THEN '#00ff87' ELSE '#9ca3af' END AS colour,
       format('<b>{{}}</b><br>Genre: {{}}<br>Installs: {{}}<br>Driver: {{}}',
           coalesce(title, 'null'),
              coalesce(genre, 'null'), coalesce(real_installs, 'null'), motivational_driver)
           AS hover_text
FROM ({MAPPED})
"""
