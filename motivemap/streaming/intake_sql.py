"""DuckDB reference SQL for the output of the ``intake`` jobs once all input is processed."""

from motivemap.plans.dataset_sql import CLASSIFIED, FIELDS, LABELS, labelled
from motivemap.plans.listings_sql import PARSED_LINES
from motivemap.plans.popularity_sql import TOP_APPS_PER_DRIVER

LABELLED_LINES = f"""
SELECT line_id, {FIELDS}, {LABELS} FROM ({labelled(PARSED_LINES)}) WHERE status = 'ok'
"""

DRIVER_COUNTS = f"""
SELECT {LABELS}, count(*) AS n_apps, 100 * n_apps / sum(n_apps) OVER () AS share_percent
FROM ({CLASSIFIED}) GROUP BY 1, 2
"""

TOP_APP_LISTS = f"SELECT * EXCLUDE (genre, real_installs) FROM ({TOP_APPS_PER_DRIVER})"
