"""DuckDB SQL for the results of ``releases``."""

from motivemap.plans.dataset_sql import CATALOG, CLASSIFIED, FIELDS, LABELS, labelled

_UPDATES = "FROM app_updates WHERE original_id IS NOT NULL AND crawled_at IS NOT NULL"

MERGED_CATALOG = f"""
WITH winners AS (
    {_UPDATES}
    QUALIFY row_number() OVER (PARTITION BY original_id
        ORDER BY crawled_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT {FIELDS}, update_id FROM winners WHERE delisted IS NOT TRUE
    UNION ALL SELECT {FIELDS}, NULL FROM ({CATALOG}) ANTI JOIN winners USING (original_id)
)
SELECT {FIELDS}, {LABELS}, update_id FROM ({labelled("FROM merged")})
"""

DRIVER_PERIODS = f"""
WITH states AS (
    SELECT original_id, crawled_at AS valid_from,
           if(delisted, 'Delisted', motivational_driver) AS label
    FROM ({labelled(_UPDATES)})
    QUALIFY row_number() OVER (PARTITION BY original_id, crawled_at ORDER BY update_id DESC) = 1
    UNION ALL SELECT original_id, NULL, motivational_driver FROM ({CLASSIFIED})
),
starts AS (
    FROM states QUALIFY label IS DISTINCT FROM
        lag(label) OVER (PARTITION BY original_id ORDER BY valid_from NULLS FIRST)
)
SELECT original_id, row_number() OVER app::INT AS period_no, label, valid_from,
       lead(valid_from) OVER app AS valid_to
FROM starts WINDOW app AS (PARTITION BY original_id ORDER BY valid_from NULLS FIRST)
"""

DRIVER_TRANSITIONS = f"""
SELECT coalesce(a.motivational_driver, 'Absent') AS old_driver,
       coalesce(b.motivational_driver, 'Absent') AS new_driver, count(*) AS n_apps,
       count(*) FILTER (a.listing != b.listing) AS n_edited
FROM (SELECT *, ({FIELDS}) AS listing FROM ({CLASSIFIED})) a
FULL JOIN (SELECT *, ({FIELDS}) AS listing FROM ({MERGED_CATALOG})) b
  ON a.original_id IS NOT DISTINCT FROM b.original_id
GROUP BY 1, 2
"""
