"""DuckDB reference queries for ``attention``."""

from motivemap.plans.dataset_sql import CLASSIFIED
from motivemap.plans.releases_sql import DRIVER_PERIODS

TIMED_LOGS = f"""
SELECT log_id, user_id, original_id, make_timestamp(epoch_us(started_at))::DATE AS usage_date,
       active_seconds, coalesce(psychographic_class, 'Unknown') AS psychographic_class,
       coalesce(motivational_driver, 'Unknown') AS motivational_driver, started_at
FROM (SELECT DISTINCT * FROM usage_logs) LEFT JOIN ({CLASSIFIED}) USING (original_id)
WHERE started_at IS NOT NULL AND active_seconds BETWEEN 0 AND 86400
"""

LABELLED_LOGS = f"SELECT * EXCLUDE (started_at) FROM ({TIMED_LOGS})"

ATTENTION_SHARES = f"""
WITH totals AS (
    SELECT motivational_driver, coalesce(n, 0) AS n_apps,
           coalesce(seconds, 0)::BIGINT AS total_seconds
    FROM (SELECT motivational_driver, count(*) AS n FROM ({CLASSIFIED}) GROUP BY 1)
    FULL JOIN (
        SELECT motivational_driver, sum(active_seconds) AS seconds FROM ({LABELLED_LOGS}) GROUP BY 1
    ) USING (motivational_driver)
)
SELECT *, n_apps / nullif(sum(n_apps) OVER (), 0) AS catalog_share,
       total_seconds / nullif(sum(total_seconds) OVER (), 0) AS time_share,
       time_share / nullif(catalog_share, 0) AS attention_ratio
FROM totals
"""

DAILY_ATTENTION = f"""
WITH days AS (
    SELECT usage_date, motivational_driver, sum(active_seconds)::BIGINT AS total_seconds,
           count(DISTINCT user_id) AS n_users
    FROM ({LABELLED_LOGS}) GROUP BY 1, 2
)
SELECT *, total_seconds / nullif(sum(total_seconds) OVER (PARTITION BY usage_date), 0) AS day_share,
       sum(total_seconds) OVER (
           PARTITION BY motivational_driver ORDER BY usage_date RANGE INTERVAL 6 DAYS PRECEDING
       ) / nullif(sum(total_seconds) OVER (ORDER BY usage_date RANGE INTERVAL 6 DAYS PRECEDING), 0)
           AS week_share
FROM days
"""

USER_PROFILES = f"""
WITH logs AS (
    SELECT *, sum(active_seconds) OVER (PARTITION BY user_id, motivational_driver) AS driver_seconds
    FROM ({LABELLED_LOGS}) WHERE user_id IS NOT NULL AND motivational_driver != 'Unknown'
)
SELECT user_id, sum(active_seconds)::BIGINT AS total_seconds, count(DISTINCT original_id) AS n_apps,
       count(DISTINCT usage_date)::INT AS n_days,
       sum(if(psychographic_class = 'HEDONIC', active_seconds, 0)) / nullif(total_seconds, 0)
           AS hedonic_share,
       first(motivational_driver ORDER BY driver_seconds DESC, motivational_driver) AS top_driver
FROM logs GROUP BY 1
"""

RESTATED_ATTENTION = f"""
WITH periods AS ({DRIVER_PERIODS})
SELECT usage_date, coalesce(past.label, 'Unknown') AS label_then,
       coalesce(latest.label, 'Unknown') AS label_now, count(*) AS n_logs,
       count(DISTINCT logs.original_id) AS n_apps, sum(active_seconds)::BIGINT AS total_seconds
FROM ({TIMED_LOGS}) logs
LEFT JOIN periods past ON past.original_id = logs.original_id
    AND coalesce(past.valid_from, '-infinity') <= started_at
    AND started_at < coalesce(past.valid_to, 'infinity')
LEFT JOIN (FROM periods WHERE valid_to IS NULL) latest ON latest.original_id = logs.original_id
GROUP BY 1, 2, 3
"""

SESSIONS = f"""
WITH spells AS (
    SELECT *, started_at + to_seconds(active_seconds) AS ended_at
    FROM ({TIMED_LOGS}) WHERE user_id IS NOT NULL
),
marked AS (
    SELECT *, lag(motivational_driver) OVER in_order AS previous_driver,
           coalesce(started_at > to_seconds(1800) + max(ended_at) OVER (
               in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM spells WINDOW in_order AS (PARTITION BY user_id ORDER BY started_at, log_id)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY started_at, log_id) AS number
    FROM marked
)
SELECT user_id, max(log_id) FILTER (opens) AS first_log_id, min(started_at) AS session_start,
       max(ended_at) AS session_end, count(*) AS n_logs,
       sum(active_seconds)::BIGINT AS total_seconds,
       max(motivational_driver) FILTER (opens) AS opening_driver,
       first(motivational_driver ORDER BY spent DESC, motivational_driver) AS top_driver,
       count(*) FILTER (NOT opens AND previous_driver != motivational_driver) AS n_switches
FROM (
    SELECT *, sum(active_seconds) OVER (PARTITION BY user_id, number, motivational_driver) AS spent
    FROM numbered
)
GROUP BY user_id, number
"""
