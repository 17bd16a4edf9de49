"""DuckDB reference SQL for the output of the ``monitors`` jobs once all input is processed."""

from motivemap.plans.attention_sql import TIMED_LOGS
from motivemap.plans.audit_sql import MATCHES, VERDICTS
from motivemap.plans.dataset_sql import CLASSIFIED

DAILY_AGREEMENT = f"""
SELECT make_timestamp(epoch_us(replied_at))::DATE AS reply_date, motivational_driver,
       count(*) AS n_replies, count(*) FILTER (status != 'parsed') AS n_errors,
       count(*) FILTER ({MATCHES}) AS n_matched, 100 * n_matched / n_replies AS agreement_percent
FROM judge_replies r JOIN ({VERDICTS}) v USING (reply_id)
JOIN ({CLASSIFIED}) c ON r.original_id IS NOT DISTINCT FROM c.original_id
WHERE replied_at IS NOT NULL GROUP BY 1, 2
"""

HOURLY_ATTENTION = f"""
SELECT to_timestamp(floor(epoch_us(started_at) / 3600e6) * 3600) AS hour_start, motivational_driver,
       count(*) AS n_logs, sum(active_seconds)::BIGINT AS total_seconds
FROM ({TIMED_LOGS}) GROUP BY 1, 2
"""
