"""Equivalent DuckDB SQL queries for the ``audit`` plans."""

from motivemap.plans.dataset_sql import CLASSIFIED, DRIVERS, LABELS

MATCHES = """
    coalesce(llm_psychographic = psychographic_class AND llm_driver = motivational_driver, false)
"""

_SPACE = r"[ \t\n\v\f\r]+"
# Unlike strict JSON parsers, DuckDB accepts trailing commas and any spelling of NaN and Infinity.
_OUTSIDE_STRINGS = (
    r"""regexp_replace(window_text, '"(?:[^"\\]|\\.)*"|NaN|Infinity', '0', 'g')"""
)
_LAST_VALUE = """
    CASE WHEN count(*) FILTER (key = '{0}') = 0 THEN ''
         WHEN arg_max(type, id) FILTER (key = '{0}') = 'VARCHAR'
         THEN arg_max(value ->> '$', id) FILTER (key = '{0}') END AS {0}
"""

VERDICTS = rf"""
WITH texts AS (
    SELECT reply_id, original_id,
           regexp_replace(coalesce(response, ''), '^{_SPACE}|{_SPACE}$', '', 'g') AS text,
           regexp_extract(text, '(?s)\{{.*\}}') AS window_text,
           json_valid(window_text)
               AND NOT regexp_matches({_OUTSIDE_STRINGS}, '(?i),\s*[\]}}]|nan|inf') AS is_json
    FROM judge_replies
),
decoded AS (
    SELECT reply_id, {_LAST_VALUE.format("psychographic")},
           {_LAST_VALUE.format("motivational_driver")}, {_LAST_VALUE.format("reasoning")}
    FROM (SELECT reply_id, if(is_json, window_text, '{{}}') AS object FROM texts)
    LEFT JOIN json_each(object) ON true GROUP BY reply_id
)
SELECT reply_id, original_id,
       CASE WHEN NOT contains(text, '{{') OR NOT contains(text, '}}') THEN 'unparseable'
            WHEN NOT is_json OR psychographic IS NULL THEN 'invalid' ELSE 'parsed' END AS status,
       if(status = 'parsed', upper(replace(psychographic, chr(223), 'ss')), 'ERROR')
           AS llm_psychographic,
       if(status = 'parsed', motivational_driver, 'ERROR') AS llm_driver,
       CASE WHEN status = 'unparseable' THEN 'Unparseable response: ' || left(text, 100)
            WHEN NOT is_json THEN 'Exception: invalid JSON'
            WHEN psychographic IS NULL THEN 'Exception: bad verdict'
            ELSE reasoning END AS llm_reasoning
FROM texts JOIN decoded USING (reply_id)
"""

_LATEST_VERDICTS = f"FROM ({VERDICTS}) QUALIFY reply_id = max(reply_id) OVER (PARTITION BY original_id)"
_WITH_VERDICT = f"""
    SELECT c.*, v.* EXCLUDE (original_id)
    FROM ({CLASSIFIED}) c LEFT JOIN ({_LATEST_VERDICTS}) v
      ON c.original_id IS NOT DISTINCT FROM v.original_id
"""
_HEAD_RANK = "row_number() OVER (PARTITION BY motivational_driver ORDER BY seq)::INT"

HEAD_SAMPLE = f"""
SELECT seq, original_id, title, genre, {LABELS}, {_HEAD_RANK} AS place
FROM ({CLASSIFIED}) QUALIFY place <= 50
"""

RANDOM_SAMPLE = f"""
SELECT seq, original_id, motivational_driver,
       row_number() OVER (stratum ORDER BY md5(coalesce(original_id, '') || '42'), seq)::INT
           AS place,
       count(*) OVER stratum / least(count(*) OVER stratum, 50) AS weight
FROM ({CLASSIFIED}) WINDOW stratum AS (PARTITION BY motivational_driver) QUALIFY place <= 50
"""

AUDIT_LOG = f"""
SELECT original_id, title, genre, {LABELS},
       if(status IS NULL, 'ERROR', v.llm_psychographic) AS llm_psychographic,
       if(status IS NULL, 'ERROR', v.llm_driver) AS llm_driver,
       if(status IS NULL, 'Unparseable response: ', v.llm_reasoning) AS llm_reasoning,
       {MATCHES}::INT AS audit_matched
FROM ({_WITH_VERDICT}) v QUALIFY {_HEAD_RANK} <= 50
"""

AGREEMENT_RATES = f"""
SELECT coalesce(s.motivational_driver, 'ALL') AS motivational_driver, count(*) AS n_audited,
       count(*) FILTER (matches) AS n_matched,
       count(*) FILTER (status IS DISTINCT FROM 'parsed') AS n_errors,
       100 * n_matched / nullif(n_audited, 0) AS agreement_percent
FROM (SELECT *, {MATCHES} AS matches FROM ({_WITH_VERDICT}) QUALIFY {_HEAD_RANK} <= 50) s
GROUP BY ROLLUP (s.motivational_driver)
"""

CONFUSION_MATRIX = f"""
SELECT *, n_apps / sum(n_apps) OVER (PARTITION BY rule_driver) AS row_share
FROM (
    SELECT motivational_driver AS rule_driver,
           CASE WHEN status != 'parsed' THEN 'ERROR' WHEN llm_driver IN {DRIVERS} THEN llm_driver
                ELSE 'OTHER' END AS judge_driver,
           count(*) AS n_apps
    FROM ({_WITH_VERDICT}) WHERE status IS NOT NULL GROUP BY 1, 2
)
"""

METHOD_AGREEMENT = f"""
SELECT classification_method, count(*) AS n_apps, count(*) FILTER (status = 'parsed') AS n_judged,
       count(*) FILTER ({MATCHES}) AS n_matched, n_matched / nullif(n_judged, 0) AS agreement,
       sqrt(agreement * (1 - agreement) / n_judged) AS standard_error,
       (1 - agreement) * n_apps AS expected_disputed
FROM ({_WITH_VERDICT}) GROUP BY 1
"""

CONSENSUS = f"""
WITH votes AS (
    SELECT *, llm_driver != lag(llm_driver) OVER (PARTITION BY original_id ORDER BY reply_id)
               AS flips,
           count(*) OVER (PARTITION BY original_id, llm_driver) AS support
    FROM ({VERDICTS}) WHERE llm_driver IN {DRIVERS}
)
SELECT r.original_id, count(*) AS n_replies, count(llm_driver) AS n_votes,
       first(llm_driver ORDER BY support DESC NULLS LAST, reply_id DESC) AS consensus_driver,
       coalesce(max(support), 0) AS n_agreeing, count(*) FILTER (flips) AS n_flips
FROM judge_replies r LEFT JOIN votes USING (reply_id) GROUP BY 1
"""

DISPUTED_GENRES = f"""
WITH votes AS (
    SELECT *, count(*) OVER (PARTITION BY genre, llm_driver) AS support FROM ({_WITH_VERDICT})
    WHERE classification_method = 'deterministic_genre' AND llm_driver IN {DRIVERS}
)
SELECT genre, motivational_driver AS rule_driver, count(*) AS n_judged,
       count(*) FILTER (llm_driver = motivational_driver) AS n_agreed,
       first(llm_driver ORDER BY support DESC, llm_driver) AS judge_driver,
       max(support) AS n_judge_driver,
       n_judged >= 10 AND judge_driver != rule_driver AND n_judge_driver > n_judged / 2 AS disputed
FROM votes GROUP BY 1, 2
"""
