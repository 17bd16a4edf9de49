"""Equivalent DuckDB SQL queries for the ``classification`` plans."""

from motivemap.plans.dataset_sql import CLASSIFIED, DETAILED, DETAILS, FIELDS, LABELS
from motivemap.sources.builtin_rules import GENRES, KEYWORDS, PROFILES

_BUILTIN_KEYWORDS = " UNION ALL ".join(
    f"SELECT unnest({keywords.split()}) AS keyword, {rank} AS rule_rank, "
    f"'{driver}' AS motivational_driver"
    for rank, (driver, keywords) in enumerate(KEYWORDS.items())
)
_BUILTIN_GENRES = " UNION ALL ".join(
    f"SELECT unnest({[g.strip() for g in genres.split(';')]}) AS genre, "
    f"'{driver}' AS motivational_driver"
    for driver, genres in GENRES.items()
)
_BUILTIN_PROFILES = ", ".join(
    str((driver, *details)) for driver, details in PROFILES.items()
)

LABELLED_APPS = f"""
SELECT seq, {FIELDS}, {LABELS}, {DETAILS}, classification_method FROM ({DETAILED})
"""

LABELS_BY_BUILTIN_KEYWORDS = f"""
WITH keyword_rules AS ({_BUILTIN_KEYWORDS})
SELECT seq, original_id, {LABELS}, classification_method FROM ({CLASSIFIED})
"""

LABELS_BY_BUILTIN_RULES = f"""
WITH keyword_rules AS ({_BUILTIN_KEYWORDS}), genre_rules AS ({_BUILTIN_GENRES}),
     driver_profiles (motivational_driver, {DETAILS}) AS (VALUES {_BUILTIN_PROFILES})
SELECT seq, original_id, {LABELS}, {DETAILS}, classification_method FROM ({DETAILED})
"""

METHOD_SHARES = f"""
SELECT classification_method, count(*) AS n_apps,
       100 * n_apps / sum(n_apps) OVER () AS share_percent
FROM ({CLASSIFIED}) GROUP BY 1
"""

LABEL_SHARES = f"""
WITH c AS ({CLASSIFIED}),
counts AS (
    SELECT 'class' AS level, psychographic_class AS label, count(*) AS n_apps FROM c GROUP BY 2
    UNION ALL SELECT 'driver', motivational_driver, count(*) FROM c GROUP BY 2
)
SELECT *, ((100000 * n_apps // (SELECT count(*) FROM c) + 5) // 10) / 100 AS share_percent,
       row_number() OVER (PARTITION BY level ORDER BY n_apps DESC, label)::INT AS place
FROM counts
"""
