"""DuckDB SQL for the results of ``popularity``."""

from motivemap.plans.dataset_sql import (
    CATALOG,
    CLASSIFIED,
    KNOWN_INSTALLS,
    LENIENT_INSTALLS,
    STRICT_INSTALLS,
)

_RANK_TEMPLATE = (
    "row_number() OVER (ORDER BY {} DESC NULLS LAST, reviews DESC NULLS LAST, seq)"
)

MOST_INSTALLED = f"""
SELECT {_RANK_TEMPLATE.format(STRICT_INSTALLS)}::INT AS place, seq, original_id, title, genre,
       {STRICT_INSTALLS} AS installs, reviews
FROM ({CATALOG}) QUALIFY place <= 10000
"""

TOP_APPS_PER_DRIVER = f"""
SELECT motivational_driver,
       row_number() OVER (PARTITION BY motivational_driver
           ORDER BY installs DESC NULLS LAST, seq)::INT
           AS place,
       seq, title, genre, real_installs, installs
FROM (SELECT *, {LENIENT_INSTALLS} AS installs FROM ({CLASSIFIED})) QUALIFY place <= 5
"""

RANK_SHIFTS = f"""
SELECT seq, original_id, {_RANK_TEMPLATE.format(STRICT_INSTALLS)} AS strict_place,
       {_RANK_TEMPLATE.format(LENIENT_INSTALLS)} AS lenient_place, strict_place - lenient_place AS shift,
       if(strict_place <= 10000, if(lenient_place <= 10000, 'both', 'strict_only'),
          if(lenient_place <= 10000, 'lenient_only', 'neither')) AS selection
FROM ({CATALOG})
"""

REACH_AND_RATINGS = f"""
SELECT if(grouping(genre) = 1, 'driver', 'genre') AS level, motivational_driver, genre,
       count(*) AS n_apps, count(installs) AS n_known,
       sum(installs)::DECIMAL(38, 0) AS total_installs, median(installs) AS median_installs,
       sum(score * reviews) FILTER (rated) / sum(reviews) FILTER (rated) AS weighted_score
FROM (
    SELECT *, {KNOWN_INSTALLS} AS installs, reviews > 0 AND score BETWEEN 1 AND 5 AS rated
    FROM ({CLASSIFIED})
)
GROUP BY motivational_driver, ROLLUP (genre)
"""
