"""DuckDB SQL for the results of ``rule_tuning``."""

from motivemap.plans.dataset_sql import AMBIGUOUS, CATALOG, CLASSIFIED, lowercase_sql

GENRE_COVERAGE = f"""
SELECT genre,
       CASE WHEN g.motivational_driver IS NULL THEN 'fallback'
            WHEN n IS NULL THEN 'unused' ELSE 'ruled' END AS status,
       coalesce(g.psychographic_class, 'PRAGMATIC') AS psychographic_class,
       coalesce(g.motivational_driver, 'Achievement') AS motivational_driver,
       coalesce(n, 0) AS n_apps
FROM (SELECT genre, count(*) AS n FROM ({CATALOG}) GROUP BY 1) FULL JOIN genre_rules g USING (genre)
"""

# DuckDB computes edit distance on bytes, so re-encode each pair with one byte per character.
# Characters absent from the rule's genre can never match, so they can all map to the same byte.
_SINGLE_BYTE_ENCODING = """
    coalesce(array_to_string(
        [chr(1 + instr(ruled, c)::INT) FOR c IN regexp_extract_all({}, '(?s).')], ''), '')
"""
GENRE_ALIASES = f"""
WITH unruled AS (
    SELECT genre, count(*) AS n_apps, {lowercase_sql("trim(genre, ' ')")} AS spelt FROM ({CATALOG})
    WHERE genre != '' AND genre NOT IN (SELECT genre FROM genre_rules) GROUP BY genre
),
close AS (
    SELECT u.genre, r.genre AS suggested_genre, motivational_driver AS suggested_driver,
           levenshtein({_SINGLE_BYTE_ENCODING.format("spelt")}, {_SINGLE_BYTE_ENCODING.format("ruled")})::INT
               AS distance
    FROM unruled u JOIN (SELECT *, {lowercase_sql("trim(genre, ' ')")} AS ruled FROM genre_rules) r
      ON abs(length(spelt) - length(ruled)) <= 2
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY u.genre ORDER BY distance, r.genre) = 1
)
SELECT * EXCLUDE (spelt) FROM unruled LEFT JOIN close USING (genre)
"""

_HITS = f"""
    SELECT *, rule_rank = min(rule_rank) OVER (PARTITION BY seq) AS wins
    FROM (SELECT *, {lowercase_sql("title")} AS text FROM ({CATALOG}) WHERE {AMBIGUOUS})
    JOIN keyword_rules ON contains(text, keyword)
"""

KEYWORD_HITS = f"""
SELECT k.keyword, k.motivational_driver, count(seq) AS n_hits, count(*) FILTER (wins) AS n_wins,
       count(*) FILTER (
           wins AND k.motivational_driver != coalesce(g.motivational_driver, 'Achievement')
       ) AS n_changed,
       count(*) FILTER (wins AND NOT regexp_matches(text, '(^|[^a-z])' || k.keyword))
           AS n_inside_word
FROM keyword_rules k LEFT JOIN ({_HITS}) h USING (keyword) LEFT JOIN genre_rules g USING (genre)
GROUP BY 1, 2
"""

KEYWORD_CONFLICTS = f"""
SELECT seq, original_id, list(keyword ORDER BY rule_rank) AS keywords,
       count(DISTINCT motivational_driver)::INT AS n_drivers, winning_driver,
       arg_min(motivational_driver, rule_rank) FILTER (motivational_driver != winning_driver)
           AS runner_up_driver
FROM (
    SELECT *, arg_min(motivational_driver, rule_rank) OVER (PARTITION BY seq) AS winning_driver
    FROM ({_HITS})
)
GROUP BY seq, original_id, winning_driver HAVING n_drivers > 1
"""

_VARIANTS = {
    "word_start": f"{AMBIGUOUS} AND if(contains(text, keyword), "
    "regexp_matches(text, '(^|[^a-z])' || keyword), false)",
    "with_categories": f"{AMBIGUOUS} AND (contains(text, keyword) OR contains(tags, keyword))",
    "all_genres": "contains(text, keyword)",
}
VARIANT_TRANSITIONS = f"""
WITH c AS (SELECT *, {lowercase_sql("title")} AS text, {lowercase_sql("categories")} AS tags
    FROM ({CLASSIFIED}))
""" + " UNION ALL ".join(
    f"""
    SELECT '{variant}' AS variant, c.motivational_driver AS old_driver,
           coalesce(by_keyword, g.motivational_driver, 'Achievement') AS new_driver,
           count(*) AS n_apps
    FROM c LEFT JOIN genre_rules g USING (genre) LEFT JOIN (
        SELECT seq, arg_min(k.motivational_driver, rule_rank) AS by_keyword
        FROM c JOIN keyword_rules k ON {condition} GROUP BY seq
    ) USING (seq)
    GROUP BY 2, 3
    """ for variant, condition in _VARIANTS.items()
)

TAG_DRIVERS = f"""
WITH pieces AS (
    SELECT seq, motivational_driver, unnest(string_split(categories, ',')) AS piece
    FROM ({CLASSIFIED})
),
tagged AS (SELECT DISTINCT seq, motivational_driver, {lowercase_sql("trim(piece, ' ')")} AS tag
    FROM pieces)
SELECT tag, motivational_driver, count(*) AS n_apps,
       n_apps / sum(n_apps) OVER (PARTITION BY tag) AS tag_share
FROM tagged WHERE tag != '' GROUP BY 1, 2
"""

KEYWORD_CANDIDATES = f"""
WITH words AS (
    SELECT *, unnest(list_distinct(regexp_extract_all({lowercase_sql("title")}, '[a-z]{{3,}}'))) AS word
    FROM ({CLASSIFIED})
),
clear AS (
    SELECT word, motivational_driver, sum(count(*)) OVER (PARTITION BY word)::BIGINT AS n_clear,
           count(*) / n_clear AS driver_share
    FROM words WHERE classification_method = 'deterministic_genre' AND NOT {AMBIGUOUS}
    GROUP BY 1, 2 QUALIFY n_clear >= 5 AND 5 * count(*) >= 4 * n_clear
),
unresolved AS (
    SELECT word, count(*) AS n_fallback
    FROM words WHERE classification_method = 'default_fallback' AND {AMBIGUOUS} GROUP BY 1
)
SELECT * FROM clear JOIN unresolved USING (word)
WHERE NOT EXISTS (FROM keyword_rules WHERE contains(word, keyword))
"""
