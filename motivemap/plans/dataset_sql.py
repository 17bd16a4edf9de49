"""DuckDB SQL for the shared input views that the other queries build on."""

AMBIGUOUS = (
    "(genre IS NULL OR genre IN ('Lifestyle', 'Personalization', 'Tools', 'NULL', ''))"
)
DRIVERS = "('Achievement', 'Connection', 'Escape', 'Growth')"
FIELDS = "original_id, title, genre, categories, real_installs, reviews, score"
LABELS = "psychographic_class, motivational_driver"
DETAILS = "primary_motivation, emotional_payoff, success_metric"
SEMANTIC_TEXT = """
    'App Name: ' || coalesce(title, 'None') || ' | Category: ' || coalesce(genre, 'None')
"""


def lowercase_sql(text: str) -> str:
    """Build SQL to lowercase ``text``, handling two Unicode cases DuckDB's ``lower`` misses."""
    dotted_i_replaced = f"replace({text}, chr(304), 'i' || chr(775))"
    final_sigma_args = r"'(\pL)\x{3A3}(\PL|$)', '\1' || chr(962) || '\2', 'g'"
    return f"lower(regexp_replace({dotted_i_replaced}, {final_sigma_args}))"


def labelled(listings: str) -> str:
    """Build SQL that adds class, driver and classification method to the ``listings`` query."""
    return f"""
    SELECT * EXCLUDE (by_keyword, by_genre),
           if(coalesce(by_keyword, by_genre, 'Achievement') = 'Achievement', 'PRAGMATIC', 'HEDONIC')
               AS psychographic_class,
           coalesce(by_keyword, by_genre, 'Achievement') AS motivational_driver,
           CASE WHEN by_keyword IS NOT NULL THEN 'keyword_' || lower(by_keyword)
                WHEN by_genre IS NOT NULL THEN 'deterministic_genre'
                ELSE 'default_fallback' END AS classification_method
    FROM (
        SELECT l.* EXCLUDE (searched),
               (SELECT arg_min(k.motivational_driver, k.rule_rank) FROM keyword_rules k
                WHERE contains(l.searched, k.keyword)) AS by_keyword,
               (SELECT g.motivational_driver FROM genre_rules g WHERE g.genre = l.genre) AS by_genre
        FROM (SELECT *, if({AMBIGUOUS}, {lowercase_sql("title")}, NULL) AS searched FROM ({listings})) l
    )
    """


def _clamped_bigint_sql(digits: str) -> str:
    limit = f"if(starts_with({digits}, '-'), -9223372036854775808, 9223372036854775807)"
    return f"coalesce(TRY_CAST({digits} AS BIGINT), {limit})::BIGINT"


_SPACE = r"[ \t\n\v\f\r]"
_STRIPPED_INSTALLS = "regexp_replace(real_installs, '[+,]', '', 'g')"
STRICT_INSTALLS = f"""
    if(regexp_full_match(real_installs, '{_SPACE}*[+-]?[0-9]+(_[0-9]+)*{_SPACE}*'),
       {_clamped_bigint_sql("regexp_replace(real_installs, '[^0-9-]', '', 'g')")}, 0)
"""
LENIENT_INSTALLS = f"""
    CASE WHEN regexp_matches({_STRIPPED_INSTALLS}, '^{_SPACE}*-?[0-9]')
         THEN {_clamped_bigint_sql(f"regexp_extract({_STRIPPED_INSTALLS}, '-?[0-9]+')")}
         WHEN real_installs IS NOT NULL THEN 0 END
"""
KNOWN_INSTALLS = f"""
    if(regexp_full_match({_STRIPPED_INSTALLS}, '[0-9]{{1,12}}'), TRY_CAST({_STRIPPED_INSTALLS} AS BIGINT), NULL)
"""

CATALOG = "SELECT * FROM apps QUALIFY seq = min(seq) OVER (PARTITION BY original_id)"
CLASSIFIED = labelled(CATALOG)
DETAILED = f"""
    SELECT c.*, coalesce(primary_motivation, '-') AS primary_motivation,
           coalesce(emotional_payoff, '-') AS emotional_payoff,
           coalesce(success_metric, '-') AS success_metric
    FROM ({CLASSIFIED}) c LEFT JOIN driver_profiles USING (motivational_driver)
"""
POSITIONS = "FROM map_positions QUALIFY point_id = min(point_id) OVER (PARTITION BY original_id)"
POSITIONED = f"""
    SELECT c.*, embedding_x, embedding_y
    FROM ({DETAILED}) c LEFT JOIN ({POSITIONS}) p
      ON c.original_id IS NOT DISTINCT FROM p.original_id
"""
MAPPED = f"SELECT * FROM ({POSITIONED}) WHERE embedding_x IS NOT NULL AND embedding_y IS NOT NULL"

IS_USABLE = "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
VECTORS = f"""
    SELECT *, embedding::DOUBLE[] AS vector FROM app_vectors WHERE {IS_USABLE}
    QUALIFY call_id = max(call_id) OVER (PARTITION BY original_id)
"""
EMBEDDED = f"""
    SELECT c.*, vector
    FROM ({CLASSIFIED}) c JOIN ({VECTORS}) v ON c.original_id IS NOT DISTINCT FROM v.original_id
"""
