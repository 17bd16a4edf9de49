"""Diagnostic reports for tuning the genre and keyword rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.functions.labels import (
    count_per_driver,
    driver_index,
    driver_name,
    sum_driver_columns,
    has_ambiguous_genre,
    top_driver,
    max_driver_value,
)
from motivemap.functions.text import (
    extract_distinct_words,
    contains_word_prefix,
    parse_tags,
)
from motivemap.operators.dedupe import keep_first
from motivemap.operators.joins import broadcast_if_small
from motivemap.operators.labelling import RuleSet, searchable_title
from motivemap.plans.dataset import Dataset
from motivemap.sources.tables import DataDir
from motivemap.taxonomy import (
    DRIVER_TO_CLASS,
    FALLBACK_DRIVER,
    FALLBACK_METHOD,
    GENRE_METHOD,
)


def genre_rule_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report which genres have a rule, which use the fallback, and which rules are unused."""
    data = Dataset(spark, data_dir)
    genres = (
        data.catalog.groupBy("genre")
        .count()
        .join(data.table("genre_rules"), "genre", "full")
    )
    return genres.selectExpr(
        "genre",
        """CASE WHEN motivational_driver IS NULL THEN 'fallback'
                WHEN count IS NULL THEN 'unused'
                ELSE 'ruled' END AS status""",
        f"nvl(psychographic_class, '{DRIVER_TO_CLASS[FALLBACK_DRIVER]}') AS psychographic_class",
        f"nvl(motivational_driver, '{FALLBACK_DRIVER}') AS motivational_driver",
        "nvl(count, 0) AS n_apps",
    )


def genre_alias_suggestions(
    spark: SparkSession, data_dir: DataDir, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest genre rule, by Levenshtein distance, for each unmatched genre."""
    data = Dataset(spark, data_dir)
    rules = broadcast_if_small(data.table("genre_rules"))
    unmatched_genres = (
        data.catalog.filter("genre != ''")
        .groupBy("genre")
        .agg(F.expr("count(*) AS n_apps"))
        .join(rules, "genre", "left_anti")
        .selectExpr("*", "lower(trim(genre)) AS spelling")
    )
    # Block on string length to limit candidate pairs: each edit changes the length by at most one.
    rules_by_length = rules.selectExpr(
        "genre AS suggested_genre",
        "motivational_driver AS suggested_driver",
        "lower(trim(genre)) AS ruled_spelling",
        f"explode(sequence(-{max_edits}, {max_edits})) AS growth",
    )
    distance = f"levenshtein(spelling, ruled_spelling, {max_edits})"
    join_condition = (
        f"length(spelling) = length(ruled_spelling) + growth AND {distance} >= 0"
    )
    return (
        unmatched_genres.join(rules_by_length, F.expr(join_condition), "left")
        .groupBy("genre", "n_apps")
        .agg(
            F.expr(
                f"min(struct({distance} AS distance, suggested_genre, suggested_driver)) AS best"
            )
        )
        .select(
            "genre",
            "n_apps",
            "best.suggested_genre",
            "best.suggested_driver",
            "best.distance",
        )
    )


def keyword_hit_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each keyword's matches, top-ranked wins, genre overrides and mid-word wins."""
    data = Dataset(spark, data_dir)
    hits = (
        _match_catalog_keywords(data.rules.with_genre_driver(data.listings), data.rules)
        .selectExpr("text", "genre_driver", "posexplode(hits) AS (place, hit)")
        .withColumn("at_word_start", contains_word_prefix("text", "hit.keyword"))
    )
    changes_driver = f"hit.driver != nvl(genre_driver, '{FALLBACK_DRIVER}')"
    counts = hits.groupBy("hit.keyword").agg(
        F.expr("count(*) AS n_hits"),
        F.expr("count_if(place = 0) AS n_wins"),
        F.expr(f"count_if(place = 0 AND {changes_driver}) AS n_changed"),
        F.expr("count_if(place = 0 AND NOT at_word_start) AS n_inside_word"),
    )
    keywords = data.rules.keyword_rules.select("keyword", "motivational_driver")
    return keywords.join(counts, "keyword", "left").fillna(0)


def keyword_conflicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List apps whose title matches multiple drivers, where rule precedence decides the label."""
    data = Dataset(spark, data_dir)
    rules = RuleSet(genre_rules=None, keyword_rules=data.table("keyword_rules"))
    return (
        _match_catalog_keywords(data.listings, rules)
        .selectExpr("*", "array_distinct(hits.driver) AS drivers")
        .filter("size(drivers) > 1")
        .selectExpr(
            "seq",
            "original_id",
            "hits.keyword AS keywords",
            "size(drivers) AS n_drivers",
            "get(drivers, 0) AS winning_driver",
            "get(drivers, 1) AS runner_up_driver",
        )
    )


def rule_variant_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count apps per driver transition under three proposed keyword matching variants.

    ``word_start`` ignores mid-word matches, ``with_categories`` also searches the store's
    category tags, and ``all_genres`` lets keywords override every genre.
    """
    data = Dataset(spark, data_dir)
    is_ambiguous = has_ambiguous_genre()
    apps = data.rules.with_genre_driver(data.listings).withColumns(
        {
            "title": F.lower("title"),
            "categories": F.when(is_ambiguous, F.lower("categories")),
        }
    )
    apps = data.rules.with_keyword_hits(apps, "title", "title_hits")
    apps = data.rules.with_keyword_hits(apps, "categories", "category_hits")
    baseline = F.when(is_ambiguous, F.col("title_hits"))
    variants = {
        "word_start": F.filter(
            baseline, lambda hit: contains_word_prefix("title", hit["keyword"])
        ),
        "with_categories": F.concat(baseline, "category_hits"),
        "all_genres": F.col("title_hits"),
    }
    # Resolve drivers before deduplicating, so the shuffle carries four indexes instead of text.
    scenarios = {"old_driver": baseline, **variants}
    resolved = apps.withColumns(
        {name: _resolve_driver(hits) for name, hits in scenarios.items()}
    )
    return (
        keep_first(
            resolved.withColumns({name: driver_index(name) for name in scenarios})
        )
        .groupBy(*[driver_name(name).alias(name) for name in scenarios])
        .count()
        .unpivot(["old_driver", "count"], list(variants), "variant", "new_driver")
        .groupBy("variant", "old_driver", "new_driver")
        .agg(F.expr("sum(count) AS n_apps"))
    )


def category_tag_drivers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the driver distribution of each store category tag. No rule uses these tags."""
    return (
        Dataset(spark, data_dir)
        .classified.select(
            F.explode(parse_tags("categories")).alias("tag"), "motivational_driver"
        )
        .groupBy("tag", "motivational_driver")
        .agg(F.expr("count(*) AS n_apps"))
        .selectExpr("*", "n_apps / sum(n_apps) OVER (PARTITION BY tag) AS tag_share")
    )


def keyword_candidates(
    spark: SparkSession, data_dir: DataDir, min_apps: int = 5, min_share: float = 0.8
) -> DataFrame:
    """Find title words that could become keywords.

    A word qualifies if at least ``min_apps`` apps with unambiguous genres use it, at least
    ``min_share`` of them share a driver, and it would resolve an app that now uses the fallback.
    """
    data = Dataset(spark, data_dir)
    method = F.col("classification_method")
    ambiguous = has_ambiguous_genre()
    apps = data.classified.select(
        "title",
        F.when(
            (method == GENRE_METHOD) & ~ambiguous, F.col("motivational_driver")
        ).alias("clear"),
        ((method == FALLBACK_METHOD) & ambiguous).alias("unresolved"),
    )
    candidates = (
        apps.filter("clear IS NOT NULL OR unresolved")
        .withColumn("word", F.explode(extract_distinct_words("title")))
        .groupBy("word")
        .agg(*count_per_driver("clear"), F.expr("count_if(unresolved) AS n_fallback"))
        .select(
            "word",
            top_driver().alias("motivational_driver"),
            sum_driver_columns().alias("n_clear"),
            F.try_divide(max_driver_value(), sum_driver_columns()).alias(
                "driver_share"
            ),
            "n_fallback",
        )
        .filter(
            f"n_clear >= {min_apps} AND driver_share >= {min_share}D AND n_fallback > 0"
        )
    )
    return (
        data.rules.with_keyword_hits(candidates, "word")
        .filter("size(hits) = 0")
        .drop("hits")
    )


def _match_catalog_keywords(listings: DataFrame, rules: RuleSet) -> DataFrame:
    """Return keyword-eligible apps, with the lowercased title as ``text`` and its ``hits``."""
    apps = keep_first(listings.withColumn("text", searchable_title()))
    return rules.with_keyword_hits(apps.filter("text IS NOT NULL"), "text")


def _resolve_driver(hits: Column) -> Column:
    return F.coalesce(
        F.array_min(hits)["driver"], "genre_driver", F.lit(FALLBACK_DRIVER)
    )
