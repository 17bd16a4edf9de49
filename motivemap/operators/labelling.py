"""The rule cascade that assigns a motivational driver to every listing.

1. If the genre is ambiguous, use the highest-priority keyword anywhere in the lower-cased title.
2. Otherwise use the rule that matches the genre exactly.
3. Otherwise fall back to Achievement.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from motivemap.errors import ConfigurationError
from motivemap.functions.labels import driver_index, has_ambiguous_genre, is_driver
from motivemap.functions.text import sql_contains_any, sql_string, sql_strings
from motivemap.operators.dedupe import keep_first
from motivemap.operators.joins import lookup_join
from motivemap.operators.substrings import find_candidate_substrings
from motivemap.sources.schemas import DETAILS
from motivemap.taxonomy import (
    DRIVER_TO_CLASS,
    DRIVERS,
    FALLBACK_DRIVER,
    FALLBACK_METHOD,
    GENRE_METHOD,
    KEYWORD_METHODS,
)

# All possible (driver, method) outcomes. Rows carry an index into this list through shuffles.
_OUTCOMES = (
    *((driver, KEYWORD_METHODS[driver]) for driver in DRIVERS),
    *((driver, GENRE_METHOD) for driver in DRIVERS),
    (FALLBACK_DRIVER, FALLBACK_METHOD),
)
_EMPTY_HITS_SQL = (
    "CAST(array() AS array<struct<rule_rank: int, keyword: string, driver: string>>)"
)


def searchable_title() -> Column:
    """Return the lower-cased title if keyword rules apply to the row, otherwise null."""
    return F.when(has_ambiguous_genre(), F.lower("title"))


@dataclass(frozen=True)
class RuleSet:
    """Genre and keyword rules, with the same schemas as the corresponding input tables.

    A table of up to ``inline_limit`` rules is inlined as one expression, so labelling needs
    no join or shuffle. A larger table is joined instead, with the same result. None means
    there are no rules of that kind.
    """

    genre_rules: DataFrame | None
    keyword_rules: DataFrame | None
    inline_limit: int = 500

    def label(self, listings: DataFrame) -> DataFrame:
        """Add class, driver and ``classification_method`` to listings without deduplicating."""
        return _decode_outcome(self._with_outcome(listings))

    def classify(self, listings: DataFrame) -> DataFrame:
        """Label and deduplicate listings, keeping the first per app.

        Labelling runs first, so a label report shuffles one integer per app, not its text columns.
        """
        return _decode_outcome(keep_first(self._with_outcome(listings)))

    def with_genre_driver(self, listings: DataFrame) -> DataFrame:
        """Add ``genre_driver`` from the rule for the exact genre, or null if there is none."""
        if self._genres is None:
            rules = self.genre_rules.selectExpr(
                "genre", "motivational_driver AS genre_driver"
            )
            return _join_lookup(listings, rules, "genre")
        cases = [
            (f"genre IN ({sql_strings(rule.genre for rule in rules)})", driver)
            for driver, rules in _group_consecutive_by_driver(self._genres)
        ]
        return listings.withColumn("genre_driver", _build_case_when(cases))

    def with_keyword_hits(
        self, df: DataFrame, text_col: str, hits_col: str = "hits"
    ) -> DataFrame:
        """Add the ``(rule_rank, keyword, driver)`` of every keyword match in a lower-cased column.

        The array is never null and is sorted by rank, highest priority first.
        """
        if self._keywords is None:
            with_hits = _join_lookup(
                df, self._hits_by_text(df.select(text_col), hits_col), text_col
            )
            return with_hits.withColumn(
                hits_col, F.expr(f"coalesce({hits_col}, {_EMPTY_HITS_SQL})")
            )
        rules_sql = ", ".join(
            f"struct({rule.rule_rank} AS rule_rank, {sql_string(rule.keyword)} AS keyword, "
            f"'{rule.motivational_driver}' AS driver)"
            for rule in self._keywords
        )
        has_hits = sql_contains_any(text_col, [rule.keyword for rule in self._keywords])
        hits_sql = (
            f"filter(array({rules_sql}), rule -> contains({text_col}, rule.keyword))"
        )
        with_hits = (
            f"if({has_hits}, {hits_sql}, {_EMPTY_HITS_SQL})"
            if rules_sql
            else _EMPTY_HITS_SQL
        )
        return df.withColumn(hits_col, F.expr(with_hits))

    def _with_outcome(self, listings: DataFrame) -> DataFrame:
        searchable = self.with_genre_driver(listings).withColumn(
            "_title", searchable_title()
        )
        outcome = F.coalesce(
            driver_index("_keyword_driver"),
            driver_index("genre_driver") + len(DRIVERS),
            F.lit(len(_OUTCOMES) - 1),
        )
        labelled = self._with_keyword_driver(searchable).withColumn("_outcome", outcome)
        return labelled.drop("genre_driver", "_title", "_keyword_driver")

    def _with_keyword_driver(self, listings: DataFrame) -> DataFrame:
        if self._keywords is None:
            hits = self.with_keyword_hits(listings, "_title", "_hits")
            return hits.withColumn(
                "_keyword_driver", F.expr("get(_hits, 0).driver")
            ).drop("_hits")
        cases = [
            (sql_contains_any("_title", [rule.keyword for rule in rules]), driver)
            for driver, rules in _group_consecutive_by_driver(self._keywords)
        ]
        return listings.withColumn("_keyword_driver", _build_case_when(cases))

    def _hits_by_text(self, texts: DataFrame, hits_col: str) -> DataFrame:
        (text_col,) = texts.columns
        rules = self.keyword_rules.selectExpr(
            "binary(keyword) AS needle",
            "struct(rule_rank, keyword, motivational_driver AS driver) AS rule",
        )
        candidates = find_candidate_substrings(texts.distinct(), text_col, rules)
        hits = lookup_join(
            candidates, rules, ["needle"], spread_by=text_col, how="inner"
        )
        return hits.groupBy(text_col).agg(
            F.expr(f"sort_array(collect_set(rule)) AS {hits_col}")
        )

    @cached_property
    def _genres(self) -> list[Row] | None:
        return _collect_rules_if_small(
            self.genre_rules, "motivational_driver", self.inline_limit
        )

    @cached_property
    def _keywords(self) -> list[Row] | None:
        return _collect_rules_if_small(
            self.keyword_rules, "rule_rank", self.inline_limit
        )


def with_driver_details(apps: DataFrame, driver_profiles: DataFrame) -> DataFrame:
    """Add the profile details of each app's driver, filling missing values with ``-``."""
    # Profiles are keyed by driver, so at most four rows pass this filter.
    profiles = F.broadcast(driver_profiles.filter(is_driver("motivational_driver")))
    return apps.join(profiles, "motivational_driver", "left").fillna("-", list(DETAILS))


def _collect_rules_if_small(
    rules: DataFrame | None, order_col: str, limit: int
) -> list[Row] | None:
    """Validate rule drivers and collect the sorted ``rules``, or return None if over ``limit``."""
    if rules is None:
        return []
    collected = rules.orderBy(order_col).take(limit + 1)
    is_within_limit = len(collected) <= limit
    has_unknown_driver = ~is_driver("coalesce(motivational_driver, '')")
    for rule in (
        collected if is_within_limit else rules.filter(has_unknown_driver).take(1)
    ):
        if rule.motivational_driver not in DRIVERS:
            raise ConfigurationError(
                f"This rule names none of {DRIVERS}: {rule.asDict()}."
            )
    return collected if is_within_limit else None


def _group_consecutive_by_driver(
    rules: list[Row],
) -> Iterator[tuple[str, Iterator[Row]]]:
    return groupby(rules, key=lambda rule: rule.motivational_driver)


def _build_case_when(cases: list[tuple[str, str]]) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN '{driver}'" for condition, driver in cases
    )
    return F.expr(f"CASE {branches} END" if cases else "string(NULL)")


def _join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``lookup``, salting hot keys by the first column, which is the row id."""
    value_cols = [name for name in lookup.columns if name != key]
    return lookup_join(df, lookup, [key], spread_by=df.columns[0]).select(
        *df.columns, *value_cols
    )


def _decode_outcome(df: DataFrame) -> DataFrame:
    values_by_column = {
        "psychographic_class": [DRIVER_TO_CLASS[driver] for driver, _ in _OUTCOMES],
        "motivational_driver": [driver for driver, _ in _OUTCOMES],
        "classification_method": [method for _, method in _OUTCOMES],
    }
    columns = {
        name: F.expr(f"elt(_outcome + 1, {sql_strings(values)})")
        for name, values in values_by_column.items()
    }
    return df.withColumns(columns).drop("_outcome")
