"""Report tests on small inputs with hand-calculated results. Judge replies are synthetic."""

import json
from collections import Counter
from datetime import date, timedelta
from math import hypot, log, sqrt

import pytest

from motivemap.plans import (
    attention,
    audit,
    dashboard,
    listings,
    releases,
    rule_tuning,
)
from motivemap.sources import builtin_rules
from motivemap.taxonomy import DRIVER_TO_CLASS
from tests.support import march_timestamp


def labels(driver: str) -> dict:
    return {
        "psychographic_class": DRIVER_TO_CLASS[driver],
        "motivational_driver": driver,
    }


GENRE_TO_DRIVER = {
    "Card": "Escape",
    "Care": "Growth",
    "Social": "Connection",
    "Tools": "Achievement",
}
KEYWORD_TO_DRIVER = {
    "love": "Connection",
    "chat": "Connection",
    "game": "Escape",
    "lock": "Achievement",
}
RULES = {
    "genre_rules": [
        {"genre": genre, **labels(driver)} for genre, driver in GENRE_TO_DRIVER.items()
    ],
    "keyword_rules": [
        {"keyword": keyword, "rule_rank": rank, **labels(driver)}
        for rank, (keyword, driver) in enumerate(KEYWORD_TO_DRIVER.items())
    ],
}


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def apps(*values: tuple) -> list[dict]:
    return rows("original_id genre title categories", *values)


def make_judge_replies(*values: tuple) -> list[dict]:
    def make_response(driver: str | None) -> str:
        verdict = {
            "psychographic": DRIVER_TO_CLASS.get(driver, "?"),
            "motivational_driver": driver,
        }
        return json.dumps(verdict) if driver else "no idea"

    return [
        {"original_id": app_id, "response": make_response(driver)}
        for app_id, driver in values
    ]


def make_usage_logs(*values: tuple) -> list[dict]:
    return rows("log_id user_id original_id started_at active_seconds", *values)


@pytest.fixture
def check(spark, inputs):
    """Run a job on the given tables and ``RULES``, and assert it returns the expected rows."""

    def normalize_rows(records) -> Counter:
        return Counter(
            tuple(round(v, 9) if isinstance(v, int | float) else str(v) for v in row)
            for row in records
        )

    def assert_job_output(job, expected: list[tuple], **tables) -> None:
        actual = job(spark, inputs(**RULES, **tables)).toArrow().to_pylist()
        assert normalize_rows(row.values() for row in actual) == normalize_rows(
            expected
        )

    return assert_job_output


def test_builtin_keywords_match_expected_rank_order(spark):
    keywords_by_driver = {
        "Connection": "dating chat meet friend flirt social love romance companionship boyfriend"
        " girlfriend",
        "Escape": "wallpaper icon theme widget funny joke prank game toy virtual tarot horoscope"
        " astrology",
        "Growth": "workout fitness diet sleep meditat yoga habit study learn quran bible prayer",
        "Achievement": "smart remote calculator file lock wifi battery scanner cleaner track office"
        " work",
    }
    actual = builtin_rules.keyword_rules(spark).orderBy("rule_rank").collect()
    expected = [
        (word, driver)
        for driver, words in keywords_by_driver.items()
        for word in words.split()
    ]
    assert [(rule.keyword, rule.motivational_driver) for rule in actual] == expected


def test_genre_coverage_distinguishes_null_from_empty(check):
    expected = [
        ("Card", "ruled", "HEDONIC", "Escape", 2),
        ("Care", "unused", "HEDONIC", "Growth", 0),
        ("Social", "unused", "HEDONIC", "Connection", 0),
        ("Tools", "unused", "PRAGMATIC", "Achievement", 0),
        (None, "fallback", "PRAGMATIC", "Achievement", 1),
        ("", "fallback", "PRAGMATIC", "Achievement", 1),
    ]
    app_rows = apps(
        ("a", "Card"), ("a", "Care"), ("b", "Card"), ("c", None, "Chat"), (None, "")
    )
    check(rule_tuning.genre_rule_coverage, expected, apps=app_rows)


def test_genre_aliases_break_ties_alphabetically(check):
    expected = [
        ("Cart", 2, "Card", "Escape", 1),
        (" TOOLS ", 1, "Tools", "Achievement", 0),
        ("Socail", 1, "Social", "Connection", 2),
        ("Scoaly", 1, None, None, None),
    ]
    genres = ["Cart", "Cart", " TOOLS ", "Socail", "Scoaly", "Card", "", None]
    check(
        rule_tuning.genre_alias_suggestions,
        expected,
        apps=apps(*zip("abcdefgh", genres)),
    )


APPS_WITH_TITLES = apps(
    ("a", "Tools", "Glove Game"),
    ("b", None, "Clock lock", "Games, x"),
    ("c", "Card", "Chat", " X ,x,,"),
    (None, "", "Love chat LOCK game"),
    ("e", "Lifestyle", None, "x"),
)


def test_keyword_hits(check):
    expected = [
        ("love", "Connection", 2, 2, 2, 1),
        ("chat", "Connection", 1, 0, 0, 0),
        ("game", "Escape", 2, 0, 0, 0),
        ("lock", "Achievement", 2, 1, 0, 0),
    ]
    check(rule_tuning.keyword_hit_report, expected, apps=APPS_WITH_TITLES)


def test_keyword_conflicts(check):
    expected = [
        (1, "a", ["love", "game"], 2, "Connection", "Escape"),
        (4, None, ["love", "chat", "game", "lock"], 3, "Connection", "Escape"),
    ]
    check(rule_tuning.keyword_conflicts, expected, apps=APPS_WITH_TITLES)


def test_rule_variants(check):
    expected = [
        ("word_start", "Connection", "Escape", 1),
        ("word_start", "Connection", "Connection", 1),
        ("word_start", "Achievement", "Achievement", 2),
        ("word_start", "Escape", "Escape", 1),
        ("with_categories", "Connection", "Connection", 2),
        ("with_categories", "Achievement", "Escape", 1),
        ("with_categories", "Achievement", "Achievement", 1),
        ("with_categories", "Escape", "Escape", 1),
        ("all_genres", "Connection", "Connection", 2),
        ("all_genres", "Achievement", "Achievement", 2),
        ("all_genres", "Escape", "Connection", 1),
    ]
    check(rule_tuning.rule_variant_impact, expected, apps=APPS_WITH_TITLES)


def test_category_tags_count_once_per_app(check):
    expected = [("games", "Achievement", 1, 1), ("x", "Achievement", 2, 2 / 3)]
    check(
        rule_tuning.category_tag_drivers,
        [*expected, ("x", "Escape", 1, 1 / 3)],
        apps=APPS_WITH_TITLES,
    )


def test_keyword_candidates_at_thresholds(check):
    genre_matched_apps = [(app_id, "Card", "Poker Games rare") for app_id in "abcd"] + [
        ("e", "Care", "poker games")
    ]
    app_rows = apps(
        *genre_matched_apps, ("f", None, "Rare POKER"), ("g", "Unruled", "poker")
    )
    check(
        rule_tuning.keyword_candidates, [("poker", "Escape", 5, 0.8, 1)], apps=app_rows
    )


RELEASE_TABLES = {
    "apps": apps(("a", "Card"), ("b", "Card"), ("c", "Care", ""), (None, "Social")),
    "app_updates": rows(
        "original_id crawled_at genre delisted",
        ("a", march_timestamp(9), "Social", None),
        ("a", march_timestamp(5), "Social", False),
        ("a", march_timestamp(5), "Care", False),
        ("a", march_timestamp(2), "Card", False),
        ("b", march_timestamp(3), "Card", True),
        ("c", march_timestamp(3), "Care", False),
        ("new", march_timestamp(4), "Tools", False),
        ("a", None, "Tools", False),
        (None, march_timestamp(1), "Tools", False),
    ),
}


def test_driver_history_merges_unchanged_labels_and_breaks_timestamp_ties(check):
    expected = [
        ("a", 1, "Escape", None, march_timestamp(5)),
        ("a", 2, "Growth", march_timestamp(5), march_timestamp(9)),
        ("a", 3, "Connection", march_timestamp(9), None),
        ("b", 1, "Escape", None, march_timestamp(3)),
        ("b", 2, "Delisted", march_timestamp(3), None),
        ("c", 1, "Growth", None, None),
        ("new", 1, "Achievement", march_timestamp(4), None),
        (None, 1, "Connection", None, None),
    ]
    check(releases.driver_history, expected, **RELEASE_TABLES)


def test_driver_migration_counts_empty_to_null_title_as_edit(check):
    expected = [
        ("Escape", "Connection", 1, 1),
        ("Escape", "Absent", 1, 0),
        ("Growth", "Growth", 1, 1),
        ("Absent", "Achievement", 1, 0),
        ("Connection", "Connection", 1, 0),
    ]
    check(releases.driver_migration, expected, **RELEASE_TABLES)


def test_attention_restatement_at_period_boundaries(check, as_if_large):
    usage_logs = make_usage_logs(
        (1, 1, "a", march_timestamp(5) - timedelta(microseconds=1), 1),
        *[(2, 1, "a", march_timestamp(5), 2)] * 2,
        (3, 1, "b", march_timestamp(5), 4),
        (4, 1, "new", march_timestamp(3), 8),
        (5, 1, None, march_timestamp(3), 16),
        (6, 1, "unlisted", march_timestamp(3), 32),
    )
    expected = [
        (date(2025, 3, 5), "Escape", "Connection", 1, 1, 1),
        (date(2025, 3, 5), "Growth", "Connection", 1, 1, 2),
        (date(2025, 3, 5), "Delisted", "Delisted", 1, 1, 4),
        (date(2025, 3, 3), "Unknown", "Achievement", 1, 1, 8),
        (date(2025, 3, 3), "Unknown", "Unknown", 2, 1, 48),
    ]
    check(
        attention.attention_restatement,
        expected,
        usage_logs=usage_logs,
        **RELEASE_TABLES,
    )


def test_session_gap_is_measured_from_latest_end_time(check, as_if_large):
    def timestamp_at(seconds: int):
        return march_timestamp(1) + timedelta(seconds=seconds)

    usage_logs = make_usage_logs(
        (2, 7, "c", timestamp_at(0), 10),
        (1, 7, "a", timestamp_at(0), 5000),
        (3, 7, "c", timestamp_at(6800), 4990),
        (4, 7, "unlisted", timestamp_at(13_591), 0),
        (5, 8, "a", timestamp_at(1), 1),
        (6, None, "a", timestamp_at(1), 1),
    )
    expected = [
        (7, 1, timestamp_at(0), timestamp_at(11_790), 3, 10_000, "Escape", "Escape", 1),
        (
            7,
            4,
            timestamp_at(13_591),
            timestamp_at(13_591),
            1,
            0,
            "Unknown",
            "Unknown",
            0,
        ),
        (8, 5, timestamp_at(1), timestamp_at(2), 1, 1, "Escape", "Escape", 0),
    ]
    check(
        attention.usage_sessions,
        expected,
        usage_logs=usage_logs,
        apps=RELEASE_TABLES["apps"],
    )


def test_judge_consensus_breaks_ties_by_latest_vote(check):
    votes = [
        ("a", vote) for vote in ("Escape", "Growth", None, "Escape", "Growth", "growth")
    ]
    expected = [("a", 6, 4, "Growth", 2, 3), (None, 1, 0, None, 0, 0)]
    check(
        audit.judge_consensus,
        expected,
        judge_replies=make_judge_replies(*votes, (None, None)),
    )


def test_genre_is_disputed_by_strict_majority_of_ten_verdicts(check):
    votes = ["Growth"] * 6 + ["Escape"] * 4 + ["Growth", "Escape"] * 5 + [None]
    genres = ["Card"] * 10 + ["Care"] * 10 + ["Social"]
    ids = list(map(str, range(21)))
    expected = [
        ("Card", "Escape", 10, 4, "Growth", 6, True),
        ("Care", "Growth", 10, 5, "Escape", 5, False),
    ]
    tables = {
        "apps": apps(*zip(ids, genres)),
        "judge_replies": make_judge_replies(*zip(ids, votes)),
    }
    check(audit.disputed_genres, expected, **tables)


JUDGE_TABLES = {
    "apps": apps(
        *[(app_id, "Card") for app_id in (None, "b", "c", "d", "e")], ("f", "Unruled")
    ),
    "judge_replies": make_judge_replies(
        (None, "Escape"),
        ("b", "Escape"),
        ("b", None),
        ("c", "Fun"),
        ("d", "Escape"),
        ("?", None),
    ),
}


def test_confusion_matrix_uses_only_latest_reply(check):
    expected = [
        ("Escape", "Escape", 2, 0.5),
        *[("Escape", x, 1, 0.25) for x in ("ERROR", "OTHER")],
    ]
    check(audit.audit_confusion_matrix, expected, **JUDGE_TABLES)


def test_agreement_by_method_is_null_without_verdicts(check):
    expected = [
        ("deterministic_genre", 5, 3, 2, 2 / 3, sqrt(2 / 27), 5 / 3),
        ("default_fallback", 1, 0, 0, None, None, None),
    ]
    check(audit.audit_agreement_by_method, expected, **JUDGE_TABLES)


USAGE_TABLES = {
    "apps": apps(("fun", "Card"), ("tool", "Tools"), ("idle", "Tools"), (None, "Care")),
    "usage_logs": make_usage_logs(
        *[(1, 1, "fun", march_timestamp(1), 30)] * 2,
        (2, 1, "tool", march_timestamp(7), 30),
        (3, None, "fun", march_timestamp(8), 10),
        (4, 2, None, march_timestamp(8), 30),
        (5, 2, "fun", march_timestamp(20), 0),
        (6, 2, "fun", march_timestamp(20), 86_401),
        (7, 2, "fun", None, 5),
    ),
}


def test_attention_share_includes_unmatched_usage_as_unknown(check):
    expected = [
        ("Escape", 1, 40, 0.25, 0.4, 1.6),
        ("Achievement", 2, 30, 0.5, 0.3, 0.6),
        ("Growth", 1, 0, 0.25, 0, 0),
        ("Unknown", 0, 30, 0, 0.3, None),
    ]
    check(attention.attention_share, expected, **USAGE_TABLES)


def test_daily_attention_uses_seven_day_rolling_window(check):
    expected = [
        (date(2025, 3, 1), "Escape", 30, 1, 1, 1),
        (date(2025, 3, 7), "Achievement", 30, 1, 1, 0.5),
        (date(2025, 3, 8), "Escape", 10, 0, 0.25, 1 / 7),
        (date(2025, 3, 8), "Unknown", 30, 1, 0.75, 3 / 7),
        (date(2025, 3, 20), "Escape", 0, 1, None, None),
    ]
    check(attention.daily_attention, expected, **USAGE_TABLES)


def test_user_driver_mix_breaks_ties_alphabetically(check):
    expected = [(1, 60, 2, 2, 0.5, "Achievement"), (2, 0, 1, 1, None, "Escape")]
    check(attention.user_driver_mix, expected, **USAGE_TABLES)


def test_source_profile(check):
    app_rows = rows(
        "original_id title score",
        ("a", " 😀", float("nan")),
        ("a", "", float("nan")),
        ("A ",),
    )
    expected = [
        ("original_id", 3, 0, 2, 0, 1, 2),
        ("title", 3, 1, 2, 1, 1, 2),
        *[
            (name, 3, 3, 0, 0, 0, None)
            for name in ("genre", "categories", "real_installs")
        ],
        ("reviews", 3, 3, 0, None, None, None),
        ("score", 3, 1, 1, None, None, None),
    ]
    check(listings.source_profile, expected, apps=app_rows)


def test_duplicate_id_report_includes_empty_string_but_not_null(check):
    app_rows = apps(
        ("", None), (None,), (None,), ("", ""), ("", None), ("", "Card"), ("b",), ("B",)
    )
    check(listings.duplicate_id_report, [("", 4, 1, 6, 3, 2)], apps=app_rows)


def test_hover_text_renders_nulls_as_literal_null(check):
    positions = rows(
        "original_id embedding_x embedding_y", (None, 1.0, -2.0), ("b", 3.0, None)
    )
    expected_text = "<b><Chat></b><br>Genre: <br>Installs: null<br>Driver: Connection"
    tables = {
        "apps": apps((None, "", "<Chat>"), ("b", "Card")),
        "map_positions": positions,
    }
    check(dashboard.hover_points, [(1, 1, -2, "#ff007f", expected_text)], **tables)
