import json
import math
from decimal import ROUND_HALF_UP, Decimal

from motivemap.operators import facets
from motivemap.plans import audit, classification, dashboard, dashboard_sql, dataset_sql
from motivemap.plans.dataset import Dataset
from motivemap.sources.schemas import DETAILS
from motivemap.taxonomy import CLASSES, DRIVERS
from tests.support import run_sql


def query_ordered_by_seq(data_dir: str, query: str) -> list[dict]:
    return run_sql(data_dir, f"FROM ({query}) ORDER BY seq").to_pylist()


def test_detail_cards(spark, data_dir):
    cards = sorted(dashboard.detail_cards(spark, data_dir).collect())
    for card, app in zip(
        cards, query_ordered_by_seq(data_dir, dataset_sql.MAPPED), strict=True
    ):
        score = 0 if app["score"] is None or math.isnan(app["score"]) else app["score"]
        assert card[:6] == tuple(app[name] for name in card.__fields__[:6])
        assert card.installs_text == (app["real_installs"] or "Unknown")
        assert card.reviews_text == f"{app['reviews'] or 0:,}"
        assert card.score_text == str(
            Decimal(score).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        assert card.badge == f"badge-{card.motivational_driver.lower()}"
        assert [card[name] for name in DETAILS] == [
            app[name] or "-" for name in DETAILS
        ]
        assert card.psychographic_class in card.theory_text
        assert card.motivational_driver in card.theory_text
        is_hedonic = card.psychographic_class == "HEDONIC"
        assert ("SELF" in card.theory_text, "ACT" in card.theory_text) == (
            is_hedonic,
            not is_hedonic,
        )


def test_json_payload_contains_nested_statistics(spark, data_dir):
    expected = {"class_distribution": {}, "driver_distribution": {}, "top_apps": {}}
    for row in run_sql(
        data_dir, f"FROM ({dashboard_sql.STATISTICS}) ORDER BY place"
    ).to_pylist():
        if row["label"] == "ALL":
            expected[row["section"]] = row["n_apps"]
        elif row["place"] == 0:
            expected[row["section"]][row["label"]] = row["n_apps"]
        else:
            app = {name: row[name] for name in ("title", "genre", "real_installs")}
            expected["top_apps"].setdefault(row["label"], []).append(app)
    assert (
        json.loads(dashboard.dashboard_payload(spark, data_dir).first().payload)
        == expected
    )


def test_audit_prompts_include_app_fields_and_share_one_template(spark, awkward):
    field_formats = (
        '- Title: "{title}"\n',
        '- Genre: "{genre}"\n',
        '- Package: "{original_id}"\n',
        "- Psychographic: {psychographic_class}\n",
        "- Motivational Driver: {motivational_driver}\n",
    )
    prompts = [
        row.prompt for row in sorted(audit.audit_prompts(spark, awkward).collect())
    ]
    templates = set()
    for prompt, app in zip(
        prompts, query_ordered_by_seq(awkward, dataset_sql.CLASSIFIED), strict=True
    ):
        for field_format in field_formats:
            assert field_format.format(**app) in prompt
            prompt = prompt.replace(field_format.format(**app), "")
        templates.add(prompt)
    (template,) = templates
    expected_terms = (
        *CLASSES,
        *DRIVERS,
        "JSON",
        "psychographic",
        "motivational_driver",
        "reasoning",
    )
    assert all(term in template for term in expected_terms)


def test_share_percent_rounds_half_up_to_two_decimals(spark, inputs):
    apps = [
        {"original_id": str(n), "genre": "Fun" if n < 201 else "Other"}
        for n in range(20_000)
    ]
    data_dir = inputs(
        apps=apps, genre_rules=[{"genre": "Fun", "motivational_driver": "Escape"}]
    )
    shares_df = classification.class_driver_shares(spark, data_dir).filter(
        "level = 'driver'"
    )
    assert dict(shares_df.select("label", "share_percent").collect()) == {
        "Escape": 1.01,
        "Achievement": 99.0,
    }


def test_find_first_match_with_facet_filters(spark, inputs):
    titles = [None, "Plain 100x", "100% Chat", "100% Clock"]
    data_dir = inputs(apps=[{"original_id": title, "title": title} for title in titles])
    apps_df = Dataset(spark, data_dir, builtin_rules=True).classified

    def search(query: str, *facet_values: str) -> list[str]:
        return [
            row.title
            for row in facets.find_first_match(
                facets.filter_by_facets(apps_df, *facet_values), query
            ).collect()
        ]

    assert search(" 100% C") == ["100% Chat"]
    assert (
        search("100%", "PRAGMATIC")
        == search("100%", "ALL", "Achievement")
        == ["100% Clock"]
    )
    assert (
        search("100", "PRAGMATIC", "Connection") == search(" ") == search("1_0") == []
    )
