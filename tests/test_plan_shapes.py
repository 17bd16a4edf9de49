"""Regression tests for the physical plan properties that scalability depends on."""

import re

import pytest

from motivemap.operators.selection import (
    driver_leaders,
    head_sample,
    random_sample,
    with_lenient_installs,
)
from motivemap.plans import audit, classification, dashboard, listings, popularity
from motivemap.plans.dataset import Dataset
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def count_shuffles(plan: str) -> int:
    return len(
        re.findall(
            r"\bExchange (hashpartitioning|rangepartitioning|SinglePartition)", plan
        )
    )


def test_method_distribution_prunes_columns_and_avoids_sorts_joins_and_udfs(
    spark, sample
):
    plan = get_physical_plan(classification.method_distribution(spark, sample))
    assert "struct<seq:bigint,original_id:string,title:string,genre:string>" in plan
    assert not re.search("Sort|Join|Python", plan)


def test_deduplication_uses_partial_aggregation_before_single_shuffle(spark, sample):
    plan = get_physical_plan(listings.dedupe_first(spark, sample))
    assert count_shuffles(plan) == 1 and "partial_min_by" in plan


@pytest.mark.parametrize("job", [dashboard.attach_coords, dashboard.hover_points])
def test_joins_on_app_id_reuse_partitioning_of_both_sides(spark, sample, job):
    assert count_shuffles(get_physical_plan(job(spark, sample))) == 2


@pytest.mark.parametrize("choose", [driver_leaders, head_sample, random_sample])
def test_selection_applies_partial_window_group_limit_before_shuffle(
    spark, sample, choose
):
    apps_df = with_lenient_installs(Dataset(spark, sample).classified)
    assert re.search(r"WindowGroupLimit.*Partial", get_physical_plan(choose(apps_df)))


def test_large_sample_is_limited_per_salt_bucket_first(spark, sample):
    apps_df = Dataset(spark, sample).classified
    sampled_df = head_sample(apps_df, 1200)
    assert re.search(
        r"hashpartitioning\(motivational_driver#\d+, _share",
        get_physical_plan(sampled_df),
    )
    expected = (
        apps_df.toPandas().sort_values("seq").groupby("motivational_driver").head(1200)
    )
    assert sorted(row.seq for row in sampled_df.collect()) == expected.seq.tolist()


def test_most_installed_avoids_global_sort(spark, sample):
    plan = get_physical_plan(
        Dataset(spark, sample).most_installed(100).select("seq", "place")
    )
    assert "TakeOrderedAndProject" in plan and not re.search(
        "rangepartitioning|SortAggregate", plan
    )


@pytest.mark.parametrize(
    "job", [popularity.top_installed_apps, audit.audit_sample_head]
)
def test_text_columns_of_selected_apps_are_fetched_without_shuffle(spark, sample, job):
    assert count_shuffles(get_physical_plan(job(spark, sample))) == 0


def test_responses_are_decoded_once_without_shuffle(spark, sample):
    plan = get_physical_plan(audit.parse_verdicts(spark, sample))
    assert plan.count("_decode_batch") == 1 and count_shuffles(plan) == 0
