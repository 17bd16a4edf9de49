"""Check that no build task sorts all the rows it reads from files."""

import re

import pytest
from pyspark.sql import functions as F

from motivemap.operators.dedupe import keep_first, spread_listings
from motivemap.operators.selection import head_sample, random_sample
from motivemap.plans import dataset
from motivemap.plans.build import BuildSettings, CatalogBuild
from motivemap.sources import storage
from motivemap.sources.tables import create_literal_table
from motivemap.taxonomy import DRIVERS
from tests.support import assert_same_table, get_physical_plan


@pytest.mark.parametrize("random_audit", [False, True])
def test_build_limits_rows_per_driver_before_sorting_audit_sample(
    spark, awkward, tmp_path, monkeypatch, random_audit
):
    plans = []
    original_checkpoint = storage.checkpoint
    monkeypatch.setattr(
        storage,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    settings = BuildSettings(audits_per_driver=2, random_audit=random_audit)
    assert CatalogBuild(
        spark, awkward, str(tmp_path), settings
    ).audits.count() == 2 * len(DRIVERS)
    assert plans[0].count("TakeOrderedAndProject(limit=2,") == len(DRIVERS)


@pytest.mark.parametrize("n", [0, 3, 1200])
@pytest.mark.parametrize("choose", [head_sample, random_sample])
def test_stored_sampling_matches_default_with_unknown_and_null_drivers(
    spark, choose, n
):
    drivers = [*DRIVERS[1:], "Unknown", None] * 10
    rows = [
        (-seq, f"app{seq % 7}" if seq % 3 else None, driver)
        for seq, driver in enumerate(drivers)
    ]
    schema = {"seq": "bigint", "original_id": "string", "motivational_driver": "string"}
    apps_df = create_literal_table(spark, rows, schema)
    assert_same_table(choose(apps_df, n, stored=True), choose(apps_df, n))


def test_labels_are_sorted_only_after_single_shuffle(spark, awkward, monkeypatch):
    app_dataset = dataset.Dataset(spark, awkward)
    rows_per_task = app_dataset.listings.count() // 2
    monkeypatch.setattr(
        dataset, "spread_listings", lambda df: spread_listings(df, rows_per_task)
    )
    plan_nodes = re.findall(
        r"\bSort \[|\bExchange hash", get_physical_plan(app_dataset.labelled)
    )
    assert plan_nodes == ["Sort [", "Exchange hash"]
    assert_same_table(
        app_dataset.labelled, app_dataset.detailed.select(*app_dataset.labelled.columns)
    )


@pytest.mark.parametrize("n_rows", [4_000, 16_000])
def test_partition_size_stays_bounded_as_skewed_input_grows(spark, n_rows):
    listings_df = spark.range(n_rows).selectExpr(
        "-id AS seq",
        "elt(int(id % 3) + 1, NULL, 'common', 'app' || (id div 6)) AS original_id",
        "if(id % 5 = 0, NULL, 'Title ' || id) AS title",
    )
    repartitioned_df = spread_listings(listings_df, rows_per_task=250)
    assert (
        max(
            size
            for _, size in repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 250
    )
    assert_same_table(keep_first(repartitioned_df), keep_first(listings_df))
