"""The model responses in these tests are synthetic."""

import logging

import numpy as np
import pytest
from motivemap.plans import audit_sql, classification_sql, dataset_sql
from motivemap.plans.build import (
    BuildSettings,
    CatalogBuild,
    catalog_build,
    catalog_build_resume,
    output_inventory,
)
from motivemap.plans.dataset import read_published_apps
from tests import brute_force
from tests.support import assert_same_table, run_sql


def test_build_publishes_labels_map_and_audit(spark, sample, tmp_path):
    apps_df = catalog_build(
        spark, sample, str(tmp_path), BuildSettings(map_size=20_000)
    )
    expected_sql = f"""
        SELECT apps.* EXCLUDE (seq), vector IS NOT NULL AS has_x, has_x AS has_y
        FROM ({classification_sql.LABELLED_APPS}) apps
        LEFT JOIN ({dataset_sql.EMBEDDED}) USING (seq)
    """
    not_null_exprs = [f"embedding_{axis} IS NOT NULL AS has_{axis}" for axis in "xy"]
    assert_same_table(
        apps_df.selectExpr(*apps_df.columns[:-2], *not_null_exprs),
        run_sql(sample, expected_sql),
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "audit_log")),
        run_sql(sample, audit_sql.AUDIT_LOG),
    )
    vectors = run_sql(sample, f"FROM ({dataset_sql.EMBEDDED}) ORDER BY seq")[
        "vector"
    ].to_pylist()
    mapped_df = read_published_apps(spark, str(tmp_path)).filter(
        "embedding_x IS NOT NULL"
    )
    coordinates = brute_force.columns(mapped_df, "seq", "embedding_x", "embedding_y")
    assert (
        brute_force.trustworthiness(
            brute_force.pca_scores(np.array(vectors)), coordinates
        )
        >= 0.94
    )


def test_resumed_build_reuses_stages_and_reports_all_outputs(spark, awkward, caplog):
    expected_sql = f"""
        WITH listed AS (
            SELECT seq IN (SELECT seq FROM ({dataset_sql.EMBEDDED})) AS mapped,
                   unnest(['classified', 'joint', psychographic_class, motivational_driver]) AS name
            FROM ({dataset_sql.CLASSIFIED})
        )
        SELECT lower(name) || '_apps' AS output_name, count(*) AS n_rows,
               count(*) FILTER (mapped) AS n_mapped, NULL::BIGINT AS n_matched
        FROM listed GROUP BY 1
        UNION ALL SELECT 'audit_log', count(*), NULL, count(*) FILTER (audit_matched = 1)
        FROM ({audit_sql.AUDIT_LOG})
    """
    with caplog.at_level(logging.INFO, "motivemap"):
        assert_same_table(
            catalog_build_resume(spark, awkward), run_sql(awkward, expected_sql)
        )
    assert {
        message.split()[-1] for message in caplog.messages if "Reusing" in message
    } == {"labels", "vectors"}


def test_partially_written_stage_is_recomputed(spark, inputs, tmp_path):
    data_dir = inputs(apps=[{"original_id": "a"}, {"original_id": "b"}])
    output_dir = tmp_path / "out"
    assert CatalogBuild(spark, data_dir, str(output_dir)).labels.count() == 2
    assert not (output_dir / "classified_apps").exists()
    for pattern in ("_FINISHED*", "part-*"):
        next((output_dir / "stages" / "labels").glob(pattern)).unlink()
    assert CatalogBuild(spark, data_dir, str(output_dir)).labels.count() == 2


def test_rerun_with_new_input_overwrites_all_outputs(spark, inputs, tmp_path):
    output_dir = str(tmp_path / "out")
    CatalogBuild(
        spark, inputs(apps=[{"original_id": app_id} for app_id in "abc"]), output_dir
    ).run()
    report = CatalogBuild(
        spark, inputs(apps=[{"original_id": "z"}] * 2), output_dir
    ).run()
    assert (
        report.n_loaded,
        report.n_unique,
        report.n_embedded,
        report.agreement_percent,
    ) == (2, 1, 0, 0)
    assert (
        sorted(row.n_rows for row in output_inventory(spark, output_dir).collect())
        == [0] * 4 + [1] * 5
    )
