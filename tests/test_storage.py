import csv
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from motivemap.errors import (
    ConfigurationError,
    DuplicateKeyError,
    MissingTableError,
    SchemaError,
)
from motivemap.operators.app_keys import require_unique_ids
from motivemap.plans import attention, exports, exports_sql, releases
from motivemap.sources.csv_export import SPLIT_NAMES
from motivemap.sources.schemas import CLASSIFIED_APPS
from motivemap.sources.sinks import read_output, replace_table
from motivemap.sources.storage import get_shared_dir
from motivemap.sources.tables import create_literal_table, read_table
from motivemap.streaming.totals import get_totals_table
from tests.support import make_arrow_table, assert_same_table, march_timestamp, run_sql


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    apps = make_arrow_table("apps", []).drop_columns(["title", "reviews"])
    pq.write_table(
        apps.append_column("reviews", pa.array([], pa.string())),
        tmp_path / "apps.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="title is missing; column reviews is string instead of bigint",
    ):
        read_table(spark, str(tmp_path), "apps")


def test_narrower_types_and_extra_columns_are_accepted(spark, tmp_path):
    lines = pa.table(
        {"note": ["x"], "raw_line": ["a"], "line_id": pa.array([7], pa.int32())}
    )
    pq.write_table(lines, tmp_path / "listing_lines.parquet")
    assert read_table(spark, str(tmp_path), "listing_lines").collect() == [(7, "a")]


def test_missing_tables_raise_missing_table_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="apps was not found"):
        read_table(spark, str(tmp_path), "apps")
    with pytest.raises(MissingTableError, match="Build the catalogue first"):
        read_output(spark, str(tmp_path))


def test_duplicate_key_raises_and_preserves_existing_table(spark, tmp_path):
    def make_ids_df(*ids):
        return create_literal_table(spark, zip(ids), {"original_id": "string"})

    path = str(tmp_path / "table")
    replace_table(require_unique_ids(make_ids_df("a", "", None, None)), path)
    with pytest.raises(DuplicateKeyError, match="'b'"):
        replace_table(require_unique_ids(make_ids_df("a", "b", "b")), path)
    assert read_output(spark, path).count() == 4


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def read_csv_records(directory: Path) -> list[list[str]]:
    records = []
    for path in directory.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == list(CLASSIFIED_APPS)
        records += rows
    return records


def test_joint_export_round_trips_through_python_csv_reader(spark, awkward, tmp_path):
    exports.export_joint_csv(spark, awkward, str(tmp_path))
    expected = run_sql(awkward, exports_sql.JOINT_ROWS)
    columns = zip(*read_csv_records(tmp_path / exports.JOINT_FOLDER))
    actual = pa.table(
        [[value or None for value in column] for column in columns],
        list(CLASSIFIED_APPS),
    )
    assert_same_table(actual.cast(expected.schema), expected)


def test_split_export_removes_stale_rows_and_writes_headers_for_empty_outputs(
    spark, awkward, inputs, tmp_path
):
    exports.export_split_csv(spark, awkward, str(tmp_path))
    result = exports.export_split_csv(
        spark, inputs(apps=[{"original_id": "a"}]), str(tmp_path)
    )
    assert sorted(row[:2] for row in result.collect()) == [
        ("achievement_apps", "a"),
        ("pragmatic_apps", "a"),
    ]
    for name in SPLIT_NAMES:
        partition_dir = tmp_path / exports.SPLITS_FOLDER / f"output_name={name}"
        assert (
            list(partition_dir.glob("*.csv"))
            and len(read_csv_records(partition_dir)) <= 1
        )


def test_label_usage_logs_overwrites_only_days_in_input(spark, inputs, tmp_path):
    def label_logs(*logs):
        rows = [
            {
                "log_id": log_id,
                "started_at": day and march_timestamp(day),
                "active_seconds": seconds,
            }
            for log_id, day, seconds in logs
        ]
        result = attention.label_usage_logs(
            spark, inputs(usage_logs=rows), str(tmp_path)
        )
        return sorted(row.log_id for row in result.collect())

    assert label_logs((1, 1, 10), (2, 2, 10), (3, 1, -5), (4, None, 10)) == [1, 2]
    assert label_logs((5, 2, 10), (6, 3, 10)) == [1, 5, 6]
    assert sorted(
        row.log_id for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    ) == [3, 4]


def test_upserts_apply_incrementally_to_stored_catalog(spark, inputs, tmp_path):
    def upsert(*updates):
        data_dir = inputs(
            apps=[{"original_id": "a"}, {"original_id": "b"}], app_updates=updates
        )
        result = releases.catalog_upsert(spark, data_dir, str(tmp_path))
        return sorted(row.original_id for row in result.collect())

    tombstone = {"original_id": "a", "crawled_at": march_timestamp(5), "delisted": True}
    assert upsert(tombstone, {"original_id": "untimed"}) == upsert(tombstone) == ["b"]
    assert upsert(
        *({"original_id": app_id, "crawled_at": march_timestamp(4)} for app_id in "ac")
    ) == ["b", "c"]
    assert [
        row.original_id
        for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    ] == ["untimed"]


def test_versioned_table_ignores_duplicate_and_incomplete_commits(spark, tmp_path):
    table = replace(get_totals_table(spark, str(tmp_path), ["key"]), snapshot_every=2)

    def commit(version: int, amount: int) -> None:
        table.commit(
            version,
            create_literal_table(
                spark, [("k", amount)], {"key": "string", "total": "bigint"}
            ),
        )

    for version, amount in [(0, 1), (1, 10), (1, 10), (2, 100), (2, 100), (3, 1000)]:
        commit(version, amount)
    commit_types = [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())]
    assert commit_types == ["snapshot", "changes"] * 2
    assert [
        table.read(before_version).first().total for before_version in (2, None)
    ] == [11, 1111]
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert (table.latest_version(), table.read().first().total) == (2, 111)
    commit(3, 5000)
    assert table.read().first().total == 5111
