"""Streaming tests that stop and restart the job after each batch. Model replies are synthetic."""

import pyarrow.parquet as pq
import pytest

from motivemap.errors import ConfigurationError
from motivemap.operators.labelling import RuleSet
from motivemap.plans.dataset import Dataset
from motivemap.sources import builtin_rules
from motivemap.sources.storage import checkpoint
from motivemap.streaming.crawls import CatalogUpsertJob
from motivemap.streaming.intake import (
    DriverCountsJob,
    TopAppsPerDriverJob,
    ListingDeduplicationJob,
    ListingIngestionJob,
)
from motivemap.streaming.monitors import DailyAgreementJob, HourlyAttentionJob
from motivemap.streaming.runner import catch_up, replay
from tests.support import make_arrow_table, march_timestamp, get_physical_plan


@pytest.fixture
def rules(spark) -> RuleSet:
    return RuleSet(builtin_rules.genre_rules(spark), builtin_rules.keyword_rules(spark))


@pytest.fixture
def classified(spark, inputs):
    apps = [
        {"original_id": "game", "genre": "Puzzle"},
        {"original_id": None, "genre": "Social"},
    ]
    return Dataset(spark, inputs(apps=apps), builtin_rules=True).classified


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that runs a job on a batch and returns the selected output columns.

    With ``simulate_crash``, the batch is reprocessed, as it would be after a failure between
    writing the results and committing the batch to the checkpoint.
    """
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run_batch(
        job, rows: list[dict], *columns: str, simulate_crash: bool = False
    ) -> list[tuple]:
        batch_id = len(list(source_dir.iterdir()))
        pq.write_table(
            make_arrow_table(job.source_table, rows), source_dir / f"{batch_id}.parquet"
        )
        catch_up(job, str(source_dir))
        if simulate_crash:
            for filename in (f"{batch_id}", f".{batch_id}.crc"):
                (tmp_path / "job" / "checkpoint" / "commits" / filename).unlink(
                    missing_ok=True
                )
            catch_up(job, str(source_dir))
        return sorted(job.result().select(*columns).collect())

    return run_batch


def test_ingestion_writes_exactly_once_and_quarantines_malformed_records(
    spark, folder, rules, deliver
):
    job = ListingIngestionJob(spark, folder, rules)
    columns = ("line_id", "motivational_driver")
    lines = [{"raw_line": "a,Yoga,,,,,"}, {"raw_line": "broken"}]
    assert deliver(job, lines, *columns) == [(1, "Growth")]
    second_batch = [{"line_id": 3, "raw_line": "a,Chat,,,,,"}]
    assert deliver(job, second_batch, *columns, simulate_crash=True) == [
        (1, "Growth"),
        (3, "Connection"),
    ]
    assert spark.read.parquet(f"{folder}/quarantine").drop("batch").collect() == [
        (2, "broken", "malformed")
    ]


def test_backfill_is_idempotent(spark, folder, inputs):
    data_dir = inputs(apps=[{"original_id": "same"}] * 7)
    for _ in range(2):
        (app,) = replay(ListingDeduplicationJob(spark, folder), data_dir).collect()
        assert (app.seq, app.n_rows) == (1, 7)
    with pytest.raises(ConfigurationError, match="has changed"):
        replay(
            ListingDeduplicationJob(spark, folder),
            inputs(apps=[{"original_id": "same"}] * 9),
        )


def test_late_listing_with_lower_seq_replaces_deduplicated_record(
    spark, folder, deliver
):
    job = ListingDeduplicationJob(spark, folder)
    columns = ("seq", "title", "n_rows")
    assert deliver(job, [{"seq": 5, "title": "five"}, {"seq": 9}], *columns) == [
        (5, "five", 2)
    ]
    assert deliver(job, [{"seq": 2}], *columns, simulate_crash=True) == [(2, None, 3)]


@pytest.mark.parametrize("compact_every", [1, 16])
def test_late_listing_with_lower_seq_updates_driver_counts(
    spark, folder, rules, deliver, compact_every
):
    job = DriverCountsJob(spark, folder, rules, compact_every)
    columns = "motivational_driver", "n_apps"
    first_batch = [
        {"seq": 5, "genre": "Puzzle"},
        {"seq": 6, "original_id": "b", "genre": "Social"},
    ]
    assert deliver(job, first_batch, *columns) == [("Connection", 1), ("Escape", 1)]
    late_batch = [
        {"seq": 1, "genre": "Social"},
        {"seq": 7, "original_id": "b", "genre": "Health"},
    ]
    assert deliver(job, late_batch, *columns, simulate_crash=True) == [
        ("Connection", 2)
    ]


def test_batch_join_does_not_shuffle_bucketed_catalog(
    spark, folder, rules, classified, deliver, as_if_large
):
    job = DriverCountsJob(spark, folder, rules)
    deliver(job, [{"seq": 5, "genre": "Puzzle"}], "n_apps")
    batch_df = checkpoint(
        classified.select("app_key", "original_id", "seq", *job.columns)
    )
    plan = get_physical_plan(job.moves(batch_df, 1))
    from_join_to_scan = plan[plan.index("ShuffledHashJoin") : plan.index("FileScan")]
    assert "Bucketed: true" in plan and "Exchange" not in from_join_to_scan


def test_sixth_ranked_app_is_promoted_when_top_app_is_replaced(
    spark, folder, rules, deliver
):
    def make_app(seq: int, app_number: int, installs: int) -> dict:
        return {
            "seq": seq,
            "original_id": f"app{app_number}",
            "real_installs": str(installs),
        }

    def run_top_apps_job(*apps, simulate_crash=False) -> list[int]:
        ranked_rows = deliver(
            TopAppsPerDriverJob(spark, folder, rules),
            apps,
            "place",
            "installs",
            simulate_crash=simulate_crash,
        )
        return [installs for _, installs in ranked_rows]

    assert run_top_apps_job(*(make_app(10 + n, n, 10 * n) for n in range(1, 8))) == [
        70,
        60,
        50,
        40,
        30,
    ]
    assert run_top_apps_job(make_app(30, 8, 55), make_app(31, 1, 999)) == [
        70,
        60,
        55,
        50,
        40,
    ]
    assert run_top_apps_job(make_app(1, 7, 0), simulate_crash=True) == [
        60,
        55,
        50,
        40,
        30,
    ]


def test_only_newer_crawl_restores_delisted_app(
    spark, folder, rules, classified, deliver
):
    job = CatalogUpsertJob(spark, folder, rules)
    columns = ("motivational_driver", "update_id")
    job.start_from(classified)

    def make_update(update_id: int, day: int, **fields) -> dict:
        return {
            "update_id": update_id,
            "original_id": "game",
            "crawled_at": march_timestamp(day),
            **fields,
        }

    unchanged_row = ("Connection", None)
    assert deliver(
        job,
        [make_update(1, 5, delisted=True), {"update_id": 9}],
        *columns,
        simulate_crash=True,
    ) == [unchanged_row]
    assert deliver(job, [make_update(2, 4)], *columns) == [unchanged_row]
    duplicate_and_new_updates = [
        make_update(1, 5, delisted=True),
        make_update(3, 5, genre="Health"),
    ]
    assert deliver(job, duplicate_and_new_updates, *columns) == [
        unchanged_row,
        ("Growth", 3),
    ]
    assert [
        row.update_id for row in spark.read.parquet(f"{folder}/quarantine").collect()
    ] == [9]


def test_late_replies_update_daily_agreement(spark, folder, classified, deliver):
    job = DailyAgreementJob(spark, folder, classified)
    columns = ("n_replies", "n_errors", "agreement_percent")
    matching_response = (
        '{"psychographic": "hedonic", "motivational_driver": "Connection"}'
    )
    replies = [
        {"replied_at": march_timestamp(day), "response": matching_response}
        for day in (1, 28)
    ]
    assert deliver(job, replies, *columns) == [(1, 0, 100)] * 2
    late_replies = [
        {"replied_at": march_timestamp(1)},
        {"response": matching_response},
        {"replied_at": march_timestamp(1), "original_id": "?"},
    ]
    assert deliver(job, late_replies, *columns, simulate_crash=True) == [
        (1, 0, 100),
        (2, 1, 50),
    ]


def test_logs_are_deduplicated_across_batches(spark, folder, classified, deliver):
    job = HourlyAttentionJob(spark, folder, classified)
    columns = ("n_logs", "total_seconds")

    def make_log(seconds: int, day: int) -> dict:
        return {
            "log_id": seconds,
            "original_id": "game",
            "started_at": march_timestamp(day),
            "active_seconds": seconds,
        }

    assert deliver(
        job, [make_log(1, 1), make_log(500, 28), make_log(500, 28)], *columns
    ) == [(1, 1), (1, 500)]
    duplicate_and_late_logs = [make_log(1, 1), make_log(500, 28), make_log(10, 1)]
    assert deliver(job, duplicate_and_late_logs, *columns, simulate_crash=True) == [
        (1, 500),
        (2, 11),
    ]
