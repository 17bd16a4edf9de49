"""Tests for rerunning usage log labelling against an output directory with existing data."""

import pytest

from motivemap.plans.attention import label_usage_logs
from tests.support import march_timestamp


@pytest.fixture
def deliver(spark, inputs, tmp_path):
    """Label ``(log_id, day, seconds)`` logs and return all labelled and quarantined IDs."""

    def label_logs(*logs: tuple) -> tuple[list[int], list[int]]:
        rows = [
            {
                "log_id": log_id,
                "started_at": day and march_timestamp(day),
                "active_seconds": seconds,
            }
            for log_id, day, seconds in logs
        ]
        labelled_df = label_usage_logs(
            spark, inputs(usage_logs=rows), str(tmp_path / "out")
        )
        quarantined_df = spark.read.schema("log_id bigint").parquet(
            str(tmp_path / "out" / "quarantine")
        )
        return tuple(
            sorted(row.log_id for row in df.collect())
            for df in (labelled_df, quarantined_df)
        )

    return label_logs


def test_corrected_log_is_removed_from_quarantine(deliver):
    assert deliver((1, 1, -5), (2, None, 5), (3, 2, -5)) == ([], [1, 2, 3])
    assert deliver((1, 1, 5), (2, 1, 5)) == ([1, 2], [3])


def test_rerun_clears_labelled_rows_for_day_with_only_invalid_logs(deliver):
    assert deliver((1, 1, 5), (2, 2, 5)) == ([1, 2], [])
    assert deliver((1, 1, None)) == ([2], [1])


def test_null_timestamp_logs_accumulate_in_quarantine_without_duplicates(deliver):
    assert deliver((1, None, 5), (2, None, 5)) == ([], [1, 2])
    assert deliver((2, None, 5), (3, None, 5), (3, None, 5)) == ([], [1, 2, 3])
    assert deliver((4, 1, 5)) == ([4], [1, 2, 3])
