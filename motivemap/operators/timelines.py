"""Point-in-time label lookups and sessionization of usage telemetry.

Both range-partition their rows evenly and carry a few values across partition boundaries. This
avoids skew: a hot user or app is spread across tasks in proportion to its record count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motivemap.operators.joins import ROWS_PER_TASK, estimate_num_tasks
from motivemap.operators.ranking import range_partition, with_preceding_max
from motivemap.operators.usage import UNKNOWN
from motivemap.sources.storage import checkpoint

SESSION_GAP_SECONDS = 1800


def with_historical_and_current_labels(
    logs: DataFrame, periods: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add the app's label as of ``started_at`` and its current label to each log record.

    ``logs`` must be unique on ``log_id``. ``periods`` holds each app's consecutive ``(valid_from,
    valid_to, label)`` with their ``period_no``. A label is ``Unknown`` if no period matches.
    """
    logs = checkpoint(logs)
    periods = checkpoint(
        periods.join(logs.select("original_id").distinct(), "original_id", "semi")
    )
    # Events with a null timestamp sort first, so they are visible to all records of their app.
    label_events = periods.selectExpr(
        "original_id",
        "valid_from AS started_at",
        "struct(original_id, period_no, label) AS then",
    ).unionByName(
        periods.filter("valid_to IS NULL").selectExpr(
            "original_id", "struct(original_id, label) AS now"
        ),
        allowMissingColumns=True,
    )
    timeline = logs.unionByName(label_events, allowMissingColumns=True)
    n_partitions = estimate_num_tasks(
        logs.sparkSession, timeline.count(), rows_per_task
    )
    ordered = range_partition(
        timeline, ["original_id", "started_at", "log_id"], n_partitions
    )
    label_expr = "if(last_{0}.original_id = original_id, last_{0}.label, '{1}') AS label_{0}".format
    return (
        with_preceding_max(ordered, last_then=F.col("then"), last_now=F.col("now"))
        .filter("log_id IS NOT NULL")
        .selectExpr(
            *logs.columns, label_expr("then", UNKNOWN), label_expr("now", UNKNOWN)
        )
    )


def sessionize(logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Aggregate labelled ``logs`` into one row per session.

    ``logs`` must have a non-null ``user_id`` and be unique on ``log_id``. A record opens a new
    session if it starts more than ``gap_seconds`` after all of the user's earlier records ended.
    """
    intervals = logs.selectExpr(
        "user_id",
        "unix_micros(started_at) AS start",
        "log_id",
        "motivational_driver AS driver",
        "active_seconds",
        "unix_micros(started_at) + active_seconds * 1000000L AS finish",
    )
    log_struct = F.struct("user_id", "start", "log_id", "driver")
    ordered = range_partition(intervals, ["user_id", "start", "log_id"])
    same_session = (
        f"busy.user_id = user_id AND start - busy.finish <= {gap_seconds} * 1000000L"
    )
    flagged = with_preceding_max(
        ordered, busy=F.struct("user_id", "finish"), previous=log_struct
    )
    flagged = flagged.selectExpr(
        *ordered.columns,
        f"({same_session}) IS NOT TRUE AS opens",
        f"{same_session} AND previous.driver != driver AS switches",
    )
    first_log = F.when(F.col("opens"), log_struct)
    return (
        with_preceding_max(checkpoint(flagged), last_opener=first_log)
        .groupBy(F.coalesce(first_log, "last_opener").alias("first"), "driver")
        .agg(
            F.expr("max(finish) AS finish"),
            F.expr("count(*) AS n_logs"),
            F.expr("sum(active_seconds) AS seconds"),
            F.expr("count_if(switches) AS n_switches"),
        )
        .groupBy("first")
        .agg(
            F.expr("timestamp_micros(max(finish)) AS session_end"),
            F.expr("sum(n_logs) AS n_logs"),
            F.expr("sum(seconds) AS total_seconds"),
            F.expr("min_by(driver, struct(-seconds, driver)) AS top_driver"),
            F.expr("sum(n_switches) AS n_switches"),
        )
        .selectExpr(
            "first.user_id",
            "first.log_id AS first_log_id",
            "timestamp_micros(first.start) AS session_start",
            "session_end",
            "n_logs",
            "total_seconds",
            "first.driver AS opening_driver",
            "top_driver",
            "n_switches",
        )
    )
