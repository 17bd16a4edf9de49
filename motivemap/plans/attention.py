"""Usage reports by motivational driver, comparing time spent with the catalogue's distribution."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from motivemap.functions.labels import top_driver
from motivemap.functions.sketches import distinct_sketch, estimate_distinct_count
from motivemap.functions.times import utc_date
from motivemap.operators.app_keys import APP_KEY, aggregate_by_app
from motivemap.operators.joins import split_by_keys
from motivemap.operators.timelines import (
    SESSION_GAP_SECONDS,
    sessionize,
    with_historical_and_current_labels,
)
from motivemap.operators.usage import (
    UNKNOWN,
    find_hot_apps,
    filter_invalid_logs,
    filter_valid_logs,
    with_app_labels,
)
from motivemap.plans.dataset import Dataset
from motivemap.plans.releases import build_driver_periods
from motivemap.sources.schemas import LABELS
from motivemap.sources.sinks import (
    date_partition_path,
    collect_distinct_dates,
    replace_date_partitions,
)
from motivemap.sources.storage import checkpoint, exists, resolve_output_dir
from motivemap.sources.tables import DataDir
from motivemap.taxonomy import DRIVERS

_DAYS_PER_WEEK = 7


def label_usage_logs(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate valid records, add their app labels and write them to ``labelled_logs``.

    Records missing a timestamp or an in-range duration go to ``quarantine``. Both tables are
    partitioned by date, and a run overwrites every date present in its input in both tables.
    Records with a null timestamp are upserted by ``log_id`` and stay in quarantine until they are
    redelivered with a timestamp.
    """
    data = Dataset(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "usage")
    logs = _read_dated_logs(data)
    quarantine_path = f"{base_dir}/quarantine"
    dates = [*collect_distinct_dates(logs, "usage_date"), None]
    rejected = filter_invalid_logs(logs).distinct()
    if exists(
        spark,
        null_date_path := date_partition_path(quarantine_path, "usage_date", None),
    ):
        existing = spark.read.schema(logs.schema).parquet(null_date_path)
        redelivered = (
            split_by_keys(logs, existing, ["log_id"])[0].select("log_id").distinct()
        )
        rejected = rejected.unionByName(existing.join(redelivered, "log_id", "anti"))
    rejected = checkpoint(rejected)
    labelled = _deduplicate_and_label_logs(logs, data).select(
        "log_id", "user_id", "original_id", "usage_date", "active_seconds", *LABELS
    )
    replace_date_partitions(
        rejected, quarantine_path, "usage_date", _find_empty_dates(rejected, dates)
    )
    empty_dates = _find_empty_dates(filter_valid_logs(logs), dates)
    return replace_date_partitions(
        labelled, f"{base_dir}/labelled_logs", "usage_date", empty_dates
    )


def attention_restatement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate daily active time by the label at the time of use and by the current label.

    Rows in which the two differ show how much time a relabelling moves between drivers.
    """
    data = Dataset(spark, data_dir)
    logs = filter_valid_logs(_read_dated_logs(data)).drop("user_id").distinct()
    return (
        with_historical_and_current_labels(logs, build_driver_periods(data))
        .groupBy("usage_date", "label_then", "label_now")
        .agg(
            F.expr("count(*) AS n_logs"),
            F.expr("count(DISTINCT original_id) AS n_apps"),
            F.expr("sum(active_seconds) AS total_seconds"),
        )
    )


def usage_sessions(
    spark: SparkSession, data_dir: DataDir, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's records and report each session's first and most used driver."""
    data = Dataset(spark, data_dir)
    logs = filter_valid_logs(data.table("usage_logs")).filter("user_id IS NOT NULL")
    return sessionize(
        with_app_labels(logs.distinct(), data.classified, find_hot_apps(logs)),
        gap_seconds,
    )


def attention_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each driver's share of the catalogue with its share of active time."""
    data = Dataset(spark, data_dir)
    logs = filter_valid_logs(data.table("usage_logs")).select(
        "log_id", "original_id", "active_seconds"
    )
    usage = aggregate_by_app(logs.distinct(), F.expr("sum(active_seconds) AS seconds"))
    # Usage with a null app id is attributed to Unknown, even if it joins to a null-id listing.
    driver_expr = f"if(original_id IS NULL, '{UNKNOWN}', nvl(driver, '{UNKNOWN}'))"
    return (
        data.classified.selectExpr(APP_KEY, "motivational_driver AS driver")
        .join(usage, APP_KEY, "full")
        .selectExpr(
            f"stack(2, driver, driver IS NOT NULL, NULL, {driver_expr}, false, seconds)"
            " AS (motivational_driver, is_app, seconds)"
        )
        .filter("is_app OR seconds IS NOT NULL")
        .groupBy("motivational_driver")
        .agg(
            F.expr("count_if(is_app) AS n_apps"),
            F.expr("nvl(sum(seconds), 0) AS total_seconds"),
        )
        .selectExpr(
            "*",
            "try_divide(n_apps, sum(n_apps) OVER ()) AS catalog_share",
            "try_divide(total_seconds, sum(total_seconds) OVER ()) AS time_share",
        )
        .selectExpr("*", "try_divide(time_share, catalog_share) AS attention_ratio")
    )


def daily_attention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each driver's daily active time, user count, and daily and trailing-week shares."""
    data = Dataset(spark, data_dir)
    daily_totals = (
        _deduplicate_and_label_logs(_read_dated_logs(data), data)
        .groupBy("usage_date", "motivational_driver")
        .agg(
            F.expr("sum(active_seconds) AS seconds"),
            F.expr("count(DISTINCT user_id) AS users"),
        )
    )
    share_expr = (
        "try_divide({0}, sum({0}) OVER (PARTITION BY usage_date)) AS {1}".format
    )
    return (
        _group_by_trailing_week(daily_totals)
        .agg(
            F.expr("sum(seconds) FILTER (WHERE age = 0) AS total_seconds"),
            F.expr("sum(users) FILTER (WHERE age = 0) AS n_users"),
            F.expr("sum(seconds) AS week_seconds"),
        )
        .selectExpr(
            "*",
            share_expr("total_seconds", "day_share"),
            share_expr("week_seconds", "week_share"),
        )
        .filter("total_seconds IS NOT NULL")
        .drop("week_seconds")
    )


def approx_daily_users(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each driver's daily and weekly active users by merging daily sketches.

    Duplicates don't affect a distinct count, so the deduplication shuffle is skipped.
    """
    data = Dataset(spark, data_dir)
    logs = _read_dated_logs(data)
    daily_sketches = (
        with_app_labels(filter_valid_logs(logs), data.classified, find_hot_apps(logs))
        .groupBy("usage_date", "motivational_driver")
        .agg(distinct_sketch("user_id").alias("users"))
    )
    return (
        _group_by_trailing_week(daily_sketches)
        .agg(
            F.expr(
                "max(theta_sketch_estimate(users)) FILTER (WHERE age = 0) AS daily_users"
            ),
            estimate_distinct_count("users").alias("weekly_users"),
        )
        .filter("daily_users IS NOT NULL")
    )


def user_driver_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize each user's activity in listed apps: totals, hedonic share and top driver."""
    data = Dataset(spark, data_dir)
    sum_seconds_if = "sum(active_seconds) FILTER (WHERE {} = '{}') AS {}".format
    return (
        _deduplicate_and_label_logs(
            _read_dated_logs(data).filter("user_id IS NOT NULL"), data
        )
        .filter(f"motivational_driver != '{UNKNOWN}'")
        .groupBy("user_id")
        .agg(
            F.expr("sum(active_seconds) AS total_seconds"),
            F.expr("count(DISTINCT original_id) AS n_apps"),
            F.expr("int(count(DISTINCT usage_date)) AS n_days"),
            F.expr(sum_seconds_if("psychographic_class", "HEDONIC", "hedonic_seconds")),
            *[
                F.expr(sum_seconds_if("motivational_driver", driver, driver))
                for driver in DRIVERS
            ],
        )
        .select(
            "user_id",
            "total_seconds",
            "n_apps",
            "n_days",
            F.expr(
                "try_divide(nvl(hedonic_seconds, 0), total_seconds) AS hedonic_share"
            ),
            top_driver().alias("top_driver"),
        )
    )


def _read_dated_logs(data: Dataset) -> DataFrame:
    return data.table("usage_logs").withColumn("usage_date", utc_date("started_at"))


def _find_empty_dates(logs: DataFrame, dates: list[str | None]) -> set[str | None]:
    return set(dates) - set(collect_distinct_dates(logs, "usage_date"))


def _deduplicate_and_label_logs(logs: DataFrame, data: Dataset) -> DataFrame:
    """Deduplicate valid records and add app labels. Redelivered records are exact duplicates."""
    return with_app_labels(
        filter_valid_logs(logs).drop("started_at").distinct(),
        data.classified,
        find_hot_apps(logs),
    )


def _group_by_trailing_week(daily_df: DataFrame) -> GroupedData:
    """Group daily rows by driver and trailing 7-day window; ``age`` is 0 on a row's own date."""
    exploded = daily_df.selectExpr(
        "*", f"explode(sequence(0, {_DAYS_PER_WEEK - 1})) AS age"
    )
    return exploded.groupBy(
        F.expr("date_add(usage_date, age) AS usage_date"), "motivational_driver"
    )
