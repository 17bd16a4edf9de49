from pyspark.sql import functions as F

from motivemap.operators.timelines import with_historical_and_current_labels


def test_skewed_app_logs_are_labelled_in_partitions_of_bounded_size(spark):
    logs_df = spark.range(3000).selectExpr(
        "id AS log_id", "'app' AS original_id", "timestamp_seconds(id) AS started_at"
    )
    periods_df = spark.sql("""
        VALUES ('app', 1, 'Escape', NULL, timestamp_seconds(1000)),
               ('app', 2, 'Growth', timestamp_seconds(1000), NULL),
               ('unused', 1, 'Escape', NULL, NULL)
        AS periods(original_id, period_no, label, valid_from, valid_to)
    """)
    labelled_df = with_historical_and_current_labels(
        logs_df, periods_df, rows_per_task=100
    )
    actual = (
        labelled_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("log_id")
    )
    assert actual.label_then.tolist() == ["Escape"] * 1000 + ["Growth"] * 2000
    assert (
        set(actual.label_now) == {"Growth"} and actual.task.value_counts().max() <= 150
    )
