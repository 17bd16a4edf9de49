"""Raw listing ingestion: parsing, profiling and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.functions.installs import lenient_installs, strict_installs
from motivemap.functions.labels import driver_index
from motivemap.functions.sketches import distinct_sketch, estimate_distinct_count
from motivemap.operators.dedupe import keep_first
from motivemap.operators.listing_records import (
    accepted_listings,
    parse_listing_lines,
    rejected_lines,
)
from motivemap.plans.dataset import Dataset
from motivemap.sources.schemas import LISTING, LISTING_ATTRIBUTES
from motivemap.sources.sinks import replace_table
from motivemap.sources.storage import checkpoint, resolve_output_dir
from motivemap.sources.tables import DataDir, create_literal_table, read_table


def ingest_listing_lines(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Load valid CSV records into the ``listings`` table and invalid ones into ``quarantine``.

    Returns every record as stored, with its status. Records with status ``ok`` have typed fields.
    """
    base_dir = resolve_output_dir(spark, output_dir, "ingest")
    parsed = checkpoint(
        parse_listing_lines(read_table(spark, data_dir, "listing_lines"))
    )
    accepted = replace_table(accepted_listings(parsed), f"{base_dir}/listings")
    rejected = replace_table(rejected_lines(parsed), f"{base_dir}/quarantine")
    return accepted.selectExpr("line_id", "'ok' AS status", *LISTING).unionByName(
        rejected.drop("raw_line"), allowMissingColumns=True
    )


def source_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the null, distinct, empty and padded values of each raw column before a run."""
    unpivoted = read_table(spark, data_dir, "apps").selectExpr(
        f"stack({len(LISTING)}, {', '.join(map(_name_value_sql, LISTING))}) AS (column_name, value)"
    )
    schema = {"column_name": "string", "value": "string", "count": "bigint"}
    zero_counts = create_literal_table(
        spark, [(name, None, 0) for name in LISTING], schema
    )
    text_metric = (
        "CASE WHEN column_name NOT IN ('reviews', 'score') THEN {} END AS {}".format
    )
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr(text_metric("sum(if(value = '', count, 0))", "n_empty")),
            F.expr(text_metric("sum(if(value != trim(value), count, 0))", "n_padded")),
            F.expr(text_metric("max(length(value))", "max_length")),
        )
    )


def approx_unique_apps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct ids and titles, per genre and overall, to size a run.

    This takes one scan and shuffles only sketches, whereas deduplication needs a full shuffle.
    """
    zero_counts = create_literal_table(
        spark, [("all", 0)], {"level": "string", "n_rows": "bigint"}
    )
    return (
        read_table(spark, data_dir, "apps")
        .groupBy(F.expr("genre AS listed_genre"))
        .agg(
            F.expr("count(*) AS n_rows"),
            distinct_sketch("original_id").alias("ids"),
            distinct_sketch("title").alias("titles"),
        )
        .selectExpr(
            "*", "stack(2, 'genre', listed_genre, 'all', NULL) AS (level, genre)"
        )
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("level", "genre")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            estimate_distinct_count("ids").alias("approx_ids"),
            estimate_distinct_count("titles").alias("approx_titles"),
        )
    )


def dedupe_first(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate by package id, returning the first listing and the row count for each id."""
    deduplicated = keep_first(read_table(spark, data_dir, "apps"), n_rows=F.count("*"))
    return deduplicated.select("seq", *LISTING, "n_rows")


def duplicate_id_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report duplicate ids and whether their listings map to conflicting drivers."""
    data = Dataset(spark, data_dir)
    versions = (
        data.listings.filter("original_id IS NOT NULL")
        .groupBy(*LISTING)
        .agg(
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.expr("count(*) AS n"),
        )
        .select("first_seq", "last_seq", "n", "original_id", *LISTING_ATTRIBUTES)
    )
    return (
        data.rules.label(versions)
        .withColumn("driver", driver_index("motivational_driver"))
        .groupBy("original_id")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("min(first_seq) AS first_seq"),
            F.expr("max(last_seq) AS last_seq"),
            F.expr("count(*) AS n_versions"),
            F.expr("bit_count(bit_or(shiftleft(1, driver))) AS n_drivers"),
        )
        .filter("n_rows > 1")
    )


def installs_strict(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each listing's installs as an integer, or 0 if malformed, as the batch build does."""
    listings = read_table(spark, data_dir, "apps")
    return listings.select(
        "seq", "real_installs", strict_installs("real_installs").alias("installs")
    )


def installs_lenient(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse the leading integer of each listing's installs, as the dashboard does."""
    listings = read_table(spark, data_dir, "apps")
    return listings.select(
        "seq", "real_installs", lenient_installs("real_installs").alias("installs")
    )


def _name_value_sql(column: str) -> str:
    """Build SQL for a column's name and its value as a string. Adding 0 normalises -0.0 to 0.0."""
    return f"'{column}', " + (
        column if LISTING[column] == "string" else f"string({column} + 0)"
    )
