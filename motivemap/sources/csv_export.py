"""CSV exports of the classified catalogue that other tools can read losslessly.

Spark's defaults trim whitespace and escape quotes with backslashes. These exports follow RFC 4180
instead: quotes are doubled, nothing is trimmed, and nulls and empty strings become empty fields.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motivemap.session import run_concurrently
from motivemap.sources.schemas import CLASSIFIED_APPS, LABELS, Schema, to_ddl
from motivemap.sources.storage import exists
from motivemap.taxonomy import CLASSES, DRIVERS

SPLIT_NAMES = tuple(f"{label.lower()}_apps" for label in (*CLASSES, *DRIVERS))

CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep each file small.
_RECORDS_PER_FILE = 1_000_000


def write_joint(apps: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with all ``apps``."""
    _write(apps.select(*CLASSIFIED_APPS), path)


def write_splits(apps: DataFrame, path: str) -> None:
    """Overwrite the two class and four driver exports under ``path``, in one pass over ``apps``.

    Each is a partition such as ``output_name=escape_apps``. Empty exports contain only a header.
    """
    names = F.array(*[F.expr(f"lower({label}) || '_apps'") for label in LABELS])
    _write(
        apps.select(F.explode(names).alias("output_name"), *CLASSIFIED_APPS),
        path,
        "output_name",
    )
    for name in SPLIT_NAMES:
        partition_path = f"{path}/output_name={name}"
        if not exists(apps.sparkSession, partition_path):
            write_joint(apps.filter("false"), partition_path)


def write_stored_splits(apps: DataFrame, path: str) -> None:
    """Write the same exports as ``write_splits``, for ``apps`` that are cheap to rescan.

    A single partitioned write sorts each task's rows by export. Scanning once per export avoids
    buffering rows in memory.
    """
    label_values = zip(LABELS, (CLASSES, DRIVERS))
    splits = [
        apps.filter(F.col(label) == v) for label, values in label_values for v in values
    ]
    paths = [f"{path}/output_name={name}" for name in SPLIT_NAMES]
    run_concurrently(
        apps.sparkSession, *(partial(write_joint, *args) for args in zip(splits, paths))
    )


def read_joint(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by ``write_joint``. Empty strings are read as null."""
    return read_csv(spark, path, CLASSIFIED_APPS)


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read all exports written by ``write_splits``, with the ``output_name`` partition column."""
    schema = {"output_name": "string", **CLASSIFIED_APPS}
    return read_csv(spark, path, schema).select(*schema)


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read RFC 4180 files, failing on a header or record that doesn't match ``schema``."""
    reader = spark.read.options(**CSV_DIALECT, lineSep="\n")
    return reader.csv(
        path,
        schema=to_ddl(schema),
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    )


def _write(df: DataFrame, path: str, *partition_cols: str) -> None:
    writer = df.write.partitionBy(*partition_cols).options(
        **CSV_DIALECT,
        maxRecordsPerFile=_RECORDS_PER_FILE,
        partitionOverwriteMode="static",
    )
    writer.csv(path, mode="overwrite", emptyValue="", lineSep="\n")
