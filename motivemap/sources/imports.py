"""Ingest listings from external data sources into the ``apps`` input table."""

import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from motivemap.errors import DuplicateKeyError, MissingTableError, SchemaError
from motivemap.sources.schemas import LISTING, to_ddl
from motivemap.sources.sinks import replace_table_if_valid
from motivemap.sources.tables import create_literal_table

# Maps listing fields to the column names used by store scrapers, where they differ.
SCRAPER_NAMES = {"original_id": "OriginalID", "real_installs": "realInstalls"}

ROWS_PER_RANGE = 20_000

_FILE_SCHEMA = {"location": "string", "query": "string"}
_RAW_SCHEMA = dict.fromkeys(("seq", *LISTING), "string")


def to_listings(
    df: DataFrame, seq_col: str, names: Mapping[str, str] = SCRAPER_NAMES
) -> DataFrame:
    """Conform a DataFrame from any source (CSV, JSON, ORC, JDBC, ...) to the raw listing schema.

    Distributed tables have no inherent row order, so the source must number its rows in the unique
    column ``seq_col``. Each field is read from the column mapped in ``names``, falling back to the
    column of the same name. Invalid values in numeric fields become null.
    """
    source_cols = _resolve_source_columns(df.columns, names, seq_col)
    columns = {field: df[name] for field, name in source_cols.items()}
    # Tools that store integers as floats write 2002.0 for 2002.
    columns["reviews"] = columns["reviews"].try_cast("decimal(19, 0)")
    typed_cols = [
        columns[field].try_cast(dtype).alias(field) for field, dtype in LISTING.items()
    ]
    return df.select(df[seq_col].cast("bigint").alias("seq"), *typed_cols)


def import_sqlite(
    spark: SparkSession, paths: Sequence[str], target: str, table: str = "APPS"
) -> DataFrame:
    """Overwrite the Parquet table ``target`` with listings from SQLite files and read it back."""
    return replace_table_if_valid(
        read_sqlite_listings(spark, paths, table), target, require_unique_seq
    )


def require_unique_seq(listings: DataFrame) -> None:
    """Raise unless ``seq``, which defines the listing order, is unique and non-null."""
    invalid_keys = listings.groupBy("seq").count().filter("count > 1 OR seq IS NULL")
    if examples := [row.seq for row in invalid_keys.orderBy("seq").take(3)]:
        raise DuplicateKeyError(
            f"Refusing to write listings whose seq isn't unique: {examples}."
        )


def read_sqlite_listings(
    spark: SparkSession,
    paths: Sequence[str],
    table: str = "APPS",
    names: Mapping[str, str] = SCRAPER_NAMES,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Read raw listings from SQLite files accessible at the same ``paths`` on every executor.

    One task per file splits its rowids, which also define the source order, into ranges of equal
    row count. The ranges are then read in parallel. The files are opened read-only.
    """
    files = [_build_uri_and_query(path, table, names) for path in paths]

    def split_into_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with _connect(file["location"]) as conn:
                for start_rowid in _iter_range_starts(conn, table, rows_per_range):
                    yield pa.RecordBatch.from_pylist([file | {"first": start_rowid}])

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with _connect(split["location"]) as conn:
                rows = conn.execute(
                    split["query"], (split["first"], rows_per_range)
                ).fetchall()
            columns = [
                pa.array(map(_to_text, values), pa.string()) for values in zip(*rows)
            ]
            yield pa.record_batch(columns, list(_RAW_SCHEMA))

    files_df = create_literal_table(spark, files, _FILE_SCHEMA).repartition(
        max(len(files), 1)
    )
    ranges = files_df.mapInArrow(
        split_into_ranges, to_ddl(_FILE_SCHEMA | {"first": "bigint"})
    )
    repartitioned = ranges.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return to_listings(
        repartitioned.mapInArrow(read_ranges, to_ddl(_RAW_SCHEMA)), "seq", names={}
    )


def _build_uri_and_query(
    path: str, table: str, names: Mapping[str, str]
) -> tuple[str, str]:
    """Return a file's read-only URI and the query that reads one range of its listings."""
    uri = f"{Path(path).resolve().as_uri()}?mode=ro"
    try:
        with _connect(uri) as conn:
            header = conn.execute(
                f"SELECT rowid, * FROM {_quote_identifier(table)} LIMIT 0"
            ).description
    except sqlite3.Error as error:
        raise MissingTableError(
            f"Could not read the table {table} of {path}: {error}."
        ) from None
    fields = ", ".join(
        map(
            _quote_identifier,
            _resolve_source_columns([column[0] for column in header], names).values(),
        )
    )
    range_clause = (
        f"FROM {_quote_identifier(table)} WHERE rowid >= ? ORDER BY rowid LIMIT ?"
    )
    return uri, f"SELECT rowid, {fields} {range_clause}"


def _resolve_source_columns(
    columns: Sequence[str], names: Mapping[str, str], *required: str
) -> dict[str, str]:
    """Map each listing field to its source column."""
    present = {name.lower() for name in columns}
    sources = {}
    for field in LISTING:
        alias = names.get(field, field)
        sources[field] = (
            field if field in present and alias.lower() not in present else alias
        )
    if missing := [
        name for name in (*required, *sources.values()) if name.lower() not in present
    ]:
        raise SchemaError(f"The listings lack these columns: {', '.join(missing)}.")
    return sources


def _iter_range_starts(
    conn: sqlite3.Connection, table: str, rows_per_range: int
) -> Iterator[int]:
    query = f"SELECT rowid FROM {_quote_identifier(table)} WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET ?"
    start_row = conn.execute(query, (-(2**63), 0)).fetchone()
    while start_row:
        yield start_row[0]
        start_row = conn.execute(query, (start_row[0], rows_per_range)).fetchone()


def _connect(uri: str) -> closing[sqlite3.Connection]:
    conn = sqlite3.connect(uri, uri=True)
    conn.text_factory = bytes
    return closing(conn)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _to_text(value: bytes | int | float | None) -> str | None:
    """Convert to a string, since SQLite columns can mix types. Integral floats drop the ``.0``."""
    if isinstance(value, bytes):
        return value.decode(errors="replace")
    if isinstance(value, float) and value.is_integer():
        return f"{value:.0f}"
    return None if value is None else repr(value)
