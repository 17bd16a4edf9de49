import sqlite3
from contextlib import closing

import pytest

from motivemap.errors import DuplicateKeyError, MissingTableError, SchemaError
from motivemap.sources.imports import import_sqlite, read_sqlite_listings

COLUMNS = "OriginalID, title, genre, categories, realInstalls, reviews, score"


@pytest.fixture
def store(tmp_path):
    """Provide a factory that writes ``(rowid, ...)`` to a new SQLite file and returns its path."""

    def create_database(filename: str, *rows: tuple, columns: str = COLUMNS) -> str:
        with closing(sqlite3.connect(tmp_path / filename)) as conn, conn:
            conn.execute(f"CREATE TABLE APPS ({columns})")
            insert_sql = (
                f"INSERT INTO APPS (rowid, {columns}) VALUES (?, ?, ?, ?, ?, ?, ?, ?)"
            )
            conn.executemany(
                insert_sql, [(*row, *[None] * (8 - len(row))) for row in rows]
            )
        return str(tmp_path / filename)

    return create_database


def test_multi_file_read_preserves_values_and_sparse_row_ids(spark, store):
    rows = [
        (-(2**63), "", " a\r\n\x00😀 ", "NULL", None, "007", 2**63 - 1, 0.1 + 0.2),
        (1, None, None, None, None, None, -1, float("inf")),
        (2, None, None, None, None, "1,000+", None, 1e300),
        (2**63 - 1, "b", None, None, None, 123456789012345678, 0, 5e-324),
    ]
    paths = [
        store("one.db", rows[1]),
        store("none.db"),
        store("rest.db", rows[0], *rows[2:]),
    ]
    actual = sorted(read_sqlite_listings(spark, paths, rows_per_range=2).collect())
    assert actual == [*rows[:3], (*rows[3][:5], "123456789012345678", 0, 5e-324)]


def test_duplicate_row_id_preserves_existing_table_and_valid_import_overwrites_it(
    spark, store, tmp_path
):
    first_db = store("a.db", (1, "a"))
    second_db = store("b.db", (1, "b"))
    target = str(tmp_path / "apps")
    import_sqlite(spark, [first_db], target)
    with pytest.raises(DuplicateKeyError):
        import_sqlite(spark, [first_db, second_db], target)
    assert [row.original_id for row in spark.read.parquet(target).collect()] == ["a"]
    assert [
        row.original_id for row in import_sqlite(spark, [second_db], target).collect()
    ] == ["b"]


def test_errors_identify_missing_file_table_or_column(spark, store, tmp_path):
    with pytest.raises(MissingTableError, match="absent.db"):
        read_sqlite_listings(spark, [str(tmp_path / "absent.db")])
    with pytest.raises(MissingTableError, match="OTHER"):
        read_sqlite_listings(spark, [store("a.db")], "OTHER")
    with pytest.raises(SchemaError, match="realInstalls"):
        read_sqlite_listings(
            spark, [store("b.db", columns=COLUMNS.replace("realInstalls", "x"))]
        )
