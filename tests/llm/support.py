"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from motivemap.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.support import ARROW_TYPES

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two words",
    "two  words\n",
    "a a a a a a a a a",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "It's 42°C — naïve İΣΑΣ, 中文 😀 é J̌\x00\x1c\x85\xa0 end",
    "<|endoftext|> <|ENDOFTEXT|> $5 & #1 | *",
    "x" * 5000,
    " " * 300 + "\n" * 7 + "!" * 33,
]
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row position number content node shard slot ids host words kept score count length label
    fingerprint component group piece start offset rating facts template n_tokens digest a.b
""".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate seeded random text with a large vocabulary and occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 15 + [", ", ".\n"]) for word in words
    ).strip()


def make_documents_table(texts: Iterable[str | None], **columns: list) -> pa.Table:
    """Build documents with IDs from 0, one source and one language; ``columns`` overrides these."""
    texts = list(texts)
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["site"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(defaults | columns, _to_arrow_schema(DOCUMENTS_SCHEMA))


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, **columns))


def write_corpus(data_dir: Path, table: pa.Table, labels: Iterable[dict] = ()) -> str:
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(list(labels), _to_arrow_schema(LABELS_SCHEMA)),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def index_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value (a tuple for several). IDs must be unique."""
    rows = df.select("doc_id", *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(query).to_arrow_table()


def _to_arrow_schema(columns: dict[str, str]) -> pa.Schema:
    return pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
