import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    make_documents_table,
    prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write each edge-case text twice plus a very long text, with nulls in all non-ID columns."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 40_000)]
    nullable_cols = {
        name: [None, "x", "y", "x", "x"] * 5 for name in ("lang", "source")
    }
    labels = [
        {"doc_id": n, "quality": [0, 1, None][n % 3], "toxic": n % 2} for n in range(40)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        make_documents_table(texts, **nullable_cols),
        labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("no-documents"), make_documents_table([])
    )


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def unruly(spark):
    """Return six rows with three distinct IDs (one null) and extra columns with conflicting names.

    The longest text for ID 1 duplicates that of ID 2; the longest for the null ID is unique.
    """
    texts = [prose(1), prose(1), "short", prose(1), None, prose(2) + " CC BY-NC"]
    df = documents(spark, texts, doc_id=[1, 1, 1, 2, None, None], source=[None] * 6)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
