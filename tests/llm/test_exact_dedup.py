import pyarrow.parquet as pq
import pytest

from motivemap.llm import queries, queries_sql
from motivemap.llm.exact_dedup import DigestIndex
from tests.llm.support import index_by_doc_id, documents, prose, run_sql
from tests.support import assert_same_table, get_physical_plan


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "the index"), buckets=4)


def test_exact_dedup_matches_sql_reference(spark, corpus):
    expected = run_sql(corpus, queries_sql.EXACT_COPIES)
    assert_same_table(queries.exact_copies(spark, corpus), expected)


def test_keeps_document_with_most_code_points_then_smallest_id(spark, index):
    texts = ["ab", "a b", "a\tb", "a\xa0b", None, "", " ", "AB"]
    actual = index_by_doc_id(
        index.add(documents(spark, texts)), "keep_id", "group_size"
    )
    assert actual == dict(enumerate([(1, 3)] * 3 + [(3, 1)] + [(6, 3)] * 3 + [(7, 1)]))


def test_incremental_dedup_uses_index_and_is_idempotent(spark, index):
    index.add(documents(spark, ["old", "other"]))
    batch_df = documents(spark, ["o l d", "new", "n e w"], doc_id=[10, 11, 12])
    for _ in range(2):
        reopened = DigestIndex(spark.newSession(), index.table.folder, buckets=99)
        assert reopened.table.buckets == 4
        actual = index_by_doc_id(
            DigestIndex(spark, index.table.folder).add(batch_df), "keep_id", "kept"
        )
        assert actual == {10: (0, False), 11: (12, False), 12: (12, True)}
        assert sorted(row.keep_id for row in reopened.table.read().collect()) == [
            0,
            1,
            12,
        ]


def test_index_is_sorted_and_not_shuffled_in_anti_join(spark, index, tmp_path):
    index.add(documents(spark, map(prose, range(200))))
    files = list((tmp_path / "the index").glob("*.parquet"))
    digests = [pq.read_table(file)["digest"].to_pylist() for file in files]
    assert len(files) == 4 and all(bucket == sorted(bucket) for bucket in digests)
    probe_df = spark.createDataFrame([(digests[0][0],), (b"new",)], "digest binary")
    plan = get_physical_plan(index.unknown(probe_df))
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )
    assert [row.digest for row in index.unknown(probe_df).collect()] == [b"new"]


def test_compaction_writes_one_file_per_bucket_and_preserves_keep_ids(
    spark, index, tmp_path
):
    for ids in (range(40), range(40, 80)):
        index.add(documents(spark, map(prose, ids), doc_id=ids))
    for _ in range(2):
        compacted = index.compact_into(str(tmp_path / "copy"), buckets=6)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "copy").glob("*.parquet")
    ]
    assert sum(row_counts) == 80 and sum(map(bool, row_counts)) == 6
    batch_df = documents(spark, map(prose, [3, 50, 99]), doc_id=[100, 101, 102])
    assert index_by_doc_id(compacted.add(batch_df), "keep_id") == {
        100: 3,
        101: 50,
        102: 102,
    }


def test_handles_skewed_duplicate_group(spark, index, as_if_large):
    result_df = index.add(documents(spark, ["copy"] * 3000 + ["single"]))
    assert index_by_doc_id(result_df, "keep_id") == {
        **dict.fromkeys(range(3000), 0),
        3000: 3000,
    }


def test_dedup_preserves_columns_of_edge_case_rows(unruly, index):
    deduped_df = index.drop_copies(unruly)
    assert deduped_df.dtypes == unruly.dtypes
    assert index_by_doc_id(deduped_df, "kept") == {1: "extra", None: "extra"}
