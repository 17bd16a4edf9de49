import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from motivemap.errors import ConfigurationError
from motivemap.llm import queries
from motivemap.llm.sharding import assign_shards, write_shards
from tests.llm.support import index_by_doc_id, read_texts


def make_doc_ids_df(spark, n_rows):
    return spark.range(n_rows).withColumnRenamed("id", "doc_id")


def get_shard_sizes(rows, n_shards) -> list[int]:
    """Return the row count of each shard, asserting that its slots are contiguous from 0."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(n_shards)]


def test_manifest_is_balanced_and_describes_every_document(spark, corpus):
    rows = queries.document_shards(spark, corpus).collect()
    sizes = get_shard_sizes(rows, 40)
    assert max(sizes) - min(sizes) <= 1
    encoded_texts = {
        doc_id: text.encode() for doc_id, text in read_texts(corpus).items()
    }
    assert sorted(
        (r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in rows
    ) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_texts.items()
    )


@pytest.mark.parametrize("slack, capacity", [(0.0, 100), (0.25, 125), (100.0, 10_100)])
def test_rows_skip_only_full_shards_on_hash_ring(spark, slack, capacity):
    nodes_df = spark.range(6 * 3).selectExpr("xxhash64(id div 3, id % 3)", "id div 3")
    ring = sorted(map(tuple, nodes_df.collect()))
    sharded_df = assign_shards(
        make_doc_ids_df(spark, 600), 6, slack=slack, virtual_nodes=3
    )
    rows = sharded_df.withColumn("position", F.xxhash64("doc_id")).collect()
    sizes = get_shard_sizes(rows, 6)
    assert sum(sizes) == 600 and max(sizes) <= capacity
    for row in rows:
        start = bisect_left(ring, (row.position,))
        probe_order = [shard for _, shard in ring[start:] + ring[:start]]
        assert all(
            sizes[shard] == capacity
            for shard in probe_order[: probe_order.index(row.shard)]
        )


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    df = make_doc_ids_df(spark, 20_000)
    before, after = (
        index_by_doc_id(assign_shards(df, n_shards), "shard", "slot")
        for n_shards in (10, 11)
    )
    assert (
        sum(before[doc_id][0] != after[doc_id][0] for doc_id in before)
        < 1.6 * len(before) / 11
    )
    assert (
        index_by_doc_id(assign_shards(df.repartition(7), 10), "shard", "slot") == before
    )


def test_hot_key_overflows_while_small_groups_stay_colocated(spark, as_if_large):
    df = make_doc_ids_df(spark, 3000).withColumn(
        "key", F.expr("if(doc_id < 1000, NULL, doc_id div 4)")
    )
    rows = assign_shards(df, 7, key="key").collect()
    assert set(get_shard_sizes(rows, 7)) == {428, 429}
    shards_per_key = Counter(key for key, _ in {(row.key, row.shard) for row in rows})
    assert (
        shards_per_key[None] >= 3
        and sum(count - 1 for count in shards_per_key.values()) < 7
    )


def test_assigns_slots_and_preserves_columns_of_edge_case_rows(unruly):
    sharded_df = assign_shards(unruly, 4)
    assert sorted(get_shard_sizes(sharded_df.collect(), 4)) == [1, 1, 2, 2]
    before, after = (
        Counter(df.drop("shard", "slot").collect()) for df in (unruly, sharded_df)
    )
    assert before == after


def test_shards_are_written_as_directories(spark, unruly, tmp_path):
    write_shards(unruly, str(tmp_path / "shards"), 2, key="text")
    assert get_shard_sizes(
        spark.read.parquet(str(tmp_path / "shards")).collect(), 2
    ) == [2, 1]


def test_rejects_hash_ring_too_large_to_broadcast(spark):
    with pytest.raises(ConfigurationError):
        assign_shards(make_doc_ids_df(spark, 1), 1_000_000)
