from collections import Counter
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from motivemap.operators.box_counts import count_in_boxes
from motivemap.operators.dedupe import keep_first
from motivemap.operators.joins import HotKeys, broadcast_if_small, split_by_keys
from motivemap.operators.ranking import exact_medians, number_rows
from motivemap.operators.substrings import find_candidate_substrings
from motivemap.sources.tables import create_literal_table
from tests.support import assert_same_table, get_physical_plan


@pytest.fixture(autouse=True)
def spread_out(as_if_large):
    """Use many partitions so the tests exercise the operators' distributed behaviour."""


def test_keep_first_takes_all_fields_from_one_row_and_is_idempotent(spark):
    rows = [
        (5, "a", "late"),
        (2, "a", None),
        (9, None, "second"),
        (3, None, "first"),
        (4, "", "empty"),
    ]
    df = create_literal_table(
        spark, rows, {"seq": "bigint", "original_id": "string", "title": "string"}
    )
    deduplicated_df = keep_first(df)
    assert sorted(deduplicated_df.select(*df.columns).collect()) == [
        rows[1],
        rows[3],
        rows[4],
    ]
    assert_same_table(keep_first(deduplicated_df), deduplicated_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_distributes_hot_key_and_matches_standard_join(spark, how):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id END AS key"
    )
    skewed_df = spark.range(6000).selectExpr("id", key_expr)
    lookup_df = spark.range(4000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = HotKeys.of(skewed_df, ["key"], rows_per_slice=50).join(
        skewed_df, lookup_df, "id", how
    )
    assert_same_table(joined_df, skewed_df.join(lookup_df, "key", how))
    hot_rows_per_partition = Counter(
        row[0]
        for row in joined_df.select(F.spark_partition_id(), "key").collect()
        if row[1] == 7
    )
    assert max(hot_rows_per_partition.values()) < 2000 / 3


@pytest.mark.parametrize("rows_per_slice", [50, 10_000], ids=["hot key", "no hot key"])
def test_repeated_join_supports_multiple_lookup_tables(spark, rows_per_slice):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    with HotKeys.of(df, ["key"], rows_per_slice).repeated_join(df, "id") as join_lookup:
        for size in (10, 2000):
            lookup_df = spark.range(size).selectExpr(
                "id AS key", f"id + {size} AS value"
            )
            assert_same_table(join_lookup(lookup_df), df.join(lookup_df, "key"))


def test_only_small_tables_are_marked_for_broadcast(spark):
    plans = [
        get_physical_plan(
            spark.range(99).join(
                broadcast_if_small(spark.range(size), max_rows=10), "id"
            )
        )
        for size in (10, 11)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize(("max_keys", "sizes"), [(3, [30, 70]), (2, [100, 0])])
def test_split_by_keys_is_null_safe_and_skips_split_above_max_keys(
    spark, max_keys, sizes
):
    df, keys_df = (
        spark.range(n).selectExpr("nullif(id % 10, 0) AS key") for n in (100, 3)
    )
    assert [
        split_df.count() for split_df in split_by_keys(df, keys_df, ["key"], max_keys)
    ] == sizes


@pytest.mark.parametrize("groups", [(), ("kind",)])
def test_number_rows_matches_window_row_number(spark, groups):
    df = spark.range(3000).selectExpr(
        "id", "least(id % 9, 2) AS kind", "nullif(hash(id) % 3, 0) AS size"
    )
    partition_clause = "PARTITION BY kind" if groups else ""
    expected_df = df.selectExpr(
        "*",
        f"bigint(row_number() OVER ({partition_clause} ORDER BY size DESC, id)) AS n",
    )
    actual_df = number_rows(df, [F.desc("size"), "id"], "n", groups)
    assert_same_table(actual_df.select(*expected_df.columns), expected_df)


def test_medians_within_and_across_buckets(spark):
    rng = Random(2)
    groups = {
        size: [
            rng.choice([0, 5, 2**20 - 1, 2**20, rng.randrange(10**12)])
            for _ in range(size)
        ]
        for size in range(1, 40)
    }
    rows = [
        (group, *entry)
        for group, values in groups.items()
        for entry in Counter(values).items()
    ]
    frequencies_df = create_literal_table(
        spark, rows, dict.fromkeys(("group", "value", "frequency"), "bigint")
    )
    assert dict(exact_medians(frequencies_df).collect()) == {
        group: median(values) for group, values in groups.items()
    }


def test_candidate_substrings_include_all_pattern_matches(spark):
    rng = Random(4)

    def generate_strings(count: int, max_length: int) -> set[str]:
        return {
            "".join(rng.choices("abé\U0001f3b2", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    texts = generate_strings(200, 30)
    patterns = generate_strings(300, 7)
    texts_df = create_literal_table(spark, zip([*texts, "", None]), {"text": "string"})
    patterns_df = create_literal_table(
        spark, zip(map(str.encode, patterns)), {"needle": "binary"}
    )
    matches_df = find_candidate_substrings(texts_df, "text", patterns_df).join(
        patterns_df, "needle"
    )
    assert set(matches_df.selectExpr("text", "string(needle)").collect()) == {
        (text, pattern) for text in texts for pattern in patterns if pattern in text
    }


def test_box_counts_with_duplicate_collinear_and_boundary_points(spark):
    rng = Random(6)

    def generate_point() -> tuple[int, float, float]:
        x = rng.randint(-8, 8) / 2
        y = rng.randint(-8, 8) / 2
        return rng.randrange(3), *rng.choice(
            [(x, y), (x, y), (-0.0, rng.random()), (1.0, 1.0)]
        )

    points = [generate_point() for _ in range(1500)]
    boxes = [
        (box_id, layer, x - box_id % 3, x + box_id % 3, y - 1, y + 1)
        for box_id, (layer, x, y) in enumerate(points[:300])
    ]
    bounds_schema = dict.fromkeys(("min_x", "max_x", "min_y", "max_y"), "double")
    counts_df = count_in_boxes(
        create_literal_table(
            spark, points, {"layer": "int", "x": "double", "y": "double"}
        ),
        create_literal_table(
            spark, boxes, {"box": "bigint", "layer": "int", **bounds_schema}
        ),
        marks_per_task=150,
    )
    assert sorted(counts_df.collect()) == [
        (
            box_id,
            layer,
            sum(
                point_layer == layer and x0 <= x <= x1 and y0 <= y <= y1
                for point_layer, x, y in points
            ),
        )
        for box_id, layer, x0, x1, y0, y1 in boxes
    ]
