from collections import Counter

from pyspark.sql import functions as F

from motivemap.operators.term_weights import compute_term_frequencies
from tests.support import get_physical_plan


def test_term_frequencies_are_computed_per_row_without_aggregation(spark):
    documents = [["b", "a", "b", "c", "b"], [], ["a"], ["z", "z"], None]
    documents_df = spark.createDataFrame(
        list(enumerate(documents)), "seq bigint, words array<string>"
    )
    counts_df = compute_term_frequencies(documents_df, "seq", F.col("words"))
    expected = [
        (seq, *pair)
        for seq, words in enumerate(documents)
        for pair in Counter(words).items()
    ]
    assert sorted(counts_df.collect()) == sorted(expected)
    assert "Aggregate" not in get_physical_plan(counts_df)
