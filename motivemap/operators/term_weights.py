"""TF-IDF weights over the exact vocabulary, which is joined rather than hashed or collected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motivemap.operators.joins import ROWS_PER_TASK, HotKeys, estimate_num_tasks
from motivemap.sources.storage import checkpoint


def compute_term_frequencies(df: DataFrame, doc_col: str, terms: Column) -> DataFrame:
    """Return ``(doc_col, term, tf)`` rows, given one array of ``terms`` per document.

    Terms are counted by run-length encoding each sorted array, so a task only holds one document
    at a time.
    """
    starts = (
        "filter(sequence(0, size(terms)), i -> NOT get(terms, i) <=> get(terms, i - 1))"
    )
    run = "struct(terms[start] AS term, starts[i + 1] - start AS tf)"
    runs = f"transform(slice(starts, 1, greatest(size(starts) - 1, 0)), (start, i) -> {run})"
    return (
        df.select(doc_col, F.sort_array(terms).alias("terms"))
        .selectExpr("*", f"{starts} AS starts")
        .selectExpr(doc_col, f"inline({runs})")
    )


def compute_tf_idf(
    tf_df: DataFrame, doc_col: str, n_documents: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add a TF-IDF ``weight``, L2-normalized per document, to ``(doc_col, term, tf)`` rows.

    The IDF is smoothed as if one extra document contained every term, and offset by 1 so that a
    term found in every document still has a nonzero weight.
    """
    tf_df = checkpoint(tf_df)
    idf_df = tf_df.groupBy("term").agg(
        F.expr(f"1 + ln({n_documents + 1} / (count(*) + 1)) AS idf")
    )
    l2_norm = f"sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY {doc_col}))"
    n_tasks = estimate_num_tasks(tf_df.sparkSession, tf_df.count(), rows_per_task)
    joined = HotKeys.of(tf_df, ["term"]).join(tf_df, idf_df, doc_col, tasks=n_tasks)
    partitioned = joined.repartition(n_tasks, doc_col)
    return partitioned.selectExpr(
        doc_col, "term", "tf", f"tf * idf / {l2_norm} AS weight"
    )
