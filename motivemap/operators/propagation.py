"""Label propagation over a neighbour graph (Zhu and Ghahramani, 2002)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motivemap.operators.joins import HotKeys
from motivemap.sources.storage import checkpoint

_STEPS_PER_CHECKPOINT = 4


def propagate_labels(
    edges: DataFrame, labels: Sequence[str], n_steps: int
) -> DataFrame:
    """Score unlabelled nodes over ``n_steps`` synchronous iterations, with one column per label.

    ``edges`` has ``(id, neighbour, weight, label)`` for every unlabelled ``id``; ``label`` is the
    neighbour's, or null. A labelled node always scores 1 for its label. The others start at 0
    and take the weighted sum of their neighbours' scores at each step. Contributions from labelled
    neighbours are constant, so only the edges between unlabelled nodes are joined repeatedly.
    """
    edges = checkpoint(edges)
    seed_aggs = [
        F.expr(f"sum(if(label = '{label}', weight, 0)) AS {label}") for label in labels
    ]
    weighted_scores = [F.expr(f"weight * {label}") for label in labels]
    score_aggs = [F.expr(f"sum({label}) AS {label}") for label in labels]
    scores = seed_scores = checkpoint(edges.groupBy("id").agg(*seed_aggs))
    unlabelled_edges = edges.filter("label IS NULL").drop("label")
    with HotKeys.of(unlabelled_edges, ["neighbour"]).repeated_join(
        unlabelled_edges, "id"
    ) as join_edges:
        for step in range(2, n_steps + 1):
            messages = join_edges(scores.withColumnRenamed("id", "neighbour")).select(
                "id", *weighted_scores
            )
            scores = seed_scores.union(messages).groupBy("id").agg(*score_aggs)
            if step % _STEPS_PER_CHECKPOINT == 0 or step == n_steps:
                scores = checkpoint(scores)
    return scores
