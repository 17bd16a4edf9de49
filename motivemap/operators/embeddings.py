"""Select each app's embedding from the stored embedding service responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motivemap.functions.vectors import STORED_WIDTH, vector_status
from motivemap.operators.app_keys import aggregate_by_app
from motivemap.operators.dedupe import keep_last


def get_latest_valid_embeddings(calls: DataFrame, dim: int = STORED_WIDTH) -> DataFrame:
    """Return each id's latest valid ``embedding`` and ``call_id``, even if a later call failed."""
    return keep_last(calls.filter(vector_status("embedding", dim) == "ok"), "call_id")


def summarise_calls(calls: DataFrame, dim: int = STORED_WIDTH) -> DataFrame:
    """Like ``get_latest_valid_embeddings``, but add ``n_calls`` and keep ids with no valid call."""
    valid_call_id = F.when(vector_status("embedding", dim) == "ok", F.col("call_id"))
    return aggregate_by_app(
        calls.withColumn("usable_id", valid_call_id),
        F.expr("count(*) AS n_calls"),
        F.expr("max(usable_id) AS call_id"),
        F.expr("max_by(embedding, usable_id) AS embedding"),
    )
