import tracemalloc

import pyarrow as pa

from motivemap.operators.tiles import iter_packed_batches, limit_batch_bytes

ARROW_MAX_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_iter_packed_batches_avoids_copying_entire_batch():
    batch = pa.record_batch({"data": [bytes([n]) * 2**20 for n in range(64)]})
    tracemalloc.start()
    try:
        first_bytes = [
            packed_batch["data"][0] for packed_batch in iter_packed_batches([batch])
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert first_bytes == list(range(64)) and peak_bytes < batch.nbytes / 4


def test_batch_byte_limit_is_set_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(ARROW_MAX_BYTES_CONFIG_KEY, "123456")
    for session in (default_session, configured_session):
        limit_batch_bytes(session)
    assert [
        int(session.conf.get(ARROW_MAX_BYTES_CONFIG_KEY))
        for session in (default_session, configured_session)
    ] == [2**23, 123456]
