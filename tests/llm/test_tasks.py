import gc

import numpy as np
import pyarrow as pa

from cabpulse.llm import tasks

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slices_are_bounded_without_splitting_oversized_texts():
    texts = ["x" * 300_000] * 20 + ["y" * 3 * tasks.SLICE_BYTES] + [""] * 20_000
    slices = [
        batch["text"].to_pylist()
        for batch in tasks.iter_slices([pa.record_batch({"text": texts})])
    ]
    assert [text for chunk in slices for text in chunk] == texts
    assert all(
        len(chunk) == 1
        or (sum(map(len, chunk)) <= tasks.SLICE_BYTES and len(chunk) < 10_000)
        for chunk in slices
    )


def test_worker_gc_excludes_loaded_modules(spark):
    def check_gc_tracks_numpy(batches):
        for _ in tasks.iter_rows(batches):
            pass
        yield [[any(obj is vars(np) for obj in gc.get_objects())]]

    assert (
        tasks.map_partitions(
            spark.range(1, numPartitions=1), check_gc_tracks_numpy, "walked boolean"
        )
        .first()
        .walked
        is False
    )
    assert list(check_gc_tracks_numpy([pa.record_batch({"id": [0]})])) == [[[True]]]


def test_batch_size_is_lowered_only_when_not_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(MAX_BATCH_BYTES_KEY, "123456")
    for session in (default_session, configured_session):
        assert (
            tasks.map_partitions(
                session.range(1, numPartitions=1),
                lambda _: [[np.arange(2)]],
                "n bigint",
            ).count()
            == 2
        )
    assert (
        default_session.conf.get(MAX_BATCH_BYTES_KEY),
        configured_session.conf.get(MAX_BATCH_BYTES_KEY),
    ) == (str(8 << 20), "123456")
