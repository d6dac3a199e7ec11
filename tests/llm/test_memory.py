"""Tests that tasks use bounded memory and release it on completion."""

import numpy as np
import pyarrow as pa

from cinderline.llm.memory import with_memory_release
from cinderline.llm.tables import store


def test_releases_memory_before_each_batch_and_on_completion(monkeypatch):
    events = []
    monkeypatch.setattr(
        "cinderline.llm.memory.release_memory", lambda: events.append("released")
    )

    def process_batches(batches):
        for batch in batches:
            events.append("batch")
            yield batch
        events.append("done")

    assert list(with_memory_release(process_batches)(iter([1, 2]))) == [1, 2]
    assert events == ["released", "batch", "released", "batch", "done", "released"]


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"bytes": np.array([batch.nbytes])}) for batch in batches
        )

    texts = spark.range(0, 3000, 1, 1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    batch_sizes = [
        row.bytes
        for row in store(texts.mapInArrow(get_batch_sizes, "bytes long")).collect()
    ]
    assert sum(batch_sizes) >= 30_000_000 and max(batch_sizes) < 9_000_000
