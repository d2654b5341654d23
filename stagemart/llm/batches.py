"""Run a function over the texts of a DataFrame in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of one slice hold about ``limit`` bytes (one long text may hold more)."""
    sizes = batch.column("text").cast(pa.large_string()).fill_null("")
    sizes = np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1])
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(docs: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], dict]], *columns: str, limit: int = SLICE_BYTES) -> DataFrame:
    """Rows that a function returns (as columns) for each slice of ``doc_id``, ``text`` and ``columns``.

    ``make`` runs once per task and returns that function, so tables are built once and stay out of the plan.
    ``limit`` is the size of a slice in bytes of text. Spark keeps a task's process for later tasks, so memory that
    Arrow no longer uses is given back after each batch.
    """

    def run(batches):
        function = make()
        for batch in batches:
            if len(batch):
                for part in slices(batch, limit):
                    yield pa.RecordBatch.from_pydict(function(part))
                del batch, part
                pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text", *columns).mapInArrow(run, schema)
