"""Small slices of Arrow batches, so that Python holds a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def short_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Jobs started inside hand Python fewer rows at a time, so that neither side holds many whole texts at once."""
    before = spark.conf.get(ROWS_PER_BATCH)
    spark.conf.set(ROWS_PER_BATCH, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(ROWS_PER_BATCH, before)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose `column` holds about `limit` bytes together; a single longer value comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = before[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(before, done + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
