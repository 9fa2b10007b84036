"""Reading Arrow columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def each(column: pa.Array) -> Iterator:
    """The values one at a time, so that only one of a batch's long texts exists twice."""
    return (value.as_py() for value in column)


def small_batches(rows: int = 1000) -> None:
    """Lowers the session's default of 10,000 rows a batch, which with long
    texts takes hundreds of megabytes in each worker; other settings stay."""
    conf = SparkSession.active().conf
    if conf.get(BATCH_ROWS) == "10000":
        conf.set(BATCH_ROWS, rows)
