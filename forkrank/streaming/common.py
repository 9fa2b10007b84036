"""Stream sources and batch-keyed sinks shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forkrank.sources.tables import SCHEMAS, table_path
from forkrank.sources.versions import path_exists


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """A table of ``source_dir`` as a file stream with its declared schema.

    A table stored as a folder is streamed as it is; a table stored as one
    file is picked out of its folder with a file-name filter.  A micro-batch
    takes all files that have arrived unless ``files_per_trigger`` limits it."""
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has drained its input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch folders of a batch-keyed table (empty when none yet)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema + ", batch long")
    return spark.read.parquet(root)


def latest_per_key(df: DataFrame, keys: list[str], batch: str = "batch") -> DataFrame:
    """The newest batch's row for every key of an upsert log."""
    value_cols = [c for c in df.columns if c not in keys and c != batch]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(batch)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
