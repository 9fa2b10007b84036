"""Tables that are replaced as a whole, without disturbing their readers.

Each write goes to a folder of its own below the table's root.  A small marker,
written last, makes it the current version, so readers of an earlier version
keep their files and a write that was cut short is never seen.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

_PREFIX, _MARKER = "run=", "_current_since"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path(path))


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a data file, whatever markers its writers leave."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path(path)) and any(
        s.getPath().getName()[0] not in "._" for s in files.listStatus(hadoop_path(path)))


def new_version(root: str) -> str:
    """A folder below ``root`` that no other run writes to; later ones sort later."""
    return f"{root}/{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written folder visible to ``current_version``."""
    files, hadoop_path = _file_system(spark, version)
    files.create(hadoop_path(f"{version}/{_MARKER}")).close()


def published_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """The published folders below ``root``, newest first."""
    files, hadoop_path = _file_system(spark, root)
    if files.exists(hadoop_path(root)):
        for name in sorted((s.getPath().getName() for s in files.listStatus(hadoop_path(root))), reverse=True):
            if name.startswith(_PREFIX) and files.exists(hadoop_path(f"{root}/{name}/{_MARKER}")):
                yield f"{root}/{name}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published folder below ``root``."""
    return next(published_versions(spark, root), None)


def save_version(spark: SparkSession, root: str, save: Callable[[str], None]) -> str:
    """Let ``save`` fill a new folder, make it the current version and return it."""
    version = new_version(root)
    save(version)
    publish(spark, version)
    return version


def write_files(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder; an error if its files went to disks that only the executors see."""
    df.write.parquet(folder)
    if not holds_data(df.sparkSession, folder):  # even an empty table leaves a file
        raise FileNotFoundError(f"executors wrote no file that the driver sees in {folder}: choose an output folder that all machines share")


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the new current version and return a scan of it."""
    return df.sparkSession.read.parquet(save_version(df.sparkSession, root, lambda folder: write_files(df, folder)))
