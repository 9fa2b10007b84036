"""Where jobs write their outputs and checkpoints.

Outputs go under ``spark.forkrank.output.dir`` when that session setting exists,
otherwise under ``<spark.sql.warehouse.dir>/forkrank``.  Each source folder
gets its own sub-folder so that jobs over different inputs never mix.  On a
cluster this folder must be one that the driver and all executors see.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``; only when the session has none is a folder under
the output root used.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.forkrank.output.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_root(spark: SparkSession) -> str:
    """The folder under which jobs write tables, models and stream state."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = _strip_scheme(spark.conf.get("spark.sql.warehouse.dir")).rstrip("/") + "/forkrank"
    return root.rstrip("/")


def source_key(source_dir: str) -> str:
    """A short, stable folder name for one input folder."""
    absolute = os.path.abspath(_strip_scheme(source_dir)) if "://" not in source_dir else source_dir
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(absolute.rstrip("/"))) or "root"
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Path of one output of a job over ``source_dir``."""
    return "/".join([output_root(spark), source_key(source_dir), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or (output_root(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Steps that run inside leave no shuffle files; else these stay on the
    executors' disks until the driver happens to collect its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
