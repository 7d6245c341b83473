"""Session-level helpers: shared scratch locations and run identifiers."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


# Ids of hexadecimal digits, which fill most of the tables, take half the space with it.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store).  The
    setting is read from the session; only a local session without one gets a
    fresh temporary folder, which is what tests rely on.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS or object storage) before running mercato jobs on a cluster"
        )
    local = tempfile.mkdtemp(prefix="mercato-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """A sortable, unique identifier for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/mercato/{job}/{run_id or new_run_id()}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for the intermediate data of one step, removed when the step ends."""
    path = scratch_path(spark, job)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])

