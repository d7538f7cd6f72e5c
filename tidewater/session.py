"""Session settings and the shared working folder the jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Reports are defined on UTC days, hours and ISO weeks.
UTC = "UTC"

#: Stored tables take a third less room this way than with Spark's default.
COMPRESSED = {"compression": "zstd"}


def pin_utc(spark: SparkSession) -> None:
    """Evaluate dates, hours and weeks in UTC whatever the cluster default is.

    An event with a repeated key is still one event, so repeated keys are let
    through as well; the last value counts.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their tables, stream checkpoints and lineage cuts below it, so
    every executor sees the same files and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no shared folder to name; keep the
        # run's files in a fresh scratch folder of its own.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root, one per job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
