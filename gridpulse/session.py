"""The shared work folder of a session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and job outputs without an
    explicit path go below it, so they survive executor loss and are visible
    to every node. Raises if the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        root = found if found else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder below the checkpoint root; with ``fresh`` a new unique one."""
    path = "/".join([checkpoint_root(spark), "gridpulse", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path
