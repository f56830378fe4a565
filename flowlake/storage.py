"""Where jobs put their outputs and scratch data.

Scratch data goes under the session's checkpoint directory, which on a cluster
is shared storage every executor can reach. The library never sets that
directory itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Found = TypeVar("Found")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint directory is configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to shared storage.")
    return root.rstrip("/")


def if_written(read: Callable[[], Found]) -> Found | None:
    """What `read` returns, or None if its path does not exist yet; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the checkpoint directory, unique to this call."""
    return f"{checkpoint_root(spark)}/flowlake-{purpose}-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named parquet table inside a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
