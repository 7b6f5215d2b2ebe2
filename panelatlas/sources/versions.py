"""Datasets that are replaced as a whole.

Each run writes its datasets to new folders and then adds one small record that
names them: from then on they are the current ones, all at once. Readers never
see half a run, earlier versions stay until somebody deletes them, and nothing is
overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD = "published_ns long, dataset string, path string"


def new_version(root: str, dataset: str) -> str:
    """A folder for the next version of a dataset below ``root``."""
    return f"{root.rstrip('/')}/{dataset}/version-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Make the datasets in ``paths`` (name to folder) the current ones, together."""
    at = time.time_ns()
    record = spark.createDataFrame([(at, name, path) for name, path in paths.items()], _RECORD)
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_current")


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each dataset's current version."""
    records: DataFrame = spark.read.schema(_RECORD).json(f"{root.rstrip('/')}/_current")
    newest = records.groupBy("dataset").agg(F.max_by("path", "published_ns").alias("path"))
    return {r.dataset: r.path for r in newest.collect()}
