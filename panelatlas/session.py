"""Session-level helpers: the shared checkpoint folder and materialising
intermediates that several jobs reuse."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def output_root(spark: SparkSession) -> str:
    """Where jobs write their datasets: the checkpoint folder when one is
    set, otherwise the session's warehouse folder (``spark.sql.warehouse.dir``),
    the location tables of the session are written to."""
    return checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under :func:`output_root`."""
    return f"{output_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_held: list[list[DataFrame]] = []


@contextmanager
def released() -> Iterator[None]:
    """Release at its end what :func:`hold` and :func:`materialize` persisted inside
    the block. For runs whose results are written."""
    _held.append([])
    try:
        yield
    finally:
        for df in _held.pop():
            df.unpersist()


def hold(df: DataFrame) -> DataFrame:
    """Persist ``df`` in memory and on local disk once something computes it."""
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _held:
        _held[-1].append(out)
    return out


def materialize(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Compute ``df`` once for reuse by several later jobs.

    By default the result is persisted in memory and on local disk; a lost
    block is recomputed from the (deterministic) lineage. With ``reliable``
    and a checkpoint folder, the persisted result is also written there and
    its lineage cut, so later stages re-read it instead of recomputing.
    """
    out = hold(df)
    out.count()
    if reliable and checkpoint_dir(df.sparkSession):
        saved = out.checkpoint(eager=True)
        out.unpersist()
        return saved
    return out
