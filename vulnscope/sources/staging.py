"""Intermediate results written once and read back, to cut long lineages."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


# Folders that the innermost ``passing_stages`` block has written so far.
_PASSING: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor must reach.

    A cluster names it in ``spark.checkpoint.dir``.  A local session without
    one gets a new temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            base = tempfile.mkdtemp(prefix="vulnscope-")
        sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet under the session's checkpoint
    folder and read back.

    Like a reliable checkpoint it cuts the lineage, so a lost executor
    recomputes nothing before the write and later stages do not repeat the
    upstream work.  Unlike an RDD checkpoint, the input is computed by a
    single job, and readers get column pruning and filter pushdown.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stage-{uuid.uuid4().hex}"
    passing = _PASSING.get()
    if passing is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Remove at the end of the block what ``materialize`` wrote within it.

    For jobs that write their results elsewhere before the block ends; a frame that
    reads a removed table fails afterwards.  Without this, a process that loads
    exports day after day would fill the checkpoint folder.
    """
    written: list[str] = []
    token = _PASSING.set(written)
    try:
        yield
    finally:
        _PASSING.reset(token)
        for name in written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
