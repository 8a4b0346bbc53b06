"""Task parallelism for CPU-heavy row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_over_cores(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``df`` redistributed round-robin over the session's default parallelism
    when its ``source`` scan has fewer splits than that; otherwise ``df``.

    Parsing and cleaning JSON bodies runs at about 1 MB/s per core, far below
    what moving the raw text through a shuffle costs per byte, and runs in as
    many tasks as the scan has splits.  An input with fewer splits than the
    cluster has cores (a small export, one run of an incremental load, or a
    few large unsplittable row groups) would keep most cores idle; it is
    spread first.  An input already split finer than the cluster has cores is
    left alone and pays no shuffle.  ``source`` must be a plain scan: counting
    its splits plans it without running a job.
    """
    scan = df if source is None else source
    target = df.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
