"""Landed scanner exports.

An export run lands as pages of findings (``finding_items``), pages of the
product catalogue (``product_items``) and one answer page per repository
lookup (``repo_lookups``).  A manifest row in ``scan_runs`` is written last
and marks the run's export as finished.  ``product_grants`` and
``service_products`` are small dimension tables maintained by hand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnscope.config import DEFAULT_CONFIG, LifecycleConfig
from vulnscope.functions.times import instant_to_local

LANDED_TABLES = (
    "scan_runs",
    "finding_items",
    "product_items",
    "repo_lookups",
    "product_grants",
    "service_products",
)


@dataclass(frozen=True)
class LandedExports:
    """The landed tables of one deployment, as DataFrames."""

    scan_runs: DataFrame
    finding_items: DataFrame
    product_items: DataFrame
    repo_lookups: DataFrame
    product_grants: DataFrame
    service_products: DataFrame
    config: LifecycleConfig = DEFAULT_CONFIG
    path: str | None = None

    def source_path(self, table: str) -> str:
        """Where a landed table is stored (when read with :func:`read_landed`)."""
        if self.path is None:
            raise ValueError("these exports were not read from a folder")
        return f"{self.path}/{table}.parquet"

    def source_glob(self, table: str) -> str:
        """A glob matching a landed table's file or folder, usable as a file-stream source."""
        if self.path is None:
            raise ValueError("these exports were not read from a folder")
        return f"{self.path}/{table}.parquet*"

    @property
    def spark(self) -> SparkSession:
        return self.finding_items.sparkSession

    def refreshed(self) -> LandedExports:
        """The same exports with the files that landed since they were opened: an
        opened table keeps the list of files that it found."""
        return self if self.path is None else read_landed(self.spark, self.path, self.config)

    def manifests(self) -> DataFrame:
        """One row per run with a manifest: ``run_id, snapshot_ts`` (UTC) and
        ``ts``, the snapshot time as a reporting-zone wall clock.

        A manifest uploaded twice holds identical rows, so one copy is kept.
        """
        return (
            self.scan_runs.select("run_id", "snapshot_ts")
            .dropDuplicates(["run_id"])
            .withColumn("ts", instant_to_local(F.col("snapshot_ts"), self.config.local_offset_minutes))
        )

    def for_runs(self, run_ids: list[int]) -> LandedExports:
        """The same exports with the landed pages and lookups of ``run_ids``
        only.  The ids become a literal filter, so scans of the landed tables
        skip other runs' partitions or row groups."""
        keep = F.col("run_id").isin(list(run_ids))
        return LandedExports(
            self.scan_runs, self.finding_items.filter(keep), self.product_items.filter(keep),
            self.repo_lookups.filter(keep), self.product_grants, self.service_products, self.config, self.path,
        )

    def with_manifests(self, runs: DataFrame) -> LandedExports:
        """The same exports restricted to the manifests in ``runs``."""
        return LandedExports(
            runs, self.finding_items, self.product_items, self.repo_lookups,
            self.product_grants, self.service_products, self.config, self.path,
        )


def read_landed(spark: SparkSession, path: str, config: LifecycleConfig = DEFAULT_CONFIG) -> LandedExports:
    """Read the landed tables stored as ``<path>/<table>.parquet``."""

    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")

    return LandedExports(*(table(name) for name in LANDED_TABLES), config=config, path=path.rstrip("/"))
