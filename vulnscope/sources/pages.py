"""Completeness audit of landed finding exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.sources.landed import LandedExports


def audit_export_pages(landed: LandedExports) -> DataFrame:
    """Per ``(run_id, source_id)`` page chain: pages, items, manifest presence
    and whether the chain is complete.

    A chain is complete when its offsets are 0, page size, 2 x page size, ...
    without gaps and its last page ends the chain: ``has_next`` false ends it,
    ``has_next`` true never does, and with ``has_next`` missing it ends when the
    items received so far reach ``total_count`` or the page is not full.  A
    truncated export (pages missing at the end or in between) is not accepted.
    """
    size = landed.config.page_size
    pages = landed.finding_items.groupBy("run_id", "source_id", "page_offset").agg(
        F.count("*").alias("page_items"),
        F.max("has_next").alias("has_next"),
        F.max("total_count").alias("total_count"),
    )
    chain = Window.partitionBy("run_id", "source_id").orderBy("page_offset")
    received = F.sum("page_items").over(chain.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = (
        F.when(F.col("has_next").isNotNull(), ~F.col("has_next"))
        .otherwise(
            (F.col("total_count").isNotNull() & (F.col("received") >= F.col("total_count")))
            | (F.col("page_items") < size)
        )
    )
    audited = (
        pages.withColumn("received", received)
        .withColumn("in_place", F.col("page_offset") == (F.row_number().over(chain) - 1) * size)
        .withColumn("ends", ends)
        .groupBy("run_id", "source_id")
        .agg(
            F.count("*").cast("int").alias("pages"),
            F.sum("page_items").cast("bigint").alias("items"),
            F.bool_and("in_place").alias("_in_place"),
            F.max_by("ends", "page_offset").alias("_last_ends"),
        )
    )
    with_manifest = landed.manifests().select("run_id", F.lit(True).alias("has_manifest"))
    return (
        audited.join(with_manifest, "run_id", "left")
        .select(
            "run_id",
            "source_id",
            "pages",
            "items",
            F.coalesce(F.col("has_manifest"), F.lit(False)).alias("has_manifest"),
            (F.col("_in_place") & F.col("_last_ends")).alias("chain_complete"),
        )
        .withColumn("accepted", F.col("has_manifest") & F.col("chain_complete"))
    )


def audit_export_pages_sql() -> str:
    """The same audit as one SQL statement for DuckDB (page size 60), used to test it."""
    from pathlib import Path

    return (Path(__file__).with_name("audit_export_pages.sql")).read_text()
