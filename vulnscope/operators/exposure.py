"""Open findings by vulnerable library, and those that left the export unresolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.config import OPEN


def library_exposure(latest: DataFrame, current: DataFrame, working_mapping: DataFrame) -> DataFrame:
    """One row per library named in unresolved findings of the latest snapshot,
    with the issues, versions, CVEs, repositories and products it affects.

    ``latest`` has one row per issue, so issues are added up by version, CVE and
    repository first; only these sums are repeated for the distinct counts.
    """
    unresolved = current.filter(F.col("is_unresolved_int") == 1).select("issue_id")
    rows = latest.filter(F.col("library_name").isNotNull()).join(unresolved, "issue_id", "left_semi")
    products = (
        rows.select("library_name", "repository_id").distinct()
        .join(working_mapping.select("repository_id", "product_id"), "repository_id")
        .groupBy("library_name").agg(F.count_distinct("product_id").alias("products"))
    )
    return (
        rows.groupBy("library_name", "library_version", "cve_id", "repository_id")
        .agg(F.count("*").alias("issues"), F.count_if(F.col("severity") == "CRITICAL").alias("critical"))
        .groupBy("library_name")
        .agg(
            F.sum("issues").alias("issues"),
            F.sum("critical").alias("critical"),
            F.count_distinct("library_version").alias("versions"),
            F.count_distinct("cve_id").alias("cves"),
            F.count_distinct("repository_id").alias("repositories"),
        )
        .join(products, "library_name", "left")
        .withColumn("products", F.coalesce("products", F.lit(0)).cast("bigint"))
    )


def vanished_issues(snapshots: DataFrame, cohort: DataFrame) -> DataFrame:
    """Findings absent from the latest snapshot whose last known status is open.

    ``snapshots`` holds every snapshot row with the ``ord`` of its run, which
    numbers the applied runs without gaps.
    """
    last = F.max_by(F.struct("ts", "status", "severity", "repository_id"), "ord").alias("last")
    n_runs = snapshots.agg(F.max("ord").alias("_latest"))
    repositories = snapshots.groupBy("repository_id").agg(F.max("ord").alias("_repository_ord"))
    in_debt = cohort.select("issue_id").distinct().withColumn("_in_debt", F.lit(True))
    return (
        snapshots.groupBy("issue_id").agg(last, F.max("ord").alias("ord"))
        .select("issue_id", "last.*", "ord", F.lit(n_runs.first()[0]).alias("_latest"))
        .filter((F.col("ord") < F.col("_latest")) & F.col("status").isin(*OPEN))
        .join(repositories, "repository_id", "left")
        .join(in_debt, "issue_id", "left")
        .select(
            "issue_id", "status", "severity", "repository_id", F.col("ts").alias("last_seen_ts"),
            (F.col("_latest") - F.col("ord")).cast("bigint").alias("runs_missing"),
            F.coalesce(F.col("_repository_ord") < F.col("_latest"), F.lit(False)).alias("repository_gone"),
            F.coalesce("_in_debt", F.lit(False)).alias("in_debt_cohort"),
        )
    )
