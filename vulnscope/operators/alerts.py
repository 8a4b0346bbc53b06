"""Who is told which findings newly entered the red zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.config import RED

ALERT_COLUMNS = ("run_id", "user_name", "issue_id", "severity", "status", "previous_status")


def departed_issues(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Findings that one of ``runs`` no longer shows though the run before did, with
    their last state: ``run_id`` of the run that lacks them, ``ord`` and ``status``
    of the one that had them.

    Together with the latest snapshot these rows tell the last state of every finding
    ever shown, without reading all snapshots.
    """
    following = F.lead("ord").over(Window.partitionBy("issue_id").orderBy("ord"))
    return (
        snapshots.select("ord", "issue_id", "status", following.alias("_next"))
        .filter(F.col("_next").isNull() | (F.col("_next") > F.col("ord") + 1))
        .join(F.broadcast(runs.select("run_id", (F.col("ord") - 1).alias("ord"))), "ord")  # one row per run
        .select("run_id", "ord", "issue_id", "status")
    )


def newly_red(snapshots: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Findings of ``snapshots`` that are red and were not in the last run that showed
    them, if any did.

    ``earlier`` has states (``ord, issue_id, status``) from before the snapshots.  The
    very first run (``ord`` 1) has nothing to compare with and gives no rows.
    """
    states = snapshots.select("run_id", "ord", "issue_id", "severity", "status", "repository_id")
    if earlier is not None:
        states = states.unionByName(earlier.select("ord", "issue_id", "status"), allowMissingColumns=True)
    before = F.lag("status").over(Window.partitionBy("issue_id").orderBy("ord"))
    was_red = F.coalesce(F.col("previous_status").isin(*RED), F.lit(False))
    return states.withColumn("previous_status", before).filter(
        F.col("run_id").isNotNull() & (F.col("ord") > 1) & F.col("status").isin(*RED) & ~was_red
    )


def alerts_by_user(red: DataFrame, run_mapping: DataFrame, grants: DataFrame) -> DataFrame:
    """One row per run, user and newly red finding in a product the user may see.

    ``run_mapping`` has the working products of each run's repositories.  Users with
    an administrator grant see every product.
    """
    seen = red.join(run_mapping.select("ord", "repository_id", "product_id"), ["ord", "repository_id"])
    admins = grants.filter(F.col("grant_role") == "admin").select("user_name").distinct()
    # Both sides are dimensions: one row per product, one per administrator.
    everything = run_mapping.select("product_id").distinct().crossJoin(admins)
    granted = grants.select("product_id", "user_name").unionByName(everything).distinct()
    return seen.join(granted, "product_id").select(*ALERT_COLUMNS).distinct()
