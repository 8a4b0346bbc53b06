"""Which landed runs a history load applies, and why others are skipped."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.sources.landed import LandedExports
from vulnscope.sources.pages import audit_export_pages
from vulnscope.sources.staging import materialize

NO_MANIFEST = "no_manifest"
INCOMPLETE = "incomplete"
EMPTY = "empty"
NO_MAPPING = "no_mapping"
APPLIED = "applied"
WITHDRAWN = "withdrawn"


def known_manifests(landed: LandedExports, decided_before: DataFrame | None = None) -> DataFrame:
    """``run_id, ts`` of the landed manifests and those decided by earlier loads."""
    known = landed.manifests().select("run_id", "ts")
    if decided_before is not None:
        known = known.unionByName(decided_before.select("run_id", F.col("snapshot_ts").alias("ts")))
    return known.dropDuplicates(["run_id"])


def decide_runs(
    landed: LandedExports,
    deduped: DataFrame,
    decided_before: DataFrame | None = None,
    lookups: DataFrame | None = None,
    withdrawn: Collection[int] = (),
) -> DataFrame:
    """Outcome of every run not decided before: ``run_id, snapshot_ts, outcome``.

    ``snapshot_ts`` is the manifest time as a reporting-zone wall clock.  In
    order: ``no_manifest``; ``withdrawn`` (taken out by hand); ``incomplete`` (a shard's page chain is not
    accepted); ``empty`` (no valid finding, so nothing is written, not even
    products); ``no_mapping`` (a repository among its valid findings has no
    successful lookup in this run nor in an earlier one with a manifest,
    applied or not); else ``applied``.

    ``decided_before`` lists the runs that earlier loads decided; ``lookups``
    holds their lookups too and defaults to those of ``landed``.
    """
    manifests = landed.manifests()
    runs = manifests.select("run_id").unionByName(landed.finding_items.select("run_id")).distinct()
    if decided_before is not None:
        runs = runs.join(decided_before.select("run_id"), "run_id", "left_anti")
    incomplete = (
        audit_export_pages(landed).filter(~F.col("accepted")).select("run_id").distinct()
        .withColumn("_incomplete", F.lit(True))
    )
    # The findings are read once, for their few distinct repositories per run.
    repositories = materialize(deduped.select("run_id", "repository_id").distinct())
    nonempty = repositories.select("run_id").distinct().withColumn("_nonempty", F.lit(True))
    first_answer = (
        (landed.repo_lookups if lookups is None else lookups).filter(F.col("ok")).select("run_id", "repository_id")
        .join(known_manifests(landed, decided_before), "run_id")
        .groupBy("repository_id").agg(F.min("ts").alias("_first_ts"))
    )
    lacking = (
        repositories.filter(F.col("repository_id").isNotNull())
        .join(manifests.select("run_id", "ts"), "run_id")
        .join(first_answer, "repository_id", "left")
        .filter(F.col("_first_ts").isNull() | (F.col("_first_ts") > F.col("ts")))
        .select("run_id").distinct().withColumn("_lacking", F.lit(True))
    )
    return (
        runs.join(manifests.select("run_id", "ts"), "run_id", "left")
        .join(incomplete, "run_id", "left")
        .join(nonempty, "run_id", "left")
        .join(lacking, "run_id", "left")
        .select(
            "run_id",
            F.col("ts").alias("snapshot_ts"),
            F.when(F.col("ts").isNull(), F.lit(NO_MANIFEST))
            .when(F.col("run_id").isin(list(withdrawn)), F.lit(WITHDRAWN))
            .when(F.col("_incomplete"), F.lit(INCOMPLETE))
            .when(F.col("_nonempty").isNull(), F.lit(EMPTY))
            .when(F.col("_lacking"), F.lit(NO_MAPPING))
            .otherwise(F.lit(APPLIED))
            .alias("outcome"),
        )
    )


def answering_runs(decisions: DataFrame, decided_before: DataFrame | None = None) -> DataFrame:
    """``run_id, applied_run_id``: the applied run that each run's lookups count for.

    Lookups of a skipped run are not repeated within a day, so they count for
    the next applied run.  One row per run: a single ordered window is bounded
    by the number of runs.
    """
    runs = decisions.select("run_id", "snapshot_ts", "outcome", F.lit(True).alias("_new"))
    if decided_before is not None:
        runs = runs.unionByName(decided_before.select("run_id", "snapshot_ts", "outcome", F.lit(False).alias("_new")))
    following = Window.orderBy("snapshot_ts", "run_id").rowsBetween(0, Window.unboundedFollowing)
    applied = F.when(F.col("outcome") == APPLIED, F.struct("run_id", "_new"))
    return (
        runs.filter(F.col("snapshot_ts").isNotNull())
        .withColumn("_to", F.first(applied, ignorenulls=True).over(following))
        .filter("_to._new")
        .select("run_id", F.col("_to.run_id").alias("applied_run_id"))
    )
