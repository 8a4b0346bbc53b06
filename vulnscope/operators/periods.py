"""Periods of unchanged state, folded from run-by-run snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.functions.times import ntz_literal

#: Values whose change ends a period.
STATE = ("status", "severity", "repository_id")
PERIOD_COLUMNS = ("issue_id", *STATE, "valid_from", "valid_to", "runs", "ended_by")


def issue_state_periods(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per finding and longest series of applied runs that show it in the
    same state (exact text; null equals null).

    ``snapshots`` holds one row per finding and applied run with the run's
    ``ord``, which numbers the applied runs without gaps; ``runs`` their ``ord, ts``.
    A period is valid from its first run up to, but not including, the next applied
    run after its last; that is null while the latest run still shows it.
    ``ended_by`` tells whether that next run shows the finding ``changed`` or has it
    ``missing``.  So the periods valid at a run's time are that run's snapshot.

    One shuffle by finding; a finding has at most one row per run.
    """
    line = Window.partitionBy("issue_id").orderBy("ord")
    same = (F.lag("ord").over(line) == F.col("ord") - 1)
    for column in STATE:
        same = same & F.lag(column).over(line).eqNullSafe(F.col(column))
    series = (
        snapshots.select("issue_id", "ord", *STATE)
        .select("*", F.coalesce(~same, F.lit(True)).cast("int").alias("_starts"), F.lead("ord").over(line).alias("_next"))
        .withColumn("_series", F.sum("_starts").over(line))
        .groupBy("issue_id", "_series")
        .agg(
            *(F.first(c).alias(c) for c in STATE),
            F.min("ord").alias("_first"), F.max("ord").alias("_last"), F.max_by("_next", "ord").alias("_next"),
            F.count("*").alias("runs"),
        )
    )
    # One row per applied run: small, whatever the number of findings.
    times = F.broadcast(runs.select("ord", "ts"))
    return (
        series.join(times.select(F.col("ord").alias("_first"), F.col("ts").alias("valid_from")), "_first")
        .join(times.select((F.col("ord") - 1).alias("_last"), F.col("ts").alias("valid_to")), "_last", "left")
        .withColumn(
            "ended_by",
            F.when(F.col("valid_to").isNull(), F.lit(None)).when(F.col("_next") == F.col("_last") + 1, "changed").otherwise("missing"),
        )
        .select(*PERIOD_COLUMNS)
    )


def issues_at(periods: DataFrame, moment) -> DataFrame:
    """The findings and their state as the last applied run up to ``moment`` (a
    reporting-zone wall clock) showed them."""
    at = ntz_literal(moment)
    return periods.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("issue_id", *STATE)
