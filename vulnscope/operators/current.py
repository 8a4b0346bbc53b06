"""Current state: the latest snapshot and the reportable findings in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.config import HIDDEN, OPEN, RED, STATUS_LABELS
from vulnscope.functions.text import clean_text, strip_ws
from vulnscope.functions.times import date_literal

LATEST_COLUMNS = ("ts", "issue_id", "severity", "status", "repository_id", "scanner")

ISSUES_CURRENT_COLUMNS = (
    "issue_id", "severity", "status", "status_display", "is_unresolved_int",
    "repository_id", "repository", "scanner", "created_at", "status_changed_at",
    "ra_deadline", "ts",
)

BY_PRODUCT_COLUMNS = (
    "issue_id", "product_id", "product_name", "severity", "status", "status_display",
    "is_unresolved_int", "scanner", "repository_id", "repository",
)

RED_ZONE_COLUMNS = (
    "issue_id", "product_id", "product_name", "severity", "status_display",
    "days_in_status", "priority_order", "repository_id", "repository", "issue_title",
    "scanner", "library_name", "library_version", "cve_id", "cwe_id", "created_at",
    "ra_deadline", "issue_url",
)

# Red-zone priority: (severity, status) -> order, most urgent first.
PRIORITY_ORDER = (
    ("CRITICAL", "reopened", 1),
    ("CRITICAL", "confirmed", 2),
    ("HIGH", "reopened", 3),
    ("HIGH", "confirmed", 4),
)


def status_display(status: Column) -> Column:
    """Display label: fixed labels for open statuses, otherwise title case with
    ``_`` and ``-`` as spaces (``wont-fix`` gives ``Wont Fix``)."""
    labels = F.create_map(*[x for k, v in STATUS_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(labels, status), F.initcap(F.regexp_replace(status, "[_-]", " ")))


def with_display(df: DataFrame) -> DataFrame:
    return df.withColumn("status_display", status_display(F.col("status"))).withColumn(
        "is_unresolved_int", F.col("status").isin(*OPEN).cast("int")
    )


def latest_run(runs: DataFrame) -> DataFrame:
    """The most recent applied run (one row)."""
    return runs.orderBy(F.col("ord").desc()).limit(1).select("run_id")


def latest_snapshot_rows(issues_snapshot: DataFrame, runs: DataFrame) -> DataFrame:
    """All columns of the snapshot rows of the latest applied run.

    The latest run comes from the small run list, so a snapshot stored one
    partition per run is pruned to a single partition.
    """
    return issues_snapshot.join(latest_run(runs), "run_id", "left_semi")


def previous_issue_state(latest: DataFrame) -> DataFrame:
    """One prior state per finding, as the change detector compares against:
    the row with the latest status/completion/update/creation/snapshot time,
    ties preferring a non-null repository.  Text is re-normalized."""
    order = Window.partitionBy("issue_id").orderBy(
        F.coalesce("status_changed_at", "completed_at", "updated_at", "created_at", "ts").desc(),
        F.col("repository_id").asc_nulls_last(),
    )
    text = ("repository_id", "repository", "repository_slug", "issue_title", "scanner")
    return (
        latest.withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") == 1)
        .select(
            "issue_id",
            F.lower(strip_ws(F.col("status"))).alias("status"),
            F.upper(strip_ws(F.col("severity"))).alias("severity"),
            *[clean_text(F.col(c)).alias(c) for c in text],
            "created_at",
            "ts",
        )
    )


def reportable(snapshot_rows: DataFrame, service_only: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Snapshot rows minus hidden statuses and minus findings of repositories
    mapped only to service products.  Closed, unmapped and repository-less
    findings stay."""
    return with_display(
        snapshot_rows.filter(~F.col("status").isin(*HIDDEN)).join(
            service_only.select(*keys, "repository_id"), [*keys, "repository_id"], "left_anti"
        )
    )


def by_product(current: DataFrame, mapping: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Findings repeated once per working product of their repository."""
    return current.join(mapping.select(*keys, "repository_id", "product_id", "product_name"), [*keys, "repository_id"])


def red_zone(by_product_rows: DataFrame, events: DataFrame, as_of) -> DataFrame:
    """Confirmed or reopened findings per product, with days in status and priority.

    Time in status starts at the status change time, else the latest event
    into the current status, else creation, else the snapshot time.
    """
    red = by_product_rows.filter(F.col("status").isin(*RED))
    entered = (
        events.filter(F.col("new_status").isin(*RED))
        .groupBy("issue_id", F.col("new_status").alias("status"))
        .agg(F.max("event_ts").alias("_entered"))
    )
    since = F.coalesce("status_changed_at", "_entered", "created_at", "ts")
    priority = F.lit(None).cast("int")
    for sev, status, order in reversed(PRIORITY_ORDER):
        priority = F.when((F.col("severity") == sev) & (F.col("status") == status), F.lit(order)).otherwise(priority)
    return (
        red.join(entered, ["issue_id", "status"], "left")
        .withColumn("days_in_status", F.datediff(date_literal(as_of), F.to_date(since)))
        .withColumn("priority_order", priority)
        .select(*RED_ZONE_COLUMNS, "status")
    )
