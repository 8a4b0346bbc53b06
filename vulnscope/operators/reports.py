"""Reports over the current state: KPIs, comparisons, rankings, work lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.config import DEBT_STATUS, OPEN, RED, RISK_ACCEPTED
from vulnscope.functions.times import date_literal, ntz_literal, timestamp_hours
from vulnscope.operators.ordering import global_position, top_k


def _distinct_if(cond, col: str = "issue_id"):
    return F.count_distinct(F.when(cond, F.col(col)))


def appsec_summary(issues_current: DataFrame) -> DataFrame:
    """One row of issue counts; zeros when nothing is loaded.  ``issues_current``
    has one row per issue."""
    open_ = F.col("status").isin(*OPEN)
    return issues_current.agg(
        F.count("issue_id").alias("issues_total"),
        F.count_if(open_).alias("open_total"),
        F.count_if(open_ & (F.col("severity") == "CRITICAL")).alias("open_critical"),
        F.count_if(open_ & (F.col("severity") == "HIGH")).alias("open_high"),
        F.count_if(F.col("status").isin(*RED)).alias("red_zone_total"),
        F.count_if(F.col("status") == DEBT_STATUS).alias("security_debt_total"),
        F.count_if(F.col("status") == RISK_ACCEPTED).alias("risk_accepted_total"),
    )


def data_freshness(runs: DataFrame, as_of, stale_after_hours: float = 24.0) -> DataFrame:
    """When the last of the applied ``runs`` took its snapshot and whether that is
    older than allowed."""
    hours = timestamp_hours(F.col("last_snapshot_ts"), ntz_literal(as_of))
    return (
        runs.agg(F.max("ts").alias("last_snapshot_ts"))
        .withColumn("hours_since_last_snapshot", hours)
        .withColumn(
            "freshness_status",
            F.when(
                F.col("last_snapshot_ts").isNull() | (F.col("hours_since_last_snapshot") > stale_after_hours),
                F.lit("STALE"),
            ).otherwise(F.lit("OK")),
        )
    )


def open_by_status(issues_current: DataFrame) -> DataFrame:
    return (
        issues_current.filter(F.col("is_unresolved_int") == 1)
        .groupBy("status_display")
        .agg(F.count_distinct("issue_id").alias("issues"))
        .orderBy(F.col("issues").desc(), F.col("status_display"))
    )


def open_by_severity(issues_current: DataFrame) -> DataFrame:
    return (
        issues_current.filter(F.col("is_unresolved_int") == 1)
        .groupBy("severity")
        .agg(F.count_distinct("issue_id").alias("issues"))
    )


def latest_products(products_snapshot: DataFrame) -> DataFrame:
    """Products of the latest catalogue snapshot."""
    latest = products_snapshot.agg(F.max("ts").alias("ts"))
    return products_snapshot.join(latest, "ts")


PRODUCT_COUNTERS = (
    "open_total", "open_total_critical", "open_total_high", "confirmed_total",
    "reopened_total", "risk_accepted_total", "security_debt_total", "red_zone_total",
    "risk_accepted_due_7d", "risk_accepted_due_14d",
)


def products_comparison_current(
    products_snapshot: DataFrame, service_products: DataFrame, by_product_rows: DataFrame, as_of
) -> DataFrame:
    """One row per current non-service product; counts of its issues (zero
    when none) and the nearest risk-acceptance deadline.  ``by_product_rows`` has
    one row per issue and product."""
    status, sev = F.col("status"), F.col("severity")
    open_ = status.isin(*OPEN)
    ra = status == RISK_ACCEPTED
    today = date_literal(as_of)
    due_date = F.to_date("ra_deadline")

    def due_within(days: int):
        return ra & (due_date >= today) & (due_date <= F.date_add(today, days))

    counts = by_product_rows.groupBy("product_id").agg(
        F.count_if(open_).alias("open_total"),
        F.count_if(open_ & (sev == "CRITICAL")).alias("open_total_critical"),
        F.count_if(open_ & (sev == "HIGH")).alias("open_total_high"),
        F.count_if(status == "confirmed").alias("confirmed_total"),
        F.count_if(status == "reopened").alias("reopened_total"),
        F.count_if(ra).alias("risk_accepted_total"),
        F.count_if(status == DEBT_STATUS).alias("security_debt_total"),
        F.count_if(status.isin(*RED)).alias("red_zone_total"),
        F.min(F.when(ra, F.col("ra_deadline"))).alias("nearest_ra_deadline"),
        F.count_if(due_within(7)).alias("risk_accepted_due_7d"),
        F.count_if(due_within(14)).alias("risk_accepted_due_14d"),
    )
    products = latest_products(products_snapshot).join(
        service_products.select("product_id"), "product_id", "left_anti"
    )
    return products.join(counts, "product_id", "left").select(
        "product_id", "product_name", "criticality", "repos_count",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in PRODUCT_COUNTERS[:8]],
        "nearest_ra_deadline",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in PRODUCT_COUNTERS[8:]],
    )


def product_portfolio_kpis(comparison: DataFrame) -> DataFrame:
    return comparison.agg(
        F.count("*").alias("products"),
        F.count_if(F.col("red_zone_total") > 0).alias("with_red_zone"),
        F.count_if(F.col("security_debt_total") > 0).alias("with_debt"),
        F.count_if(F.col("open_total_critical") > 0).alias("with_critical"),
    )


def red_zone_kpis(red_zone_rows: DataFrame) -> DataFrame:
    """Distinct counts (an issue in two products counts once) and the oldest age."""
    return red_zone_rows.agg(
        F.count_distinct("issue_id").alias("issues"),
        _distinct_if(F.col("severity") == "CRITICAL").alias("critical"),
        _distinct_if(F.col("status_display") == "Reopened").alias("reopened"),
        F.count_distinct("repository_id").alias("repositories"),
        F.max("days_in_status").alias("max_days_in_status"),
    )


def top_products_by_red_zone(comparison: DataFrame, k: int = 10) -> DataFrame:
    return top_k(
        comparison.filter(F.col("red_zone_total") > 0),
        [F.col("red_zone_total").desc(), F.col("product_id")],
        k,
    ).select("rank", "product_id", "product_name", "red_zone_total")


def rank_products(comparison: DataFrame) -> DataFrame:
    order = [
        F.col("red_zone_total").desc(), F.col("open_total_critical").desc(),
        F.col("open_total").desc(), F.col("product_id"),
    ]
    return global_position(comparison, order, "rank").select(
        F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "criticality",
        "red_zone_total", "open_total_critical", "open_total",
    )


def top_products_by_severity(comparison: DataFrame, k: int = 15) -> DataFrame:
    return top_k(
        comparison.filter(F.col("open_total") > 0),
        [F.col("open_total_critical").desc(), F.col("open_total_high").desc(), F.col("product_id")],
        k,
    ).select("rank", "product_id", "product_name", "open_total_critical", "open_total_high")


def top_red_zone_repositories(red_zone_rows: DataFrame, k: int = 15) -> DataFrame:
    """Repositories by distinct red-zone issues, grouped by id so namesakes stay apart."""
    per_repo = (
        red_zone_rows.filter(F.col("repository_id").isNotNull())
        .groupBy("repository_id")
        .agg(F.max("repository").alias("repository"), F.count_distinct("issue_id").alias("issues"))
    )
    return top_k(per_repo, [F.col("issues").desc(), F.col("repository_id")], k).select(
        "rank", "repository_id", "repository", "issues"
    )


WORKLIST_COLUMNS = (
    "position", "issue_id", "product_id", "product_name", "priority_order", "days_in_status",
    "severity", "status_display", "repository", "issue_title", "scanner", "cve_id", "issue_url",
)


def red_zone_worklist(red_zone_rows: DataFrame) -> DataFrame:
    """The red zone ordered for remediation: priority, then the longest in status."""
    order = [
        F.col("priority_order"), F.col("days_in_status").desc(), F.col("issue_id"), F.col("product_id"),
    ]
    return global_position(red_zone_rows, order, "position").select(*WORKLIST_COLUMNS)


def drill_down_issues(
    by_product_rows: DataFrame,
    products_snapshot: DataFrame,
    product_id: Sequence[str] | None = None,
    criticality: Sequence[str] | None = None,
    repository_id: Sequence[str] | None = None,
    severity: Sequence[str] | None = None,
    status: Sequence[str] | None = None,
    scanner: Sequence[str] | None = None,
) -> DataFrame:
    """Slice per-product issues by exact ids.  An absent list does not filter;
    an empty list matches nothing; a null value matches no list."""
    crit = latest_products(products_snapshot).select("product_id", "criticality")
    rows = by_product_rows.join(crit, "product_id", "left")
    for column, values in (
        ("product_id", product_id), ("criticality", criticality), ("repository_id", repository_id),
        ("severity", severity), ("status", status), ("scanner", scanner),
    ):
        if values is not None:
            rows = rows.filter(F.col(column).isin(*values) if values else F.lit(False))
    return rows.select(
        "issue_id", "product_id", "product_name", "criticality", "repository_id", "severity", "status", "scanner"
    )


def is_admin(grants: DataFrame, user_name: str) -> bool:
    """Whether the user holds an administrator grant (a scalar check)."""
    return not grants.filter((F.col("user_name") == user_name) & (F.col("grant_role") == "admin")).isEmpty()


def restrict_to_user_products(by_product_rows: DataFrame, grants: DataFrame, user_name: str) -> DataFrame:
    """Rows of the products a user may see; administrators see all.  A data
    filter for dashboards, not a security boundary."""
    rows = by_product_rows
    if not is_admin(grants, user_name):
        allowed = grants.filter(F.col("user_name") == user_name).select("product_id")
        rows = rows.join(allowed, "product_id", "left_semi")
    return rows.select("issue_id", "product_id", "product_name", "severity", "status")


#: Shares of the work list that meet the administrators in tasks of their own.
ADMIN_SHARES = 64


def user_red_zone_worklist(worklist: DataFrame, grants: DataFrame) -> DataFrame:
    """Each user's work list: rows of the full list their grants allow, keeping
    the position in the full list.  Administrators get every row, also of
    products that the catalogue lacks."""
    admins = grants.filter(F.col("grant_role") == "admin").select("user_name").distinct()
    viewers = (
        grants.filter(F.col("product_id").isNotNull()).select("user_name", "product_id").distinct()
        .join(admins, "user_name", "left_anti")
    )
    share = F.pmod(F.xxhash64("issue_id", "product_id"), F.lit(ADMIN_SHARES)).cast("int")
    everywhere = admins.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(ADMIN_SHARES - 1))))
    columns = ("user_name", "issue_id", "product_id", "position", "priority_order", "days_in_status")
    return (
        worklist.join(viewers, "product_id").select(*columns)
        .unionByName(worklist.withColumn("_share", share).join(everywhere, "_share").select(*columns))
    )



def risk_acceptance_due(by_product_rows: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Risk-accepted issues whose deadline is overdue or within ``days``."""
    today = date_literal(as_of)
    due = F.to_date("ra_deadline")
    return (
        by_product_rows.filter(
            (F.col("status") == RISK_ACCEPTED) & F.col("ra_deadline").isNotNull() & (due <= F.date_add(today, days))
        )
        .withColumn("days_left", F.datediff(due, today))
        .select("issue_id", "product_id", "product_name", "severity", "ra_deadline", "days_left")
    )


def debt_remaining_current(debt_current: DataFrame) -> DataFrame:
    return debt_current.groupBy("product_id", "severity").agg(
        F.max("product_name").alias("product_name"),
        F.sum("debt_remaining_int").cast("bigint").alias("debt_remaining"),
        F.count("*").alias("members"),
    )


def debt_fixed_on_day(fixed_events: DataFrame, dt) -> DataFrame:
    return (
        fixed_events.filter(F.to_date("event_ts") == date_literal(dt))
        .groupBy("product_id", "severity")
        .agg(F.max("product_name").alias("product_name"), F.count_distinct("issue_id").alias("fixed_cnt"))
    )
