"""Security-debt cohort: who entered debt, where, and what retired it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.config import CLOSED, DEBT_STATUS, HIDDEN, OPEN
from vulnscope.operators.changes import first_per_key

COHORT_COLUMNS = (
    "issue_id", "issue_title", "issue_url", "repository_id", "repository",
    "repository_slug", "severity", "entered_at",
)
COHORT_PRODUCT_COLUMNS = ("issue_id", "product_id", "product_name", "entered_at")


def _debt_rows(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(F.col("status") == DEBT_STATUS).withColumn(
        "entered_at", F.coalesce(F.col("status_changed_at"), F.col("ts"))
    )


def enroll_debt_cohort(snapshot: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Each finding once, from the first applied run showing it in debt.

    ``entered_at`` is that row's status change time, else its snapshot time.
    Members are never updated or removed.
    """
    first = first_per_key(_debt_rows(snapshot), ["issue_id"])
    if stored is not None:
        first = first.join(stored.select("issue_id"), "issue_id", "left_anti")
    return first.select("run_id", "ord", *COHORT_COLUMNS)


def enroll_debt_cohort_products(
    snapshot: DataFrame, run_mapping: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Each debt finding once per product its run attributed it to.

    ``entered_at`` comes from the run that first produced the pair, so it can
    differ from the cohort row.
    """
    pairs = _debt_rows(snapshot).join(run_mapping, ["ord", "repository_id"]).select(
        "run_id", "ord", "issue_id", "product_id",
        F.coalesce(F.col("product_name"), F.col("product_id")).alias("product_name"),
        "entered_at",
    )
    first = first_per_key(pairs, ["issue_id", "product_id"])
    if stored is not None:
        first = first.join(stored.select("issue_id", "product_id"), ["issue_id", "product_id"], "left_anti")
    return first


def security_debt_current(cohort: DataFrame, cohort_products: DataFrame, latest: DataFrame) -> DataFrame:
    """Cohort members per product with ``debt_remaining_int``.

    Severity comes from the cohort.  Members whose latest status is hidden are
    left out; a member remains (1) while its latest status is open; closed or
    vanished members count 0.
    """
    state = latest.select("issue_id", F.col("status").alias("_status"))
    return (
        cohort_products.join(cohort.select("issue_id", "severity"), "issue_id")
        .join(state, "issue_id", "left")
        .filter(~F.coalesce(F.col("_status").isin(*HIDDEN), F.lit(False)))
        .select(
            "issue_id", "product_id", "product_name", "severity", "entered_at",
            F.coalesce(F.col("_status").isin(*OPEN), F.lit(False)).cast("int").alias("debt_remaining_int"),
        )
    )


def retiring_events(events: DataFrame) -> DataFrame:
    """Non-baseline events into a closed status from a non-closed or unknown one."""
    return events.filter(
        ~F.col("is_baseline")
        & F.col("new_status").isin(*CLOSED)
        & (F.col("previous_status").isNull() | ~F.col("previous_status").isin(*CLOSED))
    )


def security_debt_fixed_events(events: DataFrame, cohort: DataFrame, cohort_products: DataFrame) -> DataFrame:
    """Events that retired a debt finding for a product: a retiring event at or
    after the product row's ``entered_at``.  Severity comes from the cohort."""
    fixes = retiring_events(events).select("event_id", "issue_id", "event_ts")
    members = cohort_products.select("issue_id", "product_id", "product_name", "entered_at").join(
        cohort.select("issue_id", "severity"), "issue_id"
    )
    return fixes.join(members, "issue_id").filter(F.col("event_ts") >= F.col("entered_at")).select(
        "event_id", "product_id", "product_name", "severity", "issue_id", "event_ts"
    )


ABSENT = "absent"


def debt_cohort_by_entry_week(cohort: DataFrame, latest: DataFrame) -> DataFrame:
    """Which debt cohorts are retired: members per week they entered debt
    (the Monday starting it), severity and current status.

    ``current_status`` is the member's status in the latest snapshot, or
    ``absent`` when it is missing there.  Members whose latest status is hidden
    are left out, as in every report.
    """
    status = latest.select("issue_id", "status")
    return (
        cohort.join(status, "issue_id", "left")
        .filter(~F.coalesce(F.col("status").isin(*HIDDEN), F.lit(False)))
        .groupBy(
            F.to_date(F.date_trunc("week", F.col("entered_at"))).alias("entry_week"),
            "severity",
            F.coalesce(F.col("status"), F.lit(ABSENT)).alias("current_status"),
        )
        .agg(F.count_distinct("issue_id").alias("issues"))
    )
