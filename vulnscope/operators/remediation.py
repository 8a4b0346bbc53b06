"""How well remediation works: fixes that do not hold, and time until findings are fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.config import ACTIVE, OUTFLOW
from vulnscope.functions.times import ntz_literal, seconds_between

FIXED = "fixed"


def fix_durability_by_product(events: DataFrame, event_products: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Per product and severity, the fixes and the share of them that did not hold.

    A fix is a status event from an active status into ``fixed``, baseline events
    aside, whose ``days`` (of 24 hours) have passed by ``as_of``.  It failed when the
    same finding became active again after it and within those days; several such
    events count once.  Each fix counts for every product of its event.

    The events that follow a fix are found by a window over a range of time, not by
    joining each fix with all later events of its finding.
    """
    ahead = f"RANGE BETWEEN INTERVAL '0 00:00:00.000001' DAY TO SECOND FOLLOWING AND INTERVAL '{int(days)} 00:00:00' DAY TO SECOND FOLLOWING"
    active = F.when(F.col("new_status").isin(*ACTIVE), 1)
    followed = events.select("event_id", "issue_id", "event_ts", "severity", "previous_status", "new_status", "is_baseline", active.alias("_active"))
    fixes = (
        followed.withColumn("_failed", F.expr(f"count(_active) OVER (PARTITION BY issue_id ORDER BY event_ts {ahead}) > 0"))
        .filter(
            (F.col("new_status") == FIXED) & F.col("previous_status").isin(*ACTIVE) & ~F.col("is_baseline")
            & (F.col("event_ts") <= ntz_literal(as_of) - F.make_dt_interval(days=F.lit(days)))
        )
    )
    return (
        fixes.select("event_id", "severity", "_failed")
        .join(event_products.select("event_id", "product_id", "product_name"), "event_id")
        .groupBy("product_id", "severity")
        .agg(F.max("product_name").alias("product_name"), F.count("*").alias("fixes"), F.count_if("_failed").alias("failed"))
        .withColumn("failed_pct", F.lit(100.0) * F.col("failed") / F.col("fixes"))
    )


def remediation_curve(by_product_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Per product and severity, the estimated share of findings still unremediated
    after each number of days on which some were remediated.

    Findings that are still open count as observed up to their snapshot, and those
    closed for another reason than an outflow status up to their closing: they are
    at risk until then and leave without being remediated (the product-limit
    estimate for censored times).  ``by_product_rows`` has one row per current
    finding and product with its snapshot's times.
    """
    entered = events.groupBy("issue_id", F.col("new_status").alias("status")).agg(F.max("event_ts").alias("_entered"))
    open_ = F.col("is_unresolved_int") == 1
    ended = F.when(open_, F.col("ts")).otherwise(F.coalesce("status_changed_at", "completed_at", "_entered"))
    seconds = seconds_between(F.col("created_at"), ended)
    per_day = (
        by_product_rows.join(entered, ["issue_id", "status"], "left")
        .select("product_id", "severity", seconds.alias("_seconds"), (~open_ & F.col("status").isin(*OUTFLOW)).alias("_remediated"))
        .filter(F.col("_seconds") >= 0)
        .groupBy("product_id", "severity", F.floor(F.col("_seconds") / 86400).cast("int").alias("days"))
        .agg(F.count("*").alias("_ended"), F.count_if("_remediated").alias("remediated"))
    )
    group = Window.partitionBy("product_id", "severity")
    later = group.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = group.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Once nobody is left the share is 0; its logarithm would not be a number.
    held = F.when(F.col("remediated") < F.col("at_risk"), F.log1p(-F.col("remediated") / F.col("at_risk")))
    return (
        per_day.withColumn("at_risk", F.sum("_ended").over(later))
        .filter("remediated > 0")
        .withColumn("_held", held)
        .withColumn("open_pct", F.when(F.col("_held").isNotNull(), F.lit(100.0) * F.exp(F.sum("_held").over(earlier))).otherwise(F.lit(0.0)))
        .select("product_id", "severity", "days", "at_risk", "remediated", "open_pct")
    )
