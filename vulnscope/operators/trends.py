"""History reports: daily flows, effectiveness, remediation time, debt burn-down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.config import FLOW_COUNTERS, HIDDEN, INFLOW, OPEN, OUTFLOW
from vulnscope.functions.times import date_literal, seconds_between

FLOW_COLUMNS = tuple(name for name, _ in FLOW_COUNTERS)


def flow_events(events: DataFrame) -> DataFrame:
    """Events that count as flow: not baseline (the first load is no inflow)
    and not into a hidden status."""
    return events.filter(~F.col("is_baseline") & ~F.col("new_status").isin(*HIDDEN)).withColumn(
        "dt", F.to_date("event_ts")
    )


def _daily_flow(rows: DataFrame, *keys: str, name: str | None = None) -> DataFrame:
    """Distinct issues per ``keys``, day and flow status, with the greatest ``name``."""
    names = [F.max(name).alias(name)] if name else []
    once = rows.groupBy(*keys, "dt", "issue_id", "new_status").agg(F.count("*").alias("events"), *names)
    counters = [F.count_if(F.col("new_status") == status).alias(counter) for counter, status in FLOW_COUNTERS]
    return once.groupBy(*keys, "dt").agg(*names, *counters)


def issues_daily_flow_global(events: DataFrame, service_only: DataFrame) -> DataFrame:
    """Per local day, distinct issues entering each flow status, counted once
    however many products they belong to.  Issues of service-only repositories
    are left out."""
    counted = flow_events(events).join(service_only.select("repository_id"), "repository_id", "left_anti")
    return _daily_flow(counted)


def inflow_outflow(flow_global: DataFrame) -> DataFrame:
    inflow = F.col("new_cnt") + F.col("recurrent_cnt") + F.col("reopened_cnt")
    outflow = F.col("fixed_cnt") + F.col("false_positive_cnt") + F.col("exclusion_cnt")
    return flow_global.select("dt", inflow.alias("inflow"), outflow.alias("outflow"), (outflow - inflow).alias("net"))


def issues_daily_flow_by_product(events: DataFrame, event_products: DataFrame) -> DataFrame:
    rows = flow_events(events).join(event_products.select("event_id", "product_id", "product_name"), "event_id")
    return _daily_flow(rows, "product_id", name="product_name")


def repository_daily_flow(events: DataFrame, service_only: DataFrame) -> DataFrame:
    counted = (
        flow_events(events)
        .filter(F.col("repository_id").isNotNull())
        .join(service_only.select("repository_id"), "repository_id", "left_anti")
    )
    return _daily_flow(counted, "repository_id", name="repository")


def effectiveness_by_product(flow_by_product: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Inflow, outflow and net reduction (outflow minus inflow) over the dates
    in ``(as_of - days, as_of]``."""
    end = date_literal(as_of)
    window = flow_by_product.filter((F.col("dt") > F.date_sub(end, days)) & (F.col("dt") <= end))
    inflow = sum(F.col(f"{s}_cnt" if s != "new_issue" else "new_cnt") for s in INFLOW)
    outflow = sum(F.col(f"{s}_cnt") for s in OUTFLOW)
    return (
        window.groupBy("product_id")
        .agg(
            F.max("product_name").alias("product_name"),
            F.sum(inflow).cast("bigint").alias("inflow"),
            F.sum(outflow).cast("bigint").alias("outflow"),
        )
        .withColumn("net_reduction", F.col("outflow") - F.col("inflow"))
    )


def mttr_by_product(events: DataFrame, event_products: DataFrame) -> DataFrame:
    """Mean and median days from creation to remediation per product and
    severity, over each issue's latest non-baseline outflow event."""
    fixes = events.filter(~F.col("is_baseline") & F.col("new_status").isin(*OUTFLOW)).select(
        "event_id", "issue_id", "event_ts", "created_at", "severity"
    )
    rows = fixes.join(event_products.select("event_id", "product_id"), "event_id")
    latest = Window.partitionBy("issue_id", "product_id").orderBy(F.col("event_ts").desc(), F.col("event_id"))
    days = seconds_between(F.col("created_at"), F.col("event_ts")) / F.lit(86400.0)
    durations = (
        rows.withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") == 1)
        .withColumn("days", days)
        .filter(F.col("days").isNotNull() & (F.col("days") >= 0))
    )
    return _mean_and_median(durations)


def _mean_and_median(durations: DataFrame) -> DataFrame:
    """Count, mean and exact median of ``days`` per product and severity.

    Durations are counted by whole days first, which tells the days that hold the
    middle ones; only those days' durations are sorted, however many a group has.
    """
    group = Window.partitionBy("_product_id", "_severity")
    so_far = group.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = (
        durations.groupBy(F.col("product_id").alias("_product_id"), F.col("severity").alias("_severity"), F.floor("days").alias("_day"))
        .agg(F.count("*").alias("_n"), F.sum("days").alias("_sum"))
        .select(
            "_product_id", "_severity", "_day",
            (F.sum("_n").over(so_far) - F.col("_n")).alias("_before"), F.sum("_n").over(so_far).alias("_upto"),
            F.sum("_n").over(group).alias("issues"), (F.sum("_sum").over(group) / F.sum("_n").over(group)).alias("mean_days"),
        )
        .filter("_before <= issues div 2 and _upto > (issues - 1) div 2")
    )
    same_day = (
        F.col("product_id").eqNullSafe(F.col("_product_id"))
        & F.col("severity").eqNullSafe(F.col("_severity"))
        & (F.floor("days") == F.col("_day"))
    )
    in_day = Window.partitionBy("product_id", "severity", "_day").orderBy("days")
    return (
        durations.select("product_id", "severity", "days").join(per_day, same_day)
        .withColumn("_rank", F.col("_before") + F.row_number().over(in_day) - 1)
        .filter("_rank between (issues - 1) div 2 and issues div 2")
        .groupBy("product_id", "severity", "issues", "mean_days")
        .agg(F.avg("days").alias("median_days"))
    )


def security_debt_summary_by_product(debt_current: DataFrame, fixed_events: DataFrame, as_of, deadline) -> DataFrame:
    """Initial, remaining and retired debt per product, progress, 28-day
    velocity, the velocity needed to clear it by ``deadline`` and the forecast."""
    end = date_literal(as_of)
    due = date_literal(deadline)
    velocity = (
        fixed_events.filter((F.to_date("event_ts") > F.date_sub(end, 28)) & (F.to_date("event_ts") <= end))
        .groupBy("product_id")
        .agg((F.count_distinct("issue_id") / F.lit(28.0)).alias("velocity"))
    )
    remaining = F.col("debt_remaining_int")
    summary = debt_current.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.count("*").alias("initial"),
        F.sum(remaining).cast("bigint").alias("remaining"),
        F.sum(F.when(F.col("severity") == "CRITICAL", remaining).otherwise(0)).cast("bigint").alias("remaining_critical"),
        F.sum(F.when(F.col("severity") == "HIGH", remaining).otherwise(0)).cast("bigint").alias("remaining_high"),
    )
    days_left = F.datediff(due, end)
    return (
        summary.join(velocity, "product_id", "left")
        .withColumn("velocity", F.coalesce(F.col("velocity"), F.lit(0.0)))
        .withColumn("retired", F.col("initial") - F.col("remaining"))
        .withColumn("progress_pct", F.lit(100.0) * F.col("retired") / F.col("initial"))
        .withColumn("days_left", days_left)
        .withColumn(
            "required_velocity", F.when(F.col("days_left") > 0, F.col("remaining") / F.col("days_left"))
        )
        .withColumn(
            "forecast_remaining",
            F.greatest(
                F.lit(0.0),
                F.col("remaining") - F.col("velocity") * F.greatest(F.col("days_left"), F.lit(0)),
            ).cast("double"),
        )
        .select(
            "product_id", "product_name", "initial", "remaining", "remaining_critical", "remaining_high",
            "retired", "progress_pct", "velocity", "days_left", "required_velocity", "forecast_remaining",
        )
    )


def security_debt_chart(debt_daily: DataFrame, summary: DataFrame, as_of, deadline) -> DataFrame:
    """Burn-down per product and date, from its first daily row to the later of
    ``deadline`` and ``as_of``: actual remaining (carried forward, up to
    ``as_of``), a linear target to zero at ``deadline`` and a forecast from
    ``as_of`` at the current velocity.  A product whose first row is later than
    both dates has no rows."""
    end = date_literal(as_of)
    due = date_literal(deadline)
    daily = debt_daily.groupBy("product_id", "dt").agg(
        F.sum("debt_remaining").cast("double").alias("_actual"),
        F.max("product_name").alias("_name"),
    )
    spans = daily.groupBy("product_id").agg(
        F.min("dt").alias("start"),
        F.max_by("_name", "dt").alias("product_name"),
    )
    # Kept by the value, not by a filter, which may run after ``sequence`` has failed.
    last = F.when(F.col("start") <= F.greatest(due, end), F.greatest(due, end))
    dates = spans.select(
        "product_id", "product_name", "start",
        F.explode(F.sequence(F.col("start"), last, F.expr("INTERVAL 1 DAY"))).alias("dt"),
    )
    upto = Window.partitionBy("product_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.last("_actual", ignorenulls=True).over(upto)
    plan = summary.select("product_id", "initial", "remaining", "velocity")
    total_days = F.datediff(due, F.col("start"))
    target = (
        F.when(F.col("dt") > due, F.lit(0.0))
        .when(total_days == 0, F.col("initial").cast("double"))
        .otherwise(F.col("initial") * F.datediff(due, F.col("dt")) / total_days)
    )
    forecast = F.when(
        F.col("dt") >= end,
        F.greatest(F.lit(0.0), F.col("remaining") - F.col("velocity") * F.datediff(F.col("dt"), end)),
    )
    return (
        dates.join(daily.select("product_id", "dt", "_actual"), ["product_id", "dt"], "left")
        .withColumn("_carried", carried)
        .join(plan, "product_id", "left")
        .select(
            "product_id", "dt", "product_name",
            F.when(F.col("dt") <= end, F.col("_carried")).cast("double").alias("actual_remaining"),
            target.cast("double").alias("target_remaining"),
            forecast.cast("double").alias("forecast_remaining"),
        )
    )


def issues_daily_stock_summary(daily_stock: DataFrame) -> DataFrame:
    """Open, critical, high and debt balances per day and product (no total
    over products: the stock has no issue ids, so it would double count)."""
    open_cnt = F.when(F.col("status").isin(*OPEN), F.col("cnt")).otherwise(0)
    return daily_stock.groupBy("dt", "product_id").agg(
        F.max("product_name").alias("product_name"),
        F.sum(open_cnt).cast("bigint").alias("open_total"),
        F.sum(F.when(F.col("severity") == "CRITICAL", open_cnt).otherwise(0)).cast("bigint").alias("open_critical"),
        F.sum(F.when(F.col("severity") == "HIGH", open_cnt).otherwise(0)).cast("bigint").alias("open_high"),
        F.sum(F.when(F.col("is_security_debt"), F.col("cnt")).otherwise(0)).cast("bigint").alias("debt_total"),
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """How findings move between statuses: per previous and new status, the
    recorded events and distinct findings.

    Baseline events (the first load) are not transitions and are skipped, as
    are events from or into a hidden status.  A null ``previous_status`` is a
    finding first seen, or seen again after being absent.
    """
    hidden = F.col("previous_status").isin(*HIDDEN) | F.col("new_status").isin(*HIDDEN)
    return (
        events.filter(~F.col("is_baseline") & ~F.coalesce(hidden, F.lit(False)))
        .groupBy("previous_status", "new_status")
        .agg(F.count("*").alias("events"), F.count_distinct("issue_id").alias("issues"))
    )
