"""Status-change detection between consecutive applied snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.functions.events import event_id, event_time

EVENT_COLUMNS = (
    "event_id", "event_ts", "issue_id", "issue_title", "issue_url", "repository_id",
    "repository", "repository_slug", "severity", "scanner", "previous_status",
    "new_status", "created_at", "completed_at", "ra_deadline", "is_baseline",
)

EVENT_PRODUCT_COLUMNS = ("event_id", "event_ts", "issue_id", "product_id", "product_name")


def event_month(event_ts: str = "event_ts") -> Column:
    """The month by which stored events are partitioned."""
    return F.trunc(F.to_date(event_ts), "month").alias("event_month")


def stored_in_months_of(detected: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``stored`` (with its ``event_month``) that ``detected`` events may
    repeat.

    Events with equal ids have equal times, so only the partitions of the detected
    months are read, however long the history is.  One value per month is collected.
    """
    months = [row["event_month"] for row in detected.select(event_month()).distinct().collect()]
    return stored.filter(F.col("event_month").isin(months) if months else F.lit(False))


def first_per_key(df: DataFrame, keys: list[str], order: str = "ord") -> DataFrame:
    """Keep the row with the smallest ``order`` per key (insert-if-absent)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def detect_status_changes(snapshot: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Events of every run in ``snapshot`` against the applied run before it.

    ``snapshot`` holds one row per ``(ord, issue_id)``, ``ord`` numbering the
    applied runs 1, 2, ...; ``previous`` optionally holds ``issue_id, status``
    of the last applied run before them, with its ``ord``.  A finding gets an
    event when it was absent from the previous applied run or its status
    differs.  Attributes come from the current row.  Absence is no event.
    ``is_baseline`` marks the very first applied run.

    One shuffle by ``issue_id``: each finding's runs are lined up and compared
    with ``lag``; a gap in ``ord`` means the finding was absent.
    """
    current = snapshot.withColumn("_current", F.lit(True))
    if previous is not None:
        prior = previous.select("issue_id", "status", "ord").withColumn("_current", F.lit(False))
        current = current.unionByName(prior, allowMissingColumns=True)
    line = Window.partitionBy("issue_id").orderBy("ord")
    compared = (
        current.withColumn("_prev_ord", F.lag("ord").over(line))
        .withColumn("_prev_status", F.lag("status").over(line))
        .filter(F.col("_current"))
        .withColumn("_absent", F.col("_prev_ord").isNull() | (F.col("_prev_ord") != F.col("ord") - 1))
        .withColumn("previous_status", F.when(~F.col("_absent"), F.col("_prev_status")))
        .filter(F.col("_absent") | ~F.col("status").eqNullSafe(F.col("previous_status")))
    )
    ts = event_time(
        F.col("status_changed_at"), F.col("completed_at"), F.col("created_at"),
        F.col("ts"), F.col("status"), F.col("_absent"),
    )
    return (
        compared.withColumn("event_ts", ts)
        .withColumn("new_status", F.col("status"))
        .withColumn("event_id", event_id(F.col("issue_id"), F.col("event_ts"), F.col("previous_status"), F.col("new_status")))
        .withColumn("is_baseline", F.col("ord") == 1)
        .select("run_id", "ord", *EVENT_COLUMNS)
    )


def insert_new_events(detected: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """The first event per ``event_id``, minus ids already stored.

    A finding that returns to an old state can hash to its original event id;
    that event is then not stored again.
    """
    first = first_per_key(detected, ["event_id"])
    if stored_ids is not None:
        first = first.join(stored_ids.select("event_id"), "event_id", "left_anti")
    return first


def attribute_events_to_products(detected: DataFrame, run_mapping: DataFrame) -> DataFrame:
    """Every detected event (re-detected ones too) joined to its run's working
    mapping on ``repository_id``; events without repository or products drop out."""
    return detected.join(run_mapping, ["ord", "repository_id"]).select(
        "run_id", "ord", "event_id", "event_ts", "issue_id", "product_id",
        F.coalesce(F.col("product_name"), F.col("product_id")).alias("product_name"),
    )


def insert_new_event_products(attributed: DataFrame, stored_keys: DataFrame | None = None) -> DataFrame:
    """The first row per ``(event_id, product_id)``, minus pairs already stored."""
    first = first_per_key(attributed, ["event_id", "product_id"])
    if stored_keys is not None:
        first = first.join(stored_keys.select("event_id", "product_id"), ["event_id", "product_id"], "left_anti")
    return first
