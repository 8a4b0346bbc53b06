"""The nine history tables, planned set-wise over a batch of export runs.

A load applies landed runs in snapshot order.  Instead of looping over runs,
one batch plans every table for all of its runs at once: applied runs are
numbered (``ord``), consecutive snapshots are compared with a window over each
finding's runs, each run's mapping is resolved with an as-of join, and
insert-if-absent becomes "first row per key" plus an anti-join against what
earlier loads stored.  A batch of one run is the incremental case; a batch of
all runs is a backfill; both give the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.config import HIDDEN, OPEN
from vulnscope.operators import changes, debt, mapping
from vulnscope.operators.current import by_product, reportable
from vulnscope.operators.normalize import (
    collect_repositories,
    dedup_with_rejects,
    normalize_products,
    product_mapping_answers,
)
from vulnscope.operators.runs import APPLIED, answering_runs, decide_runs
from vulnscope.sources.landed import LandedExports
from vulnscope.sources.staging import materialize

SNAPSHOT_COLUMNS = (
    "ts", "issue_id", "issue_title", "issue_url", "repository_id", "repository",
    "repository_slug", "branch_id", "branch_slug", "severity", "status", "scanner",
    "found_in_parsers", "file_path", "file_lineno", "library_name", "library_version",
    "cve_id", "cwe_id", "is_security_debt", "is_active", "created_at",
    "status_changed_at", "updated_at", "completed_at", "ra_deadline",
)
PRODUCT_SNAPSHOT_COLUMNS = ("ts", "product_id", "product_name", "product_slug", "criticality", "repos_count")
MAPPING_SNAPSHOT_COLUMNS = (
    "ts", "repository_id", "repository_name", "repository_slug", "product_id", "product_name",
)
STOCK_COLUMNS = (
    "dt", "product_id", "product_name", "severity", "status", "scanner", "is_security_debt", "cnt",
)
DEBT_DAILY_COLUMNS = ("dt", "product_id", "product_name", "severity", "debt_remaining", "fixed_cnt")

# The nine history tables as users know them: name -> stored table and its columns.
HISTORIES = {
    "issue_snapshot_history": ("issues_snapshot", SNAPSHOT_COLUMNS),
    "product_snapshot_history": ("products_snapshot", PRODUCT_SNAPSHOT_COLUMNS),
    "repository_product_history": ("repository_product_snapshot", MAPPING_SNAPSHOT_COLUMNS),
    "status_event_log": ("issue_status_events", changes.EVENT_COLUMNS),
    "event_product_log": ("issue_status_event_product", changes.EVENT_PRODUCT_COLUMNS),
    "debt_cohort": ("security_debt_cohort", debt.COHORT_COLUMNS),
    "debt_cohort_products": ("security_debt_cohort_product", debt.COHORT_PRODUCT_COLUMNS),
    "issues_daily_stock_history": ("issues_daily_stock", STOCK_COLUMNS),
    "security_debt_daily_history": ("security_debt_daily", DEBT_DAILY_COLUMNS),
}


@dataclass(frozen=True)
class History:
    """The stored history, every row tagged with the ``run_id`` that wrote it.

    ``runs`` lists applied runs (``run_id, ts, ord, dt``); ``decisions`` every
    decided run with its outcome.  The two daily tables hold one slice per
    local date: that of the date's last applied run.
    """

    runs: DataFrame
    decisions: DataFrame
    issues_snapshot: DataFrame
    products_snapshot: DataFrame
    repository_product_snapshot: DataFrame
    issue_status_events: DataFrame
    issue_status_event_product: DataFrame
    security_debt_cohort: DataFrame
    security_debt_cohort_product: DataFrame
    issues_daily_stock: DataFrame
    security_debt_daily: DataFrame
    quarantined_items: DataFrame
    service_products: DataFrame
    product_grants: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_ord(self, table: str) -> DataFrame:
        """A table with the ``ord`` of the run that wrote each row."""
        return getattr(self, table).join(self.runs.select("run_id", "ord"), "run_id")


STORED_TABLES = tuple(
    f.name for f in fields(History) if f.name not in ("runs", "service_products", "product_grants")
)


def plan_batch(
    landed: LandedExports,
    prior: History | None = None,
    stage: Callable[[str, DataFrame], DataFrame] | None = None,
    withdrawn: Collection[int] = (),
) -> History:
    """Plan the rows one load adds for the runs not decided by ``prior``.

    ``prior`` is what earlier loads stored (None for a first load).  The result
    holds only new rows; ``runs`` and ``decisions`` list this batch's runs.
    ``stage``, when given, stores the findings of all these runs, with the rejected
    items and their ``reason``, and returns them read back.  So findings are written
    once, and every later table is computed from stored rows instead of the raw pages.
    Runs in ``withdrawn`` are skipped.
    """
    spark = landed.spark
    svc = landed.service_products.select("product_id")
    all_landed, manifests = landed, landed.scan_runs
    if prior is not None:
        manifests = manifests.join(prior.decisions.select("run_id"), "run_id", "left_anti")
        # One id per undecided export run: reading only those runs' pages keeps
        # an incremental load from scanning the whole landing history.
        new_runs = sorted({r.run_id for r in manifests.select("run_id").distinct().collect()})
        landed = landed.for_runs(new_runs)
    scoped = landed.with_manifests(manifests)

    items = dedup_with_rejects(scoped).select("run_id", *SNAPSHOT_COLUMNS, "first_seq", "reason")
    items = materialize(items) if stage is None else stage("issues_snapshot", items)
    deduped = items.filter(F.col("reason").isNull()).drop("reason")
    base_ord = 0
    if prior is not None:
        base_ord = prior.runs.agg(F.max("ord")).first()[0] or 0
    decided_before = prior.decisions if prior is not None else None
    decisions = materialize(decide_runs(scoped, deduped, decided_before, all_landed.repo_lookups, withdrawn))
    # One row per applied export run of the batch: numbering them in a single
    # ordered window is bounded by the number of runs, not by findings.
    runs = (
        decisions.filter(F.col("outcome") == APPLIED)
        .select("run_id", F.col("snapshot_ts").alias("ts"))
        .withColumn("ord", F.row_number().over(Window.orderBy("ts", "run_id")) + F.lit(base_ord))
        .withColumn("dt", F.to_date("ts"))
    )
    runs = materialize(runs)
    run_ords = F.broadcast(runs.select("run_id", "ord"))

    snapshot = deduped.join(run_ords, "run_id")
    products = normalize_products(scoped).join(run_ords, "run_id").select("run_id", *PRODUCT_SNAPSHOT_COLUMNS)

    # Repository answers refreshed in each applied run (null marker for an
    # empty answer); the latest answer wins if a run looked a repository up twice.
    # Lookups of skipped runs count for the next applied run.
    answering = F.broadcast(answering_runs(decisions, decided_before))
    lookups = all_landed.repo_lookups.join(answering.select("run_id"), "run_id", "left_semi")
    answers = (
        product_mapping_answers(replace(all_landed, repo_lookups=lookups))
        .join(answering, "run_id").drop("run_id").withColumnRenamed("applied_run_id", "run_id")
    )
    latest = F.max("checked_at").over(Window.partitionBy("run_id", "repository_id"))
    latest_answers = answers.withColumn("_latest", latest).filter(F.col("checked_at") == F.col("_latest")).drop("_latest")
    repos = collect_repositories(snapshot).join(run_ords, "run_id")
    mapping_rows = materialize(
        repos.join(latest_answers, ["run_id", "repository_id"])
        .join(runs.select("run_id", "ts"), "run_id")
        .select(
            "run_id", "ord", "ts", "repository_id",
            F.col("repository").alias("repository_name"),
            "repository_slug", "product_id",
            F.coalesce(F.col("product_name"), F.col("product_id")).alias("product_name"),
        )
    )

    all_answers = mapping_rows.select("ord", *mapping.ANSWER_COLUMNS)
    if prior is not None:
        all_answers = all_answers.unionByName(
            prior.with_ord("repository_product_snapshot").select("ord", *mapping.ANSWER_COLUMNS)
        )
    keys = snapshot.filter(F.col("repository_id").isNotNull()).select("ord", "repository_id")
    # Every later table reads each run's resolved mapping; resolve it once.
    asof = materialize(mapping.mapping_asof(keys, all_answers))
    run_mapping = mapping.working_products(asof, svc)
    service_only = mapping.service_only_repositories(asof, svc)

    previous = None
    if prior is not None:
        previous = prior.issues_snapshot.join(
            prior.runs.filter(F.col("ord") == base_ord).select("run_id", "ord"), "run_id"
        ).select("issue_id", "status", "ord")
    detected = materialize(changes.detect_status_changes(snapshot, previous))
    stored_events = stored_products = None
    if prior is not None:
        stored_events = changes.stored_in_months_of(detected, prior.issue_status_events)
        stored_products = changes.stored_in_months_of(detected, prior.issue_status_event_product)
    events = changes.insert_new_events(detected, stored_events)
    event_products = changes.insert_new_event_products(changes.attribute_events_to_products(detected, run_mapping), stored_products)
    # The daily debt reads these again; each takes a pass over all snapshots.
    cohort = materialize(debt.enroll_debt_cohort(snapshot, prior.security_debt_cohort if prior is not None else None))
    cohort_products = materialize(
        debt.enroll_debt_cohort_products(snapshot, run_mapping, prior.security_debt_cohort_product if prior is not None else None)
    )

    # Daily slices: one per local date, from the date's last run of the batch
    # (earlier loads only hold older runs, so it replaces their slice).
    day_runs = F.broadcast(
        runs.withColumn("_rn", F.row_number().over(Window.partitionBy("dt").orderBy(F.col("ord").desc())))
        .filter(F.col("_rn") == 1)
        .select("run_id", "ord", "dt")
    )
    stock = _daily_stock(snapshot, day_runs, service_only, run_mapping)
    debt_daily = _daily_debt(snapshot, day_runs, events, cohort, cohort_products, prior)

    return History(
        runs=runs,
        decisions=decisions,
        issues_snapshot=snapshot.select("run_id", *SNAPSHOT_COLUMNS, "first_seq"),
        products_snapshot=products,
        repository_product_snapshot=mapping_rows.select("run_id", *MAPPING_SNAPSHOT_COLUMNS),
        issue_status_events=events.select("run_id", *changes.EVENT_COLUMNS, changes.event_month()),
        issue_status_event_product=event_products.select("run_id", *changes.EVENT_PRODUCT_COLUMNS, changes.event_month()),
        security_debt_cohort=cohort.select("run_id", *debt.COHORT_COLUMNS),
        security_debt_cohort_product=cohort_products.select("run_id", *debt.COHORT_PRODUCT_COLUMNS),
        issues_daily_stock=stock,
        security_debt_daily=debt_daily,
        # A rejected item is a row of its own, so it is the first of its row.
        quarantined_items=items.filter(F.col("reason").isNotNull()).select(F.col("first_seq").alias("item_seq"), "run_id", "reason"),
        service_products=landed.service_products,
        product_grants=landed.product_grants,
    )


def _daily_stock(snapshot: DataFrame, day_runs: DataFrame, service_only: DataFrame, run_mapping: DataFrame) -> DataFrame:
    rows = snapshot.join(day_runs.select("ord", "dt"), "ord")
    current = reportable(rows, service_only, keys=("ord",))
    # A run has one row per finding and here one per repository and product, so rows can
    # be counted: that adds findings up before they are shuffled, distinct ids do not.
    products = run_mapping.select("ord", "repository_id", "product_id", "product_name").distinct()
    return (
        by_product(current, products, keys=("ord",))
        .groupBy("run_id", *STOCK_COLUMNS[:-1])
        .agg(F.count("*").cast("int").alias("cnt"))
        .select("run_id", *STOCK_COLUMNS)
    )


def _daily_debt(
    snapshot: DataFrame,
    day_runs: DataFrame,
    events: DataFrame,
    cohort: DataFrame,
    cohort_products: DataFrame,
    prior: History | None,
) -> DataFrame:
    """Remaining and fixed debt per product and severity, as of each day run."""
    members = cohort_products.select("ord", "issue_id", "product_id", "product_name", "entered_at")
    severities = cohort.select("issue_id", "severity")
    all_events = events.select("ord", "issue_id", "event_ts", "is_baseline", "previous_status", "new_status")
    if prior is not None:
        members = members.unionByName(
            prior.with_ord("security_debt_cohort_product").select(
                "ord", "issue_id", "product_id", "product_name", "entered_at"
            )
        )
        severities = severities.unionByName(prior.security_debt_cohort.select("issue_id", "severity"))
        first_day = day_runs.agg(F.min("dt")).first()[0]
        if first_day is not None:
            all_events = all_events.unionByName(
                prior.with_ord("issue_status_events")
                .filter(F.col("event_ts") >= F.lit(first_day).cast("timestamp_ntz"))
                .select(*all_events.columns)
            )
    members = members.join(severities, "issue_id")
    day = day_runs.select(F.col("run_id"), F.col("ord").alias("day_ord"), "dt")
    remaining = _debt_remaining_by_day(members, day, snapshot)

    fixes = debt.retiring_events(all_events).select(F.col("ord").alias("event_ord"), "issue_id", "event_ts")
    fixed = (
        fixes.join(members, "issue_id")
        .filter(F.col("event_ts") >= F.col("entered_at"))
        .join(day, F.to_date("event_ts") == F.col("dt"))
        .filter(F.greatest("event_ord", "ord") <= F.col("day_ord"))
        .groupBy("run_id", "dt", "product_id", "severity")
        .agg(F.count_distinct("issue_id").cast("int").alias("fixed_cnt"), F.max("product_name").alias("_name_f"))
    )
    keys = ["run_id", "dt", "product_id", "severity"]
    return remaining.join(fixed, keys, "full_outer").select(
        "run_id", "dt", "product_id",
        F.coalesce("_name_r", "_name_f").alias("product_name"),
        "severity",
        F.coalesce("debt_remaining", F.lit(0)).alias("debt_remaining"),
        F.coalesce("fixed_cnt", F.lit(0)).alias("fixed_cnt"),
    )


def _debt_remaining_by_day(members: DataFrame, day: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Remaining debt per day run, product and severity, without pairing every
    member with every later day.

    A member row (one per finding and product, enrolled at run ``ord``) is part
    of a day's slice once enrolled, unless its status that day is hidden; it
    remains while its status is open, and counts 0 when closed or absent.  So:

    * open and hidden members per day come from the day's snapshot rows joined
      to the members on ``issue_id`` (linear in the snapshot);
    * enrolled members per day are a running sum of enrolments per product,
      severity and name, evaluated at each day from the first enrolment on.
      Only those groups meet the day list, so that step is bounded by the
      output, not by the cohort.

    A group is in the slice when some name has more enrolled than hidden
    members; its name is the largest such name.
    """
    group = ["product_id", "severity", "product_name"]
    enrolled = members.groupBy(*group, "ord").agg(F.count("*").alias("_n"))
    first = enrolled.groupBy(*group).agg(F.min("ord").alias("_first"))
    group_days = first.join(F.broadcast(day), F.col("day_ord") >= F.col("_first")).select(
        *group, F.col("day_ord").alias("ord"), "run_id", "dt", F.lit(0).alias("_n"), F.lit(1).alias("_at_day")
    )
    timeline = enrolled.select(
        *group, "ord", F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("date").alias("dt"),
        "_n", F.lit(0).alias("_at_day"),
    ).unionByName(group_days)
    upto = Window.partitionBy(*group).orderBy("ord", "_at_day").rowsBetween(Window.unboundedPreceding, 0)
    enrolled_by_day = (
        timeline.withColumn("_enrolled", F.sum("_n").over(upto))
        .filter(F.col("_at_day") == 1)
        .select(*group, F.col("ord").alias("day_ord"), "run_id", "dt", "_enrolled")
    )

    state = snapshot.join(day.select("day_ord"), F.col("ord") == F.col("day_ord")).select(
        "day_ord", "issue_id", F.col("status").alias("_status")
    )
    present = (
        state.join(members, "issue_id")
        .filter(F.col("ord") <= F.col("day_ord"))
        .groupBy(*group, "day_ord")
        .agg(
            F.count_if(F.col("_status").isin(*OPEN)).alias("_open"),
            F.count_if(F.col("_status").isin(*HIDDEN)).alias("_hidden"),
        )
    )
    shown = (
        enrolled_by_day.join(present, [*group, "day_ord"], "left")
        .withColumn("_visible", F.col("_enrolled") - F.coalesce(F.col("_hidden"), F.lit(0)))
        .filter(F.col("_visible") > 0)
    )
    return shown.groupBy("run_id", "dt", "product_id", "severity").agg(
        F.sum(F.coalesce(F.col("_open"), F.lit(0))).cast("int").alias("debt_remaining"),
        F.max("product_name").alias("_name_r"),
    )


def history_corrections(before: History, after: History, rewritten: DataFrame) -> DataFrame:
    """Per history table and run, its rows in two states of the history, and how many
    of the later ones differ from every earlier row of the run.

    ``rewritten`` lists the runs (``run_id``) that were planned again in between.
    Only their rows are compared; those of other runs are the same and just counted.
    """
    rewritten = F.broadcast(rewritten.select("run_id").distinct())  # one row per run

    def of_table(name: str, table: str, columns: tuple[str, ...]) -> DataFrame:
        def side(history: History, at: int) -> DataFrame:
            rows = getattr(history, table).join(rewritten, "run_id", "left_semi")
            return rows.groupBy("run_id", *columns).agg(F.count("*").alias("_n")).withColumn("_after", F.lit(at))

        earlier, later = (F.sum(F.when(F.col("_after") == at, F.col("_n")).otherwise(0)) for at in (0, 1))
        compared = (
            side(before, 0).unionByName(side(after, 1))
            .groupBy("run_id", *columns).agg(earlier.alias("_earlier"), later.alias("_later"))
            .groupBy("run_id")
            .agg(
                F.sum("_earlier").alias("rows_before"), F.sum("_later").alias("rows_after"),
                F.sum(F.when(F.col("_earlier") == 0, F.col("_later")).otherwise(0)).alias("rows_new"),
            )
        )
        kept = getattr(after, table).join(rewritten, "run_id", "left_anti").groupBy("run_id").agg(F.count("*").alias("rows_before"))
        rows = compared.unionByName(kept.select("*", F.col("rows_before").alias("rows_after"), F.lit(0).cast("bigint").alias("rows_new")))
        return rows.select(F.lit(name).alias("history"), F.col("run_id").cast("bigint").alias("run_id"), "rows_before", "rows_after", "rows_new")

    return reduce(DataFrame.unionByName, (of_table(name, *stored) for name, stored in HISTORIES.items()))


def derive_history(landed: LandedExports) -> History:
    """The history that loading every landed run in order produces, planned in
    one batch without writing anything."""
    return plan_batch(landed, None)


def union_history(prior: History, batch: History) -> History:
    """``prior`` plus a batch's rows (daily slices of re-run dates replaced)."""
    out = {}
    for name in STORED_TABLES:
        out[name] = getattr(prior, name).unionByName(getattr(batch, name))
    merged = replace(prior, **out, runs=prior.runs.unionByName(batch.runs))
    return resolve_daily_slices(merged)


def resolve_daily_slices(history: History) -> History:
    """Keep, per local date, only the slice of that date's last applied run."""
    last = (
        history.runs.groupBy("dt").agg(F.max("ord").alias("ord"))
        .join(history.runs.select("run_id", "ord"), "ord")
        .select("run_id", "dt")
    )
    return replace(
        history,
        issues_daily_stock=history.issues_daily_stock.join(last, ["run_id", "dt"], "left_semi"),
        security_debt_daily=history.security_debt_daily.join(last, ["run_id", "dt"], "left_semi"),
    )
