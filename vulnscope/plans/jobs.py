"""Runnable jobs: each takes ``(spark, source_dir)``, reads the landed tables
stored there as ``<table>.parquet`` and returns one report as a DataFrame.

Parameters that have no natural default take one derived from the data, never
from the wall clock: ``as_of`` is the latest applied snapshot time, the debt
deadline the end of that quarter, the run of a per-run report the latest
applied run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnscope.config import DEFAULT_CONFIG, LifecycleConfig
from vulnscope.operators import exposure, mapping, normalize, reports
from vulnscope.operators.checks import reconcile_kpis
from vulnscope.operators.current import LATEST_COLUMNS, previous_issue_state
from vulnscope.plans.history import (
    DEBT_DAILY_COLUMNS,
    MAPPING_SNAPSHOT_COLUMNS,
    PRODUCT_SNAPSHOT_COLUMNS,
    SNAPSHOT_COLUMNS,
    STOCK_COLUMNS,
    history_corrections,
)
from vulnscope.operators.runs import decide_runs
from vulnscope.plans.reporting import Reporting
from vulnscope.operators.changes import EVENT_COLUMNS, EVENT_PRODUCT_COLUMNS
from vulnscope.operators.debt import COHORT_COLUMNS, COHORT_PRODUCT_COLUMNS
from vulnscope.sources.landed import read_landed
from vulnscope.sources.pages import audit_export_pages as _audit
from vulnscope.sources.staging import checkpoint_root


def _landed(spark: SparkSession, source_dir: str, config: LifecycleConfig = DEFAULT_CONFIG):
    return read_landed(spark, source_dir, config)


# Stores of this process, by source folder: reports read the stored history and
# load only what landed since the last one.
_LOADED: dict[tuple[str, str], str] = {}


def stored_history(spark: SparkSession, source_dir: str):
    """The history of ``source_dir``, kept in a store under the session's
    checkpoint folder; each call first applies the exports that are new."""
    from vulnscope.sources.store import HistoryStore

    landed = _landed(spark, source_dir)
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    store = HistoryStore(spark, _LOADED.setdefault(key, _store_root(spark)))
    store.load(landed)
    return store.history(landed)


def _reporting(spark: SparkSession, source_dir: str, **kw) -> Reporting:
    return Reporting(stored_history(spark, source_dir), **kw)


# -- ingestion -----------------------------------------------------------------
def audit_export_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(_landed(spark, source_dir))


def quarantine_finding_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.quarantine_finding_items(_landed(spark, source_dir))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.quarantine_summary(_landed(spark, source_dir))


def normalize_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.normalize_findings(_landed(spark, source_dir))


def extract_sla_deadlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.normalize_findings(_landed(spark, source_dir)).select("item_seq", "issue_id", "ra_deadline")


def resolve_issue_urls(spark: SparkSession, source_dir: str, template: str | None = None) -> DataFrame:
    landed = _landed(spark, source_dir, LifecycleConfig(issue_url_template=template))
    return normalize.normalize_findings(landed).select("item_seq", "issue_id", "issue_url")


DEDUP_COLUMNS = (
    "run_id", "issue_id", "item_seq", "first_seq", "severity", "status", "repository_id",
    "issue_title", "status_changed_at", "completed_at", "ra_deadline",
)


def dedup_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    findings = normalize.normalize_findings(_landed(spark, source_dir))
    return normalize.dedup_findings(findings).select(*DEDUP_COLUMNS)


def ingest_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.ingest_quality(_landed(spark, source_dir))


def normalize_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.normalize_products(_landed(spark, source_dir))


def product_mapping_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize.product_mapping_answers(_landed(spark, source_dir))


def collect_repositories(spark: SparkSession, source_dir: str) -> DataFrame:
    findings = normalize.normalize_findings(_landed(spark, source_dir))
    return normalize.collect_repositories(normalize.dedup_findings(findings))


def accepted_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = _landed(spark, source_dir)
    deduped = normalize.dedup_findings(normalize.normalize_findings(landed))
    return decide_runs(landed, deduped).orderBy(F.col("snapshot_ts").asc_nulls_last(), "run_id")


def mapping_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = _landed(spark, source_dir)
    h = stored_history(spark, source_dir)
    return mapping.mapping_coverage(
        h.issues_snapshot, h.repository_product_snapshot, h.runs, landed.repo_lookups, landed.service_products
    )


def mapping_refresh_plan(spark: SparkSession, source_dir: str, run_id: int | None = None, ttl_hours: int = 24) -> DataFrame:
    h = stored_history(spark, source_dir)
    runs = h.runs
    chosen = runs.filter(F.col("run_id") == run_id) if run_id is not None else runs.orderBy(F.col("ord").desc()).limit(1)
    run = chosen.first()
    if run is None:
        return spark.createDataFrame([], "repository_id string, cached_at timestamp_ntz, needs_refresh boolean")
    repos = h.issues_snapshot.filter((F.col("run_id") == run.run_id) & F.col("repository_id").isNotNull()).select(
        "repository_id"
    ).distinct()
    earlier = h.with_ord("repository_product_snapshot").filter(F.col("ord") < run.ord)
    return mapping.mapping_refresh_plan(repos, earlier, run.ts, ttl_hours)


# -- history tables ----------------------------------------------------------------
def issue_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_history(spark, source_dir).issues_snapshot.select(*SNAPSHOT_COLUMNS)


def product_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_history(spark, source_dir).products_snapshot.select(*PRODUCT_SNAPSHOT_COLUMNS)


def repository_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_history(spark, source_dir).repository_product_snapshot.select(*MAPPING_SNAPSHOT_COLUMNS)


def status_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_history(spark, source_dir).issue_status_events.select(*EVENT_COLUMNS)


def event_product_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_history(spark, source_dir).issue_status_event_product.select(*EVENT_PRODUCT_COLUMNS)


def debt_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_history(spark, source_dir).security_debt_cohort.select(*COHORT_COLUMNS)


def debt_cohort_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_history(spark, source_dir).security_debt_cohort_product.select(*COHORT_PRODUCT_COLUMNS)


def issues_daily_stock_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_history(spark, source_dir).issues_daily_stock.select(*STOCK_COLUMNS)


def security_debt_daily_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_history(spark, source_dir).security_debt_daily.select(*DEBT_DAILY_COLUMNS)


def _store_root(spark: SparkSession) -> str:
    """A fresh folder for a store under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/vulnscope-store-{uuid.uuid4().hex}"


def load_history(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load every landed run in order into a history store and return its run log."""
    from vulnscope.sources.store import HistoryStore

    store = HistoryStore(spark, store_dir or _store_root(spark))
    store.load(_landed(spark, source_dir))
    return store.run_log()


def load_exports_streaming(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the manifests of ``source_dir`` into a history store; return per
    manifest run its outcome and the rows it added."""
    from vulnscope.streaming.exports import stream_exports

    return stream_exports(spark, _landed(spark, source_dir), store_dir or _store_root(spark))


def withdraw_run(spark: SparkSession, source_dir: str, run_id: int | None = None, store_dir: str | None = None) -> DataFrame:
    """Load a history store, take one applied run (by default the middle one) out of
    it again, and return per history table and run how many rows that changed."""
    from vulnscope.sources.store import HistoryStore

    landed = _landed(spark, source_dir)
    store = HistoryStore(spark, store_dir or _store_root(spark))
    store.load(landed)
    loaded = store.last_load()
    before = store.history(landed, load_no=loaded)
    if run_id is None:
        applied = [r.run_id for r in before.runs.orderBy("ord").select("run_id").collect()]  # one id per run
        run_id = applied[(len(applied) - 1) // 2] if applied else None
    if run_id is not None:
        store.withdraw(landed, run_id)
    return history_corrections(before, store.history(landed), store.run_log().filter(F.col("load_no") > loaded))


def red_zone_alerts(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the manifests of ``source_dir`` and return, per applied run, which users
    are told of which findings that newly entered the red zone."""
    from vulnscope.streaming.alerts import stream_alerts

    return stream_alerts(spark, _landed(spark, source_dir), store_dir or _store_root(spark))


# -- current state -------------------------------------------------------------
def latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).latest.select(*LATEST_COLUMNS)


def previous_issue_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return previous_issue_state(_reporting(spark, source_dir).latest)


def working_mapping_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).working_mapping


def issues_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).issues_current()


def issues_current_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).issues_current_by_product()


def red_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).red_zone()


def security_debt_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).security_debt_current()


def security_debt_fixed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).security_debt_fixed_events()


def appsec_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).appsec_summary()


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).data_freshness()


def open_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.open_by_status(_reporting(spark, source_dir).issues_current_rows)


def open_by_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.open_by_severity(_reporting(spark, source_dir).issues_current_rows)


def products_comparison_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).products_comparison_current()


def product_portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_portfolio_kpis(_reporting(spark, source_dir).products_comparison_current())


def red_zone_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.red_zone_kpis(_reporting(spark, source_dir).red_zone())


def top_products_by_red_zone(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_products_by_red_zone(_reporting(spark, source_dir).products_comparison_current(), k)


def rank_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rank_products(_reporting(spark, source_dir).products_comparison_current())


def top_products_by_severity(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    return reports.top_products_by_severity(_reporting(spark, source_dir).products_comparison_current(), k)


def top_red_zone_repositories(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    return reports.top_red_zone_repositories(_reporting(spark, source_dir).red_zone(), k)


def red_zone_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.red_zone_worklist(_reporting(spark, source_dir).red_zone())


def drill_down_issues(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    rep = _reporting(spark, source_dir)
    return reports.drill_down_issues(rep.by_product_rows, rep.history.products_snapshot, **filters)


def _default_user(grants: DataFrame) -> str | None:
    """The first viewer account by name, for a demonstration run."""
    row = grants.filter(F.col("grant_role") != "admin").agg(F.min("user_name")).first()
    return row[0] if row else None


def restrict_to_user_products(spark: SparkSession, source_dir: str, user_name: str | None = None) -> DataFrame:
    rep = _reporting(spark, source_dir)
    grants = rep.history.product_grants
    return reports.restrict_to_user_products(rep.by_product_rows, grants, user_name or _default_user(grants) or "")


def user_red_zone_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    rep = _reporting(spark, source_dir)
    return reports.user_red_zone_worklist(reports.red_zone_worklist(rep.red_zone()), rep.history.product_grants)


def risk_acceptance_due(spark: SparkSession, source_dir: str, days: int = 14) -> DataFrame:
    rep = _reporting(spark, source_dir)
    return reports.risk_acceptance_due(rep.by_product_rows, rep.as_of, days)


def debt_remaining_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.debt_remaining_current(_reporting(spark, source_dir).security_debt_current())


def debt_fixed_on_day(spark: SparkSession, source_dir: str, dt=None) -> DataFrame:
    rep = _reporting(spark, source_dir)
    return reports.debt_fixed_on_day(rep.security_debt_fixed_events(), dt if dt is not None else rep.as_of_date)


def reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    rep = _reporting(spark, source_dir).store_current()
    h = rep.history
    return reconcile_kpis(
        rep.latest, rep.issues_current_rows, rep.service_only, rep.by_product_rows, rep.appsec_summary(),
        rep.data_freshness(), rep.products_comparison_current(), h.products_snapshot, h.service_products,
    )


def register_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).store_current().register_datasets()


# -- history reports -------------------------------------------------------------
def issues_daily_flow_global(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).issues_daily_flow_global()


def inflow_outflow(spark: SparkSession, source_dir: str) -> DataFrame:
    from vulnscope.operators.trends import inflow_outflow as flows

    return flows(_reporting(spark, source_dir).issues_daily_flow_global())


def issues_daily_flow_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).issues_daily_flow_by_product()


def repository_daily_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).repository_daily_flow()


def effectiveness_by_product(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    return _reporting(spark, source_dir).effectiveness_by_product(days)


def mttr_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).mttr_by_product()


def security_debt_summary_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).security_debt_summary_by_product()


def security_debt_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).security_debt_chart()


def issues_daily_stock_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).issues_daily_stock_summary()


def debt_cohort_by_entry_week(spark: SparkSession, source_dir: str) -> DataFrame:
    from vulnscope.operators.debt import debt_cohort_by_entry_week as by_week

    rep = _reporting(spark, source_dir)
    return by_week(rep.history.security_debt_cohort, rep.latest)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    from vulnscope.operators.trends import status_transitions as transitions

    return transitions(stored_history(spark, source_dir).issue_status_events)


def library_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    rep = _reporting(spark, source_dir)
    return exposure.library_exposure(rep.latest, rep.issues_current(), rep.working_mapping)


def vanished_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    history = stored_history(spark, source_dir)
    return exposure.vanished_issues(history.with_ord("issues_snapshot"), history.security_debt_cohort)


def issue_state_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).issue_state_periods()


def open_count_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).open_count_bridge()


def user_portfolio_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).user_portfolio_history()


def remediation_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).remediation_curve()


def open_issue_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).open_issue_subtotals()


def product_coverage_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).product_coverage_plan()


def scanner_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reporting(spark, source_dir).scanner_quality()


def fix_durability_by_product(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    return _reporting(spark, source_dir).fix_durability_by_product(days)
