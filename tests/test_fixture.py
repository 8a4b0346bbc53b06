"""Reports over the landed fixture tables: laws, orderings, plans, and the page audit against its SQL statement."""

import duckdb
import pytest
from pyspark.sql import functions as F

from vulnscope.plans import jobs
from vulnscope.sources.landed import LANDED_TABLES, read_landed
from vulnscope.sources.pages import audit_export_pages, audit_export_pages_sql


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def duck(path: str, sql: str):
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_audit_matches_its_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    got = sorted(tuple(r) for r in audit_export_pages(read_landed(spark, path)).collect())
    want = sorted(tuple(r) for r in duck(path, audit_export_pages_sql()))
    assert got == want


def test_reconcile_checks_pass(spark, sf):
    checks = {r.check: (r.expected, r.actual, r.ok) for r in jobs.reconcile(spark, sf).collect()}
    assert len(checks) == 8
    assert all(ok for _, _, ok in checks.values()), checks


def test_worklist_positions_follow_order(spark, sf):
    rows = jobs.red_zone_worklist(spark, sf).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.priority_order, -r.days_in_status, r.issue_id, r.product_id) for r in rows]
    assert keys == sorted(keys)


def test_rank_products_is_a_total_order(spark, sf):
    rows = jobs.rank_products(spark, sf).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.red_zone_total, -r.open_total_critical, -r.open_total, r.product_id) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == jobs.products_comparison_current(spark, sf).count()


def test_top_k_limits(spark, sf):
    top = jobs.top_products_by_red_zone(spark, sf).orderBy("rank").collect()
    assert len(top) <= 10 and all(r.red_zone_total > 0 for r in top)
    assert [r.red_zone_total for r in top] == sorted((r.red_zone_total for r in top), reverse=True)


def test_keys_are_unique(spark, sf):
    for job, key in (
        (jobs.issues_current_by_product, ["issue_id", "product_id"]),
        (jobs.status_event_log, ["event_id"]),
        (jobs.debt_cohort, ["issue_id"]),
        (jobs.issues_daily_stock_history, ["dt", "product_id", "product_name", "severity", "status", "scanner", "is_security_debt"]),
        (jobs.security_debt_daily_history, ["dt", "product_id", "severity"]),
    ):
        df = job(spark, sf)
        assert df.count() == df.select(*key).distinct().count(), job.__name__


def test_open_law_and_user_restriction(spark, sf):
    s = jobs.appsec_summary(spark, sf).first()
    assert s.open_total == s.open_critical + s.open_high
    users = jobs.user_red_zone_worklist(spark, sf)
    worklist = jobs.red_zone_worklist(spark, sf)
    admin = spark.read.parquet(f"{sf}/product_grants.parquet").filter(F.col("grant_role") == "admin").first().user_name
    assert users.filter(F.col("user_name") == admin).count() == worklist.count()


def test_plans_stay_in_the_jvm(spark, sf):
    for job in (jobs.normalize_findings, jobs.issues_current_by_product, jobs.security_debt_chart, jobs.red_zone_worklist):
        plan = job(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_snapshot_reads_one_partition(spark, sf):
    df = jobs.latest_snapshot(spark, sf)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower() or "PartitionFilters: [isnotnull" in plan


def test_odd_tables_load(spark, data_dir):
    odd = f"{data_dir}/odd"
    outcomes = {r.outcome for r in jobs.accepted_runs(spark, odd).collect()}
    assert "applied" in outcomes
    assert jobs.issues_current(spark, odd).count() > 0
