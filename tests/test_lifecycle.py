"""Lifecycle rules on a small made-up history of six landed runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import Landed, finding
from vulnscope.plans.history import derive_history
from vulnscope.plans.reporting import Reporting

D = dt.datetime


def scenario(spark):
    """Runs 1, 2, 4 apply; 3 lacks a mapping; 5 is empty; 6 has no manifest.
    Runs 2 and 4 fall on the same local date (UTC+3)."""
    L = Landed()
    L.service.append(("svc", "made-up service product", None))
    L.run(1, "2026-03-01T23:00:00", products=[{"id": "p1", "name": "Payments"}, {"id": "svc", "name": "CI"}])
    L.findings(1, [
        finding("a", "new_issue", created="2026-02-01T00:00:00Z"),
        finding("b", "confirmed", severity="CRITICAL"),
        finding("d", "security-debt"),
        finding("h", "check_required"),
        finding("s", "new_issue", repo="r2"),
    ])
    L.lookup(1, "r1", [{"id": "p1", "name": "Payments"}]).lookup(1, "r2", [{"id": "svc"}])
    L.run(2, "2026-03-02T23:00:00", products=[{"id": "p1", "name": "Payments"}])
    L.findings(2, [
        finding("a", "fixed", created="2026-02-01T00:00:00Z", completed="2026-03-02T22:00:00Z"),
        finding("b", "confirmed", severity="CRITICAL"),
        finding("c", "new_issue", created="2026-03-02T10:00:00Z"),
        finding("d", "fixed", completed="2026-03-02T22:00:00Z"),
        finding("e", "confirmed"),
        finding("h", "check_required"),
        finding("s", "new_issue", repo="r2"),
    ])
    L.run(3, "2026-03-03T05:00:00").findings(3, [finding("z", "new_issue", repo="r3")]).lookup(3, "r3", None, ok=False)
    L.run(4, "2026-03-03T09:00:00", products=[{"id": "p1", "name": "Payments"}])
    L.findings(4, [
        finding("a", "recurrent", created="2026-02-01T00:00:00Z"),
        finding("c", "new_issue", created="2026-03-02T10:00:00Z"),
        finding("d", "security-debt"),
        finding("e", "confirmed"),
        finding("h", "check_required"),
        finding("s", "new_issue", repo="r2"),
        finding("x", "new_issue", repo="r3", created="2026-03-03T01:00:00Z"),
    ])
    L.lookup(4, "r3", [{"id": "p1", "name": "Payments"}, {"id": "p9"}])
    L.run(5, "2026-03-04T23:00:00").findings(5, [{"id": "m", "severity": "MEDIUM", "status": "new_issue"}])
    L.findings(6, [finding("a", "fixed")])
    return L.build(spark)


@pytest.fixture(scope="module")
def history(spark):
    return derive_history(scenario(spark))


def test_run_outcomes(history):
    got = {r.run_id: r.outcome for r in history.decisions.collect()}
    assert got == {1: "applied", 2: "applied", 3: "no_mapping", 4: "applied", 5: "empty", 6: "no_manifest"}
    assert [r.ord for r in history.runs.orderBy("ord").collect()] == [1, 2, 3]


def test_status_events(history):
    events = history.issue_status_events.collect()
    ev = {(r.issue_id, r.new_status): r for r in events if not r.is_baseline}
    ev.update({(r.issue_id, r.new_status): r for r in events if r.is_baseline and (r.issue_id, r.new_status) not in ev})
    baseline = {(r.issue_id, r.new_status) for r in events if r.is_baseline}
    assert baseline == {("a", "new_issue"), ("b", "confirmed"), ("d", "security-debt"), ("h", "check_required"), ("s", "new_issue")}
    assert ev[("a", "new_issue")].event_ts == D(2026, 2, 1, 3)  # creation time of a first-seen finding
    assert ev[("a", "fixed")].event_ts == D(2026, 3, 3, 1) and ev[("a", "fixed")].previous_status == "new_issue"
    assert ev[("a", "recurrent")].event_ts == D(2026, 3, 3, 12)  # snapshot time
    assert ev[("c", "new_issue")].event_ts == D(2026, 3, 2, 13) and ev[("c", "new_issue")].previous_status is None
    assert ev[("e", "confirmed")].event_ts == D(2026, 3, 3, 2) and not ev[("e", "confirmed")].is_baseline
    assert ev[("d", "security-debt")].previous_status == "fixed"  # back in debt: a new event
    assert ("b", "confirmed") in ev and sum(1 for k in ev if k[0] == "b") == 1  # vanishing is no event
    assert history.issue_status_events.filter(F.col("issue_id") == "d").count() == 3


def test_event_products_and_service_repositories(history):
    pairs = {(r.issue_id, r.product_id) for r in history.issue_status_event_product.collect()}
    assert ("s", "svc") not in pairs and not any(i == "s" for i, _ in pairs)
    assert ("x", "p1") in pairs and ("x", "p9") in pairs
    assert ("a", "p1") in pairs


def test_debt_cohort_enrolls_once(history):
    cohort = history.security_debt_cohort.collect()
    assert [(r.issue_id, r.entered_at) for r in cohort] == [("d", D(2026, 3, 2, 2))]
    assert [(r.issue_id, r.product_id) for r in history.security_debt_cohort_product.collect()] == [("d", "p1")]


def test_daily_slices_last_run_of_date_wins(history):
    dates = sorted({(r.dt, r.run_id) for r in history.issues_daily_stock.collect()})
    assert dates == [(dt.date(2026, 3, 2), 1), (dt.date(2026, 3, 3), 4)]
    debt = {(r.dt, r.product_id, r.severity): (r.debt_remaining, r.fixed_cnt) for r in history.security_debt_daily.collect()}
    assert debt[(dt.date(2026, 3, 3), "p1", "HIGH")] == (1, 1)
    assert debt[(dt.date(2026, 3, 2), "p1", "HIGH")] == (1, 0)


def test_current_state(history):
    rep = Reporting(history)
    current = {r.issue_id: r for r in rep.issues_current().collect()}
    assert set(current) == {"a", "c", "d", "e", "x"}  # hidden and service-only findings left out
    assert current["a"].status_display == "Recurrent" and current["d"].is_unresolved_int == 1
    by_product = {(r.issue_id, r.product_id) for r in rep.issues_current_by_product().collect()}
    assert ("x", "p9") in by_product and ("a", "p1") in by_product
    summary = rep.appsec_summary().first()
    assert summary.open_total == summary.open_critical + summary.open_high == 5
    red = {r.issue_id: r for r in rep.red_zone().collect()}
    assert set(red) == {"e"} and red["e"].priority_order == 4
    assert red["e"].days_in_status == 0  # entered at run 2 (03-03 local), as of run 4 (same date)
    checks = {r.check: r.ok for r in __import__("vulnscope.operators.checks", fromlist=["x"]).reconcile_kpis(
        rep.latest, rep.issues_current_rows, rep.service_only, rep.by_product_rows, rep.appsec_summary(),
        rep.data_freshness(), rep.products_comparison_current(), history.products_snapshot, history.service_products,
    ).collect()}
    assert all(checks.values()), checks


def test_registered_datasets(spark, history):
    counts = {r.dataset: r.rows for r in Reporting(history).store_current().register_datasets().collect()}
    assert len(counts) == 14
    assert (counts["issues_current"], counts["red_zone"], counts["appsec_summary"], counts["data_freshness"]) == (5, 1, 1, 1)
    for name, frame in Reporting(history).datasets().items():
        rows = sorted(map(str, frame.collect()))
        assert counts[name] == len(rows) and sorted(map(str, spark.table(name).collect())) == rows, name


def test_debt_reports(history):
    rep = Reporting(history, deadline=dt.date(2026, 3, 31))
    current = rep.security_debt_current().collect()
    assert [(r.issue_id, r.debt_remaining_int) for r in current] == [("d", 1)]
    fixed = rep.security_debt_fixed_events().collect()
    assert [(r.issue_id, r.product_id, r.event_ts) for r in fixed] == [("d", "p1", D(2026, 3, 3, 1))]
    summary = rep.security_debt_summary_by_product().first()
    assert (summary.initial, summary.remaining, summary.retired, summary.days_left) == (1, 1, 0, 28)
    assert summary.velocity == pytest.approx(1 / 28)
    chart = {r.dt: r for r in rep.security_debt_chart().collect()}
    assert min(chart) == dt.date(2026, 3, 2) and max(chart) == dt.date(2026, 3, 31)
    assert chart[dt.date(2026, 3, 3)].actual_remaining == 1.0 and chart[dt.date(2026, 3, 4)].actual_remaining is None
    assert chart[dt.date(2026, 3, 31)].target_remaining == 0.0
    assert chart[dt.date(2026, 3, 2)].forecast_remaining is None
