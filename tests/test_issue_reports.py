"""Reports on current issues, debt and mappings over made-up rows, worked out in plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest

from vulnscope.config import FLOW_COUNTERS, INFLOW, OPEN, OUTFLOW, RED, RISK_ACCEPTED, STATUS_LABELS
from vulnscope.operators import reports
from vulnscope.operators.current import previous_issue_state, with_display
from vulnscope.operators.mapping import mapping_coverage, mapping_refresh_plan
from vulnscope.operators.normalize import collect_repositories
from vulnscope.operators.trends import effectiveness_by_product, issues_daily_stock_summary

NOON = dt.datetime(2026, 3, 20, 12)
DAY = dt.timedelta(days=1)


def tuples(frame):
    return [tuple(row) for row in frame.collect()]


@pytest.fixture(scope="module")
def issues():
    """Per issue: status, severity, repository, scanner, days in status, deadline, products."""
    rng, out = random.Random(21), {}
    for n in range(150):
        deadline = rng.choice([None, NOON + rng.randint(-3, 20) * DAY])
        out[f"i{n}"] = (rng.choice([*OPEN, "fixed"]), rng.choice(["CRITICAL", "HIGH"]), rng.choice(["r1", "r2", "r3", None]),
                        rng.choice(["sast", "sca", None]), rng.randrange(40), deadline, rng.sample(["p1", "p2", "p3"], rng.choice([1, 2])))
    return out


@pytest.fixture(scope="module")
def by_product(spark, issues):
    rows = [(i, p, p.upper(), *values) for i, (*values, products) in issues.items() for p in products]
    columns = ("issue_id string, product_id string, product_name string, status string, severity string, repository_id string, "
               "scanner string, days_in_status int, ra_deadline timestamp_ntz")
    return with_display(spark.createDataFrame(rows, columns)).selectExpr("*", "upper(repository_id) AS repository").cache()


def test_open_issues_count_once_across_products(issues, by_product):
    status = Counter(STATUS_LABELS[v[0]] for v in issues.values() if v[0] in OPEN)
    assert tuples(reports.open_by_status(by_product)) == sorted(status.items(), key=lambda x: (-x[1], x[0]))
    severity = Counter(v[1] for v in issues.values() if v[0] in OPEN)
    assert dict(r[:2] for r in tuples(reports.open_by_severity(by_product))) == severity


def test_red_zone_figures(issues, by_product):
    red = {i: v for i, v in issues.items() if v[0] in RED}
    rows = by_product.filter(by_product.status.isin(*RED))
    kpis = reports.red_zone_kpis(rows).first()
    assert (kpis.issues, kpis.repositories, kpis.max_days_in_status) == (len(red), 3, max(v[4] for v in red.values()))
    assert kpis.critical == sum(v[1] == "CRITICAL" for v in red.values())
    assert kpis.reopened == sum(v[0] == "reopened" for v in red.values())
    per_repository = Counter(v[2] for v in red.values() if v[2])
    best = sorted(per_repository.items(), key=lambda x: (-x[1], x[0]))[:2]
    assert tuples(reports.top_red_zone_repositories(rows, 2)) == [(n, r, r.upper(), c) for n, (r, c) in enumerate(best, 1)]


def test_product_figures(spark):
    rows = [("a", 3, 1, 5, 2, 3), ("b", 0, 0, 9, 2, 7), ("c", 0, 2, 0, 0, 0), ("d", 1, 0, 9, 2, 7)]
    frame = spark.createDataFrame(rows, "product_id string, red_zone_total int, security_debt_total int, open_total int, open_total_critical int, open_total_high int")
    assert tuple(reports.product_portfolio_kpis(frame).first()) == (4, 2, 2, 3)
    top = reports.top_products_by_severity(frame.selectExpr("*", "product_id AS product_name"), 5)
    assert [(r["rank"], r.product_id) for r in top.collect()] == [(1, "b"), (2, "d"), (3, "a")]


def test_slices_of_issues(spark, issues, by_product):
    catalogue = spark.createDataFrame(
        [(NOON, "p1", "P1", "tier-1", 1), (NOON, "p2", "P2", "tier-2", 1), (NOON - DAY, "p2", "P2", "tier-1", 1)],
        "ts timestamp_ntz, product_id string, product_name string, criticality string, repos_count int",
    )

    def ids(**chosen):
        return sorted(r[:2] for r in tuples(reports.drill_down_issues(by_product, catalogue, **chosen)))

    pairs = [(i, p, v) for i, v in issues.items() for p in v[6]]
    assert ids() == sorted((i, p) for i, p, _ in pairs)
    assert ids(criticality=["tier-1"], status=["fixed", "confirmed"]) == sorted((i, p) for i, p, v in pairs if p == "p1" and v[0] in ("fixed", "confirmed"))
    assert ids(product_id=["p2", "p3"], severity=["HIGH"]) == sorted((i, p) for i, p, v in pairs if p != "p1" and v[1] == "HIGH")
    assert ids(repository_id=["r1"], scanner=["sca"]) == sorted((i, p) for i, p, v in pairs if v[2:4] == ("r1", "sca"))
    assert ids(scanner=[]) == []

    grants = spark.createDataFrame(
        [("ann", None, "admin"), ("bob", "p1", "viewer"), ("bob", "p1", "viewer"), ("cy", None, "viewer")], "user_name string, product_id string, grant_role string"
    )
    for user, allowed in (("ann", {"p1", "p2", "p3"}), ("bob", {"p1"}), ("cy", set()), ("nobody", set())):
        seen = tuples(reports.restrict_to_user_products(by_product, grants, user))
        assert sorted(r[:2] for r in seen) == sorted((i, p) for i, p, _ in pairs if p in allowed)

    due = {(r.issue_id, r.product_id): r.days_left for r in reports.risk_acceptance_due(by_product, NOON, 14).collect()}
    left = {(i, p): (v[5] - NOON).days for i, p, v in pairs if v[0] == RISK_ACCEPTED and v[5]}
    assert due == {pair: days for pair, days in left.items() if days <= 14} and len(due) < len(left)


def test_debt_figures(spark):
    members = [("a", "HIGH", "A", 1), ("a", "HIGH", "B", 0), ("a", "CRITICAL", "A", 0)]
    frame = spark.createDataFrame(members, "product_id string, severity string, product_name string, debt_remaining_int int")
    assert sorted(tuples(reports.debt_remaining_current(frame))) == [("a", "CRITICAL", "A", 0, 1), ("a", "HIGH", "B", 1, 2)]
    midnight = dt.datetime(2026, 3, 20)
    times = [("x", midnight), ("x", NOON), ("y", midnight + DAY - dt.timedelta(microseconds=1)), ("z", midnight + DAY), ("w", midnight - dt.timedelta(seconds=1))]
    fixed = spark.createDataFrame([(i, at, "a", "A", "HIGH") for i, at in times], "issue_id string, event_ts timestamp_ntz, product_id string, product_name string, severity string")
    assert tuples(reports.debt_fixed_on_day(fixed, NOON.date())) == [("a", "HIGH", "A", 2)]


def test_trailing_flows_and_daily_stock(spark):
    rng, names = random.Random(4), [c for c, _ in FLOW_COUNTERS]
    rows = [(p, p.upper(), (NOON - n * DAY).date(), *(rng.randrange(5) for _ in names)) for p in "ab" for n in range(-2, 10)]
    frame = spark.createDataFrame(rows, "product_id string, product_name string, dt date, " + ", ".join(f"{c} int" for c in names))
    want = {}
    for p in "ab":
        inside = [r for r in rows if r[0] == p and 0 <= (NOON.date() - r[2]).days < 7]
        inflow, outflow = (sum(r[3 + n] for r in inside for n, (_, s) in enumerate(FLOW_COUNTERS) if s in kind) for kind in (INFLOW, OUTFLOW))
        want[p] = (p.upper(), inflow, outflow, outflow - inflow)
    assert {r[0]: r[1:] for r in tuples(effectiveness_by_product(frame, NOON, 7))} == want

    stock = [(NOON.date(), p, p.upper(), sev, s, "sast", s == "security-debt", rng.randrange(1, 9)) for p in "ab" for sev in ("CRITICAL", "HIGH") for s in (*OPEN, "fixed")]
    frame = spark.createDataFrame(stock, "dt date, product_id string, product_name string, severity string, status string, scanner string, is_security_debt boolean, cnt int")
    for row in issues_daily_stock_summary(frame).collect():
        own = [r for r in stock if r[1] == row.product_id]
        by_severity = {sev: sum(r[7] for r in own if r[3] == sev and r[4] in OPEN) for sev in ("CRITICAL", "HIGH")}
        assert (row.open_critical, row.open_high, row.open_total) == (*by_severity.values(), sum(by_severity.values()))
        assert row.debt_total == sum(r[7] for r in own if r[6])


def test_repositories_and_their_mappings(spark):
    found = [(1, "r1", "old", "s1", 1), (1, "r1", None, "s2", 5), (1, None, "x", "x", 2), (2, "r1", "new", "s3", 7), (2, "r2", "b", "b", 8), (2, "r3", "c", "c", 9), (2, "r4", "d", "d", 10)]
    findings = spark.createDataFrame(found, "run_id bigint, repository_id string, repository string, repository_slug string, first_seq bigint")
    want = [(1, "r1", None, "s2", 2), (2, "r1", "new", "s3", 1), (2, "r2", "b", "b", 1), (2, "r3", "c", "c", 1), (2, "r4", "d", "d", 1)]
    assert sorted(tuples(collect_repositories(findings)), key=lambda r: r[:2]) == want

    answers = [(1, NOON - DAY, "r1", "p1"), (1, NOON - DAY - dt.timedelta(seconds=1), "r2", "p1"), (1, NOON - 3 * DAY, "r1", "p1")]
    stored = spark.createDataFrame(answers, "run_id bigint, ts timestamp_ntz, repository_id string, product_id string")
    repositories = findings.select("repository_id").filter("repository_id IN ('r1', 'r2', 'r3')").distinct()
    plan = {r.repository_id: r.needs_refresh for r in mapping_refresh_plan(repositories, stored, NOON, 24).collect()}
    assert plan == {"r1": False, "r2": True, "r3": True}
    assert all(r.needs_refresh for r in mapping_refresh_plan(repositories, stored, NOON, 0).collect())

    # r1 answered in run 1 and failed in run 2; r2 answered in run 2; r3 has only a service product; r4 no answer.
    products = spark.createDataFrame([(1, "r1", "p1", "P"), (1, "r1", "p2", "Q"), (2, "r2", None, None), (2, "r3", "svc", "S")], "run_id bigint, repository_id string, product_id string, product_name string")
    lookups = spark.createDataFrame([(2, "r1", False), (2, "r2", True)], "run_id bigint, repository_id string, ok boolean")
    runs = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "run_id bigint, ord int")
    got = mapping_coverage(findings, products, runs, lookups, spark.createDataFrame([("svc",)], "product_id string"))
    columns = ["run_id", "repositories", "refreshed", "cached", "failed_stale", "relations", "mapped", "unmapped"]
    assert sorted(tuples(got.select(*columns))) == [(1, 1, 1, 0, 0, 2, 1, 0), (2, 4, 2, 0, 1, 2, 1, 3), (3, *[0] * 7)]


def test_previous_state_takes_the_latest_change(spark):
    rows = [("a", " Fixed ", NOON - DAY, None, "r1"), ("a", "confirmed", NOON - 2 * DAY, None, "r2"), ("b", "fixed", None, None, None), ("b", "reopened", None, None, "r1")]
    frame = spark.createDataFrame(rows, "issue_id string, status string, status_changed_at timestamp_ntz, completed_at timestamp_ntz, repository_id string")
    more = frame.selectExpr("*", "completed_at AS updated_at", "completed_at AS created_at", "timestamp_ntz'2026-03-20' AS ts", "'high' AS severity", *(f"'' AS {c}" for c in ("repository", "repository_slug", "issue_title", "scanner")))
    got = {r.issue_id: (r.status, r.severity, r.repository_id) for r in previous_issue_state(more).collect()}
    assert got == {"a": ("fixed", "HIGH", "r1"), "b": ("reopened", "HIGH", "r1")}
