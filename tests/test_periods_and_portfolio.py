"""State periods, remediation and shared findings over small random histories.

All findings, products and users here are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest

import vulnscope.operators
from vulnscope.config import ACTIVE, OPEN, OUTFLOW, RED
from vulnscope.operators.current import with_display
from vulnscope.operators.periods import issue_state_periods, issues_at
from vulnscope.operators.portfolio import open_count_bridge, open_issue_subtotals, scanner_quality, user_portfolio_history
from vulnscope.operators.remediation import fix_durability_by_product, remediation_curve

START = dt.datetime(2026, 3, 1, 2)
STATUSES = ["confirmed", "reopened", "security-debt", "check_required", "fixed", "false_positive", "wont-fix"]
N_RUNS = 7


def reference(name, **tables):
    """The rows that a SQL file of the library gives over ``tables`` in DuckDB."""
    con = duckdb.connect()
    for table, frame in tables.items():
        con.register(table, frame.toPandas())
    sql = (Path(vulnscope.operators.__file__).parent / f"{name}.sql").read_text()
    return sorted(con.execute(sql).fetchall(), key=str)


@pytest.fixture(scope="module")
def history(spark):
    """Snapshot rows of seven runs, in which findings change, leave and return."""
    rng, rows = random.Random(11), []
    for n in range(60):
        state = None
        for order in range(1, N_RUNS + 1):
            if state is None or rng.random() < 0.4:
                state = (rng.choice(STATUSES), rng.choice(["HIGH", "HIGH", "CRITICAL"]), rng.choice(["r1", "r2", "r3", None]))
            if rng.random() < 0.75:
                rows.append((f"i{n}", order, *state))
    runs = [(o, 100 + o, START + dt.timedelta(hours=15 * o), (START + dt.timedelta(hours=15 * o)).date()) for o in range(1, N_RUNS + 1)]
    frame = spark.createDataFrame(rows, "issue_id string, ord int, status string, severity string, repository_id string").cache()
    return rows, frame, runs, spark.createDataFrame(runs, "ord int, run_id int, ts timestamp_ntz, dt date").cache()


def test_periods_give_back_every_snapshot(history):
    rows, frame, runs, run_frame = history
    periods = issue_state_periods(frame, run_frame).cache()
    for order, _, ts, _ in runs:
        want = sorted((i, *state) for i, o, *state in rows if o == order)
        for moment in (ts, ts + dt.timedelta(hours=14)):
            assert sorted(map(tuple, issues_at(periods, moment).collect()), key=str) == sorted(want, key=str)
    found = periods.collect()
    assert sum(r.runs for r in found) == len(rows) > len(found)
    assert sorted(map(tuple, found), key=str) == reference("issue_state_periods", snapshots=frame, runs=run_frame)
    assert {r.ended_by for r in found} == {"changed", "missing", None}
    assert issue_state_periods(frame.limit(0), run_frame).count() == 0


def test_fixes_that_did_not_hold(spark):
    rng, events, products = random.Random(12), [], []
    day = dt.timedelta(days=1)
    for n in range(500):
        at = START + dt.timedelta(days=rng.randrange(90))
        events.append((f"e{n}", f"i{rng.randrange(60)}", at, rng.choice(["HIGH", "CRITICAL"]), rng.choice([None, *ACTIVE, "fixed"]), rng.choice(["fixed", "fixed", "confirmed", "wont-fix", "check_required"]), rng.random() < 0.1))
        products += [(f"e{n}", p, p.upper()) for p in rng.sample("abc", rng.randrange(3))]
    # Active again at the end of the period, just after it, at the same time, and twice.
    for n, after in enumerate(([28 * day], [28 * day + dt.timedelta(microseconds=1)], [0 * day], [day, 2 * day])):
        events.append((f"edge{n}", f"x{n}", START, "LOW", "confirmed", "fixed", False))
        products.append((f"edge{n}", "edge", f"Edge {n}"))
        events += [(f"edge{n}-{k}", f"x{n}", START + later, "LOW", "fixed", "reopened", False) for k, later in enumerate(after)]
    frame = spark.createDataFrame(events, "event_id string, issue_id string, event_ts timestamp_ntz, severity string, previous_status string, new_status string, is_baseline boolean")
    of_event = spark.createDataFrame(products, "event_id string, product_id string, product_name string")
    as_of, want = START + 80 * day, defaultdict(list)
    for event, issue, at, severity, before, status, baseline in events:
        if status == "fixed" and before in ACTIVE and not baseline and at <= as_of - 28 * day:
            failed = any(i == issue and s in ACTIVE and at < t <= at + 28 * day for _, i, t, _, _, s, _ in events)
            for _, product, name in (p for p in products if p[0] == event):
                want[product, severity].append((failed, name))
    got = fix_durability_by_product(frame, of_event, as_of)
    assert {(r.product_id, r.severity): (r.product_name, r.fixes, r.failed, r.failed_pct) for r in got.collect()} == {
        k: (max(n for _, n in v), len(v), sum(f for f, _ in v), pytest.approx(100 * sum(f for f, _ in v) / len(v))) for k, v in want.items()
    }
    assert got.where("product_id = 'edge'").first()[3:5] == (4, 2)
    parameters = spark.createDataFrame([(as_of,)], "as_of timestamp_ntz")
    assert sorted(map(tuple, got.collect()), key=str) == reference("fix_durability_by_product", events=frame, event_products=of_event, parameters=parameters)


def test_remediation_curve(spark):
    rng, rows, events = random.Random(13), [], []
    snapshot = START + dt.timedelta(days=40)
    for n in range(300):
        created = rng.choice([None, *[START + dt.timedelta(days=rng.randrange(38), hours=rng.randrange(24))] * 9])
        ended = START + dt.timedelta(days=rng.randrange(40))
        changed, completed = rng.choice([(ended, None), (None, ended), (None, None)])
        status = rng.choice(["confirmed", "fixed", "fixed", "exclusion", "wont-fix"])
        if (changed or completed) is None:
            events += [(f"i{n}", status, ended - dt.timedelta(days=9)), (f"i{n}", status, ended), (f"i{n}", "reopened", snapshot)]
        rows.append((f"i{n}", rng.choice("ab"), rng.choice(["HIGH", "CRITICAL"]), status, created, changed, completed, snapshot))
        rows[-1] += (ended,)
    lives = defaultdict(list)
    for _, product, severity, status, created, _, _, _, ended in rows:
        until = snapshot if status in OPEN else ended
        if created and until >= created:
            lives[product, severity].append(((until - created).days, status in OUTFLOW))
    want = {}
    for key, known in lives.items():
        share = 100.0
        for days in sorted({d for d, remediated in known if remediated}):
            at_risk, remediated = sum(d >= days for d, _ in known), known.count((days, True))
            share *= 1 - remediated / at_risk
            want[*key, days] = (at_risk, remediated, pytest.approx(share, abs=1e-9))
    columns = "issue_id string, product_id string, severity string, status string, created_at timestamp_ntz, status_changed_at timestamp_ntz, completed_at timestamp_ntz, ts timestamp_ntz"
    frame = with_display(spark.createDataFrame([r[:-1] for r in rows], columns))
    curve = remediation_curve(frame, spark.createDataFrame(events, "issue_id string, new_status string, event_ts timestamp_ntz"))
    assert {(r.product_id, r.severity, r.days): (r.at_risk, r.remediated, r.open_pct) for r in curve.collect()} == want


MAPPING = {"r1": ["a", "b"], "r2": ["b"]}


def test_open_counts_are_explained(spark, history):
    rows, frame, runs, run_frame = history
    mapping = {o: MAPPING | ({"r2": ["b", "c"]} if o % 3 == 0 else {}) for o in range(1, N_RUNS + 1)}
    pairs = [(o, r, p) for o, m in mapping.items() for r, products in m.items() for p in products]
    status = {(o, i): s for i, o, s, *_ in rows}
    open_ = defaultdict(set)
    for issue, order, state, _, repository in rows:
        if state in OPEN:
            open_[order] |= {(issue, p) for p in mapping[order].get(repository, [])}
    want = defaultdict(lambda: defaultdict(int))
    for order, run_id, ts, _ in runs:
        for side, here, other, causes in (("closing", order, order - 1, ("appeared", "opened", "mapped_in")), ("opening", order - 1, order, ("vanished", "closed", "mapped_out"))):
            for issue, product in open_[here]:
                row = want[run_id, product, ts]
                row[side] += 1
                if (issue, product) not in open_[other]:
                    then = status.get((other, issue))
                    row[causes[0 if then is None else 2 if then in OPEN else 1]] += 1
    got = open_count_bridge(frame, run_frame, spark.createDataFrame(pairs, "ord int, repository_id string, product_id string")).collect()
    assert len(got) == len(want)
    for r in got:
        assert {k: v for k, v in r.asDict().items() if k not in ("run_id", "product_id", "ts") and v} == want[r.run_id, r.product_id, r.ts]
        assert r.opening + r.appeared + r.opened + r.mapped_in - r.vanished - r.closed - r.mapped_out == r.closing


def test_user_portfolios_count_shared_findings_once(spark, history):
    rows, _, runs, run_frame = history
    day_rows = [(runs[o - 1][3], i, p, s, v) for i, o, s, v, r in rows if o % 2 for p in MAPPING.get(r, [])]
    days = sorted({r[0] for r in day_rows})
    grants = [("Ann", "a", "viewer"), ("Ann", "b", "viewer"), ("Ann", "b", "viewer"), ("ann", "b", "viewer"), ("root", None, "admin"), ("new", "none", "viewer"), ("odd", None, "viewer")]
    allowed = {"Ann": "ab", "ann": "b", "root": "ab", "new": "", "odd": ""}
    frame = spark.createDataFrame(day_rows, "dt date, issue_id string, product_id string, status string, severity string")
    day_frame = spark.createDataFrame([(d,) for d in days], "dt date")
    got = user_portfolio_history(frame, day_frame, spark.createDataFrame(grants, "user_name string, product_id string, grant_role string"))
    want = {}
    for day in days:
        for user, products in allowed.items():
            seen = {(i, s, v) for d, i, p, s, v in day_rows if d == day and p in products}
            open_ = [(s, v) for _, s, v in seen if s in OPEN]
            want[day, user] = (len(open_), sum(v == "CRITICAL" for _, v in open_), sum(v == "HIGH" for _, v in open_), sum(s in RED for s, _ in open_), sum(s == "security-debt" for s, _ in open_))
    assert {(r.dt, r.user_name): tuple(r)[2:] for r in got.collect()} == want


def test_subtotals_of_open_findings(spark, history):
    rows, *_ = history
    last = [(i, s, v, r, random.Random(i).choice(["x", None])) for i, o, s, v, r in rows if o == N_RUNS]
    frame = with_display(spark.createDataFrame(last, "issue_id string, status string, severity string, repository_id string, scanner string"))
    mapping = spark.createDataFrame([(r, p) for r, products in MAPPING.items() for p in products], "repository_id string, product_id string")
    want = defaultdict(set)
    for row in frame.where("is_unresolved_int = 1").collect():
        for product in MAPPING.get(row.repository_id, [None]):
            values = (product, row.severity, row.status_display, row.scanner)
            for subset in range(16):
                kept = tuple(bool(subset >> at & 1) for at in range(4))
                want[kept + tuple(v if k else None for k, v in zip(kept, values))].add(row.issue_id)
    assert {tuple(r)[:8]: r.issues for r in open_issue_subtotals(frame, mapping).collect()} == {k: len(v) for k, v in want.items()}
    assert [tuple(r) for r in open_issue_subtotals(frame.limit(0), mapping).collect()] == [(False,) * 4 + (None,) * 4 + (0,)]


def test_scanner_quality(spark):
    rows = [("1", "fixed", "s", "x, y"), ("2", "false_positive", "s", "x,x"), ("3", "confirmed", "s", " , "), ("4", "wont-fix", None, None), ("5", "fixed", "X", None)]
    frame = with_display(spark.createDataFrame(rows, "issue_id string, status string, scanner string, found_in_parsers string"))
    got = sorted(map(tuple, scanner_quality(frame, frame).collect()))
    assert got == [("X", 1, 1, 0, 1, 0, 0.0), ("s", 1, 1, 1, 0, 0, None), ("x", 2, 1, 0, 1, 1, 50.0), ("y", 1, 0, 0, 1, 0, 0.0)]
