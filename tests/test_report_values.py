"""Values of reports over small made-up rows, worked out in plain Python."""

import datetime as dt
import random
from collections import defaultdict
from statistics import fmean, median

import pytest

from vulnscope.config import DEBT_STATUS, FLOW_COUNTERS, HIDDEN, OPEN, RED, RISK_ACCEPTED
from vulnscope.operators.reports import appsec_summary, data_freshness, products_comparison_current
from vulnscope.operators.trends import (
    inflow_outflow,
    issues_daily_flow_by_product,
    issues_daily_flow_global,
    mttr_by_product,
    repository_daily_flow,
    security_debt_chart,
)

STATUSES = [*OPEN, DEBT_STATUS, RISK_ACCEPTED, "fixed"]
NOON = dt.datetime(2026, 3, 20, 12)


def test_time_to_remediate(spark):
    rng = random.Random(5)
    events, products, latest = [], [], {}
    for n in range(600):
        # Few issues with repeated fixes, ties in whole days, and some fixed before they were created.
        issue, severity = f"i{rng.randrange(300)}", rng.choice(["CRITICAL", "HIGH", None])
        fixed = NOON + dt.timedelta(minutes=n)
        created = rng.choice([None, *[fixed - dt.timedelta(days=rng.choice([-1, 0, 3, 3, 3.5, rng.random() * 9]))] * 9])
        status, baseline = rng.choice(["fixed", "fixed", "confirmed"]), rng.random() < 0.1
        events.append((f"e{n}", issue, fixed, created, severity, status, baseline))
        for product in {"hot", rng.choice("abcdefgh")}:
            products.append((f"e{n}", product))
            if status == "fixed" and not baseline:
                latest[issue, product] = severity, created and (fixed - created).total_seconds() / 86400
    want = defaultdict(list)
    for (_, product), (severity, days) in latest.items():
        if days is not None and days >= 0:
            want[product, severity].append(days)
    columns = "event_id string, issue_id string, event_ts timestamp_ntz, created_at timestamp_ntz, severity string, new_status string, is_baseline boolean"
    frame = spark.createDataFrame(events, columns)
    rows = mttr_by_product(frame, spark.createDataFrame(products, "event_id string, product_id string"))
    assert rows.columns == ["product_id", "severity", "issues", "mean_days", "median_days"]
    got = {(r.product_id, r.severity): (r.issues, r.mean_days, r.median_days) for r in rows.collect()}
    assert got == {k: (len(v), pytest.approx(fmean(v)), pytest.approx(median(v))) for k, v in want.items()}
    assert mttr_by_product(frame.limit(0), spark.createDataFrame(products, "event_id string, product_id string")).count() == 0


def test_issue_counts(spark):
    rng = random.Random(6)
    rows = [
        (f"i{n}", product, rng.choice(STATUSES), rng.choice(["CRITICAL", "HIGH"]), NOON + dt.timedelta(days=rng.randint(-3, 20)))
        for n in range(200) for product in rng.sample(["a", "b", "service"], 2)
    ]
    issues = "issue_id string, product_id string, status string, severity string, ra_deadline timestamp_ntz"
    catalogue = [(NOON, p, p.upper(), "tier-1", 1) for p in ("a", "b", "empty", "service")]
    catalogue.append((NOON - dt.timedelta(days=1), "gone", "GONE", "tier-1", 1))
    products = spark.createDataFrame(catalogue, "ts timestamp_ntz, product_id string, product_name string, criticality string, repos_count int")
    service = spark.createDataFrame([("service",)], "product_id string")
    got = {r.product_id: r for r in products_comparison_current(products, service, spark.createDataFrame(rows, issues), NOON).collect()}
    assert set(got) == {"a", "b", "empty"}
    for product, row in got.items():
        own = [r for r in rows if r[1] == product]
        accepted = [r[4] for r in own if r[2] == RISK_ACCEPTED]
        assert row.open_total == sum(r[2] in OPEN for r in own)
        assert row.open_total_critical == sum(r[2] in OPEN and r[3] == "CRITICAL" for r in own)
        assert row.open_total_high == sum(r[2] in OPEN and r[3] == "HIGH" for r in own)
        assert row.red_zone_total == sum(r[2] in RED for r in own)
        assert row.security_debt_total == sum(r[2] == DEBT_STATUS for r in own)
        assert (row.risk_accepted_total, row.nearest_ra_deadline) == (len(accepted), min(accepted, default=None))
        assert row.risk_accepted_due_7d == sum(0 <= (d.date() - NOON.date()).days <= 7 for d in accepted)
        assert row.risk_accepted_due_14d == sum(0 <= (d.date() - NOON.date()).days <= 14 for d in accepted)

    own = [r for r in rows if r[1] == "a"]
    total = appsec_summary(spark.createDataFrame(own, issues)).first()
    assert (total.issues_total, total.open_total) == (len(own), sum(r[2] in OPEN for r in own))
    assert total.open_critical + total.open_high == total.open_total
    assert set(appsec_summary(spark.createDataFrame([], issues)).first()) == {0}


def test_daily_flows(spark):
    rng = random.Random(7)
    statuses = [status for _, status in FLOW_COUNTERS] + ["confirmed", *HIDDEN]
    events = [
        (f"e{n}", f"i{rng.randrange(12)}", NOON + dt.timedelta(hours=rng.randrange(72)), rng.choice(["r1", "r2", "technical", None]),
         rng.choice(["name", "renamed"]), rng.choice(statuses), rng.random() < 0.1)
        for n in range(400)
    ]
    products = [(e[0], p, p.upper()) for e in events for p in rng.sample(["a", "b", "c"], rng.randrange(3))]
    of_event = defaultdict(list)
    for event, product, _ in products:
        of_event[event].append(product)
    whole, per_product, per_repository, names = (defaultdict(set) for _ in range(4))
    for event, issue, at, repository, name, status, baseline in events:
        if baseline or status in HIDDEN:
            continue
        for product in of_event[event]:
            per_product[product, at.date()].add((status, issue))
        if repository != "technical":
            whole[at.date()].add((status, issue))
            if repository:
                per_repository[repository, at.date()].add((status, issue))
                names[repository, at.date()].add(name)

    def counts(found):
        return {key: [sum(s == status for s, _ in pairs) for _, status in FLOW_COUNTERS] for key, pairs in found.items()}

    def rows(frame, *keys):
        return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: [r[c] for c, _ in FLOW_COUNTERS] for r in frame.collect()}

    columns = "event_id string, issue_id string, event_ts timestamp_ntz, repository_id string, repository string, new_status string, is_baseline boolean"
    frame = spark.createDataFrame(events, columns)
    technical = spark.createDataFrame([("technical",)], "repository_id string")
    flow = issues_daily_flow_global(frame, technical)
    assert rows(flow, "dt") == counts(whole)
    by_product = issues_daily_flow_by_product(frame, spark.createDataFrame(products, "event_id string, product_id string, product_name string"))
    assert rows(by_product, "product_id", "dt") == counts(per_product)
    assert all(r.product_name == r.product_id.upper() for r in by_product.collect())
    by_repository = repository_daily_flow(frame, technical)
    assert rows(by_repository, "repository_id", "dt") == counts(per_repository)
    assert {(r.repository_id, r.dt): r.repository for r in by_repository.collect()} == {k: max(v) for k, v in names.items()}
    assert sum(r.inflow + r.outflow for r in inflow_outflow(flow).collect()) == sum(map(sum, counts(whole).values()))


@pytest.mark.parametrize("hours, status", [(24, "OK"), (25, "STALE")])
def test_data_freshness(spark, hours, status):
    runs = spark.createDataFrame([(NOON,), (NOON - dt.timedelta(days=9),)], "ts timestamp_ntz")
    row = data_freshness(runs, NOON + dt.timedelta(hours=hours)).first()
    assert (row.last_snapshot_ts, row.hours_since_last_snapshot, row.freshness_status) == (NOON, hours, status)
    assert data_freshness(runs.limit(0), NOON).first().freshness_status == "STALE"


def test_debt_chart(spark):
    day = NOON.date()
    daily = [(day - dt.timedelta(days=3), "a", "A", 4), (day - dt.timedelta(days=1), "a", "A", 2), (day + dt.timedelta(days=9), "late", "L", 1)]
    frame = spark.createDataFrame(daily, "dt date, product_id string, product_name string, debt_remaining int")
    summary = spark.createDataFrame([("a", 4, 2, 0.5), ("late", 1, 1, 0.0)], "product_id string, initial int, remaining int, velocity double")
    rows = security_debt_chart(frame, summary, NOON, day + dt.timedelta(days=1)).orderBy("dt").collect()
    assert [(r.dt - day).days for r in rows] == [-3, -2, -1, 0, 1] and {r.product_id for r in rows} == {"a"}
    assert [r.actual_remaining for r in rows] == [4, 4, 2, 2, None]
    assert [r.target_remaining for r in rows] == [4, 3, 2, 1, 0]
    assert [r.forecast_remaining for r in rows] == [None, None, None, 2, 1.5]
    # Both dates lie before every product's first day.
    assert security_debt_chart(frame, summary, NOON - dt.timedelta(days=30), day - dt.timedelta(days=20)).count() == 0
