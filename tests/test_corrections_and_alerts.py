"""Withdrawn runs, red-zone alerts and the order in which products cover findings.

All findings, products and users here are made up for the tests.
"""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import Landed, finding
from tests.test_lifecycle import scenario
from tests.test_store import manifests, snapshot_of
from vulnscope.config import RED
from vulnscope.operators.portfolio import product_coverage_plan
from vulnscope.plans.history import HISTORIES, derive_history, history_corrections
from vulnscope.sources.store import HistoryStore
from vulnscope.streaming.alerts import AlertingStore, stream_alerts

N_RUNS = 6


def without_decisions(history):
    """All tables but the quarantine, which keeps the items of skipped runs."""
    return {name: rows for name, rows in snapshot_of(history).items() if name != "quarantined_items"}


@pytest.mark.parametrize("run_id", [1, 4])
def test_withdrawn_run_leaves_the_history_of_all_others(spark, scratch, run_id):
    landed = scenario(spark)
    # The same exports, with nothing in the run: it is skipped, but its lookups count.
    others = derive_history(replace(landed, finding_items=landed.finding_items.filter(F.col("run_id") != run_id)))
    store = HistoryStore(spark, f"{scratch}/store")
    store.load(landed)
    before = store.history(landed, load_no=1)
    assert store.withdraw(landed, 3) is None and store.withdraw(landed, 99) is None  # not applied
    assert store.withdraw(landed, run_id)
    after = store.history(landed)
    assert without_decisions(after) == without_decisions(others)
    assert store.load(landed) is None and store.withdraw(landed, run_id) is None

    changes = {(r.history, r.run_id): r[2:] for r in history_corrections(before, after, store.run_log().filter("load_no > 1")).collect()}
    want = {}
    for name, (table, columns) in HISTORIES.items():
        old, new = ([tuple(r) for r in getattr(h, table).select("run_id", *columns).collect()] for h in (before, after))
        for run in {r[0] for r in old + new}:
            own = [r for r in new if r[0] == run]
            want[name, run] = (sum(r[0] == run for r in old), len(own), sum(r not in old for r in own))
    assert changes == want
    assert any(new for _, _, new in want.values()) and want["issue_snapshot_history", run_id][1] == 0


def test_late_run_does_not_bring_a_withdrawn_one_back(spark, scratch):
    landed = scenario(spark)
    store = HistoryStore(spark, f"{scratch}/store")
    store.load(manifests(landed, [2, 3, 4, 5]))
    # Runs 2 and 3 lack lookups that came with run 1, so only run 4 may be applied once it is there.
    store.load(landed)
    store.withdraw(landed, 2)
    late = Landed().run(7, "2026-03-01T12:00:00").findings(7, [finding("a", "confirmed")]).lookup(7, "r1", [{"id": "p1"}]).build(spark)
    more = replace(landed, **{t: getattr(landed, t).unionByName(getattr(late, t)) for t in ("scan_runs", "finding_items", "repo_lookups")})
    store.load(more)
    outcomes = {r.run_id: r.outcome for r in store.run_log().collect()}
    assert (outcomes[7], outcomes[1], outcomes[2], outcomes[4]) == ("applied", "applied", "withdrawn", "applied")


@pytest.fixture(scope="module")
def exports(spark):
    """Findings that turn red, leave the export and return, in repositories that change products."""
    rng, L = random.Random(3), Landed()
    L.service.append(("svc", "made-up service product", None))
    L.grants += [(1, "ann", None, "admin", None), (2, "bob", "p1", "viewer", None), (3, "bob", "p2", "viewer", None),
                 (4, "bob", "p2", "viewer", None), (5, "cy", None, "viewer", None), (6, "di", "svc", "viewer", None)]
    shown, products = {}, {}
    for run in range(1, N_RUNS + 1):
        L.run(run, f"2026-03-{run:02}T10:00:00")
        state = {f"i{n}": (rng.choice([*RED, "fixed", "new_issue"]), f"r{n % 4}") for n in range(30) if rng.random() < 0.6}
        L.findings(run, [finding(issue, status, repo) for issue, (status, repo) in state.items()])
        shown[run] = state
        products[run] = dict(products.get(run - 1, {}))
        for repo in ("r0", "r1", "r2", "r3"):
            if run == 1 or (rng.random() < 0.3 and any(r == repo for _, r in state.values())):
                found = rng.choice([["p1"], ["p1", "p2"], ["p3"], ["svc"], ["svc", "p2"], []])
                products[run][repo] = set(found)
                L.lookup(run, repo, [{"id": p} for p in found], checked=f"2026-03-{run:02}T09:00:00")
    return L.build(spark), shown, products


def expected_alerts(shown, products):
    allowed = {"ann": {"p1", "p2", "p3"}, "bob": {"p1", "p2"}, "cy": set(), "di": set()}
    last, out = {}, []
    for run, state in shown.items():
        for issue, (status, repo) in state.items():
            if run > 1 and status in RED and last.get(issue) not in RED:
                out += [(run, user, issue, "HIGH", status, last.get(issue)) for user, own in allowed.items() if own & products[run][repo]]
        last.update({issue: status for issue, (status, _) in state.items()})
    return sorted(out, key=str)


def test_alerts_come_once_however_runs_arrive(spark, exports, scratch):
    landed, shown, products = exports
    want = expected_alerts(shown, products)
    assert {row[1] for row in want} == {"ann", "bob"} and any(row[5] is None for row in want)
    landing = f"{scratch}/landing"

    def land(*runs):
        for run in runs:
            landed.scan_runs.filter(F.col("run_id") == run).coalesce(1).write.mode("append").parquet(landing)
        return sorted(map(tuple, stream_alerts(spark, landed, f"{scratch}/store", landing).collect()), key=str)

    first = land(1, 2, 3)
    assert first == [row for row in want if row[0] <= 3]
    land(5)
    assert land(4, 6, 2) == want  # a late run and a repeated manifest
    assert land() == want  # a restart


def test_withdrawn_run_corrects_later_alerts(spark, exports, scratch):
    landed, shown, products = exports
    store = AlertingStore(spark, f"{scratch}/store")
    store.load(landed)
    assert sorted(map(tuple, store.alerts().collect()), key=str) == expected_alerts(shown, products)
    store.withdraw(landed, 3)
    rest = {run: state for run, state in shown.items() if run != 3}
    assert sorted(map(tuple, store.alerts().collect()), key=str) == expected_alerts(rest, products)


@pytest.mark.parametrize("seed", range(3))
def test_coverage_plan_is_the_one_by_one_choice(spark, seed):
    rng = random.Random(seed)
    names = [f"p{n}" for n in range(9)] + ["P", "é"]
    rows = [(f"i{n}", p, f"{p} {rng.randrange(2)}", int(rng.random() < 0.8)) for n in range(60) for p in rng.sample(names, rng.choice([1, 1, 2, 4]))]
    columns = "issue_id string, product_id string, product_name string, is_unresolved_int int"
    got = [tuple(r) for r in product_coverage_plan(spark.createDataFrame(rows, columns)).orderBy("position").collect()]
    own = {p: {r[0] for r in rows if r[1] == p and r[3]} for p in names}
    whole, covered, want = set().union(*own.values()), set(), []
    while covered != whole:
        best = min(names, key=lambda p: (-len(own[p] - covered), p))
        added = len(own[best] - covered)
        covered |= own[best]
        name = max(r[2] for r in rows if r[1] == best and r[3])
        want.append((len(want) + 1, best, name, len(own[best]), added, pytest.approx(100 * len(covered) / len(whole))))
    assert got == want
    assert product_coverage_plan(spark.createDataFrame([r for r in rows if not r[3]], columns)).count() == 0
