"""Export-quality, cohort and transition reports, checked against brute force."""

import datetime as dt
from collections import defaultdict

import pytest

from tests.builders import Landed, finding
from tests.test_lifecycle import scenario
from vulnscope.config import HIDDEN
from vulnscope.operators.debt import ABSENT, debt_cohort_by_entry_week
from vulnscope.operators.normalize import quarantine_summary
from vulnscope.operators.trends import status_transitions
from vulnscope.plans.history import derive_history
from vulnscope.plans.reporting import Reporting


@pytest.fixture(scope="module")
def history(spark):
    return derive_history(scenario(spark))


def test_quarantine_summary_counts_reasons_per_run(spark):
    L = Landed()
    L.run(1, "2026-03-01T23:00:00").run(2, "2026-03-02T23:00:00")
    # Made-up items: valid ones plus a non-object, a missing id and a bad severity.
    L.findings(1, [finding("a", "new_issue"), finding("b", "fixed")])
    L.findings(1, ["42", "null", "[]", '"text"'], raw=True)
    L.findings(1, [{"severity": "HIGH", "status": "new_issue"}, {"id": "c", "severity": "low"}])
    L.findings(2, [finding("a", "new_issue"), {"id": "", "uuid": " ", "severity": "HIGH"}])
    L.findings(3, ["42"], raw=True)  # no manifest: not reported
    got = {(r.run_id, r.reason): (r["items"], r.landed_items) for r in quarantine_summary(L.build(spark)).collect()}
    assert got == {
        (1, "not_object"): (4, 8),
        (1, "no_id"): (1, 8),
        (1, "bad_severity"): (1, 8),
        (2, "no_id"): (1, 2),
    }


def test_status_transitions_match_brute_force(history):
    events = history.issue_status_events.collect()
    want = defaultdict(lambda: [0, set()])
    for e in events:
        if e.is_baseline or e.previous_status in HIDDEN or e.new_status in HIDDEN:
            continue
        cell = want[(e.previous_status, e.new_status)]
        cell[0] += 1
        cell[1].add(e.issue_id)
    got = {(r.previous_status, r.new_status): (r.events, r.issues) for r in status_transitions(history.issue_status_events).collect()}
    assert got == {k: (n, len(ids)) for k, (n, ids) in want.items()}
    assert got  # the scenario has transitions


def test_debt_cohort_by_entry_week_matches_brute_force(history):
    latest = Reporting(history).latest
    status = {r.issue_id: r.status for r in latest.collect()}
    want = defaultdict(set)
    for m in history.security_debt_cohort.collect():
        current = status.get(m.issue_id, ABSENT)
        if current in HIDDEN:
            continue
        monday = m.entered_at.date() - dt.timedelta(days=m.entered_at.weekday())
        want[(monday, m.severity, current)].add(m.issue_id)
    got = {
        (r.entry_week, r.severity, r.current_status): r.issues
        for r in debt_cohort_by_entry_week(history.security_debt_cohort, latest).collect()
    }
    assert got == {k: len(v) for k, v in want.items()}
    assert got
