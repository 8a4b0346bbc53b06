"""Consistency checks find faults planted in made-up current rows."""

import datetime as dt

from vulnscope.operators.checks import reconcile_kpis

NOON = dt.datetime(2026, 3, 20, 12)


def figures(spark, latest, current, pairs, summary=((2, 1, 1),), compared=2):
    """``expected, actual, ok`` by check; repository ``s1`` is service-only, product ``svc`` technical."""
    issues = "issue_id string, repository_id string, status string"
    return {
        r.check: (r.expected, r.actual, r.ok)
        for r in reconcile_kpis(
            spark.createDataFrame(latest, issues),
            spark.createDataFrame(current, issues),
            spark.createDataFrame([("s1",), ("s1",)], "repository_id string"),
            spark.createDataFrame(pairs, "issue_id string, product_id string"),
            spark.createDataFrame(list(summary), "open_total bigint, open_critical bigint, open_high bigint"),
            spark.range(1),
            spark.range(compared),
            spark.createDataFrame(
                [(NOON, "p1"), (NOON, "p1"), (NOON, "p2"), (NOON, "svc"), (NOON - dt.timedelta(days=1), "old")],
                "ts timestamp_ntz, product_id string",
            ),
            spark.createDataFrame([("svc",), ("svc",)], "product_id string"),
        ).collect()
    }


def test_sound_figures_pass(spark):
    latest = [("a", "r1", "confirmed"), ("b", None, "fixed"), ("c", "r1", "check_required"), ("d", "s1", "confirmed"), ("e", "s1", "check_required")]
    got = figures(spark, latest, latest[:2], [("a", "p1"), ("a", "p2"), ("b", None)])
    assert got == {
        "raw_split": (5, 5, True), "hidden_leak": (0, 0, True), "service_leak": (0, 0, True), "open_split": (2, 2, True),
        "summary_rows": (1, 1, True), "freshness_rows": (1, 1, True), "duplicate_pairs": (0, 0, True), "product_rows": (2, 2, True),
    }
    empty = figures(spark, [], [], [], summary=[(0, 0, 0)])
    assert len(empty) == 8 and all(ok for _, _, ok in empty.values())


def test_faults_are_found(spark):
    latest = [("a", "r1", "confirmed"), ("b", "r1", "fixed"), ("c", "r1", "check_required")]
    pairs = [("a", "p1"), ("a", "p1"), ("a", "p1"), ("b", "svc"), ("b", "svc"), ("c", "svc")]
    got = figures(spark, latest, [latest[0], latest[2]], pairs, summary=[(5, 1, 1), (5, 1, 1)], compared=3)
    assert got == {
        "raw_split": (3, 3, True), "hidden_leak": (0, 1, False), "service_leak": (0, 3, False), "open_split": (5, 2, False),
        "summary_rows": (1, 2, False), "freshness_rows": (1, 1, True), "duplicate_pairs": (0, 2, False), "product_rows": (3, 2, False),
    }
