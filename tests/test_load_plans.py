"""A load does its costly steps once, however many findings there are."""

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import Landed, finding
from tests.test_lifecycle import scenario
from vulnscope.operators.normalize import dedup_findings, normalize_findings
from vulnscope.operators.portfolio import user_portfolio_history
from vulnscope.plans.history import derive_history


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_texts_are_stripped_without_patterns(spark):
    # Made-up finding with padded and blank texts.
    body = finding("i1", "　fixed\t", title="  A b\x1c", parser=" ", foundInParsers=["b ", " ", None, "b", "a"], dueDate="2026-05-01")
    findings = normalize_findings(Landed().run(1, "2026-01-01T00:00:00").findings(1, [body]).build(spark))
    row = findings.first()
    assert (row.status, row.issue_title, row.scanner, row.found_in_parsers) == ("fixed", "A b", None, "a,b")
    assert row.ra_deadline == dt.datetime(2026, 5, 1, 3)
    assert "regexp_replace" not in plan_of(findings)


def test_tables_that_others_read_are_planned_once(spark):
    history = derive_history(scenario(spark))
    for table in (history.repository_product_snapshot, history.security_debt_cohort, history.security_debt_cohort_product):
        assert "Join" not in plan_of(table) and "Window" not in plan_of(table)


def test_daily_stock_adds_findings_up_before_it_sends_them(spark):
    stock = derive_history(scenario(spark)).issues_daily_stock
    assert stock.agg(F.sum("cnt")).first()[0] > 0
    assert "distinct issue_id" not in plan_of(stock)


def test_portfolios_hold_no_bitmaps(spark):
    rows = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "i1", p, "confirmed", "HIGH") for p in ("p1", "p2")],
        "dt date, issue_id string, product_id string, status string, severity string",
    )
    grants = spark.createDataFrame([("u", "p1", "viewer"), ("u", "p2", "viewer")], "user_name string, product_id string, grant_role string")
    portfolios = user_portfolio_history(rows, rows, grants)
    assert [tuple(r)[1:] for r in portfolios.collect()] == [("u", 1, 0, 1, 1, 0)]
    assert "bitmap" not in plan_of(portfolios)


def test_copies_of_findings_are_sorted_once(spark):
    landed = Landed().run(1, "2026-01-01T00:00:00").findings(1, [finding("i1", "fixed"), finding("i1", "fixed")]).build(spark)
    deduped = dedup_findings(normalize_findings(landed))
    assert [(r.item_seq, r.first_seq) for r in deduped.collect()] == [(1, 1)]
    assert plan_of(deduped).count("Window [") == 1
