"""Validation, typing and de-duplication of landed items (made-up pages)."""

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import Landed, finding
from vulnscope.operators import normalize
from vulnscope.sources.pages import audit_export_pages


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_quarantine_reasons_and_kept_items(spark):
    landed = (
        Landed()
        .run(1, "2026-03-01T23:00:00")
        .findings(1, ["null", "42", "[]", '"text"', "{bad"], raw=True)
        .findings(1, [
            {"id": " ", "severity": "HIGH"},
            {"id": "", "uuid": "u1", "severity": "\thigh "},
            {"id": "a", "severity": "MEDIUM"},
            {"id": "b"},
            {"id": "c", "severity": "critical", "status": " Fixed "},
        ])
        .build(spark)
    )
    reasons = [r.reason for r in normalize.quarantine_finding_items(landed).orderBy("item_seq").collect()]
    assert reasons == ["not_object"] * 5 + ["no_id", "bad_severity", "bad_severity"]
    typed = rows_by(normalize.normalize_findings(landed), "issue_id")
    assert set(typed) == {"u1", "c"}
    assert typed["u1"].severity == "HIGH" and typed["u1"].status == "" and not typed["u1"].is_active
    assert typed["c"].severity == "CRITICAL" and typed["c"].status == "fixed"


def test_typed_fields(spark):
    body = finding(
        "x", "security-debt",
        cweID="CWE-79", fileLineno="12", foundInParsers=["b", " a", "", None, "b", "Z"],
        created="2024-03-01T21:30:00Z", createdAt="2020-01-01", completed="2024-03-05T00:00:00",
        parser="  ", scanner="sca", repositoryBranch={"uuid": "br", "name": "main"},
    )
    repo_less = finding("y", "new_issue", repo=None, repository={"name": "only-name"}, cweID=12.7, created="now", createdAt="2024-01-01")
    landed = Landed().run(1, "2026-03-01T23:00:00").findings(1, [body, repo_less]).build(spark)
    rows = rows_by(normalize.normalize_findings(landed), "issue_id")
    x, y = rows["x"], rows["y"]
    assert x.cwe_id is None and x.file_lineno == 12 and x.found_in_parsers == "Z,a,b"
    assert x.created_at == dt.datetime(2024, 3, 2, 0, 30)
    assert x.updated_at == x.completed_at == dt.datetime(2024, 3, 5, 3, 0)
    assert x.scanner is None  # a blank first alias hides the second
    assert x.branch_id == "br" and x.branch_slug == "main"
    assert x.is_security_debt and x.is_active
    assert x.ts == dt.datetime(2026, 3, 2, 2, 0)
    assert y.repository_id is None and y.repository is None and y.repository_slug is None
    assert y.cwe_id == 12 and y.created_at is None


def test_dedup_prefers_most_complete_then_first(spark):
    thin = {"id": "d", "severity": "HIGH", "status": "new_issue"}
    full = finding("d", "new_issue", statusChangedAt="2024-01-01T00:00:00Z")
    full2 = finding("d", "confirmed", statusChangedAt="2024-01-02T00:00:00Z")
    landed = Landed().run(1, "2026-03-01T23:00:00").findings(1, [thin, full, full2]).build(spark)
    row = normalize.dedup_findings(normalize.normalize_findings(landed)).collect()
    assert len(row) == 1
    assert row[0].item_seq == 2 and row[0].first_seq == 1 and row[0].status == "new_issue"


def test_products_last_copy_wins(spark):
    landed = (
        Landed()
        .run(1, "2026-03-01T23:00:00", products=[
            {"id": "p1", "name": "one", "criticality": "tier-1", "reposCount": "n/a", "repos_count": 5},
            {"uuid": "p1", "slug": "one-b", "criticality": "tier-2", "repositoriesCount": 3},
            {"productId": " ", "name": "no id"},
            {"product_id": "p2", "repos_count": "7"},
        ])
        .build(spark)
    )
    rows = rows_by(normalize.normalize_products(landed), "product_id")
    assert set(rows) == {"p1", "p2"}
    assert rows["p1"].criticality == "tier-2" and rows["p1"].product_name == "one-b" and rows["p1"].repos_count == 3
    assert rows["p2"].product_name == "p2" and rows["p2"].repos_count == 7


def test_mapping_answers(spark):
    landed = (
        Landed()
        .lookup(1, "r1", [{"id": "p1", "name": "old"}, {"uuid": "p1", "name": "new"}, {"name": "no id"}])
        .lookup(1, "r2", None)
        .lookup(1, "r3", None, ok=False)
        .build(spark)
    )
    rows = sorted((r.repository_id, r.product_id, r.product_name) for r in normalize.product_mapping_answers(landed).collect())
    assert rows == [("r1", "p1", "new"), ("r2", None, None)]


def test_ingest_quality_counts(spark):
    landed = (
        Landed()
        .run(1, "2026-03-01T23:00:00")
        .run(2, "2026-03-02T23:00:00")
        .findings(1, [finding("a", "new_issue"), finding("a", "new_issue"), finding("b", "fixed", repo=None)])
        .findings(1, ["42"], raw=True)
        .findings(1, [{"id": "c", "severity": "LOW"}])
        .build(spark)
    )
    q = rows_by(normalize.ingest_quality(landed), "run_id")
    assert q[1].asDict() == {
        "run_id": 1, "object_items": 4, "skipped": 1, "valid": 3, "unique_issues": 2,
        "duplicates": 1, "without_repository": 1,
    }
    assert q[2].object_items == 0 and q[2].valid == 0


def test_page_chain_audit(spark):
    full = [finding(f"i{i}", "new_issue") for i in range(60)]
    landed = (
        Landed()
        .run(1, "2026-03-01T23:00:00").run(2, "2026-03-02T23:00:00").run(3, "2026-03-03T23:00:00")
        # run 1: a full page then a short one, has_next omitted -> complete
        .findings(1, full + [finding("x", "new_issue")])
        # run 2: one full page, no total, has_next omitted -> truncated
        .findings(2, full)
        # run 3: one full page that reaches total_count -> complete
        .findings(3, full, total_count=60)
        # run 4: no manifest
        .findings(4, [finding("y", "new_issue")])
        .build(spark)
    )
    audit = rows_by(audit_export_pages(landed), "run_id")
    assert audit[1].chain_complete and audit[1].accepted and audit[1].pages == 2 and audit[1].items == 61
    assert not audit[2].chain_complete and not audit[2].accepted
    assert audit[3].accepted
    assert audit[4].chain_complete and not audit[4].has_manifest and not audit[4].accepted


def test_gap_in_offsets_is_incomplete(spark):
    landed = Landed().run(1, "2026-03-01T23:00:00").findings(1, [finding("a", "new_issue")], has_next=False).build(spark)
    landed = landed.__class__(
        landed.scan_runs,
        landed.finding_items.withColumn("page_offset", F.lit(60)),
        landed.product_items, landed.repo_lookups, landed.product_grants, landed.service_products,
    )
    assert not audit_export_pages(landed).first().chain_complete
