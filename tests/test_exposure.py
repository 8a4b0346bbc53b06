"""Open findings by library, and findings that vanished while open."""

from vulnscope.operators.exposure import library_exposure, vanished_issues


def test_library_exposure(spark):
    latest = spark.createDataFrame(
        [("a", "CRITICAL", "zlib", "1", "c1", "r1"), ("b", "HIGH", "zlib", "2", None, "r2"), ("c", "HIGH", "zlib", "3", "c2", "r1"),
         ("d", "HIGH", None, "1", "c1", "r1"), ("e", "HIGH", "Zlib", "1", "c1", None)],
        "issue_id string, severity string, library_name string, library_version string, cve_id string, repository_id string",
    )
    current = spark.createDataFrame([("a", 1), ("b", 1), ("c", 0), ("d", 1), ("e", 1)], "issue_id string, is_unresolved_int int")
    mapping = spark.createDataFrame([("r1", "p1"), ("r1", "p2"), ("r2", "p1")], "repository_id string, product_id string")
    got = sorted(tuple(row) for row in library_exposure(latest, current, mapping).collect())
    assert got == [("Zlib", 1, 0, 1, 1, 0, 0), ("zlib", 2, 1, 2, 1, 2, 2)]


def test_vanished_issues(spark):
    rows = [("a", "t1", "confirmed", "HIGH", "r1", 1), ("b", "t1", "fixed", "HIGH", "r1", 1), ("c", "t1", "new_issue", "HIGH", "r2", 1),
            ("c", "t3", "new_issue", "HIGH", "r2", 3), ("d", "t2", "reopened", "HIGH", "r2", 2)]
    snapshots = spark.createDataFrame(rows, "issue_id string, ts string, status string, severity string, repository_id string, ord int")
    cohort = spark.createDataFrame([("a",)], "issue_id string")
    got = sorted(tuple(row) for row in vanished_issues(snapshots, cohort).collect())
    assert got == [("a", "confirmed", "HIGH", "r1", "t1", 2, True, True), ("d", "reopened", "HIGH", "r2", "t2", 1, False, False)]
