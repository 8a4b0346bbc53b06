"""Positions over many partitions, and work lists per user."""
from vulnscope.operators.reports import user_red_zone_worklist


def test_administrators_see_products_missing_from_the_catalogue(spark):
    worklist = spark.createDataFrame(
        [("a", "p1", 1, 1, 5), ("b", "gone", 2, 1, 4)],
        "issue_id string, product_id string, position long, priority_order int, days_in_status int",
    )
    grants = spark.createDataFrame(
        [("root", None, "admin"), ("root", "p1", "viewer"), ("ann", "p1", "viewer")],
        "user_name string, product_id string, grant_role string",
    )
    got = sorted((r.user_name, r.issue_id) for r in user_red_zone_worklist(worklist, grants).collect())
    assert got == [("ann", "a"), ("root", "a"), ("root", "b")]
