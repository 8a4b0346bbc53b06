"""Plan helpers: spreading coarse scans and reading only some runs."""

from pyspark.sql import functions as F

from tests.builders import Landed, finding
from vulnscope.operators.normalize import normalize_findings
from vulnscope.operators.partitioning import spread_over_cores


def test_spread_only_when_scan_is_coarser_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    coarse = spark.range(0, 1000, numPartitions=1)
    fine = spark.range(0, 1000, numPartitions=cores * 2)
    assert spread_over_cores(coarse).rdd.getNumPartitions() == cores
    assert spread_over_cores(fine) is fine
    assert sorted(r.id for r in spread_over_cores(coarse).collect()) == list(range(1000))


def test_for_runs_keeps_only_those_runs(spark):
    L = Landed()
    for run in (1, 2, 3):
        L.run(run, f"2026-03-0{run}T23:00:00").findings(run, [finding(f"i{run}", "new_issue")])
        L.lookup(run, "r1", [{"id": "p1"}])
    landed = L.build(spark)
    some = landed.for_runs([2, 3])
    assert sorted(r.run_id for r in some.finding_items.select("run_id").distinct().collect()) == [2, 3]
    assert sorted(r.run_id for r in some.repo_lookups.select("run_id").distinct().collect()) == [2, 3]
    assert some.scan_runs.count() == 3
    whole = normalize_findings(landed).filter(F.col("run_id") >= 2)
    assert sorted(normalize_findings(some).collect()) == sorted(whole.collect())
