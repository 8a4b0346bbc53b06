"""The history store: restartable loads, replays and streaming give the
same tables as one backfill."""

import pytest
from pyspark.sql import functions as F

from tests.builders import Landed, finding
from tests.test_lifecycle import scenario
from vulnscope.operators.changes import stored_in_months_of
from vulnscope.plans.history import STORED_TABLES, derive_history
from vulnscope.sources.landed import LANDED_TABLES, read_landed
from vulnscope.sources.staging import materialize
from vulnscope.sources.store import HistoryStore
from vulnscope.streaming.exports import start_export_stream

HISTORY_TABLES = [t for t in STORED_TABLES if t != "decisions"]


def snapshot_of(history):
    out = {}
    for name in HISTORY_TABLES + ["runs"]:
        df = getattr(history, name)
        cols = sorted(c for c in df.columns if c != "load_id")
        out[name] = sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())
    return out


@pytest.fixture(scope="module")
def landed(spark):
    return scenario(spark)


@pytest.fixture(scope="module")
def expected(landed):
    return snapshot_of(derive_history(landed))


def manifests(landed, ids):
    return landed.with_manifests(landed.scan_runs.filter(F.col("run_id").isin(ids)))


def test_chunked_loads_and_replay_equal_backfill(spark, landed, expected, scratch):
    store = HistoryStore(spark, f"{scratch}/store")
    store.load(manifests(landed, [1]))
    store.load(manifests(landed, [2, 3]))
    store.load(landed)
    before = store.run_log().count()
    store.load(landed)  # replay: every run is already decided
    assert store.run_log().count() == before
    assert snapshot_of(store.history(landed)) == expected
    outcomes = {r.run_id: r.outcome for r in store.run_log().collect()}
    assert outcomes == {1: "applied", 2: "applied", 3: "no_mapping", 4: "applied", 5: "empty"}


def test_interrupted_load_leaves_nothing_and_retry_completes(spark, landed, expected, scratch, monkeypatch):
    store = HistoryStore(spark, f"{scratch}/store")
    store.load(manifests(landed, [1]))
    original = HistoryStore._write
    calls = {"n": 0}

    def failing(self, name, df, load_id):
        calls["n"] += 1
        if calls["n"] == 5:
            raise RuntimeError("executor lost")
        return original(self, name, df, load_id)

    monkeypatch.setattr(HistoryStore, "_write", failing)
    with pytest.raises(RuntimeError):
        store.load(landed)
    monkeypatch.setattr(HistoryStore, "_write", original)
    visible = store.history(landed)
    assert [r.run_id for r in visible.runs.collect()] == [1]
    assert visible.issues_snapshot.select("run_id").distinct().count() == 1
    store.load(landed)  # restart resumes at the first unloaded run
    assert snapshot_of(store.history(landed)) == expected


def test_streaming_manifests_equal_backfill(spark, landed, expected, scratch):
    landing = f"{scratch}/landing"
    for run_id in (1, 2, 3, 4, 5, 1):  # the last one is a repeated manifest
        landed.scan_runs.filter(F.col("run_id") == run_id).coalesce(1).write.mode("append").parquet(landing)
    root = f"{scratch}/store"
    query = start_export_stream(spark, landed, landing, root, max_files_per_trigger=1)
    query.awaitTermination()
    store = HistoryStore(spark, root)
    assert snapshot_of(store.history(landed)) == expected
    log = {r.run_id: (r.outcome, r.issues, r.events) for r in store.run_log().collect()}
    assert log[1] == ("applied", 5, 5) and log[3][0] == "no_mapping" and log[5] == ("empty", 0, 0)
    # a restart finds nothing new
    start_export_stream(spark, landed, landing, root, max_files_per_trigger=1).awaitTermination()
    assert store.run_log().count() == 5


def test_late_run_is_applied_in_its_place(spark, landed, expected, scratch):
    store = HistoryStore(spark, f"{scratch}/store")
    store.load(manifests(landed, [1, 3, 4]))
    store.load(landed)
    assert snapshot_of(store.history(landed)) == expected


def test_a_running_stream_reads_pages_that_land_after_its_start(spark, landed, expected, scratch):
    landing = f"{scratch}/landing"

    def land(ids):
        for table in LANDED_TABLES[::-1]:  # the manifest comes last
            rows = getattr(landed, table)
            if "run_id" in rows.columns:
                rows = rows.filter(F.col("run_id").isin(ids))
            elif ids != [1]:
                continue
            rows.coalesce(1).write.mode("append").parquet(f"{landing}/{table}.parquet")

    land([1])
    exports = read_landed(spark, landing)
    query = start_export_stream(spark, exports, exports.source_path("scan_runs"), f"{scratch}/store", available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        land([2, 3, 4])
        query.processAllAvailable()
    finally:
        query.stop()
    store = HistoryStore(spark, f"{scratch}/store")
    assert {r.run_id: r.outcome for r in store.run_log().collect()} == {1: "applied", 2: "applied", 3: "no_mapping", 4: "applied"}
    got = snapshot_of(store.history(landed))
    assert got["issues_snapshot"] == expected["issues_snapshot"] and got["issue_status_events"] == expected["issue_status_events"]


def test_a_backdated_repeat_is_found_in_its_own_month(spark, scratch):
    L = Landed()
    states = [("new_issue", "2026-02-27T00:00:00Z"), ("fixed", "2026-01-05T00:00:00Z"), ("new_issue", "2026-03-02T00:00:00Z"), ("fixed", "2026-01-05T00:00:00Z")]
    for run_id, (status, changed) in enumerate(states, 1):
        L.run(run_id, f"2026-03-0{run_id}T23:00:00").findings(run_id, [finding("a", status, statusChangedAt=changed)])
    landed = L.lookup(1, "r1", [{"id": "p1", "name": "Payments"}]).build(spark)
    store = HistoryStore(spark, f"{scratch}/store")
    store.load(manifests(landed, [1, 2, 3]))
    store.load(landed)
    history = store.history(landed)
    for table in (history.issue_status_events, history.issue_status_event_product):
        assert table.count() == table.select("event_id").distinct().count() == 3
    repeats = stored_in_months_of(spark.sql("SELECT timestamp_ntz'2026-01-20' AS event_ts"), history.issue_status_events)
    assert repeats.count() == 1
    plan = repeats._jdf.queryExecution().executedPlan().toString()
    assert "event_month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_load_writes_each_finding_once(spark, scratch, monkeypatch):
    landed = scenario(spark)
    stages = []
    monkeypatch.setattr("vulnscope.plans.history.materialize", lambda df: stages.append(df.columns) or materialize(df))
    store = HistoryStore(spark, f"{scratch}/store")
    store.load(landed)
    assert not any("issue_title" in columns and "ord" not in columns for columns in stages)
    # Skipped runs and rejected items lie beside the snapshots, but nobody sees them.
    log = {r.run_id: (r.outcome, r.issues) for r in store.run_log().collect()}
    shown = {r.run_id: r["count"] for r in store.history(landed).issues_snapshot.groupBy("run_id").count().collect()}
    assert shown == {run: issues for run, (outcome, issues) in log.items() if outcome == "applied"}
    assert log[3] == ("no_mapping", 0)
