"""Apply each newly landed export as its manifest arrives.

Manifests are read as a file stream.  Each micro-batch hands its manifests to
the history store, which applies the runs in snapshot order exactly as a batch
load does.  There is deliberately no watermark: a backdated status change is
stored however old it is.  The store's run log makes every micro-batch
idempotent: a repeated manifest, or a batch replayed after a restart, finds
its runs already decided and adds nothing.  The stream's own checkpoint
records which manifest files were handed over, so a restart resumes after the
last applied batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnscope.sources.landed import LandedExports
from vulnscope.sources.store import HistoryStore

RESULT_COLUMNS = ("run_id", "outcome", "issues", "events", "debt_entries")


def start_export_stream(
    spark: SparkSession,
    landed: LandedExports,
    manifest_path: str,
    store_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    interval: str = "1 minute",
    store_type: type[HistoryStore] = HistoryStore,
):
    """Start the stream from ``manifest_path`` (a folder of manifest files, or
    a glob matching them; a single file path is not a valid stream source)
    into the store at ``store_root``; return the streaming query.

    It ends when all manifests that are there have been applied, or, without
    ``available_now``, looks for new ones every ``interval``.
    """
    store = store_type(spark, store_root)
    reader = spark.readStream.schema(landed.scan_runs.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    manifests = reader.parquet(manifest_path)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        runs = batch.dropDuplicates(["run_id"])
        if runs.isEmpty():
            return
        # The pages of these runs may have landed after the stream started.
        exports = landed.refreshed()
        # A late run is applied in its place, which plans the newer ones again.
        known = store.decided_runs()
        if known is not None:
            decided = exports.scan_runs.join(known, "run_id", "left_semi")
            runs = runs.unionByName(decided).dropDuplicates(["run_id"])
        store.load(exports.with_manifests(runs))

    writer = manifests.writeStream.foreachBatch(apply).option("checkpointLocation", f"{store.root}/_stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_exports(spark: SparkSession, landed: LandedExports, store_root: str, manifest_path: str | None = None) -> DataFrame:
    """Run the stream until every landed manifest is applied; return one row
    per manifest run with its outcome and the rows it added."""
    path = manifest_path or landed.source_glob("scan_runs")
    query = start_export_stream(spark, landed, path, store_root)
    query.awaitTermination()
    log = HistoryStore(spark, store_root).run_log()
    return log.select(*RESULT_COLUMNS).orderBy("run_id")
