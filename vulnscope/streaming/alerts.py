"""Red-zone alerts, published with the run that causes them.

The alerts of a run are written by the load that applies it and become visible
with the same entry in the run log.  So a repeated manifest or a restart repeats
no alert, and a run that lands late or is withdrawn corrects those of later runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnscope.functions.times import ntz_literal
from vulnscope.operators import alerts, mapping
from vulnscope.operators.runs import APPLIED
from vulnscope.plans.history import History
from vulnscope.sources.landed import LandedExports
from vulnscope.sources.staging import materialize
from vulnscope.sources.store import HistoryStore
from vulnscope.streaming.exports import start_export_stream

ALERTS, DEPARTED = "red_zone_alerts", "departed_issues"
SCHEMAS = {
    ALERTS: "run_id bigint, user_name string, issue_id string, severity string, status string, previous_status string, load_id string",
    DEPARTED: "run_id bigint, ord int, issue_id string, status string, load_id string",
}


class AlertingStore(HistoryStore):
    """A history store that also keeps alerts; use it from the store's first load on."""

    def _applied(self, name: str, since: dt.datetime | None = None) -> DataFrame:
        log = self.run_log().filter(F.col("outcome") == APPLIED)
        if since is not None:
            log = log.filter(F.col("snapshot_ts") < ntz_literal(since))
        return self.published(name, StructType.fromDDL(SCHEMAS[name]), log)

    def derived(self, batch: History, prior: History | None, since: dt.datetime | None) -> dict[str, DataFrame]:
        snapshots, earlier = batch.with_ord("issues_snapshot"), None
        answers = batch.with_ord("repository_product_snapshot").select("ord", *mapping.ANSWER_COLUMNS)
        continued = snapshots.select("ord", "issue_id", "status")
        if prior is not None:
            last = prior.runs.agg(F.max("ord").alias("ord")).join(prior.runs, "ord").select("run_id", "ord")
            latest = prior.issues_snapshot.join(F.broadcast(last), "run_id").select("ord", "issue_id", "status")
            continued = continued.unionByName(latest)
            earlier = latest.unionByName(self._applied(DEPARTED, since).select("ord", "issue_id", "status"))
            answers = answers.unionByName(prior.with_ord("repository_product_snapshot").select("ord", *mapping.ANSWER_COLUMNS))
        red = materialize(alerts.newly_red(snapshots, earlier))
        asof = mapping.mapping_asof(red.filter(F.col("repository_id").isNotNull()), answers)
        products = materialize(mapping.working_products(asof, batch.service_products))
        return {
            ALERTS: alerts.alerts_by_user(red, products, batch.product_grants),
            DEPARTED: alerts.departed_issues(continued, batch.runs),
        }

    def alerts(self) -> DataFrame:
        """Every published alert, once."""
        return self._applied(ALERTS).select(*alerts.ALERT_COLUMNS)


def stream_alerts(spark: SparkSession, landed: LandedExports, store_root: str, manifest_path: str | None = None, **options) -> DataFrame:
    """Apply every landed manifest as a stream and return all alerts so far."""
    path = manifest_path or landed.source_glob("scan_runs")
    start_export_stream(spark, landed, path, store_root, store_type=AlertingStore, **options).awaitTermination()
    return AlertingStore(spark, store_root).alerts()
