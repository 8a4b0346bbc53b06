"""A history store on plain Parquet, safe to stop and restart.

Plain Parquet has no transactions, so a load never rewrites or deletes
anything.  Every table is appended one partition per ``(load_id, run_id)``;
a load writes all of its tables first and then appends its decisions to the
run log (``_runs``), which is the commit point.  Readers see only rows whose
``(load_id, run_id)`` the log lists, so a load that stopped half-way leaves
nothing visible, and its retry writes under a new ``load_id``.  Replaying a
run already in the log adds nothing.  The two daily tables are resolved at
read time to the slice of each date's last applied run, which replaces
earlier slices of the date even when it has fewer groups.

A wrong run is withdrawn the same way: what follows it is planned again without
it, and one new entry in the log publishes all corrected tables together.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vulnscope.functions.times import ntz_literal
from vulnscope.operators.runs import APPLIED, WITHDRAWN
from vulnscope.plans.history import STORED_TABLES, History, plan_batch, resolve_daily_slices
from vulnscope.sources.landed import LandedExports
from vulnscope.sources.staging import passing_stages

LOG = "_runs"
SCHEMAS = "_schemas"
# Tables with rows for every decided run; the others only have applied runs.
DECIDED_RUN_TABLES = ("quarantined_items",)
DATA_TABLES = tuple(t for t in STORED_TABLES if t != "decisions")


class HistoryStore:
    """The nine history tables (plus quarantined items) under ``root``.

    ``root`` must be a folder every executor can reach (the session's
    ``spark.checkpoint.dir`` or another shared path).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ---------------------------------------------------------------
    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    # -- writing -------------------------------------------------------------
    def _write(self, name: str, df: DataFrame, load_id: str) -> None:
        # Events are also divided by month, by which later loads look for repeats.
        months = ["event_month"] if "event_month" in df.columns else []
        if name != "issues_snapshot":
            # Otherwise every task writes a small file to each partition.  Snapshots are large
            # enough to be written as they are.
            df = df.hint("rebalance", "run_id", *months)
        # The load's folder is named here, so that rows in the order of their runs are not sorted again.
        df.write.mode("append").partitionBy("run_id", *months).parquet(f"{self._path(name)}/load_id={load_id}")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        """A stored table.  Snapshots lie there with the rejected items of their runs,
        which only a schema with their ``reason`` shows."""
        if name != "issues_snapshot" or "reason" in schema.names:
            return self.spark.read.schema(schema).parquet(self._path(name))
        whole = StructType([*schema.fields, *StructType.fromDDL("reason string").fields])
        return self.spark.read.schema(whole).parquet(self._path(name)).filter(F.col("reason").isNull()).drop("reason")

    def _read_load(self, name: str, load_id: str, schema: StructType) -> DataFrame:
        return self._read(name, schema).filter(F.col("load_id") == load_id).drop("load_id")

    def _record_schemas(self, batch: History) -> None:
        if self._exists(SCHEMAS):
            return
        rows = [(name, getattr(batch, name).schema.json()) for name in DATA_TABLES]
        self.spark.createDataFrame(rows, "name string, schema_json string").coalesce(1).write.mode("append").parquet(
            self._path(SCHEMAS)
        )

    def _schemas(self) -> dict[str, StructType]:
        rows = self.spark.read.parquet(self._path(SCHEMAS)).collect()
        out = {}
        for r in rows:
            schema = StructType.fromJson(json.loads(r.schema_json))
            out[r.name] = StructType([*schema.fields, *StructType.fromDDL("load_id string").fields])
        return out

    def load(self, landed: LandedExports) -> str | None:
        """Apply every landed run not yet in the log, in snapshot order, and
        return the load id (None if there is none).  Runs without a manifest are
        left for later.

        A run that lands after newer ones were decided is applied in its place:
        the load plans again from that run on, and the log prefers it.
        ``landed`` must then hold the manifests of the newer runs too.
        """
        if not self._exists(LOG):
            return self._apply(landed, None)
        new = landed.manifests().join(self.run_log().select("run_id"), "run_id", "left_anti")
        first = new.agg(F.min("ts")).first()[0]
        return None if first is None else self._apply(landed, first)

    def withdraw(self, landed: LandedExports, run_id: int) -> str | None:
        """Take an applied run out of the history and correct all that later runs
        derived from it; return the load id (None if the run is not applied).

        The history is then that of loading every run but this one.  Its repository
        lookups were answered all the same and count for the next applied run.
        ``landed`` must hold the manifests of the date's and all later runs.
        """
        run = self.run_log().filter((F.col("run_id") == run_id) & (F.col("outcome") == APPLIED)).first()
        if run is None:
            return None
        # The date's slices may fall to an earlier run of that date, which did not store its own.
        return self._apply(landed, dt.datetime.combine(run.dt, dt.time()), [run_id])

    def derived(self, batch: History, prior: History | None, since: dt.datetime | None) -> dict[str, DataFrame]:
        """Further tables to publish with a load, with the ``run_id`` of each row."""
        return {}

    def _apply(self, landed: LandedExports, since: dt.datetime | None, withdrawn: Collection[int] = ()) -> str:
        """Plan all runs ``since`` a snapshot time (None: a first load) and publish them."""
        with passing_stages(self.spark):
            return self._publish(landed, since, withdrawn)

    def _publish(self, landed: LandedExports, since: dt.datetime | None, withdrawn: Collection[int]) -> str:
        prior, load_no = None, 1
        if since is not None:
            prior = self.history(landed, before=since)
            load_no = self.last_load() + 1
            earlier = self.run_log().filter(F.col("outcome") == WITHDRAWN).select("run_id").collect()
            withdrawn = [*withdrawn, *(r.run_id for r in earlier)]
        load_id = uuid.uuid4().hex

        def stage(name: str, df: DataFrame) -> DataFrame:
            self._write(name, df, load_id)
            return self._read_load(name, load_id, StructType([*df.schema.fields, *StructType.fromDDL("load_id string").fields]))

        batch = plan_batch(landed, prior, stage=stage, withdrawn=withdrawn)
        self._record_schemas(batch)
        for name in DATA_TABLES:
            if name != "issues_snapshot":
                self._write(name, getattr(batch, name), load_id)
        schemas = self._schemas()
        answers = "repository_product_snapshot"
        stored = replace(batch, repository_product_snapshot=self._read_load(answers, load_id, schemas[answers]))
        for name, rows in self.derived(stored, prior, since).items():
            self._write(name, rows, load_id)
        counts = {}
        for name, column in (("issues_snapshot", "issues"), ("issue_status_events", "events"), ("security_debt_cohort", "debt_entries")):
            counts[column] = self._read_load(name, load_id, schemas[name]).groupBy("run_id").agg(F.count("*").alias(column))
        log = (
            batch.decisions.filter(F.col("snapshot_ts").isNotNull())
            .join(batch.runs.select("run_id", "ord", "dt"), "run_id", "left")
        )
        for column, df in counts.items():
            log = log.join(df, "run_id", "left")
        log = log.select(
            "run_id", "snapshot_ts", "outcome", "ord", "dt",
            # The findings of skipped runs are stored too, but never published.
            *[F.coalesce(F.when(F.col("outcome") == APPLIED, F.col(c)), F.lit(0)).cast("bigint").alias(c) for c in counts],
            F.lit(load_id).alias("load_id"), F.lit(load_no).cast("bigint").alias("load_no"),
        )
        log.coalesce(1).write.mode("append").parquet(self._path(LOG))
        return load_id

    # -- reading -------------------------------------------------------------
    def run_log(self, load_no: int | None = None) -> DataFrame:
        """Every decided run: ``run_id, snapshot_ts, outcome, ord, dt, issues,
        events, debt_entries, load_id, load_no``, as its latest load has it, or
        its latest up to ``load_no``."""
        latest = Window.partitionBy("run_id").orderBy(F.desc("load_no"))
        log = self.spark.read.parquet(self._path(LOG))
        if load_no is not None:
            log = log.filter(F.col("load_no") <= load_no)
        return log.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).drop("_rn")

    def last_load(self) -> int:
        """The number of the latest published load."""
        return self.run_log().agg(F.max("load_no")).first()[0]

    def decided_runs(self) -> DataFrame | None:
        """``run_id`` of every decided run; None before the first load."""
        return self.run_log().select("run_id") if self._exists(LOG) else None

    def published(self, name: str, schema: StructType, log: DataFrame) -> DataFrame:
        """The rows of a table that the runs in ``log`` published."""
        return (
            self._read(name, schema)
            .join(F.broadcast(log.select("load_id", "run_id")), ["load_id", "run_id"], "left_semi")
            .drop("load_id")
        )

    def history(self, landed: LandedExports, before: dt.datetime | None = None, load_no: int | None = None) -> History:
        """The published history, if asked only that of runs ``before`` a
        snapshot time, or as load ``load_no`` left it; dimension tables come
        from ``landed``."""
        log = self.run_log(load_no)
        if before is not None:
            log = log.filter(F.col("snapshot_ts") < ntz_literal(before))
        applied = log.filter(F.col("outcome") == APPLIED)
        schemas = self._schemas()
        tables = {name: self.published(name, schemas[name], log if name in DECIDED_RUN_TABLES else applied) for name in DATA_TABLES}
        history = History(
            runs=applied.select("run_id", F.col("snapshot_ts").alias("ts"), "ord", "dt"),
            decisions=log.select("run_id", "snapshot_ts", "outcome"),
            service_products=landed.service_products,
            product_grants=landed.product_grants,
            **tables,
        )
        return resolve_daily_slices(history)
