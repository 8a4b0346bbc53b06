"""Tiny landed exports built in memory for tests.

All bodies, ids and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from vulnscope.sources.landed import LandedExports

UTC = dt.timezone.utc

SCAN_RUNS = "run_id bigint, snapshot_ts timestamp, export_dir string, finished_at timestamp"
FINDING_ITEMS = (
    "item_seq bigint, run_id bigint, source_id int, page_offset int, page_pos int, "
    "total_count int, has_next boolean, landed_at timestamp, body string"
)
PRODUCT_ITEMS = (
    "item_seq bigint, run_id bigint, page_offset int, page_pos int, total_count int, "
    "has_next boolean, landed_at timestamp, body string"
)
REPO_LOOKUPS = (
    "lookup_seq bigint, run_id bigint, source_id int, repository_id string, checked_at timestamp, "
    "ok boolean, page_offset int, total_count int, has_next boolean, body string"
)
GRANTS = "grant_id bigint, user_name string, product_id string, grant_role string, granted_at timestamp"
SERVICE = "product_id string, note string, since timestamp"


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


class Landed:
    """Accumulates runs, pages and lookups, then builds LandedExports."""

    def __init__(self):
        self.runs, self.items, self.products, self.lookups = [], [], [], []
        self.grants, self.service = [], []
        self._seq = 0
        self._pseq = 0
        self._lseq = 0

    def run(self, run_id: int, snapshot: str, manifest: bool = True, products: list | None = None):
        ts = utc(snapshot)
        if manifest:
            self.runs.append((run_id, ts, f"exports/{run_id}/", ts))
        for i, p in enumerate(products or []):
            self._pseq += 1
            self.products.append((self._pseq, run_id, 0, i, None, None, ts, json.dumps(p)))
        return self

    def findings(self, run_id: int, bodies: list, source_id: int = 0, page_size: int = 60, raw: bool = False, **page):
        ts = dt.datetime(2026, 1, 1, tzinfo=UTC)
        for i, b in enumerate(bodies):
            self._seq += 1
            offset = (i // page_size) * page_size
            body = b if raw else json.dumps(b)
            self.items.append(
                (self._seq, run_id, source_id, offset, i % page_size, page.get("total_count"),
                 page.get("has_next"), ts, body)
            )
        return self

    def lookup(self, run_id: int, repository_id: str, products: list | None, ok: bool = True, checked: str = "2026-01-01T00:00:00"):
        ts = utc(checked)
        if not ok:
            self._lseq += 1
            self.lookups.append((self._lseq, run_id, 0, repository_id, ts, False, 0, None, None, None))
            return self
        if not products:
            self._lseq += 1
            self.lookups.append((self._lseq, run_id, 0, repository_id, ts, True, 0, 0, False, None))
            return self
        for p in products:
            self._lseq += 1
            self.lookups.append((self._lseq, run_id, 0, repository_id, ts, True, 0, len(products), False, json.dumps(p)))
        return self

    def build(self, spark: SparkSession) -> LandedExports:
        return LandedExports(
            spark.createDataFrame(self.runs, SCAN_RUNS),
            spark.createDataFrame(self.items, FINDING_ITEMS),
            spark.createDataFrame(self.products, PRODUCT_ITEMS),
            spark.createDataFrame(self.lookups, REPO_LOOKUPS),
            spark.createDataFrame(self.grants, GRANTS),
            spark.createDataFrame(self.service, SERVICE),
        )


def finding(issue_id: str, status: str, repo: str | None = "r1", severity: str = "HIGH", **extra) -> dict:
    body = {"id": issue_id, "severity": severity, "status": status, "title": f"Finding {issue_id}"}
    if repo is not None:
        body["repository"] = {"id": repo, "name": f"repo-{repo}", "slug": f"org/{repo}"}
    body.update(extra)
    return body
