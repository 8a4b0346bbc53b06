"""Validation and typing of landed export items.

Each landed item body is JSON text.  It is parsed once into a variant and
every field is read through its aliases (the first alias that is neither null
nor empty text wins, then it is stripped and blank becomes null).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.config import ACTIVE, DEBT_STATUS
from vulnscope.functions.sla import SLA_ROOTS, deadline_below
from vulnscope.functions.text import (
    clean_text,
    first_alias,
    first_clean,
    is_json_object,
    record_text,
    strip_ws,
    variant_text,
    with_parsed_json,
)
from vulnscope.functions.times import instant_to_local, iso_pad, iso_prepared_to_local
from vulnscope.functions.urls import URL_ALIASES, issue_url
from vulnscope.operators.partitioning import spread_over_cores
from vulnscope.sources.landed import LandedExports

# Finding fields and their aliases, in priority order.
ID_ALIASES = ("id", "uuid")
TITLE_ALIASES = ("title", "name")
REPOSITORY_ID_ALIASES = ("id", "uuid", "repositoryId", "repository_id")
REPOSITORY_NAME_ALIASES = ("name", "slug", "path")
REPOSITORY_SLUG_ALIASES = ("slug", "path", "fullName", "full_name")
BRANCH_ID_ALIASES = ("id", "uuid")
BRANCH_SLUG_ALIASES = ("slug", "name")
SCANNER_ALIASES = ("parser", "scanner", "parserType", "parser_type", "scannerType", "scanner_type")
CREATED_ALIASES = ("created", "createdAt", "created_at")
STATUS_CHANGED_ALIASES = (
    "statusChangedAt", "status_changed_at", "statusUpdatedAt",
    "status_updated_at", "statusChanged", "status_changed",
)
UPDATED_ALIASES = ("updated", "updatedAt", "updated_at", "modified", "modifiedAt", "modified_at")

# The fields of a finding, taken from its JSON in one pass.
FINDING_TEXTS = dict.fromkeys((
    *ID_ALIASES, *TITLE_ALIASES, *SCANNER_ALIASES, *CREATED_ALIASES, *STATUS_CHANGED_ALIASES, *UPDATED_ALIASES, *URL_ALIASES,
    "completed", "severity", "status", "filePath", "libraryName", "libraryVersion", "cveID",
))
REPOSITORY_TEXTS = dict.fromkeys((*REPOSITORY_ID_ALIASES, *REPOSITORY_NAME_ALIASES, *REPOSITORY_SLUG_ALIASES))
BRANCH_TEXTS = dict.fromkeys((*BRANCH_ID_ALIASES, *BRANCH_SLUG_ALIASES))


def _texts(names: Iterable[str]) -> str:
    return ", ".join(f"{name}: string" for name in names)


FINDING_RECORD = (
    f"struct<{_texts(FINDING_TEXTS)}, repository: struct<{_texts(REPOSITORY_TEXTS)}>, "
    f"repositoryBranch: struct<{_texts(BRANCH_TEXTS)}>, fileLineno: int, cweID: int, "
    f"foundInParsers: array<string>, {', '.join(f'{root}: variant' for root in SLA_ROOTS)}>"
)

# Product fields and their aliases.
PRODUCT_ID_ALIASES = ("id", "uuid", "productId", "product_id")
PRODUCT_NAME_ALIASES = ("name", "slug", "title")
REPOS_COUNT_ALIASES = ("repositoriesCount", "repositories_count", "reposCount", "repos_count")

REJECT_NOT_OBJECT = "not_object"
REJECT_NO_ID = "no_id"
REJECT_BAD_SEVERITY = "bad_severity"

FINDING_COLUMNS = (
    "item_seq", "run_id", "ts", "issue_id", "issue_title", "issue_url",
    "repository_id", "repository", "repository_slug", "branch_id", "branch_slug",
    "severity", "status", "scanner", "found_in_parsers", "file_path", "file_lineno",
    "library_name", "library_version", "cve_id", "cwe_id", "is_security_debt",
    "is_active", "created_at", "status_changed_at", "updated_at", "completed_at",
    "ra_deadline",
)

# Fields whose presence makes a copy of a finding more complete.
COMPLETENESS_FIELDS = ("repository_id", "issue_title", "status_changed_at", "completed_at", "ra_deadline")


def first_alias_int(v: Column, aliases: Sequence[str]) -> Column:
    """The first present alias read as an integer (no fallback to later aliases)."""
    chosen = F.coalesce(
        *[
            F.when(F.nullif(variant_text(v, a), F.lit("")).isNotNull(), F.try_variant_get(v, f"$.{a}", "variant"))
            for a in aliases
        ]
    )
    return F.try_variant_get(chosen, "$", "int")


def _checked_findings(landed: LandedExports) -> DataFrame:
    """Finding items of runs with a manifest, parsed, with their reject reason."""
    raw = landed.finding_items.select("item_seq", "run_id", "body")
    items = with_parsed_json(spread_over_cores(raw.join(landed.manifests(), "run_id"), raw))
    # A one-element explode, as for the parsed body: the record is read once per item.
    items = items.select("*", F.explode(F.array(F.try_variant_get("v", "$", FINDING_RECORD))).alias("record"))
    severity = F.upper(F.coalesce(strip_ws(F.col("record.severity")), F.lit("")))
    issue_id = strip_ws(first_alias(F.col("record"), ID_ALIASES, read=record_text))
    reason = (
        F.when(~F.col("is_object"), F.lit(REJECT_NOT_OBJECT))
        .when(F.col("issue_id").isNull(), F.lit(REJECT_NO_ID))
        .when(~F.col("severity").isin(*landed.config.severities), F.lit(REJECT_BAD_SEVERITY))
    )
    return (
        items.withColumn("is_object", is_json_object(F.col("body"), F.col("v")))
        .withColumn("issue_id", issue_id)
        .withColumn("severity", severity)
        .withColumn("issue_id", F.when(F.col("issue_id") != "", F.col("issue_id")))
        .withColumn("reason", reason)
    )


def quarantine_finding_items(landed: LandedExports) -> DataFrame:
    """Items a load must reject, with the first reason that applies:
    ``not_object``, ``no_id`` or ``bad_severity``.  Missing status, repository or
    title never reject an item, nor does a repeated id."""
    return (
        _checked_findings(landed)
        .filter(F.col("reason").isNotNull())
        .select("item_seq", "run_id", "reason")
    )


TIME_SOURCES = (
    ("created_at", CREATED_ALIASES),
    ("status_changed_at", STATUS_CHANGED_ALIASES),
    ("updated_at", UPDATED_ALIASES),
    ("completed_at", ("completed",)),
)


def normalize_findings(landed: LandedExports) -> DataFrame:
    """One typed finding row per valid item of a run with a manifest."""
    return _typed(landed, _checked_findings(landed).filter(F.col("reason").isNull())).drop("reason")


def dedup_with_rejects(landed: LandedExports) -> DataFrame:
    """The rows of :func:`dedup_findings` and, with a ``reason``, those that
    :func:`quarantine_finding_items` lists, from one parse of the items."""
    typed = _typed(landed, _checked_findings(landed))
    rejected = typed.withColumn("_rejected_seq", F.when(F.col("reason").isNotNull(), F.col("item_seq")))
    return dedup_findings(rejected, ("run_id", "issue_id", "_rejected_seq")).drop("_rejected_seq")


def _typed(landed: LandedExports, checked: DataFrame) -> DataFrame:
    """``FINDING_COLUMNS`` and ``reason`` of parsed items.

    Texts and times are built in stages (stripped alias text, blank as null or
    ISO-padded, typed value), each its own projection, so that the alias lookup and
    the strip run once per field even though the later stages read their input
    several times.
    """
    cfg = landed.config
    off = cfg.local_offset_minutes
    record = F.col("record")
    parsers = F.sort_array(
        F.array_distinct(F.filter(F.transform(record["foundInParsers"], strip_ws), lambda name: name != ""))
    )
    urls = issue_url(record, F.col("issue_id"), cfg.issue_url_template, record_text)

    def stripped(aliases: Sequence[str], *prefix: str) -> Column:
        return strip_ws(first_alias(record, aliases, prefix, record_text))

    texts = {
        "issue_title": stripped(TITLE_ALIASES),
        "repository_id": stripped(REPOSITORY_ID_ALIASES, "repository"),
        "repository": stripped(REPOSITORY_NAME_ALIASES, "repository"),
        "repository_slug": stripped(REPOSITORY_SLUG_ALIASES, "repository"),
        "branch_id": stripped(BRANCH_ID_ALIASES, "repositoryBranch"),
        "branch_slug": stripped(BRANCH_SLUG_ALIASES, "repositoryBranch"),
        "scanner": stripped(SCANNER_ALIASES),
        "file_path": strip_ws(record["filePath"]),
        "library_name": strip_ws(record["libraryName"]),
        "library_version": strip_ws(record["libraryVersion"]),
        "cve_id": strip_ws(record["cveID"]),
        "found_in_parsers": F.array_join(parsers, ","),
    }
    staged = (
        checked
        .select(
            "item_seq", "run_id", "ts", "issue_id", "severity", "reason", "record", urls.alias("issue_url"),
            F.lower(F.coalesce(strip_ws(record["status"]), F.lit(""))).alias("status"),
            *[text.alias(name) for name, text in texts.items()],
            *[strip_ws(first_alias(record, aliases, read=record_text)).alias(f"_{name}") for name, aliases in TIME_SOURCES],
        )
        .withColumns(
            {name: F.when(F.col(name) != "", F.col(name)) for name in texts}
            | {f"_{name}": iso_pad(F.col(f"_{name}")) for name, _ in TIME_SOURCES}
        )
    )
    times = {name: iso_prepared_to_local(F.col(f"_{name}"), off) for name, _ in TIME_SOURCES}
    has_repo = F.col("repository_id").isNotNull()
    return staged.select(
        "item_seq",
        "run_id",
        "ts",
        "issue_id",
        "issue_title",
        "issue_url",
        "repository_id",
        F.when(has_repo, F.col("repository")).alias("repository"),
        F.when(has_repo, F.col("repository_slug")).alias("repository_slug"),
        "branch_id",
        "branch_slug",
        "severity",
        "status",
        "scanner",
        "found_in_parsers",
        "file_path",
        record["fileLineno"].alias("file_lineno"),
        "library_name",
        "library_version",
        "cve_id",
        record["cweID"].alias("cwe_id"),
        (F.col("status") == DEBT_STATUS).alias("is_security_debt"),
        F.col("status").isin(*ACTIVE).alias("is_active"),
        times["created_at"].alias("created_at"),
        times["status_changed_at"].alias("status_changed_at"),
        F.coalesce(times["updated_at"], times["completed_at"]).alias("updated_at"),
        times["completed_at"].alias("completed_at"),
        deadline_below([record[root] for root in SLA_ROOTS], off).alias("ra_deadline"),
        "reason",
    )


def dedup_findings(findings: DataFrame, keys: tuple[str, ...] = ("run_id", "issue_id")) -> DataFrame:
    """One row per ``(run_id, issue_id)``: the most complete copy, ties to the
    lowest ``item_seq``.  ``first_seq`` is the lowest ``item_seq`` of the id in
    the run, whichever copy wins.  Ids compare exactly."""
    score = sum(F.col(c).isNotNull().cast("int") for c in COMPLETENESS_FIELDS)
    # Both windows have one order, so the wide rows are sorted once.
    ranked = Window.partitionBy(*keys).orderBy(F.col("_score").desc(), F.col("item_seq"))
    copies = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        findings.withColumn("_score", score)
        .select("*", F.min("item_seq").over(copies).alias("first_seq"), F.row_number().over(ranked).alias("_rn"))
        .filter(F.col("_rn") == 1)
        .drop("_rn", "_score")
    )


def ingest_quality(landed: LandedExports) -> DataFrame:
    """Per run with a manifest: object items, skipped, valid, unique issues,
    duplicates and valid items without a repository (counted before removing
    repeats).  A run with no items has zeros."""
    checked = _checked_findings(landed)
    repo_id = first_clean(F.col("record"), REPOSITORY_ID_ALIASES, ("repository",), record_text)
    valid = F.col("reason").isNull()
    per_run = checked.groupBy("run_id").agg(
        F.count_if(F.col("is_object")).alias("object_items"),
        F.count_if(F.col("is_object") & F.col("reason").isNotNull()).alias("skipped"),
        F.count_if(valid).alias("valid"),
        F.count_distinct(F.when(valid, F.col("issue_id"))).alias("unique_issues"),
        F.count_if(valid & repo_id.isNull()).alias("without_repository"),
    )
    counts = ("object_items", "skipped", "valid", "unique_issues", "without_repository")
    return (
        landed.manifests()
        .select("run_id")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        )
        .withColumn("duplicates", F.col("valid") - F.col("unique_issues"))
        .select("run_id", "object_items", "skipped", "valid", "unique_issues", "duplicates", "without_repository")
    )


def quarantine_summary(landed: LandedExports) -> DataFrame:
    """Export quality per run: for each run with a manifest and each reject
    reason that occurred, the quarantined finding items and all items landed
    for the run.  Counts are pre-aggregated per (run, reason) before the
    per-run total, so a run of any size adds a handful of rows to a window."""
    counts = _checked_findings(landed).groupBy("run_id", "reason").agg(F.count("*").alias("items"))
    return (
        counts.withColumn("landed_items", F.sum("items").over(Window.partitionBy("run_id")))
        .filter(F.col("reason").isNotNull())
        .select("run_id", "reason", "items", F.col("landed_items").cast("bigint").alias("landed_items"))
    )


def normalize_products(landed: LandedExports) -> DataFrame:
    """One typed row per ``(run_id, product_id)`` of a run's catalogue pages;
    the copy with the highest ``item_seq`` wins whole.  Service products stay."""
    v = F.col("v")
    pid = first_clean(v, PRODUCT_ID_ALIASES)
    items = (
        with_parsed_json(spread_over_cores(landed.product_items.join(landed.manifests(), "run_id"), landed.product_items))
        .filter(is_json_object(F.col("body"), v))
        .withColumn("product_id", pid)
        .filter(F.col("product_id").isNotNull())
    )
    latest = Window.partitionBy("run_id", "product_id").orderBy(F.col("item_seq").desc())
    return (
        items.withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") == 1)
        .select(
            "run_id",
            "ts",
            "product_id",
            F.coalesce(first_clean(v, PRODUCT_NAME_ALIASES), F.col("product_id")).alias("product_name"),
            clean_text(variant_text(v, "slug")).alias("product_slug"),
            clean_text(variant_text(v, "criticality")).alias("criticality"),
            F.coalesce(first_alias_int(v, REPOS_COUNT_ALIASES), F.lit(0)).alias("repos_count"),
        )
    )


def product_mapping_answers(landed: LandedExports) -> DataFrame:
    """Each successful repository lookup as the set of products it returned.

    One row per product (the later copy of a repeated product wins); a
    successful lookup that returned no usable product gives one row with null
    ``product_id`` and ``product_name``.  Failed lookups give no rows.
    """
    off = landed.config.local_offset_minutes
    v = F.col("v")
    answers = (
        with_parsed_json(landed.repo_lookups.filter(F.col("ok")))
        .withColumn(
            "product_id", F.when(is_json_object(F.col("body"), v), first_clean(v, PRODUCT_ID_ALIASES))
        )
        .withColumn("product_name", F.coalesce(clean_text(variant_text(v, "name")), F.col("product_id")))
        .withColumn("checked_at", instant_to_local(F.col("checked_at"), off))
    )
    lookup = ["run_id", "repository_id", "checked_at"]
    per_product = answers.groupBy(*lookup, "product_id").agg(
        F.when(F.col("product_id").isNotNull(), F.max_by("product_name", "lookup_seq")).alias("product_name")
    )
    has_product = F.max(F.col("product_id").isNotNull()).over(Window.partitionBy(*lookup))
    return (
        per_product.withColumn("_has_product", has_product)
        .filter(F.col("product_id").isNotNull() | ~F.col("_has_product"))
        .select(*lookup, "product_id", "product_name")
    )


def collect_repositories(deduped: DataFrame) -> DataFrame:
    """Distinct repositories per run.  Name and slug come from the kept finding
    with the highest ``first_seq`` (even when null)."""
    return (
        deduped.filter(F.col("repository_id").isNotNull())
        .groupBy("run_id", "repository_id")
        .agg(
            F.max_by(F.struct("repository", "repository_slug"), "first_seq").alias("_r"),
            F.count("*").alias("findings"),
        )
        .select("run_id", "repository_id", "_r.repository", "_r.repository_slug", "findings")
    )
