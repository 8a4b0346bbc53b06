"""Repository-to-product mapping: cache lookups, as-of resolution, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.functions.times import ntz_literal

ANSWER_COLUMNS = ("repository_id", "product_id", "product_name")


def mapping_asof(keys: DataFrame, answers: DataFrame) -> DataFrame:
    """Resolve, for each ``(ord, repository_id)`` in ``keys``, the latest stored
    answer at or before run ``ord``; return every product row of that answer.

    ``answers`` holds stored mapping rows ``ord, repository_id, product_id,
    product_name`` (a null product marks a lookup that found none).

    This is an as-of join written as a union and a running ``last`` over each
    repository's timeline, so it costs one shuffle by repository and no range
    join.  A repository's timeline has at most two points per run, so a
    repository holding many findings does not make a large window.
    """
    points = answers.select("ord", "repository_id").distinct()
    timeline = (
        keys.select("ord", "repository_id").distinct()
        .select("ord", "repository_id", F.lit(1).alias("_query"), F.lit(None).cast("int").alias("answer_ord"))
        .unionByName(points.select("ord", "repository_id", F.lit(0).alias("_query"), F.col("ord").alias("answer_ord")))
    )
    upto = (
        Window.partitionBy("repository_id")
        .orderBy("ord", "_query")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved = (
        timeline.withColumn("answer_ord", F.last("answer_ord", ignorenulls=True).over(upto))
        .filter((F.col("_query") == 1) & F.col("answer_ord").isNotNull())
        .select("ord", "repository_id", "answer_ord")
    )
    rows = answers.select(F.col("ord").alias("answer_ord"), *ANSWER_COLUMNS)
    return resolved.join(rows, ["repository_id", "answer_ord"])


def working_products(asof: DataFrame, service_products: DataFrame) -> DataFrame:
    """Resolved mapping rows usable for analytics: no null product, no service product."""
    return asof.filter(F.col("product_id").isNotNull()).join(
        service_products.select("product_id"), "product_id", "left_anti"
    )


def service_only_repositories(asof: DataFrame, service_products: DataFrame, keys=("ord",)) -> DataFrame:
    """Repositories whose resolved answer has products and all of them are
    service products; their findings are technical and not reported."""
    svc = service_products.select("product_id", F.lit(True).alias("_service"))
    return (
        asof.filter(F.col("product_id").isNotNull())
        .join(svc, "product_id", "left")
        .groupBy(*keys, "repository_id")
        .agg(F.bool_and(F.coalesce(F.col("_service"), F.lit(False))).alias("_all_service"))
        .filter(F.col("_all_service"))
        .select(*keys, "repository_id")
    )


def latest_repository_mapping(repository_product_history: DataFrame) -> DataFrame:
    """All stored rows at each repository's own latest ``ts`` (every product of
    that answer, and the null marker of an empty answer)."""
    latest = repository_product_history.groupBy("repository_id").agg(F.max("ts").alias("ts"))
    return repository_product_history.join(latest, ["repository_id", "ts"])


def working_mapping_current(repository_product_history: DataFrame, service_products: DataFrame) -> DataFrame:
    """The mapping in force now, without null and service products."""
    latest = latest_repository_mapping(repository_product_history)
    return (
        latest.filter(F.col("product_id").isNotNull())
        .join(service_products.select("product_id"), "product_id", "left_anti")
        .select(
            "repository_id",
            "product_id",
            F.coalesce(F.col("product_name"), F.col("product_id")).alias("product_name"),
            F.col("ts").alias("checked_ts"),
        )
    )


def service_only_repositories_current(repository_product_history: DataFrame, service_products: DataFrame) -> DataFrame:
    """Repositories whose latest answer has products, all of them service products."""
    latest = latest_repository_mapping(repository_product_history).withColumn("_k", F.lit(0))
    return service_only_repositories(latest, service_products, keys=("_k",)).select("repository_id")


def mapping_refresh_plan(
    repositories: DataFrame, repository_product_history: DataFrame, snapshot_ts, ttl_hours: int
) -> DataFrame:
    """Per repository of a run, whether its cached mapping is fresh.

    ``cached_at`` is the latest stored answer time from earlier runs.  A cache
    is fresh only when it exists, ``ttl_hours > 0`` and it is at most
    ``ttl_hours`` old (exactly ``ttl_hours`` old is fresh).
    """
    cached = repository_product_history.groupBy("repository_id").agg(F.max("ts").alias("cached_at"))
    fresh = (
        F.col("cached_at").isNotNull()
        & F.lit(ttl_hours > 0)
        & (F.col("cached_at") >= ntz_literal(snapshot_ts) - F.make_dt_interval(hours=F.lit(ttl_hours)))
    )
    return (
        repositories.select("repository_id")
        .join(cached, "repository_id", "left")
        .select("repository_id", "cached_at", (~fresh).alias("needs_refresh"))
    )


def mapping_coverage(
    issues_snapshot: DataFrame,
    repository_product_snapshot: DataFrame,
    runs: DataFrame,
    repo_lookups: DataFrame,
    service_products: DataFrame,
) -> DataFrame:
    """Per applied run: repositories, refreshed ones (answered in the run),
    cached ones (no lookup, an earlier answer), failed lookups served stale,
    working (repository, product) relations, mapped and unmapped repositories."""
    ords = runs.select("run_id", "ord")
    repos = (
        issues_snapshot.filter(F.col("repository_id").isNotNull())
        .select("run_id", "repository_id").distinct()
        .join(ords, "run_id")
    )
    answers = repository_product_snapshot.join(ords, "run_id").select("ord", *ANSWER_COLUMNS)
    asof = mapping_asof(repos, answers)
    resolved = asof.select("ord", "repository_id", "answer_ord").distinct()
    relations = working_products(asof, service_products).select("ord", "repository_id", "product_id").distinct()
    mapped = relations.select("ord", "repository_id").distinct().withColumn("_mapped", F.lit(True))
    per_repo_relations = relations.groupBy("ord", "repository_id").agg(F.count("*").alias("_relations"))
    failed = (
        repo_lookups.filter(~F.col("ok")).select("run_id", "repository_id").distinct()
        .join(ords, "run_id").select("ord", "repository_id", F.lit(True).alias("_failed"))
    )
    keys = ["ord", "repository_id"]
    refreshed = F.col("answer_ord") == F.col("ord")
    cached = F.col("answer_ord").isNotNull() & (F.col("answer_ord") < F.col("ord"))
    per_run = (
        repos.join(resolved, keys, "left")
        .join(mapped, keys, "left")
        .join(per_repo_relations, keys, "left")
        .join(failed, keys, "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("repositories"),
            F.count_if(refreshed).alias("refreshed"),
            F.count_if(cached & ~F.coalesce(F.col("_failed"), F.lit(False))).alias("cached"),
            F.count_if(cached & F.coalesce(F.col("_failed"), F.lit(False))).alias("failed_stale"),
            F.coalesce(F.sum("_relations"), F.lit(0)).cast("bigint").alias("relations"),
            F.count_if(F.coalesce(F.col("_mapped"), F.lit(False))).alias("mapped"),
        )
        .withColumn("unmapped", F.col("repositories") - F.col("mapped"))
    )
    zeros = ("repositories", "refreshed", "cached", "failed_stale", "relations", "mapped", "unmapped")
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in zeros]
    )
