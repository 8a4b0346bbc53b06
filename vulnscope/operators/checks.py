"""Consistency checks between raw, working and reported figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnscope.config import HIDDEN
from vulnscope.operators.reports import latest_products


def _figures(rows: DataFrame, **values: Column) -> DataFrame:
    """One row per aggregate of ``values``, as ``key, value``, from one pass over ``rows``."""
    one = rows.agg(*(F.coalesce(value, F.lit(0)).cast("bigint").alias(name) for name, value in values.items()))
    return one.select(F.explode(F.create_map(*(x for name in values for x in (F.lit(name), F.col(name))))))


def reconcile_kpis(
    latest: DataFrame,
    issues_current: DataFrame,
    service_only: DataFrame,
    by_product_rows: DataFrame,
    summary: DataFrame,
    freshness: DataFrame,
    comparison: DataFrame,
    products_snapshot: DataFrame,
    service_products: DataFrame,
) -> DataFrame:
    """One row per check: ``check, expected, actual, ok``.

    Each table is added up once, and the checks compare the few figures that result.
    """
    hidden, in_service = F.col("status").isin(*HIDDEN), F.col("_service").isNotNull()
    service_repositories = service_only.select("repository_id", F.lit(True).alias("_service")).distinct()
    service = service_products.select("product_id", F.lit(True).alias("_service")).distinct()
    pairs = by_product_rows.groupBy("issue_id", "product_id").agg(F.count("*").alias("_n"))
    products = latest_products(products_snapshot).join(service, "product_id", "left_anti")
    figures = [
        _figures(
            latest.join(service_repositories, "repository_id", "left"),
            raw=F.count_distinct("issue_id"), raw_hidden=F.count_if(hidden), raw_service=F.count_if(~hidden & in_service),
        ),
        _figures(issues_current, current=F.count("*"), current_hidden=F.count_if(hidden)),
        _figures(
            pairs.join(service, "product_id", "left"),
            service_rows=F.sum(F.when(in_service, F.col("_n"))), repeated_pairs=F.count_if(F.col("_n") > 1),
        ),
        _figures(summary, summaries=F.count("*"), open=F.max("open_total"), open_parts=F.max(F.col("open_critical") + F.col("open_high"))),
        _figures(freshness, freshness=F.count("*")),
        _figures(comparison, compared=F.count("*")),
        _figures(products, products=F.count_distinct("product_id")),
    ]
    value = F.col("_figures").getItem
    checks = {
        "raw_split": (value("raw"), value("current") + value("raw_hidden") + value("raw_service")),
        "hidden_leak": (F.lit(0), value("current_hidden")),
        "service_leak": (F.lit(0), value("service_rows")),
        "open_split": (value("open"), value("open_parts")),
        "summary_rows": (F.lit(1), value("summaries")),
        "freshness_rows": (F.lit(1), value("freshness")),
        "duplicate_pairs": (F.lit(0), value("repeated_pairs")),
        "product_rows": (value("compared"), value("products")),
    }
    sides = [
        F.struct(F.lit(name).alias("check"), expected.cast("bigint").alias("expected"), actual.alias("actual"))
        for name, (expected, actual) in checks.items()
    ]
    return (
        reduce(DataFrame.unionByName, figures)
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("_figures"))  # a dozen figures
        .select(F.inline(F.array(*sides)))
        .withColumn("ok", F.col("expected") == F.col("actual"))
    )
