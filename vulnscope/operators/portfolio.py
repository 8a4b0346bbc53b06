"""Counts of open findings that stay right when products share findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnscope.config import DEBT_STATUS, OPEN, RED
from vulnscope.functions.text import strip_ws
from vulnscope.sources.staging import materialize

SUBTOTAL_KEYS = {"by_product": "product_id", "by_severity": "severity", "by_status": "status_display", "by_scanner": "scanner"}


def open_issue_subtotals(current: DataFrame, working_mapping: DataFrame) -> DataFrame:
    """Open findings by every subset of product, severity, status and scanner.

    ``by_…`` tells the columns of a row's subset; the others are null.  A null
    product (of an unmapped finding) or scanner is a value of its own.  A finding
    counts once in every row that is not by product.  The total always has a row.

    ``current`` has one row per finding, so rows can be counted, not distinct ids:
    findings are added up to cells first, and only the cells meet all subsets.
    """
    others = ("severity", "status_display", "scanner")
    open_ = current.filter(F.col("is_unresolved_int") == 1)
    products = working_mapping.select("repository_id", "product_id").distinct()

    def subtotals(rows: DataFrame, *product: str) -> DataFrame:
        """Sums for every subset of ``others``, by product where one is given."""
        cells = rows.groupBy(*product, *others).agg(F.count("*").alias("_n"))
        subsets = [[*product, *(key for at, key in enumerate(others) if subset >> at & 1)] for subset in range(8)]
        within = [F.lit(key in product) if key not in others else F.grouping(key) == 0 for key in SUBTOTAL_KEYS.values()]
        summed = cells.groupingSets(subsets, *product, *others).agg(
            F.sum("_n").alias("issues"), *(flag.alias(name) for name, flag in zip(SUBTOTAL_KEYS, within))
        )
        keys = (F.col(k) if k in summed.columns else F.lit(None).cast("string").alias(k) for k in SUBTOTAL_KEYS.values())
        return summed.select(*SUBTOTAL_KEYS, *keys, "issues")

    total = open_.agg(F.count("*").alias("issues")).select(
        *(F.lit(False).alias(name) for name in SUBTOTAL_KEYS), *(F.lit(None).cast("string").alias(key) for key in SUBTOTAL_KEYS.values()), "issues"
    )
    return (
        subtotals(open_.join(products, "repository_id", "left"), "product_id")
        .unionByName(subtotals(open_).filter("by_severity or by_status or by_scanner"))
        .unionByName(total)
    )


BRIDGE_CAUSES = ("appeared", "opened", "mapped_in", "vanished", "closed", "mapped_out")


def open_count_bridge(snapshots: DataFrame, runs: DataFrame, run_mapping: DataFrame) -> DataFrame:
    """Per applied run and product, what changed the number of open findings since
    the applied run before.

    ``snapshots`` and ``run_mapping`` carry the ``ord`` of their run.  A finding that is
    open for a product in this run only has ``appeared``, was ``opened`` or was
    ``mapped_in``; one in the earlier run only ``vanished``, was ``closed`` or was
    ``mapped_out``.  ``opening`` and these add up to ``closing``.

    Neighbouring runs are compared by windows over each finding and each finding's
    product, so runs are never joined with one another.
    """
    open_ = F.col("status").isin(*OPEN)
    line = Window.partitionBy("issue_id").orderBy("ord")

    def neighbour(shift, by: int, line: Window, value: Column) -> Column:
        """The value in the applied run next to a row's own, null when that lacks it."""
        return F.when(shift("ord").over(line) == F.col("ord") + by, shift(value).over(line))

    states = snapshots.select("issue_id", "ord", "repository_id", "status").select(
        "*", neighbour(F.lag, -1, line, open_).alias("_before"), neighbour(F.lead, 1, line, open_).alias("_after")
    )
    pair = Window.partitionBy("issue_id", "product_id").orderBy("ord")
    pairs = (
        states.filter(open_)
        .join(run_mapping.select("ord", "repository_id", "product_id").distinct(), ["ord", "repository_id"])
        .select(
            "ord", "product_id", "_before", "_after",
            neighbour(F.lag, -1, pair, F.lit(True)).alias("_stayed"), neighbour(F.lead, 1, pair, F.lit(True)).alias("_stays"),
        )
    )

    def cause(other: Column, stays: Column, absent: str, shut: str, moved: str) -> Column:
        return F.when(stays.isNull(), F.when(other.isNull(), absent).when(other, moved).otherwise(shut))

    came = F.struct(F.col("ord"), F.lit("closing").alias("side"), cause(F.col("_before"), F.col("_stayed"), *BRIDGE_CAUSES[:3]).alias("cause"))
    went = F.struct((F.col("ord") + 1).alias("ord"), F.lit("opening").alias("side"), cause(F.col("_after"), F.col("_stays"), *BRIDGE_CAUSES[3:]).alias("cause"))
    counted = pairs.select("product_id", F.explode(F.array(came, went)).alias("_x")).groupBy("product_id", "_x.ord", "_x.side", "_x.cause").agg(F.count("*").alias("_n"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

    return (
        counted.groupBy("ord", "product_id")
        .agg(*(total(F.col("side") == s).alias(s) for s in ("opening", "closing")), *(total(F.col("cause") == c).alias(c) for c in BRIDGE_CAUSES))
        .join(F.broadcast(runs.select("ord", "run_id", "ts")), "ord")  # one row per applied run
        .select("run_id", "product_id", "ts", "opening", *BRIDGE_CAUSES, "closing")
    )


PORTFOLIO_COUNTS = ("open_total", "open_critical", "open_high", "red_zone_total", "debt_total")


def user_portfolio_history(day_rows: DataFrame, days: DataFrame, grants: DataFrame) -> DataFrame:
    """Per day and user, the open findings across all products the user may see,
    each counted once.

    ``day_rows`` has one row per day, finding and product; ``days`` lists the days.  A
    user with an administrator grant sees all products.  All users have a row on
    every day.

    Findings are added up by their set of products first.  A user sees a set whole or
    not at all, so from then on the work depends on how products share findings and
    not on how many there are.
    """
    open_, severity = F.col("status").isin(*OPEN), F.col("severity")
    marked = {
        "open_total": open_, "open_critical": open_ & (severity == "CRITICAL"), "open_high": open_ & (severity == "HIGH"),
        "red_zone_total": F.col("status").isin(*RED), "debt_total": F.col("status") == DEBT_STATUS,
    }
    sets = (
        day_rows.groupBy("dt", "issue_id", "status", "severity").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .groupBy("dt", "products").agg(*(F.count_if(condition).alias(name) for name, condition in marked.items()))
    )

    def merged(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "dt").agg(*(F.sum(c).alias(c) for c in PORTFOLIO_COUNTS))

    users = grants.select("user_name").distinct()
    admins = grants.filter(F.col("grant_role") == "admin").select("user_name").distinct()
    viewers = grants.select("user_name", "product_id").distinct().join(admins, "user_name", "left_anti")
    # A set counts once for a user who may see several of its products.
    visible = sets.withColumn("product_id", F.explode("products")).join(viewers, "product_id").dropDuplicates(["user_name", "dt", "products"])
    seen = merged(visible, "user_name").unionByName(merged(sets).crossJoin(F.broadcast(admins)))
    every = days.select("dt").distinct().crossJoin(F.broadcast(users))  # the rows of the result
    return every.join(seen, ["dt", "user_name"], "left").select(
        "dt", "user_name", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in PORTFOLIO_COUNTS)
    )


def product_coverage_plan(by_product_rows: DataFrame) -> DataFrame:
    """Products in the order in which each next one adds the most open findings that
    none before it has; ties go to the smaller id.  Products that add nothing are
    left out.

    A product's gain only changes when one that shares findings with it is chosen.
    So each round chooses, all at once, every product that comes before all products
    it still shares findings with.  Few rounds are needed, and since gains only fall,
    ordering all chosen products by gain gives the order of one-by-one choice.

    Findings are first added up by their set of products, so a round's work depends on
    how products overlap, not on how many findings there are.
    """
    open_ = by_product_rows.filter(F.col("is_unresolved_int") == 1)
    sets = open_.groupBy("issue_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    left = materialize(sets.groupBy("products").agg(F.count("*").alias("n")))
    every = left.select("n", F.explode("products").alias("product_id"))
    totals = every.groupBy("product_id").agg(F.sum("n").alias("open_total"))
    chosen = None
    while not left.isEmpty():
        members = left.select("products", "n", F.explode("products").alias("product_id"))
        gains = members.groupBy("product_id").agg(F.sum("n").alias("added"))
        # The product of each set that would be chosen first.
        place = F.struct((-F.col("added")).alias("loss"), "product_id")
        firsts = members.join(gains, "product_id").groupBy("products").agg(F.min(place).alias("_first"))
        ranked = left.join(firsts, "products").select("products", "n", "_first", F.explode("products").alias("product_id"))
        leads = F.bool_and(F.col("_first.product_id") == F.col("product_id"))
        winners = materialize(
            ranked.groupBy("product_id").agg(leads.alias("_leads"), F.sum("n").alias("added")).filter("_leads").drop("_leads")
        )
        chosen = winners if chosen is None else chosen.unionByName(winners)
        taken = left.select("products", F.explode("products").alias("product_id")).join(winners, "product_id").select("products")
        left = materialize(left.join(taken, "products", "left_anti"))
    if chosen is None:
        chosen = totals.select("product_id", F.col("open_total").alias("added"))  # no rows
    names = open_.groupBy("product_id").agg(F.max("product_name").alias("product_name"))
    order = Window.orderBy(F.desc("added"), "product_id")  # one row per product
    covered = F.sum("added").over(order.rowsBetween(Window.unboundedPreceding, 0))
    whole = F.sum("added").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return chosen.join(totals, "product_id").join(names, "product_id").select(
        F.row_number().over(order).alias("position"), "product_id", "product_name", "open_total", "added",
        (F.lit(100.0) * covered / whole).alias("covered_pct"),
    )


def scanner_quality(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Per scanner, the findings it reports, those no other scanner reports, and how
    many of its closed findings were false positives.

    The scanners of a finding are the names in ``found_in_parsers``, else its
    ``scanner``; findings with neither are left out.  Closed findings count too.
    """
    listed = F.array_distinct(F.filter(F.transform(F.split("found_in_parsers", ","), strip_ws), lambda name: name != ""))
    names = F.when(F.size(listed) > 0, listed).otherwise(F.array_compact(F.array("scanner")))
    rows = current.select("issue_id", "status", "scanner", "is_unresolved_int").join(latest.select("issue_id", "found_in_parsers"), "issue_id")
    closed = F.col("fixed") + F.col("false_positive")
    return (
        rows.select("status", "is_unresolved_int", names.alias("_names"))
        .select("status", "is_unresolved_int", (F.size("_names") == 1).alias("_alone"), F.explode("_names").alias("scanner"))
        .groupBy("scanner")
        .agg(
            F.count("*").alias("issues"), F.count_if("_alone").alias("sole"), F.count_if(F.col("is_unresolved_int") == 1).alias("open_total"),
            *(F.count_if(F.col("status") == s).alias(s) for s in ("fixed", "false_positive")),
        )
        .withColumn("false_positive_pct", F.lit(100.0) * F.col("false_positive") / F.nullif(closed, F.lit(0)))
    )
