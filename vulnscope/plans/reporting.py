"""The reporting layer: current state and history reports over a History."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnscope.operators import current as cur
from vulnscope.operators import debt, mapping, periods, portfolio, remediation, reports, trends
from vulnscope.plans.history import History
from vulnscope.sources.staging import materialize


def quarter_end(day: dt.date) -> dt.date:
    """Last day of the calendar quarter containing ``day``."""
    first_next = dt.date(day.year + (day.month > 9), (((day.month - 1) // 3 + 1) * 3) % 12 + 1, 1)
    return first_next - dt.timedelta(days=1)


class Reporting:
    """Reports over one History.

    ``as_of`` (a reporting-zone wall clock) defaults to the latest applied
    snapshot time, so reports are reproducible from the data alone;
    ``deadline`` (the debt burn-down target date) defaults to the end of the
    quarter containing ``as_of``.
    """

    def __init__(self, history: History, as_of=None, deadline=None):
        self.history = history
        self._as_of = as_of
        self._deadline = deadline

    # -- parameters ---------------------------------------------------------
    @cached_property
    def as_of(self):
        if self._as_of is not None:
            return self._as_of
        latest = self.history.runs.agg(F.max("ts")).first()[0]
        return latest if latest is not None else dt.datetime(1970, 1, 1)

    @property
    def as_of_date(self) -> dt.date:
        a = self.as_of
        return a.date() if isinstance(a, dt.datetime) else dt.date.fromisoformat(str(a)[:10])

    @cached_property
    def deadline(self):
        return self._deadline if self._deadline is not None else quarter_end(self.as_of_date)

    # -- current state ------------------------------------------------------
    @cached_property
    def latest(self) -> DataFrame:
        return cur.latest_snapshot_rows(self.history.issues_snapshot, self.history.runs)

    @cached_property
    def working_mapping(self) -> DataFrame:
        return mapping.working_mapping_current(self.history.repository_product_snapshot, self.history.service_products)

    @cached_property
    def service_only(self) -> DataFrame:
        return mapping.service_only_repositories_current(
            self.history.repository_product_snapshot, self.history.service_products
        )

    @cached_property
    def issues_current_rows(self) -> DataFrame:
        return cur.reportable(self.latest, self.service_only)

    def issues_current(self) -> DataFrame:
        return self.issues_current_rows.select(*cur.ISSUES_CURRENT_COLUMNS)

    @cached_property
    def by_product_rows(self) -> DataFrame:
        return cur.by_product(self.issues_current_rows, self.working_mapping)

    def store_current(self) -> Reporting:
        """Write the current findings, alone and per product, for jobs that read them
        for several reports."""
        self.issues_current_rows = materialize(self.issues_current_rows)
        self.by_product_rows = materialize(self.by_product_rows)
        return self

    def issues_current_by_product(self) -> DataFrame:
        return self.by_product_rows.select(*cur.BY_PRODUCT_COLUMNS)

    def red_zone_rows(self) -> DataFrame:
        return cur.red_zone(self.by_product_rows, self.history.issue_status_events, self.as_of)

    def red_zone(self) -> DataFrame:
        return self.red_zone_rows().select(*cur.RED_ZONE_COLUMNS)

    def products_comparison_current(self) -> DataFrame:
        return reports.products_comparison_current(
            self.history.products_snapshot, self.history.service_products, self.by_product_rows, self.as_of
        )

    def security_debt_current(self) -> DataFrame:
        return debt.security_debt_current(
            self.history.security_debt_cohort, self.history.security_debt_cohort_product, self.latest
        )

    def security_debt_fixed_events(self) -> DataFrame:
        return debt.security_debt_fixed_events(
            self.history.issue_status_events, self.history.security_debt_cohort, self.history.security_debt_cohort_product
        )

    def appsec_summary(self) -> DataFrame:
        return reports.appsec_summary(self.issues_current_rows)

    def data_freshness(self) -> DataFrame:
        return reports.data_freshness(self.history.runs, self.as_of)

    # -- history reports ----------------------------------------------------
    def issues_daily_flow_global(self) -> DataFrame:
        return trends.issues_daily_flow_global(self.history.issue_status_events, self.service_only)

    def issues_daily_flow_by_product(self) -> DataFrame:
        return trends.issues_daily_flow_by_product(
            self.history.issue_status_events, self.history.issue_status_event_product
        )

    def repository_daily_flow(self) -> DataFrame:
        return trends.repository_daily_flow(self.history.issue_status_events, self.service_only)

    def effectiveness_by_product(self, days: int = 28) -> DataFrame:
        return trends.effectiveness_by_product(self.issues_daily_flow_by_product(), self.as_of_date, days)

    def mttr_by_product(self) -> DataFrame:
        return trends.mttr_by_product(self.history.issue_status_events, self.history.issue_status_event_product)

    def security_debt_summary_by_product(self) -> DataFrame:
        return trends.security_debt_summary_by_product(
            self.security_debt_current(), self.security_debt_fixed_events(), self.as_of_date, self.deadline
        )

    def security_debt_chart(self) -> DataFrame:
        return trends.security_debt_chart(
            self.history.security_debt_daily, self.security_debt_summary_by_product(), self.as_of_date, self.deadline
        )

    def issues_daily_stock_summary(self) -> DataFrame:
        return trends.issues_daily_stock_summary(self.history.issues_daily_stock)

    # -- state of every run ---------------------------------------------------
    @cached_property
    def snapshots(self) -> DataFrame:
        return self.history.with_ord("issues_snapshot")

    @cached_property
    def mapping_of_runs(self) -> DataFrame:
        """The products that each applied run's repositories had, with its ``ord``."""
        keys = self.snapshots.filter(F.col("repository_id").isNotNull()).select("ord", "repository_id")
        answers = self.history.with_ord("repository_product_snapshot").select("ord", *mapping.ANSWER_COLUMNS)
        return materialize(mapping.mapping_asof(keys, answers))

    def day_rows(self) -> DataFrame:
        """Reportable findings per product as of each local date's last applied run."""
        service = self.history.service_products
        last = self.history.runs.groupBy("dt").agg(F.max("ord").alias("ord"))
        rows = self.snapshots.join(F.broadcast(last), "ord")  # one row per date
        shown = cur.reportable(rows, mapping.service_only_repositories(self.mapping_of_runs, service), keys=("ord",))
        return cur.by_product(shown, mapping.working_products(self.mapping_of_runs, service), keys=("ord",))

    def issue_state_periods(self) -> DataFrame:
        return periods.issue_state_periods(self.snapshots, self.history.runs)

    def open_count_bridge(self) -> DataFrame:
        run_mapping = mapping.working_products(self.mapping_of_runs, self.history.service_products)
        return portfolio.open_count_bridge(self.snapshots, self.history.runs, run_mapping)

    def user_portfolio_history(self) -> DataFrame:
        return portfolio.user_portfolio_history(self.day_rows(), self.history.runs, self.history.product_grants)

    # -- remediation and shared findings ---------------------------------------
    def fix_durability_by_product(self, days: int = 28) -> DataFrame:
        return remediation.fix_durability_by_product(
            self.history.issue_status_events, self.history.issue_status_event_product, self.as_of, days
        )

    def remediation_curve(self) -> DataFrame:
        return remediation.remediation_curve(self.by_product_rows, self.history.issue_status_events)

    def open_issue_subtotals(self) -> DataFrame:
        return portfolio.open_issue_subtotals(self.issues_current_rows, self.working_mapping)

    def product_coverage_plan(self) -> DataFrame:
        return portfolio.product_coverage_plan(self.by_product_rows)

    def scanner_quality(self) -> DataFrame:
        return portfolio.scanner_quality(self.latest, self.issues_current_rows)

    # -- the fourteen reporting datasets -------------------------------------
    def datasets(self) -> dict[str, DataFrame]:
        return {
            "appsec_summary": self.appsec_summary(),
            "data_freshness": self.data_freshness(),
            "issues_current": self.issues_current(),
            "issues_daily_flow_global": self.issues_daily_flow_global(),
            "products_comparison_current": self.products_comparison_current(),
            "red_zone": self.red_zone(),
            "issues_current_by_product": self.issues_current_by_product(),
            "issues_daily_flow": self.issues_daily_flow_by_product(),
            "repository_daily_flow": self.repository_daily_flow(),
            "effectiveness_by_product": self.effectiveness_by_product(),
            "mttr_by_product": self.mttr_by_product(),
            "security_debt_summary_by_product": self.security_debt_summary_by_product(),
            "security_debt_chart": self.security_debt_chart(),
            "issues_daily_stock_summary": self.issues_daily_stock_summary(),
        }

    def register_datasets(self) -> DataFrame:
        """Expose the fourteen datasets as temporary views under their names and
        return one row per view with its row count."""
        counts = []
        for name, df in self.datasets().items():
            df.createOrReplaceTempView(name)
            counts.append(df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("dataset"), "rows"))
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out
