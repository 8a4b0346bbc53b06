"""vulnscope: security-finding lifecycle analytics on Spark.

Landed scanner exports (finding pages, product catalogue pages and
repository-to-product lookups) are normalized into typed snapshots, diffed into
status-change events, attributed to products through a many-to-many mapping and
rolled up into security-debt cohorts and daily balances.  Reports over that
history (KPIs, work lists, rankings, flows, remediation times and burn-down
forecasts) are plain DataFrame functions.
"""

from vulnscope.config import LifecycleConfig

__all__ = ["LifecycleConfig"]
__version__ = "0.1.0"
