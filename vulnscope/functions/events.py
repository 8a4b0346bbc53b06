"""Event time attribution and content-derived event ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnscope.config import CLOSED
from vulnscope.functions.times import wall_clock_text

# New statuses that take the creation time when the finding was absent before.
FIRST_SEEN_STATUSES = ("new_issue", "recurrent")


def event_time(
    status_changed_at: Column,
    completed_at: Column,
    created_at: Column,
    snapshot_ts: Column,
    new_status: Column,
    absent_before: Column,
) -> Column:
    """When the change happened: the status change time; else the completion
    time for a closing status; else the creation time of a finding first seen
    as new or recurrent; else the snapshot time."""
    return F.coalesce(
        status_changed_at,
        F.when(new_status.isin(*CLOSED), completed_at),
        F.when(absent_before & new_status.isin(*FIRST_SEEN_STATUSES), created_at),
        snapshot_ts,
    )


def event_id(issue_id: Column, event_ts: Column, previous_status: Column, new_status: Column) -> Column:
    """Lower-case hex SHA-256 of ``issue|time|previous|new`` (previous may be empty)."""
    return F.sha2(
        F.concat_ws(
            "|",
            issue_id,
            wall_clock_text(event_ts),
            F.coalesce(previous_status, F.lit("")),
            new_status,
        ),
        256,
    )
