"""Vocabulary and defaults of the finding lifecycle.

Statuses are compared after stripping and lower-casing only: hyphens and
underscores are significant (``security-debt`` but ``risk_accepted``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Severities a finding export is expected to contain; anything else is rejected.
SEVERITIES = ("CRITICAL", "HIGH")

# Workflow statuses that count as active in the scanner.
ACTIVE = (
    "new_issue",
    "recurrent",
    "confirmed",
    "check_required",
    "risk_accepted",
    "reopened",
    "security-debt",
)

# Workflow statuses that close a finding.
CLOSED = (
    "fixed",
    "false_positive",
    "exclusion",
    "archive",
    "not-applicable",
    "wont-fix",
)

# Stored in snapshots but never reported.
HIDDEN = ("check_required",)

# Reported as open: ACTIVE without HIDDEN.
OPEN = tuple(s for s in ACTIVE if s not in HIDDEN)

# The red zone: findings that need attention first.
RED = ("confirmed", "reopened")

# Statuses counted as inflow and as outflow in daily flows.
INFLOW = ("new_issue", "recurrent", "reopened")
OUTFLOW = ("fixed", "false_positive", "exclusion")

DEBT_STATUS = "security-debt"
RISK_ACCEPTED = "risk_accepted"

# Display labels of the open statuses; other statuses are title-cased.
STATUS_LABELS = {
    "new_issue": "New",
    "recurrent": "Recurrent",
    "confirmed": "Confirmed",
    "risk_accepted": "Risk Accepted",
    "reopened": "Reopened",
    "security-debt": "Security Debt",
}

# Flow counters: output column -> status entered.
FLOW_COUNTERS = (
    ("new_cnt", "new_issue"),
    ("recurrent_cnt", "recurrent"),
    ("reopened_cnt", "reopened"),
    ("fixed_cnt", "fixed"),
    ("false_positive_cnt", "false_positive"),
    ("exclusion_cnt", "exclusion"),
)

# Items per landed export page.
PAGE_SIZE = 60

# Reporting zone: a fixed UTC+3 wall clock (no daylight saving).
LOCAL_UTC_OFFSET_MINUTES = 180

# A cached repository mapping stays fresh for this many hours.
MAPPING_TTL_HOURS = 24


@dataclass(frozen=True)
class LifecycleConfig:
    """Settings a deployment may change.

    ``issue_url_template`` may contain ``{issue_id}``; it fills the link of a
    finding that carries none.  ``local_offset_minutes`` is the reporting zone.
    """

    issue_url_template: str | None = None
    mapping_ttl_hours: int = MAPPING_TTL_HOURS
    local_offset_minutes: int = LOCAL_UTC_OFFSET_MINUTES
    page_size: int = PAGE_SIZE
    severities: tuple[str, ...] = field(default=SEVERITIES)


DEFAULT_CONFIG = LifecycleConfig()
