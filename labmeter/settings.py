"""Job configuration: date ranges and business rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any

# Roles that grant product features and do not indicate team membership.
SYSTEM_ROLES = (
    "Automation",
    "Advanced_Automation",
    "Handset_Administrator",
    "QTP",
    "Reservation_Administrator",
    "User_Administrator",
)

# Keep files under the destination's 80 MB limit. MAX_CHUNK_BYTES caps the measured size of a file's
# records; CHUNK_BUDGET_BYTES applies to files split by row count, assuming ASSUMED_ROW_BYTES per row.
MAX_CHUNK_BYTES = 79_999_500
CHUNK_BUDGET_BYTES = 79_000_000
ASSUMED_ROW_BYTES = 725

_TIME_FIELDS = {
    "run_date": date,
    "report_start": date,
    "first_sync": date,
    "logs_start": date,
    "as_of": datetime,
}


@dataclass(frozen=True)
class Period:
    """A time range between two UTC midnights. A ``start`` of ``None`` means no lower bound."""

    start: date | None
    end: date

    @classmethod
    def before(cls, end: date, days: int) -> Period:
        """Return the period of ``days`` days ending at ``end``."""
        return cls(end - timedelta(days=days), end)

    @classmethod
    def after(cls, start: date, days: int) -> Period:
        """Return the period of ``days`` days starting at ``start``."""
        return cls(start, start + timedelta(days=days))


@dataclass(frozen=True)
class Settings:
    """Run configuration, including date ranges and rules for distinguishing staff from customers.

    Jobs never read the system clock, so runs are reproducible. Only the CLI defaults the run date
    to today.

    Attributes:
        run_date: Logical date of the run, used as the exclusive end date of reports and exports.
        report_start: First date included in reports, or ``None`` for all history.
        first_sync: Start date of a tenant's initial export.
        logs_start: First date with complete logs. Date spines that include inactive days start here.
        zone: Fallback time zone for the feed's hour and weekday when the registry has none.
        staff_domain: Staff email suffix, matched case-insensitively.
        former_staff_domain: Legacy staff email suffix, matched case-sensitively.
        staff_label: Label for staff sessions in the feed.
        operator_name: Registry owner name of the lab's internal tenants, which are not exported.
        system_roles: Roles excluded from the per-role report.
        email_pattern: ``LIKE`` pattern used to filter the per-user reports.
        report_limit: Maximum number of report rows per tenant. Unlimited by default.
        as_of: UTC end timestamps for trailing 24-hour metrics. Defaults to midnight on the run date.
    """

    run_date: date
    report_start: date | None = None
    first_sync: date = date(2017, 1, 1)
    logs_start: date | None = None
    zone: str = "US/Eastern"
    staff_domain: str = "@internal.example"
    former_staff_domain: str = "@legacy.example"
    staff_label: str = "Internal"
    operator_name: str = "Lab Operator"
    system_roles: tuple[str, ...] = SYSTEM_ROLES
    email_pattern: str = "%"
    report_limit: int | None = None
    as_of: tuple[datetime, ...] = ()

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, converting ISO strings to dates or datetimes and lists to tuples."""

        def convert(name: str, value: Any) -> Any:
            if isinstance(value, list):
                return tuple(convert(name, item) for item in value)
            if isinstance(value, str) and name in _TIME_FIELDS:
                return _TIME_FIELDS[name].fromisoformat(value)
            return value

        return cls(**{name: convert(name, value) for name, value in values.items()})

    @property
    def report_period(self) -> Period:
        return Period(self.report_start, self.run_date)

    @property
    def logged_period(self) -> Period:
        if not (start := self.logs_start or self.report_start):
            raise ValueError(
                "a calendar needs a first day: set logs_start or report_start"
            )
        return Period(start, self.run_date)

    @property
    def latest_month(self) -> Period:
        """Month to date through the last complete day, used as the holdout period for model evaluation."""
        return Period((self.run_date - timedelta(days=1)).replace(day=1), self.run_date)


_defaults: Settings | None = None


def set_default_settings(settings: Settings | None) -> None:
    """Set the defaults for jobs called without settings, typically once from a notebook or scheduler."""
    global _defaults
    _defaults = settings


def default_settings() -> Settings:
    """Return the settings registered with :func:`set_default_settings`, or raise if there are none.

    There is no built-in run date, since one could silently filter out log data.
    """
    if _defaults is None:
        raise ValueError(
            "pass Settings with a run date, or call set_default_settings first"
        )
    return _defaults
