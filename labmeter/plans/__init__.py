"""Query entry points. Each takes a SparkSession and a source, and returns a DataFrame covering all tenants."""

from labmeter.plans.devices.affinity import (
    device_model_bundles,
    device_sharing_clusters,
)
from labmeter.plans.devices.capacity import idle_device_spells, model_capacity_plan
from labmeter.plans.devices.catalog import device_catalog, os_version_share
from labmeter.plans.devices.health import device_failure_streaks, open_close_pairing
from labmeter.plans.estimates import (
    approx_active_users,
    approx_duration_quantiles,
    approx_heavy_hitters,
)
from labmeter.plans.feed.corrections import feed_corrections
from labmeter.plans.feed.facts import reserved_time_balance
from labmeter.plans.feed.rows import (
    feed_export,
    feed_sessions,
    multi_tenant_export,
    unused_reservations,
)
from labmeter.plans.feed.size import approx_export_size
from labmeter.plans.reports.detail import last_opened, session_detail
from labmeter.plans.reports.monthly import monthly_hours, role_monthly_hours
from labmeter.plans.reports.reconciliation import report_reconciliation
from labmeter.plans.reservations.attendance import (
    reservation_occupancy,
    reservation_outcomes,
    session_reservation_cover,
)
from labmeter.plans.reservations.conflicts import reservation_conflicts
from labmeter.plans.reservations.history import reservation_history
from labmeter.plans.tenants.adoption import automation_adoption, tenant_health_scorecard
from labmeter.plans.tenants.monitoring import (
    active_tenants,
    delivery_run_status,
    export_backlog,
    export_coverage_gaps,
)
from labmeter.plans.tenants.quality import late_sessions, unlisted_names
from labmeter.plans.tenants.recent import trailing_day_activity
from labmeter.plans.tokens.audit import (
    billing_segment_audit,
    reservation_charge_breakdown,
)
from labmeter.plans.tokens.charges import token_reservations, token_sessions
from labmeter.plans.tokens.ledger import token_balances, token_credits, token_ledger
from labmeter.plans.tokens.reconciliation import session_billing_reconciliation
from labmeter.plans.tokens.waste import token_waste_leaders
from labmeter.plans.users.access import role_access_mismatches, user_directory
from labmeter.plans.users.activity import rolling_active_users, user_retention_cohorts
from labmeter.plans.users.network import booking_delegation_rank, user_identity_clusters

__all__ = [
    "active_tenants",
    "approx_active_users",
    "approx_duration_quantiles",
    "approx_export_size",
    "approx_heavy_hitters",
    "automation_adoption",
    "billing_segment_audit",
    "booking_delegation_rank",
    "delivery_run_status",
    "device_catalog",
    "device_failure_streaks",
    "device_model_bundles",
    "device_sharing_clusters",
    "export_backlog",
    "export_coverage_gaps",
    "feed_corrections",
    "feed_export",
    "feed_sessions",
    "idle_device_spells",
    "last_opened",
    "late_sessions",
    "model_capacity_plan",
    "monthly_hours",
    "multi_tenant_export",
    "open_close_pairing",
    "os_version_share",
    "report_reconciliation",
    "reservation_charge_breakdown",
    "reservation_conflicts",
    "reservation_history",
    "reservation_occupancy",
    "reservation_outcomes",
    "reserved_time_balance",
    "role_access_mismatches",
    "role_monthly_hours",
    "rolling_active_users",
    "session_billing_reconciliation",
    "session_detail",
    "session_reservation_cover",
    "tenant_health_scorecard",
    "token_balances",
    "token_credits",
    "token_ledger",
    "token_reservations",
    "token_sessions",
    "token_waste_leaders",
    "trailing_day_activity",
    "unlisted_names",
    "unused_reservations",
    "user_directory",
    "user_identity_clusters",
    "user_retention_cohorts",
]
