"""Token ledger of customer charges and credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmeter.functions.clock import from_micros, half_open_window, month_start
from labmeter.functions.numbers import default_zero, tokens_wasted
from labmeter.functions.text import group_list, modified_label
from labmeter.plans.reports.layout import limit_per_tenant, strip_commas
from labmeter.plans.tokens.charges import (
    CHARGE_COLUMNS,
    reservation_charges,
    token_reservations,
    token_sessions,
)
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.directory import is_reported_customer, users, with_details
from labmeter.views.events import USER_KEY, events_of_type, succeeded

ORDER_CREATE = "ORDER_CREATE"
CREDIT = "Credit"

LEDGER_COLUMNS = [
    "fqdn",
    "entry_type",
    "initiation_time",
    "start_time",
    "end_time",
    "tokens_charged",
    "tokens_used",
    "tokens_wasted",
    "username",
    "initiated_by",
    "modified",
    "manufacturer",
    "model",
    "first_name",
    "last_name",
    "company_name",
    "email",
    "user_groups",
    "user_roles",
    "device_roles",
    "distributor",
    "handset_id",
    "charging_or_reservation_id",
    "location",
    "os",
    "os_version",
]


def token_ledger(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Return all session charges, reservation charges and credits, with wasted tokens.

    If ``ordered`` is true, rows are sorted by tenant and then newest first, which requires a global sort.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    sort_keys = ["start_time", "handset_id"]
    tie_breakers = [name for name in CHARGE_COLUMNS if name not in sort_keys]
    sort_order = [
        F.desc_nulls_first("start_time"),
        *map(F.asc_nulls_last, ["handset_id", *tie_breakers]),
    ]
    entries = with_details(
        limit_per_tenant(_ledger_entries(spark, lab, settings), sort_order, settings),
        lab,
    )
    return _format_ledger_rows(
        entries.orderBy("fqdn", *sort_order) if ordered else entries
    )


def token_credits(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return ledger rows for customer token orders, recorded as negative charges."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    return _format_ledger_rows(with_details(_credits(lab, settings), lab))


def token_balances(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return tokens bought and spent per account and month, with a running balance from the period start.

    Entries are assigned to a month by end time. Users without an account are grouped under a null ``account_id``.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    # Unlike the ledger, count each reservation once even if it has multiple creation events.
    reservations = reservation_charges(lab, settings).withColumn(
        "end_time", from_micros("end")
    )
    charges = token_sessions(spark, lab, settings).unionByName(
        reservations, allowMissingColumns=True
    )
    purchases = _credits(lab, settings).select(
        *USER_KEY, "end_time", (-F.col("tokens_charged")).alias("bought")
    )
    sum_exprs = [default_zero(F.sum(name)).alias(name) for name in ("bought", "spent")]
    running_window = Window.partitionBy("fqdn", "account_id").orderBy("month")
    return (
        purchases.unionByName(
            charges.withColumnRenamed("tokens_charged", "spent"),
            allowMissingColumns=True,
        )
        .groupBy(*USER_KEY, month_start("end_time").alias("month"))
        .agg(*sum_exprs)
        .join(users(lab), USER_KEY)
        .groupBy("fqdn", "account_id", "month")
        .agg(*sum_exprs)
        .withColumn(
            "balance", F.sum(F.col("bought") - F.col("spent")).over(running_window)
        )
    )


def _ledger_entries(spark: SparkSession, lab: Lab, settings: Settings) -> DataFrame:
    """Union the period's session charges, reservation charges and credits. Each is already deduplicated."""
    charges = token_sessions(spark, lab, settings).unionByName(
        token_reservations(spark, lab, settings)
    )
    return charges.unionByName(_credits(lab, settings))


def _credits(lab: Lab, settings: Settings) -> DataFrame:
    ordered_at = F.col("event_time")
    null_string = F.lit(None).cast("string")
    derived_cols = {
        "entry_type": F.lit(CREDIT),
        "start_time": ordered_at,
        "end_time": ordered_at,
        "initiation_time": ordered_at,
        "tokens_charged": -F.col("num_of_tokens"),
        "tokens_used": F.lit(0).cast("long"),
        "initiated_by": null_string,
        "handset_id": null_string,
        "charging_or_reservation_id": F.col("token_order_id"),
        "modified": F.lit(False),
    }
    return (
        events_of_type(lab.during(settings.report_period).billing_admin, ORDER_CREATE)
        .where(succeeded() & half_open_window("event_time", settings.report_period))
        .join(users(lab).where(is_reported_customer(settings)), USER_KEY, "semi")
        .withColumns(derived_cols)
        .select(CHARGE_COLUMNS)
        .distinct()
    )


def _format_ledger_rows(entries: DataFrame) -> DataFrame:
    """Format enriched entries as ledger rows. User roles and groups are null for credits."""
    is_charge = F.col("entry_type") != CREDIT
    display_cols = {
        "tokens_wasted": tokens_wasted("tokens_charged", "tokens_used"),
        "modified": modified_label("modified"),
        "user_groups": F.when(is_charge, group_list("groups")),
        "user_roles": F.when(is_charge, F.col("user_roles")),
    }
    ledger_rows = entries.withColumns(display_cols).select(LEDGER_COLUMNS)
    return strip_commas(ledger_rows, keep=["charging_or_reservation_id"])
