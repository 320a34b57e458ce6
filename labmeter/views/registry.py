"""Views over the manually maintained registry of hosted tenants. A tenant may have multiple entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.columns import is_true
from labmeter.settings import Settings

ENTRY_COLUMNS = ["fqdn", "ip", "tz", "last_sync"]

# Non-IANA zone IDs that the JVM accepts, and IANA names that Spark accepts but the JVM does not.
_OFFSET_ZONE_PATTERN = r"^(?!GMT[+-]0$)((UTC|GMT|UT)?[+-]|UT$|Z$|SystemV/)"
_FIXED_ZONES = ("EST", "HST", "MST")


def active_entries(tenants: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct entries of valid, customer-owned production tenants."""
    active = tenants.where(
        (F.col("validity") == "Y")
        & (F.col("env_stat") == "production")
        & (F.col("sfname") != settings.operator_name)
    )
    return (
        active.select(F.lower("url"), "mcm_ip_address", "tz", "last_sync")
        .toDF(*ENTRY_COLUMNS)
        .distinct()
    )


def sync_start(settings: Settings) -> Column:
    """Return an entry's first unexported date: ``last_sync``, falling back to ``settings.first_sync``."""
    return F.coalesce("last_sync", F.lit(settings.first_sync))


def active_hosts(tenants: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per active tenant, with the earliest unexported date across its entries as ``since``."""
    entries = active_entries(tenants, settings).dropna(subset="fqdn")
    return entries.groupBy("fqdn").agg(F.min(sync_start(settings)).alias("since"))


def exportable_entries(tenants: DataFrame, settings: Settings) -> DataFrame:
    """Return active entries that have a host and a valid IANA time zone, each with its own ``since``.

    An entry with a missing or invalid time zone is skipped, and its sync date does not advance until it is fixed.
    """
    return (
        active_entries(tenants, settings)
        .where(_is_complete())
        .withColumn("since", sync_start(settings))
    )


def skipped_entries(tenants: DataFrame, settings: Settings) -> DataFrame:
    """Return active entries that cannot be exported and need manual correction."""
    return active_entries(tenants, settings).where(~_is_complete())


def _is_complete() -> Column:
    """Check for a host and an IANA zone, validated via the JVM as Spark's time functions fail on unknown zones."""
    zone = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), F.col("tz"))
    is_iana_zone = (
        zone.isNotNull() & ~F.col("tz").rlike(_OFFSET_ZONE_PATTERN)
    ) | F.col("tz").isin(*_FIXED_ZONES)
    return is_true(F.isnotnull("fqdn") & is_iana_zone)
