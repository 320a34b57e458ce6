"""User and device dimensions with their roles and groups.

The directories hold only the current state, so historical events are shown with current roles. They grow
with the lab, so the joins have no broadcast hints: Spark picks a join strategy from size statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.columns import is_true
from labmeter.functions.text import in_domain, wrapped_role_list
from labmeter.settings import Settings
from labmeter.sources.lab import Lab
from labmeter.views.events import DEVICE_KEY, USER_KEY

USER_DETAILS = ["first_name", "last_name", "company_name", "email"]
DEVICE_DETAILS = [
    "manufacturer",
    "model",
    "distributor",
    "location",
    "os",
    "os_version",
]


def users(lab: Lab) -> DataFrame:
    """Return users with ``name`` renamed to ``username`` to match the join key in the logs."""
    return lab.lab_users.withColumnRenamed("name", "username")


def devices(lab: Lab) -> DataFrame:
    """Return devices with ``name`` renamed to ``handset_id`` to match the join key in the logs."""
    return lab.devices.withColumnRenamed("name", "handset_id")


def labelled_users(lab: Lab) -> DataFrame:
    """Return users with the ``roles``, ``role_ids`` and ``groups`` array columns."""
    return users(lab).join(_labels_by_owner(lab, "user_id"), ["fqdn", "id"], "left")


def labelled_devices(lab: Lab) -> DataFrame:
    """Return devices with the ``roles``, ``role_ids`` and ``groups`` array columns."""
    return devices(lab).join(
        _labels_by_owner(lab, "handset_id"), ["fqdn", "id"], "left"
    )


def _labels_by_owner(lab: Lab, owner_col: str) -> DataFrame:
    """Collect each owner's distinct labels, sorted by name. Array size is bounded by the tenant's label count.

    Different labels with the same name are all kept, unnamed labels appear as null, and memberships
    that reference a missing label are dropped.
    """
    memberships = lab.memberships.select(
        "fqdn", F.col(owner_col).alias("id"), "label_id"
    ).dropna(subset="id")
    owner_labels = memberships.join(
        lab.access_labels.withColumnRenamed("id", "label_id"), ["fqdn", "label_id"]
    )
    roles, groups = (
        F.sort_array(
            F.collect_set(F.when(F.col("kind") == kind, F.struct("name", "label_id")))
        )
        for kind in ("role", "group")
    )
    return owner_labels.groupBy("fqdn", "id").agg(
        roles["name"].alias("roles"),
        roles["label_id"].alias("role_ids"),
        groups["name"].alias("groups"),
    )


def with_details(df: DataFrame, lab: Lab) -> DataFrame:
    """Enrich each row with device and user attributes, including the ``groups`` array."""
    roles = wrapped_role_list("roles")
    device_details = labelled_devices(lab).select(
        *DEVICE_KEY, *DEVICE_DETAILS, roles.alias("device_roles")
    )
    user_details = labelled_users(lab).select(
        *USER_KEY, *USER_DETAILS, roles.alias("user_roles"), "groups"
    )
    return df.join(device_details, DEVICE_KEY, "left").join(
        user_details, USER_KEY, "left"
    )


def with_billing_plan(users_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Add the ``unit_cost`` of each user's account and a ``metered`` flag for whether tokens are counted."""
    prices = accounts_df.withColumnRenamed("id", "account_id")
    return users_df.join(prices, ["fqdn", "account_id"], "left").withColumn(
        "metered", is_true(F.col("unit_cost") >= 1)
    )


def is_current_staff(settings: Settings) -> Column:
    """Return whether a user's email is in the staff domain, or null if the email is null."""
    return in_domain("email", settings.staff_domain)


def is_staff(settings: Settings) -> Column:
    """Return whether a user's email is in the current or former staff domain, or null if the email is null."""
    return is_current_staff(settings) | F.col("email").endswith(
        settings.former_staff_domain
    )


def is_reported_customer(settings: Settings) -> Column:
    """Match users included in per-user reports: those matching the email pattern, excluding current staff."""
    return ~is_current_staff(settings) & F.col("email").like(settings.email_pattern)


def join_known_entities(facts: DataFrame, lab: Lab, user_filter: Column) -> DataFrame:
    """Keep facts whose keys exactly match a known device and a known user who passes ``user_filter``."""
    return facts.join(devices(lab), DEVICE_KEY, "semi").join(
        users(lab).where(user_filter), USER_KEY, "semi"
    )


def with_model(facts: DataFrame, lab: Lab) -> DataFrame:
    """Add the device ``model``, dropping facts with an unknown device or a null model."""
    return facts.join(
        devices(lab).select(*DEVICE_KEY, "model").dropna(subset="model"), DEVICE_KEY
    )
