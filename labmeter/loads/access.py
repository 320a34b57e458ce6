"""Load roles, groups and memberships from the five source tables in a tenant's database."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labmeter.sources.lab import Lab
from labmeter.sources.schemas import conform_to_schema
from labmeter.storage.scratch import write_and_reload


class AccessTables(NamedTuple):
    """Unified access tables read by downstream jobs. ``access_labels`` also includes each label's ``source_id``."""

    access_labels: DataFrame
    memberships: DataFrame

    def added_to(self, lab: Lab) -> Lab:
        return lab.with_tables(**self._asdict())


def import_access_tables(
    folder: str,
    roles: DataFrame,
    groups: DataFrame,
    user_roles: DataFrame,
    user_groups: DataFrame,
    device_roles: DataFrame,
) -> AccessTables:
    """Union the five tables into ``access_labels`` and ``memberships`` and write both to a lab's ``folder``.

    Roles and groups have independent id sequences, so each label gets a surrogate key. Memberships are
    deduplicated, and those referencing a missing label are dropped.
    """
    source_labels_df = (
        _normalize_labels(conform_to_schema(roles, "roles"), "role")
        .union(_normalize_labels(conform_to_schema(groups, "groups"), "group"))
        .distinct()
    )
    # One task per tenant is enough: administrators create labels manually, so there are few.
    label_id = F.row_number().over(
        Window.partitionBy("fqdn").orderBy("kind", "source_id", "name")
    )
    labels_df = write_and_reload(
        source_labels_df.withColumn("id", label_id.cast("long")),
        f"{folder}/access_labels.parquet",
    )

    source_memberships_df = (
        _normalize_memberships(conform_to_schema(user_roles, "user_roles"), "role")
        .unionByName(
            _normalize_memberships(
                conform_to_schema(user_groups, "user_groups"), "group"
            )
        )
        .unionByName(
            _normalize_memberships(
                conform_to_schema(device_roles, "device_roles"), "role"
            ),
            allowMissingColumns=True,
        )
    )
    memberships_df = source_memberships_df.distinct().join(
        labels_df, ["fqdn", "kind", "source_id"]
    )
    columns = ["fqdn", F.col("id").alias("label_id"), "user_id", "handset_id"]
    return AccessTables(
        labels_df,
        write_and_reload(
            memberships_df.select(columns), f"{folder}/memberships.parquet"
        ),
    )


def get_owner_labels(lab: Lab, access_tables: AccessTables) -> DataFrame:
    """Return the imported labels of each known user and device, for reconciling an import with its source."""
    labels_df = access_tables.access_labels.selectExpr(
        "fqdn",
        "id AS label_id",
        "kind AS label_kind",
        "source_id",
        "name AS label_name",
    )
    users_df, devices_df = (
        owners_df.selectExpr(
            "fqdn", f"id AS {join_key}", f"'{kind}' AS owner_kind", "name AS owner"
        )
        .join(access_tables.memberships, ["fqdn", join_key])
        .select("fqdn", "label_id", "owner_kind", "owner")
        for owners_df, kind, join_key in (
            (lab.lab_users, "user", "user_id"),
            (lab.devices, "device", "handset_id"),
        )
    )
    return (
        users_df.union(devices_df)
        .join(labels_df, ["fqdn", "label_id"])
        .drop("label_id")
    )


def _normalize_labels(df: DataFrame, kind: str) -> DataFrame:
    return df.toDF("source_id", "fqdn", "name").withColumn("kind", F.lit(kind))


def _normalize_memberships(df: DataFrame, kind: str) -> DataFrame:
    return df.withColumnRenamed(f"{kind}_id", "source_id").withColumn(
        "kind", F.lit(kind)
    )
