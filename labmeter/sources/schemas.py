"""Schema definitions for all tables.

Each tenant has its own database, and every row extracted from it is tagged with ``fqdn``, the
tenant's lowercase hostname. IDs and names are not unique across tenants, so every key includes ``fqdn``.
Timestamps are in UTC.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmeter.functions.clock import from_micros

# Name of the billing segments table in tenant databases.
BILLING_SEGMENTS = "billing_usage"

TABLES: dict[str, dict[str, str]] = {
    "device_events": {
        "fqdn": "string",
        "event_time": "timestamp_ntz",
        "event_type": "string",
        "status": "string",
        "username": "string",
        "handset_id": "string",
        "duration_in_millis": "bigint",
        "event_data": "string",
        "cradle_id": "string",
        "received_at": "timestamp_ntz",
    },
    "reservation_events": {
        "id": "bigint",
        "fqdn": "string",
        "reservation_id": "string",
        "event_time": "timestamp_ntz",
        "event_type": "string",
        "status": "string",
        "username": "string",
        "reserved_to": "string",
        "handset_id": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
    },
    BILLING_SEGMENTS: {
        "fqdn": "string",
        "charging_id": "string",
        "username": "string",
        "handsets": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "num_of_tokens": "bigint",
        "billing_trigger_type": "string",
        "status": "string",
    },
    "billing_admin": {
        "fqdn": "string",
        "token_order_id": "string",
        "event_time": "timestamp_ntz",
        "event_type": "string",
        "status": "string",
        "username": "string",
        "num_of_tokens": "bigint",
    },
    "lab_users": {
        "id": "bigint",
        "fqdn": "string",
        "name": "string",
        "email": "string",
        "first_name": "string",
        "last_name": "string",
        "company_name": "string",
        "account_id": "bigint",
    },
    "accounts": {"id": "bigint", "fqdn": "string", "unit_cost": "double"},
    "devices": {
        "id": "bigint",
        "fqdn": "string",
        "name": "string",
        "location": "string",
        "manufacturer": "string",
        "model": "string",
        "os": "string",
        "os_version": "string",
        "distributor": "string",
    },
    "access_labels": {
        "id": "bigint",
        "fqdn": "string",
        "kind": "string",
        "name": "string",
    },
    "memberships": {
        "fqdn": "string",
        "label_id": "bigint",
        "user_id": "bigint",
        "handset_id": "bigint",
    },
    "tenants": {
        "url": "string",
        "mcm_ip_address": "string",
        "tz": "string",
        "last_sync": "date",
        "validity": "string",
        "sfname": "string",
        "env_stat": "string",
    },
    "upload_receipts": {
        "run_id": "string",
        "fqdn": "string",
        "window_start": "date",
        "window_end": "date",
        "chunk": "bigint",
        "records": "bigint",
        "sent_at": "timestamp_ntz",
        "body": "string",
    },
    "automation_downloads": {
        "download_id": "bigint",
        "service": "string",
        "start_millis": "bigint",
        "end_millis": "bigint",
        "body": "string",
    },
}

# Source tables in each tenant database for ``access_labels`` and ``memberships``.
ACCESS_TABLES = {
    "roles": {"id": "bigint", "fqdn": "string", "name": "string"},
    "groups": {"id": "bigint", "fqdn": "string", "label": "string"},
    "user_roles": {"fqdn": "string", "user_id": "bigint", "role_id": "bigint"},
    "user_groups": {"fqdn": "string", "user_id": "bigint", "group_id": "bigint"},
    "device_roles": {"fqdn": "string", "handset_id": "bigint", "role_id": "bigint"},
}
ALL_SCHEMAS = TABLES | ACCESS_TABLES

# Tables sourced from tenant databases. The rest are maintained by the lab operator.
TENANT_TABLES = sorted(
    TABLES.keys() - {"tenants", "upload_receipts", "automation_downloads"}
)

# Log tables may be partitioned by ``event_date``, the UTC date of the column listed below.
DATE_PARTITION = "event_date"
PARTITION_TIME_COLUMNS = {
    "device_events": "event_time",
    BILLING_SEGMENTS: "end_time",
    "billing_admin": "event_time",
}
# The log table whose ``id`` increases in insertion order.
ID_ORDERED_TABLE = "reservation_events"

# Source types that convert losslessly to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "double": {"float", "int", "smallint", "tinyint"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order, casting compatible types and dropping extra columns.

    Raises:
        SchemaMismatchError: If declared columns are missing or have incompatible types. All are reported.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in ALL_SCHEMAS[table].items()
        if actual_types.get(name) not in {dtype, *_COMPATIBLE_TYPES.get(dtype, ())}
    ]
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
    casts = {
        name: (
            from_micros(F.unix_micros(name))
            if actual_types[name] == "timestamp"
            else F.col(name).cast(dtype)
        )
        for name, dtype in ALL_SCHEMAS[table].items()
        if actual_types[name] != dtype
    }
    selected_df = df.selectExpr(*ALL_SCHEMAS[table])
    return selected_df.withColumns(casts) if casts else selected_df
