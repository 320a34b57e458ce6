"""Test data builders for small labs. All names, hosts and addresses are fictional."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from labmeter import Lab, Settings
from labmeter.sources.schemas import BILLING_SEGMENTS, TABLES, to_ddl

HOST = "a.lab.example"
ANN = "ann@corp.example"
PHONE = "phone"
NOON = datetime(2024, 2, 5, 12)

# Date range of the sample labs. The SQL statements assume the same range.
SAMPLE_SETTINGS = Settings(
    run_date=date(2024, 4, 1),
    report_start=date(2017, 1, 1),
    logs_start=date(2023, 10, 1),
    as_of=(datetime(2024, 2, 1), datetime(2024, 2, 2), datetime(2024, 4, 1, 18)),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def configured(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def settings_with(**changes) -> Settings:
    return replace(SAMPLE_SETTINGS, **changes)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Columns missing from a row are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), to_ddl(TABLES[table]))


def make_lab(spark: SparkSession, **tables: list[dict]) -> Lab:
    """Build an in-memory lab. Omitted tables are empty."""
    return Lab(lambda table: make_df(spark, table, tables.get(table, [])))


def write_lab(folder: Path, **tables: list[dict]) -> Path:
    for table in TABLES:
        (folder / f"{table}.parquet").mkdir()
        pq.write_table(
            arrow_table(table, tables.get(table, [])),
            folder / f"{table}.parquet/rows.parquet",
        )
    return folder


def event(event_type: str, event_time: datetime, **changes) -> dict:
    row = {
        "fqdn": HOST,
        "event_type": event_type,
        "status": "Success",
        "username": ANN,
        "handset_id": PHONE,
    }
    return row | {"event_time": event_time, "received_at": event_time} | changes


def open_event(event_time: datetime, **changes) -> dict:
    return event("HS_OPEN", event_time, **changes)


def close_event(event_time: datetime, minutes: float = 1, **changes) -> dict:
    return (
        event("HS_CLOSE", event_time, duration_in_millis=round(minutes * 60_000))
        | changes
    )


def reservation(
    row_id: int, action: str = "ADD", start: float = 0, end: float = 60, **changes
) -> dict:
    """Build a reservation change log row. ``event_time`` defaults to one day before the slot starts."""
    return {
        "id": row_id,
        "fqdn": HOST,
        "reservation_id": "r1",
        "event_time": at(start) - timedelta(days=1),
        "event_type": f"RESERVATION_{action}",
        "status": "Success",
        "username": ANN,
        "reserved_to": ANN,
        "handset_id": PHONE,
        "start_time": at(start),
        "end_time": at(end),
    } | changes


def segment(start: float, end: float, **changes) -> dict:
    """Build a billing segment between two minute offsets. ``num_of_tokens`` defaults to the correct charge."""
    row = {
        "fqdn": HOST,
        "charging_id": "c1",
        "username": ANN,
        "handsets": PHONE,
        "status": "Success",
    }
    charge = {
        "start_time": at(start),
        "end_time": at(end),
        "num_of_tokens": math.ceil(end - start),
    }
    return row | charge | {"billing_trigger_type": "SCRIPT"} | changes


def billing_tables(*segments: dict) -> dict[str, list[dict]]:
    return {BILLING_SEGMENTS: list(segments)}


def order(event_time: datetime, tokens: int, **changes) -> dict:
    row = {
        "fqdn": HOST,
        "event_type": "ORDER_CREATE",
        "status": "Success",
        "username": ANN,
    }
    return row | {"event_time": event_time, "num_of_tokens": tokens} | changes


def user(name: str = ANN, row_id: int = 1, **changes) -> dict:
    return {
        "id": row_id,
        "fqdn": HOST,
        "name": name,
        "email": name,
        "account_id": 1,
    } | changes


def device(name: str = PHONE, row_id: int = 1, **changes) -> dict:
    return {"id": row_id, "fqdn": HOST, "name": name} | changes


def account(unit_cost: float | None = 1.0, row_id: int = 1) -> dict:
    return {"id": row_id, "fqdn": HOST, "unit_cost": unit_cost}


def first_user_access_tables(
    roles: list[str | None], groups: list[str | None]
) -> dict[str, list[dict]]:
    label_specs = [("role", name) for name in roles] + [
        ("group", name) for name in groups
    ]
    labels = [
        {"id": i, "fqdn": HOST, "kind": kind, "name": name}
        for i, (kind, name) in enumerate(label_specs)
    ]
    memberships = [
        {"fqdn": HOST, "label_id": label["id"], "user_id": 1} for label in labels
    ]
    return {"access_labels": labels, "memberships": memberships}


def tenant(url: str | None = HOST, last_sync: date | None = None, **changes) -> dict:
    row = {"url": url, "tz": "UTC", "last_sync": last_sync}
    return (
        row
        | {"validity": "Y", "sfname": "Customer", "env_stat": "production"}
        | changes
    )


def download(download_id: int, body: str | None, day: int = 0, **changes) -> dict:
    """Build a download row for ``day``, given as an offset from 2024-01-01."""
    start = (19_723 + day) * 86_400_000
    request = {
        "service": "stats.example",
        "start_millis": start,
        "end_millis": start + 86_400_000,
    }
    return {"download_id": download_id, "body": body} | request | changes
