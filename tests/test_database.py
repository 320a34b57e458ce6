"""Tests for JDBC reads, using embedded Derby databases that run in the test JVM and open no port."""

from __future__ import annotations

import json
import uuid
from datetime import date

import duckdb
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labmeter import Lab
from labmeter.cli import main
from labmeter.loads.incremental import IncrementalExtract
from tests.builders import (
    HOST,
    account,
    at,
    close_event,
    device,
    make_df,
    reservation,
    settings_with,
    tenant,
    user,
    write_lab,
)
from tests.compare import collect_sorted

LONGS = st.integers(-(2**63), 2**63 - 1)


@pytest.fixture
def url(spark) -> str:
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex}"


def load(df, url: str, table: str) -> None:
    """Write ``df`` to Derby with VARCHAR filter columns, since Derby cannot compare the default CLOB type."""
    column_types = [
        f"{name} VARCHAR(255)"
        for name in ("fqdn", "event_type", "status")
        if name in df.columns
    ]
    df.write.option("createTableColumnTypes", ", ".join(column_types)).jdbc(
        f"{url};create=true", table
    )


def test_extract_command_partitions_audit_log_by_tenant_and_date(spark, url, tmp_path):
    events = make_df(
        spark,
        "device_events",
        [close_event(at(0)), close_event(at(0), event_time=None)],
    )
    load(events, url, "audit")
    config_path = tmp_path / "database.json"
    output_dir = tmp_path / "copy"
    config_path.write_text(
        json.dumps({"url": url, "tables": {"device_events": "audit"}})
    )
    source = write_lab(tmp_path, tenants=[tenant()])

    options = [
        "--source",
        source,
        "--database",
        config_path,
        "--folder",
        output_dir,
        "--tables",
        "device_events",
    ]
    assert main(["extract", *map(str, options)]) == 0
    assert collect_sorted(Lab.open(spark, output_dir).device_events) == collect_sorted(
        events
    )
    assert (
        output_dir / f"device_events.parquet/fqdn={HOST}/event_date=2024-02-05"
    ).is_dir()


@pytest.mark.parametrize(
    "table, row, ids",
    [("reservation_events", reservation, [1, 2, 3]), ("accounts", account, [3])],
)
def test_extract_appends_reservations_by_id_and_overwrites_dimension_table(
    spark, tmp_path, table, row, ids
):
    registry = make_df(spark, "tenants", [tenant()])
    job = IncrementalExtract(spark, str(tmp_path), table)
    for day, source_ids in enumerate([[1, 2], [1, 2], [3], None], start=1):
        source_df = source_ids and make_df(
            spark, table, [row(row_id=row_id) for row_id in source_ids]
        )
        results = job.run(
            registry, lambda *_: source_df, settings_with(run_date=date(2024, 4, day))
        )
        assert collect_sorted(results, "reached") == [(source_ids is not None,)]
    assert collect_sorted(job.read(), "id") == list(zip(ids))


def test_failed_extract_commits_no_partial_output(spark, tmp_path):
    registry = make_df(spark, "tenants", [tenant()])
    job = IncrementalExtract(spark, str(tmp_path))
    events = make_df(
        spark, "device_events", [close_event(at(minute)) for minute in range(8)]
    ).repartition(8)
    failing_df = events.withColumn(
        "cradle_id", F.expr("if(minute(event_time) = 7, raise_error('reset'), '')")
    )
    assert collect_sorted(
        job.run(registry, lambda *_: failing_df, settings_with()), "reached"
    ) == [(False,)]
    assert job.read().isEmpty()
    job.run(registry, lambda *_: events, settings_with())
    assert collect_sorted(job.read(), *events.columns) == collect_sorted(events)


def test_cli_feed_includes_pulled_logs_and_imported_roles(spark, url, tmp_path):
    load(make_df(spark, "device_events", [close_event(at(0))]), url, "device_events")
    access_tables = {
        "roles": "1 AS id, 'tester' AS name",
        "teams": "1 AS id, 'QA' AS label",
        "user_roles": "1 AS user_id, explode(array(1, 1, 9)) AS role_id",
        "user_groups": "1 AS user_id, 1 AS group_id",
        "device_roles": "1 AS handset_id, 1 AS role_id",
    }
    for table, columns in access_tables.items():
        spark.sql(f"SELECT {columns}").write.jdbc(url, table)
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps({"url": url, "tables": {"groups": "teams"}}))
    for table, rows in {
        "tenants": [tenant()],
        "lab_users": [user()],
        "devices": [device()],
    }.items():
        make_df(spark, table, rows).write.parquet(f"{tmp_path}/{table}.parquet")

    def run_cli(*args) -> int:
        return main([*map(str, args), "--source", str(tmp_path)])

    assert (
        run_cli(
            "pull",
            "--database",
            config_path,
            "--folder",
            tmp_path / "logs",
            "--tables",
            "device_events",
        )
        == 0
    )
    assert (
        run_cli(
            "pull",
            "--database",
            config_path,
            "--folder",
            tmp_path / "logs",
            "--tables",
            "billing_admin",
        )
        == 1
    )
    run_cli("import-access", "--database", config_path, "--folder", tmp_path)
    run_cli(
        "query",
        "feed_sessions",
        "--pulled",
        tmp_path / "logs",
        "--parquet",
        tmp_path / "feed",
    )
    feed = spark.read.parquet(f"{tmp_path}/feed")
    assert collect_sorted(feed, "user_roles", "group_name", "device_roles") == [
        ("tester", "QA", "tester")
    ]
