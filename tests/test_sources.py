from __future__ import annotations

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from labmeter import Lab, plans
from labmeter.sources.csv import read_csv_extract, read_written_csv, write_csv
from labmeter.sources.schemas import SchemaMismatchError, conform_to_schema
from tests.builders import HOST, close_event, make_df
from tests.compare import sort_rows, collect_sorted


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    spark.sql("SELECT 'one' AS id, 'x' AS fqdn").write.parquet(
        f"{tmp_path}/accounts.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="id is string, expected bigint; unit_cost is missing"
    ):
        Lab.open(spark, tmp_path).table("accounts")


def test_conform_to_schema_normalizes_compatible_columns(spark):
    accounts_df = conform_to_schema(
        spark.sql("SELECT 'x' AS FQDN, 2 AS unit_cost, 1 AS Id, 0 AS extra"), "accounts"
    )
    assert accounts_df.dtypes == [
        ("id", "bigint"),
        ("fqdn", "string"),
        ("unit_cost", "double"),
    ]

    tz_timestamp = F.expr("TIMESTAMP '2024-03-10 03:30:00+01:00'")
    df = make_df(
        spark, "device_events", [close_event(datetime(2024, 1, 1))]
    ).withColumn("event_time", tz_timestamp)
    assert collect_sorted(conform_to_schema(df, "device_events"), "event_time") == [
        (datetime(2024, 3, 10, 2, 30),)
    ]


def test_reads_tables_from_catalog(spark, messy):
    Lab.open(spark, messy).tenants.createOrReplaceGlobalTempView("tenants")
    catalog_df = plans.active_tenants(spark, Lab.in_catalog(spark, "global_temp"))
    assert collect_sorted(catalog_df) == collect_sorted(
        plans.active_tenants(spark, messy)
    )


def test_for_tenant_matches_full_result_filtered_by_tenant(spark, messy):
    lab = Lab.open(spark, messy)
    tenant_rows = collect_sorted(
        plans.monthly_hours(spark, lab.for_tenant(HOST.upper()))
    )
    assert tenant_rows and tenant_rows == collect_sorted(
        plans.monthly_hours(spark, lab).where(F.col("fqdn") == HOST)
    )


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    chars = ["a", ",", '"', "\r", "\n", " ", "\\", "#", "品", "\0", "\uffff"]
    texts = [
        None,
        *(
            "".join(combo)
            for length in range(4)
            for combo in product(chars, repeat=length)
        ),
    ]
    rows = [(text, datetime(2024, 3, 10, 2, 30, 0, 1), text) for text in texts]
    schema = "first string, time timestamp_ntz, last string"
    write_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/out")
    assert collect_sorted(
        read_written_csv(spark, f"{tmp_path}/out", schema)
    ) == sort_rows(rows)


def test_csv_without_schema_is_read_as_strings(spark, tmp_path):
    (tmp_path / "extract.csv").write_text("serial,count\n007,\n")
    assert collect_sorted(
        read_csv_extract(spark, str(tmp_path)), "serial", "count"
    ) == [("007", None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_csv_extract_supports_any_line_ending(spark, tmp_path, line_end):
    (tmp_path / "extract.csv").write_bytes(
        line_end.join(["a,b", '"two', 'lines",2', "x,3", ""]).encode()
    )
    assert collect_sorted(read_csv_extract(spark, str(tmp_path)), "a", "b") == [
        ("two\nlines", "2"),
        ("x", "3"),
    ]
    assert collect_sorted(
        read_csv_extract(spark, str(tmp_path), "a string, b int"), "b"
    ) == [(2,), (3,)]
