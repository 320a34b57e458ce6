"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
import shutil
from bisect import bisect_left
from collections import Counter
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from labmeter import Lab, learning, plans
from labmeter.operators.bounds import earliest_day_expr
from labmeter.operators.components import connected_components
from labmeter.operators.joins import join_aggregate, lookup_join, salted_join
from labmeter.operators.slicing import with_bucket_index
from labmeter.sql import load_statement
from labmeter.storage.scratch import materialize
from labmeter.views.automation import download_totals
from tests.builders import at, close_event, configured, download, make_df, settings_with
from tests.compare import assert_matches_sql, explain_plan, collect_sorted

# The tenant registry is numbered in a single task, and the heavy hitters use a fixed-size sketch.
_BOUNDED = {"active_tenants", "approx_heavy_hitters"}
# These queries are iterative, so most of their work does not appear in the returned plan.
_ITERATIVE = {
    "booking_delegation_rank",
    "device_sharing_clusters",
    "user_identity_clusters",
}
# Spark's default skew join settings, scaled down to a few thousand rows.
_SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize("name", sorted(set(plans.__all__) - _BOUNDED - _ITERATIVE))
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(spark, messy, name):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(getattr(plans, name)(spark, messy))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|EvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)", plan
    ), "a window without partitions"


def test_feed_export_uses_predicate_pushdown_and_column_pruning(spark, messy):
    nodes = explain_plan(plans.feed_export(spark, messy), "formatted").split("\n\n")
    event_scans = [node for node in nodes if "device_events.parquet" in node]
    assert event_scans
    for scan in event_scans:
        assert "EqualTo(event_type,HS_CLOSE)" in scan and "LessThan(event_time," in scan
        assert "event_data" not in scan


def make_lab_with_corrupt_partitions(spark, messy, folder, partition_glob: str) -> Lab:
    """Copy the lab with a partitioned audit log, corrupting partitions matching ``partition_glob`` so reads fail."""
    shutil.copytree(
        messy,
        folder,
        dirs_exist_ok=True,
        ignore=shutil.ignore_patterns("device_events*"),
    )
    events_df = Lab.open(spark, messy).device_events.withColumn(
        "event_date", F.to_date("event_time")
    )
    events_df.write.partitionBy("fqdn", "event_date").parquet(
        f"{folder}/device_events.parquet"
    )
    lab = Lab.open(spark, folder)
    lab.table("device_events")

    files = list(folder.glob(f"device_events.parquet/{partition_glob}/*.parquet"))
    assert files
    for file in files:
        # Deliberately corrupt the file with dummy content.
        file.write_text("not Parquet")
    return lab


def test_short_report_period_prunes_old_date_partitions(spark, messy, tmp_path):
    lab = make_lab_with_corrupt_partitions(
        spark, messy, tmp_path, "*/event_date=2023-*"
    )
    march_settings = settings_with(report_start=date(2024, 3, 1))
    for query in (
        plans.feed_export,
        plans.token_reservations,
        plans.monthly_hours,
        plans.last_opened,
    ):
        assert collect_sorted(query(spark, lab, march_settings)) == collect_sorted(
            query(spark, messy, march_settings)
        )


def test_initial_export_for_one_tenant_prunes_old_partitions_of_other_tenants(
    spark, messy, tmp_path
):
    lab = make_lab_with_corrupt_partitions(
        spark, messy, tmp_path, "fqdn=a.lab.example/event_date=2023-*"
    )
    assert_matches_sql(
        plans.multi_tenant_export(spark, lab),
        messy,
        load_statement("multi_tenant_export"),
    )


def test_export_backlog_and_churn_model_prune_old_date_partitions(
    spark, messy, tmp_path
):
    lab = make_lab_with_corrupt_partitions(
        spark, messy, tmp_path, "fqdn=a.lab.example/event_date=2023-*"
    )
    assert_matches_sql(
        plans.export_backlog(spark, lab), messy, load_statement("export_backlog")
    )
    settings = settings_with(run_date=date(2024, 5, 1))
    pruned_df, full_df = (
        learning.user_churn_model(spark, src, settings).drop("probability")
        for src in (lab, messy)
    )
    assert collect_sorted(full_df) and collect_sorted(pruned_df) == collect_sorted(
        full_df
    )


def test_earliest_day_expr_returns_per_key_minimum_for_many_keys(spark):
    df = spark.range(3_000).selectExpr(
        "string(id % 1500) AS key", "date_from_unix_date(int(id div 100)) AS day"
    )
    lower_bound = F.unix_date(earliest_day_expr(df, "key", "day"))
    actual = dict(
        collect_sorted(
            spark.range(1_501)
            .selectExpr("id", "string(id) AS key")
            .select("id", lower_bound)
        )
    )
    assert actual == {key: key // 100 for key in range(1_500)} | {1_500: None}


@pytest.mark.parametrize("report", [plans.monthly_hours, plans.role_monthly_hours])
def test_monthly_reports_do_not_shuffle_event_data_column(spark, messy, report):
    exchanges = [
        node
        for node in explain_plan(report(spark, messy), "formatted").split("\n\n")
        if ") Exchange" in node
    ]
    assert exchanges and not any("event_data" in node for node in exchanges)


def test_approx_export_size_does_not_shuffle_session_rows(spark, messy):
    nodes = explain_plan(plans.approx_export_size(spark, messy), "formatted").split(
        "\n\n"
    )
    assert not any("duration_hours" in node for node in nodes if ") Exchange" in node)


def test_highly_compressible_downloads_are_aggregated_across_partitions(spark):
    lines = [
        "tenant,project,executions,passed,failed,duration_millis",
        *(f"t{n},p,3,2,1,9" for n in range(20)),
    ]
    downloads_df = make_df(
        spark,
        "automation_downloads",
        [download(n, "\n".join(lines)) for n in range(200)],
    )
    partition_sizes = Counter(
        collect_sorted(download_totals(downloads_df).select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == 4_000 and max(partition_sizes.values()) < 1_000


def test_partition_size_stays_bounded_as_download_count_grows(spark):
    # A dummy project name pads each file to 100 kB.
    body = f"tenant,project,executions,passed,failed,duration_millis\nt,{'p' * 100_000},3,2,1,9"
    template_df = make_df(spark, "automation_downloads", [download(0, body)])
    for count in (150, 600):
        downloads_df = template_df.withColumn(
            "download_id", F.explode(F.sequence(F.lit(1), F.lit(count)))
        )
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            partition_sizes = Counter(
                collect_sorted(
                    download_totals(downloads_df).select(F.spark_partition_id())
                )
            )
        assert partition_sizes.total() == count and max(partition_sizes.values()) < 110


@pytest.mark.parametrize("step", [1, 3, 100])
def test_bucket_index_search_does_not_build_arrays_per_row(spark, step):
    keys = list(product([-(2**63), -17, -1, 0, 9, 10, 16, 2**63 - 1], repeat=2))
    bounds = keys[1::step]
    result_df = with_bucket_index(
        materialize(spark.createDataFrame(keys, "a bigint, b bigint")),
        ["a", "b"],
        bounds,
    )
    assert not re.search(r"\b(arrays_zip|split|array)\(", explain_plan(result_df))
    assert collect_sorted(result_df) == [
        (*key, bisect_left(bounds, key)) for key in keys
    ]


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    with configured(spark, _SMALL_CLUSTER_CONF):
        joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in explain_plan(joined_df)


@pytest.mark.parametrize(
    "query, lookups", [(plans.feed_sessions, 2), (plans.approx_duration_quantiles, 1)]
)
def test_dimension_lookups_split_hot_key_without_forced_skew_optimization(
    spark, messy, query, lookups
):
    df = make_df(spark, "device_events", [close_event(at(0))]).selectExpr(
        "*", "explode(sequence(1, 30000)) AS n"
    )
    key = F.expr("if(n % 2 = 0, 'hot', string(n))")
    skewed_df = df.repartition(8).withColumns(
        {"username": key, "handset_id": key, "duration_in_millis": F.col("n")}
    )
    with configured(spark, _SMALL_CLUSTER_CONF):
        result_df = query(
            spark, Lab.open(spark, messy).with_tables(device_events=skewed_df)
        )
        result_df.collect()
    assert explain_plan(result_df).count("skew=true") >= lookups


def test_salted_join_spreads_hot_key_without_adaptive_execution(spark):
    df = spark.range(9_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    )
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "-id AS value")
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = salted_join(df, lookup_df, ["key"], spread_by=["id"], how="left")
        assert collect_sorted(joined_df) == collect_sorted(
            df.join(lookup_df, "key", "left")
        )
        assert (
            max(
                size
                for _, size in collect_sorted(
                    joined_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 3_000
        )


@pytest.mark.parametrize("threshold, is_broadcast", [("10m", True), ("100", False)])
def test_lookup_join_broadcasts_only_within_threshold(spark, threshold, is_broadcast):
    df = spark.range(300).selectExpr("id % 3 AS key", "id")
    lookup_df = materialize(spark.range(2).selectExpr("id AS key", "-id AS value"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(df, lookup_df, ["key"], spread_by=["id"], how="left")
        plan = explain_plan(joined_df)
        assert ("BroadcastExchange" in plan, "_salt" in plan) == (
            is_broadcast,
            not is_broadcast,
        )
        assert collect_sorted(joined_df) == collect_sorted(
            df.join(lookup_df, "key", "left")
        )


def test_connected_components_handles_star_graphs_with_broadcast_disabled(spark):
    edges_df = spark.range(3, 3_000, numPartitions=4).selectExpr(
        "id AS a", "id % 3 AS b"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        component_sizes_df = (
            connected_components(edges_df)
            .groupBy("component", F.col("node") % 3)
            .count()
        )
        assert [size for _, _, size in collect_sorted(component_sizes_df)] == [
            1_000
        ] * 3
        assert component_sizes_df.select("component").distinct().count() == 3
