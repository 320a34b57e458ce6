from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from labmeter.storage.scratch import materialize, new_scratch_path
from labmeter.storage.tables import AppendTable, KeyedTable
from tests.compare import explain_plan, collect_sorted

SCHEMA = "key string, value int"


def fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "step").startswith(
        "hdfs:///shared/labmeter-app-1/step-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_session("k8s://cluster.example", {}), "step")


def test_materialized_rows_are_computed_once(spark):
    materialized_df = materialize(
        spark.range(5).select(F.current_timestamp().alias("now"))
    )
    assert collect_sorted(materialized_df) == collect_sorted(materialized_df)


def test_append_once_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert collect_sorted(table.read()) == []
    for label, value in [("batch-0", 1), ("batch-1", 2), ("batch-1", 3)]:
        committed_df = table.append_once(
            spark.createDataFrame([("a", value)], SCHEMA), label
        )
    assert (
        collect_sorted(committed_df) == collect_sorted(table.read_last()) == [("a", 2)]
    )
    assert collect_sorted(table.read()) == [("a", 1), ("a", 2)]


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3),
        {},
    )
    for change in [
        {"a": 1, "b": 1},
        {"a": 2},
        {"b": None, "c": 3},
        {"d": None},
        {"b": 5},
        {"a": None},
    ]:
        table.upsert(
            spark.createDataFrame(list(change.items()), SCHEMA),
            delete_where=F.isnull("value"),
        )
        expected = {key: value for key, value in (expected | change).items() if value}
        assert dict(collect_sorted(table.read())) == expected
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(spark.createDataFrame([("a", 1)], SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "if(id = 7, raise_error('stop'), 1) AS value"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.upsert(failing_df)
    assert collect_sorted(table.read()) == [("a", 1)]
    table.upsert(spark.createDataFrame([("a", 2)], SCHEMA))
    assert collect_sorted(table.read()) == [("a", 2)]


def test_upsert_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        part=F.left("key", F.lit(1)),
        compact_after=2,
    )
    table.upsert(
        spark.createDataFrame([("a1", 0), ("a2", 0), ("b1", 0), (None, 0)], SCHEMA)
    )
    (unaffected_file,) = tmp_path.glob("*/_part=pb/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    # Deliberately corrupt the file with dummy content so that any read of it fails.
    unaffected_file.write_text("not Parquet")

    for value in (1, 2, 3):
        updates_df = spark.createDataFrame([("a1", value), (None, value)], SCHEMA)
        table.upsert(updates_df)
        assert collect_sorted(table.look_up(updates_df)) == [
            ("a1", value),
            (None, value),
        ]
    assert {partition.name for partition in tmp_path.glob("*-snapshot-*/_part=*")} == {
        "_part=pa",
        "_part=p",
    }

    unaffected_file.write_bytes(original_bytes)
    assert collect_sorted(table.read()) == [("a1", 3), ("a2", 0), ("b1", 0), (None, 3)]


def test_look_up_filters_by_key_before_deduplicating(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    table.upsert(df)
    table.upsert(df)
    plan = explain_plan(table.look_up(df))
    assert plan.rindex("Window") < plan.index("LeftSemi")
