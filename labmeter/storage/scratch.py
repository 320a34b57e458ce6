"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path below the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Results are lazy and may be read at any time, so nothing here is deleted. All of an application's
    paths lie below ``labmeter-<application id>``, which can be expired once it has ended.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/labmeter-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to scratch storage as Parquet and reading it back.

    This truncates the lineage, enables column pruning and gives the optimizer accurate size statistics,
    so the result is broadcast only if it is small. ``spark`` is the session used to read it back.
    """
    return write_and_reload(df, new_scratch_path(df.sparkSession, "step"), spark)


def write_and_reload(
    df: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per tenant) as a local relation, so the optimizer knows its size."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="labmeter-"))
    return sc.getCheckpointDir()
