"""Read and write UTF-8 CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labmeter.functions.csv import EXACT_TIME, write_options

_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
    "escape": '"',
    # The default is the NUL character, which would be dropped when adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    # Unquoted empty fields are parsed as this sentinel and then converted to null. With the default
    # (the empty string), quoted empty fields would also become null.
    "nullValue": "\uffffnull\uffff",
}


def write_csv(df: DataFrame, path: str, time_format: str = EXACT_TIME) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header row."""
    df.write.options(**write_options(time_format), header=True).csv(path)


def read_csv_extract(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    time_format: str = EXACT_TIME,
) -> DataFrame:
    """Read an external CSV extract with LF, CRLF or CR line endings.

    Nulls and empty strings remain distinct, and the file's line ending is normalized to LF in quoted fields.
    Without a schema, all columns are strings. With one, a mismatched header or malformed value fails the job.
    """
    return spark.read.options(**_READ_OPTIONS, timestampNTZFormat=time_format).csv(
        path, schema
    )


def read_written_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    time_format: str = EXACT_TIME,
) -> DataFrame:
    """Read CSV written by this library losslessly. Lines end in LF, so any CR is preserved as data."""
    return spark.read.options(
        **_READ_OPTIONS, lineSep="\n", timestampNTZFormat=time_format
    ).csv(path, schema)
