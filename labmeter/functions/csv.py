"""Column expressions for serializing and parsing CSV records.

Serializing a record in a column lets a job measure its output size before writing, and parsing
one in a column lets each file in a table have its own header.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike, as_column

# Timestamp formats for lossless output, reports and the feed, respectively.
EXACT_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"
REPORT_TIME = "yyyy-MM-dd HH:mm:ss.SSS"
FEED_TIME = "yyyy-MM-dd HH:mm:ss'+00'"

# Matches one quoted, unquoted or empty field. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'


def write_options(time_format: str) -> dict[str, str]:
    """Return the writer options for all CSV output in this library.

    Null is written as an empty field. Empty strings and values with a comma, quote or line break are
    quoted, with embedded quotes doubled. Nothing else is quoted, escaped or trimmed.
    """
    return {
        "escape": '"',
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # A leading comment character triggers quoting, so use a character that is always quoted anyway.
        "comment": '"',
        "lineSep": "\n",
        "timestampNTZFormat": time_format,
    }


def csv_record(columns: Iterable[ColumnLike], time_format: str = EXACT_TIME) -> Column:
    """Serialize the columns as the CSV writer would, without the trailing newline."""
    return F.to_csv(F.struct(*columns), write_options(time_format))


def record_bytes(record: ColumnLike) -> Column:
    """Return the size of a record in UTF-8 bytes, including the trailing newline."""
    return F.octet_length(record).cast("long") + 1


def split_record(line: ColumnLike) -> Column:
    """Split a single-line record into fields, preserving quotes. Return null if a quoted field is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(rf"\G({_FIELD}),"), 1)
    is_well_formed = terminated_line.rlike(rf"\A(?:{_FIELD},)++\z")
    # Fast path: most lines contain no quotes and can skip these regexes.
    return F.when(~as_column(line).contains('"'), F.split(line, ",")).when(
        is_well_formed, fields
    )


def unquoted(field: ColumnLike) -> Column:
    """Unquote a field from :func:`split_record`. Empty fields become null, whether quoted or not."""
    field = as_column(field)
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
