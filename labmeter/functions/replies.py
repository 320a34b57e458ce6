"""Parse the destination's response to an upload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike, is_true

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_acknowledgement(body: ColumnLike) -> Column:
    """Return whether the body is exactly one JSON object whose ``result`` is boolean true. Never null.

    Spark's JSON parser ignores anything after the first value. The body is therefore parsed twice,
    wrapped in an array and in an object, because no trailing text is valid in both contexts.
    """
    parsed_array = F.from_json(
        F.concat(F.lit("["), body, F.lit("]")),
        "array<struct<result: boolean>>",
        _STRICT_JSON,
    )
    parsed_object = F.from_json(
        F.concat(F.lit('{"reply":'), body, F.lit("}")),
        "reply struct<result: boolean>, _corrupt_record string",
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    expected_reply = F.struct(F.lit(True).alias("result"))
    expected_object = F.struct(
        expected_reply.alias("reply"),
        F.lit(None).cast("string").alias("_corrupt_record"),
    )
    return is_true(
        (parsed_array == F.array(expected_reply)) & (parsed_object == expected_object)
    )
