from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from labmeter import Period
from labmeter.functions import clock, csv, numbers, text
from labmeter.functions.replies import parse_acknowledgement


def assert_expression_results(spark, expression, data_type: str, cases: dict) -> None:
    """Assert that ``expression`` maps each key of ``cases``, passed as column ``x``, to its value."""
    df = spark.createDataFrame([(value,) for value in cases], f"x {data_type}")
    assert (
        dict(zip(cases, [row[0] for row in df.select(expression).collect()])) == cases
    )


def test_partial_minutes_round_up_to_whole_tokens(spark):
    cases = {
        0: 0,
        1: 1,
        60_000_000: 1,
        60_001_000: 2,
        -1: 0,
        -60_000_001: -1,
        None: None,
    }
    assert_expression_results(spark, numbers.minutes_to_tokens("x"), "long", cases)


def test_seconds_truncate_and_hours_round_half_away_from_zero(spark):
    assert_expression_results(
        spark, numbers.whole_seconds("x"), "long", {1999: 1, -1999: -1}
    )
    assert_expression_results(
        spark,
        numbers.rounded_hours("x"),
        "long",
        {1799: 0, 1800: 1, 9000: 3, -1800: -1, None: None},
    )


def test_round_to_second_rounds_half_up(spark):
    cases = {
        datetime(2024, 1, 31, 23, 59, 59, 500_000): datetime(2024, 2, 1),
        datetime(2024, 1, 31, 23, 59, 59, 499_999): datetime(2024, 1, 31, 23, 59, 59),
        datetime(1969, 12, 31, 23, 59, 58, 500_000): datetime(1969, 12, 31, 23, 59, 59),
        # This wall-clock time does not exist in the Spark session time zone (DST gap).
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2, 30),
    }
    assert_expression_results(spark, clock.round_to_second("x"), "timestamp_ntz", cases)


def test_local_time_follows_daylight_saving(spark):
    epoch_micros = clock.to_epoch_micros("x")
    zone = F.lit("US/Eastern")
    cases = {
        datetime(2024, 3, 10, 6, 59, 59): ["01", "Sunday"],
        datetime(2024, 3, 10, 7): ["03", "Sunday"],
        datetime(2024, 3, 10, 2, 30): ["21", "Saturday"],
        datetime(1969, 12, 31, 4): ["23", "Tuesday"],
    }
    local_fields = F.array(
        clock.local_hour(epoch_micros, zone), clock.local_weekday(epoch_micros, zone)
    )
    assert_expression_results(spark, local_fields, "timestamp_ntz", cases)


def test_time_windows_differ_at_boundaries(spark):
    period = Period(date(2024, 1, 1), date(2024, 1, 2))
    windows = [clock.half_open_window, clock.closed_window, clock.rounded_window]
    in_window = F.array(*[window("x", period) for window in windows])
    cases = {
        datetime(2023, 12, 31, 23, 59, 59, 500_000): [False, False, True],
        datetime(2024, 1, 1): [True, True, True],
        datetime(2024, 1, 1, 23, 59, 59, 500_000): [True, True, False],
        datetime(2024, 1, 2): [False, True, False],
    }
    assert_expression_results(spark, in_window, "timestamp_ntz", cases)


def test_trailing_window_covers_previous_24_hours(spark):
    now = datetime(2024, 1, 2, 6)
    cases = {
        datetime(2024, 1, 1, 5, 59): False,
        datetime(2024, 1, 1, 6): True,
        now: False,
    }
    assert_expression_results(
        spark, clock.in_trailing_window("x", now), "timestamp_ntz", cases
    )


def test_os_major_version_truncates_at_first_dot(spark):
    cases = {
        ("iOS", "10.3.1"): "iOS 10",
        ("iOS", "11"): "iOS 11",
        ("Wren.OS", "3.2"): "Wren",
        ("iOS", None): None,
    }
    assert_expression_results(
        spark,
        text.os_major_version("x.os", "x.version"),
        "struct<os: string, version: string>",
        cases,
    )


def test_role_and_group_lists_are_null_when_no_names_are_present(spark):
    lists = F.array(
        text.role_list("x"), text.wrapped_role_list("x"), text.group_list("x")
    )
    cases = {
        (None, "B", "a"): ["B,a", ";B;a;", "B;a"],
        ("",): ["", ";;", ""],
        (None,): [None] * 3,
        (): [None] * 3,
        None: [None] * 3,
    }
    assert_expression_results(spark, lists, "array<string>", cases)


def test_csv_fields_are_quoted_only_when_required(spark):
    unquoted_cases = {value: value for value in (" a ", "#a", "a\\b", "\t", "'")}
    cases = {
        None: "",
        "": '""',
        'a"b': '"a""b"',
        "x,y": '"x,y"',
        "a\rb": '"a\rb"',
        **unquoted_cases,
    }
    records = {raw: f"{field},1" for raw, field in cases.items()}
    assert_expression_results(spark, csv.csv_record(["x", F.lit(1)]), "string", records)


def test_records_split_into_fields(spark):
    long_text = 'a""' * 20_000
    cases = {
        "a, b,": ["a", " b", None],
        '"a,""b""","",c"d': ['a,"b"', None, 'c"d'],
        f'"{long_text}"': [long_text.replace('""', '"')],
        'a,"b': None,
        'a,"b""': None,
        '"a"b,c': None,
    }
    assert_expression_results(
        spark, F.transform(csv.split_record("x"), csv.unquoted), "string", cases
    )


def test_acknowledgement_requires_single_valid_json_object_with_true_result(spark):
    # Synthetic responses, most of them deliberately invalid.
    accepted = [
        '{"result":true}',
        ' {"a": [1, {"b": null}],\n "result" : true}\n',
        '{"result":true,"a":1,"a":2}',
    ]
    rejected = [
        None,
        "",
        "true",
        '{"result":false,"x":true}',
        '{"result":"true"}',
        '{"result":1}',
        '{"Result":true}',
        '{"data":{"result":true}}',
        '[{"result":true}]',
        "{'result':true}",
        '{"result":true,"a":NaN}',
        '{"result":true,}',
        '{"result":true',
        '{"result": true, "id"',
        '{"result":true} ok',
        '{"result":true}]',
        '{"result":true}}',
        '{"result":true},"a":1',
        '{"result":true},{"result":true}',
    ]
    cases = dict.fromkeys(accepted, True) | dict.fromkeys(rejected, False)
    assert_expression_results(spark, parse_acknowledgement("x"), "string", cases)
