"""Edge case tests for column functions. All malformed inputs are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from docktide.functions import clock, flow, geo, parsing
from tests.support import create_df


def evaluate(spark, column_fn, data_type, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, data_type, cases):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, data_type, cases), strict=True))
        == cases
    )


def test_hour_bucket_preserves_hour_skipped_by_dst(spark):
    cases = {
        datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2),
        datetime(2025, 11, 2, 1, 59, 59, 999_999): datetime(2025, 11, 2, 1),
        datetime(1969, 12, 31, 23, 1): datetime(1969, 12, 31, 23),
        None: None,
    }
    check(spark, clock.hour_bucket, "timestamp_ntz", cases)


def test_wall_clock_arithmetic_ignores_dst_transition(spark):
    before = datetime(2025, 3, 9, 1, 30)
    after = datetime(2025, 3, 9, 3, 30)
    check(
        spark,
        lambda ts: clock.shift_timestamp(ts, hours=2),
        "timestamp_ntz",
        {before: after},
    )
    check(
        spark,
        lambda ts: clock.seconds_between(clock.timestamp_ntz_lit(before), ts),
        "timestamp_ntz",
        {after: 7200},
    )


def test_weekend_days_matches_brute_force_count(spark):
    start_dates = [date(2025, 1, day) for day in range(1, 8)]
    periods = [
        [start + timedelta(n) for n in range(length)]
        for start in start_dates
        for length in range(1, 17)
    ]
    actual = evaluate(
        spark,
        lambda days: clock.weekend_days(days[0], F.array_max(days)),
        "array<date>",
        periods,
    )
    assert actual == [sum(day.weekday() >= 5 for day in period) for period in periods]


def test_archetype_thresholds_are_inclusive(spark):
    cases = {
        -50: flow.SOURCE,
        -49: flow.SELF_BALANCING,
        49: flow.SELF_BALANCING,
        50: flow.SINK,
    }
    check(spark, flow.archetype, "long", cases)


def test_null_and_negative_precipitation_are_classified_as_heavy_rain(spark):
    readings = {
        flow.DRY: ["0"],
        flow.LIGHT_RAIN: ["0.01", "2.5"],
        flow.HEAVY_RAIN: ["2.51", "-1"],
    }
    cases = {Decimal(mm): label for label, values in readings.items() for mm in values}
    check(
        spark, flow.weather_condition, "decimal(5,2)", {**cases, None: flow.HEAVY_RAIN}
    )


def test_risk_thresholds_are_inclusive(spark):
    cases = {
        -10.0: flow.CRITICAL_DRAIN,
        -9.99: flow.STABLE,
        None: flow.STABLE,
        10.0: flow.CRITICAL_OVERFLOW,
    }
    check(spark, flow.risk_category, "double", cases)


def test_parse_integer_accepts_only_plain_integers(spark):
    valid_cases = {" +7.0 ": 7, "-007": -7, "2147483647": 2**31 - 1}
    invalid_cases = dict.fromkeys(
        ["2147483648", "7.00", "7.", "1e3", "12 min", "7\t", "7\x85", "٧", ""]
    )
    check(
        spark,
        lambda text: parsing.parse_integer(text, IntegerType()),
        "string",
        valid_cases | invalid_cases,
    )


def test_rounded_number_rounds_half_up_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "1.005": Decimal("1.01"),
        " -1.005": Decimal("-1.01"),
        "1e1": Decimal(10),
        ".5": Decimal("0.5"),
    }
    invalid_cases = dict.fromkeys(["999.995", "NaN", "Infinity", "M", "1d"])
    check(
        spark,
        lambda text: parsing.rounded_number(text, DecimalType(5, 2)),
        "string",
        valid_cases | invalid_cases,
    )


def test_ledger_time_parses_only_valid_timestamps_in_supported_formats(spark):
    valid_cases = {
        "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        " 6/1/2025 8:05:09 ": datetime(2025, 6, 1, 8, 5, 9),
        "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
    }
    out_of_range = [
        "02/29/2025 10:00",
        "13/1/2025 1:00",
        "2025-01-01 24:00",
        "2025-01-01 10:00:60",
        "0000-01-01 10:00",
    ]
    unsupported_formats = [
        "2025-6-1 08:05",
        "2025-06-01 8:05",
        "2025-06-01T08:05",
        "2025-06-01",
        "2025-06-01 08:05:09.5",
    ]
    check(
        spark,
        parsing.ledger_time,
        "string",
        valid_cases | dict.fromkeys(out_of_range + unsupported_formats),
    )


def test_split_csv_record_handles_quoted_empty_and_long_fields(spark):
    cases = {
        'a,"b,""c""",,"", d ,': ["a", 'b,"c"', None, None, " d ", None],
        ",x,": [None, "x", None],
        '"' + 'say ""hi"", ' * 20_000 + '",z': ['say "hi", ' * 20_000, "z"],
    }
    check(
        spark,
        lambda line: F.transform(parsing.split_csv_record(line), parsing.cell_text),
        "string",
        cases,
    )


def test_csv_records_split_on_unquoted_line_breaks(spark):
    cases = {
        'a,b\r\n\r\n1,"two\nlines"\n,5" of snow\n3,4': [
            "a,b",
            '1,"two\nlines"',
            ',5" of snow',
            "3,4",
        ]
    }
    check(spark, parsing.csv_records, "string", cases)


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ((10, 20), (10, 20), 0),
        ((0, 0), (1, 0), 111_195),
        ((0, 179.9995), (0, -179.9995), 111),
        ((90, 0), (90, 120), 0),
        ((10, 20), (-10, -160), 20_015_087),
        ((None, 0), (0, 0), None),
    ],
)
def test_great_circle_distance(spark, a, b, expected):
    points = [geo.point(F.lit(lat), F.lit(lon)) for lat, lon in (a, b)]
    assert spark.range(1).select(geo.distance_m(*points)).first()[0] == expected
