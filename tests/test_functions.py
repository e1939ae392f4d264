import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from cinelake.functions import clock, fields
from cinelake.functions.json_text import parse_object
from tests.support import apply_column_function, make_timestamp

CASES = {
    "markers": (
        fields.nullify,
        {
            "[]": None,
            "-": None,
            " -": None,
            "": None,
            "NaN": None,
            "- ": "- ",
            "X-Men": "X-Men",
        },
    ),
    "year": (
        fields.extract_release_year,
        {"05/02/2025 (GB": 2025, "123456": 1234, "soon": None},
    ),
    "title": (
        fields.strip_title_year,
        {
            "Alpha(2024)": "Alpha",
            "1917(2019)": "1917",
            "Beta (2020)": "Beta ",
            "(1999) Gamma": "(1999) Gamma",
            "Twice(2001)(2002)": "Twice(2001)",
            "Line(2001)\n": "Line(2001)\n",
        },
    ),
    "runtime": (
        fields.parse_runtime_hours,
        {
            "1h 36m": 1.6,
            "2h 6m": 2.1,
            " 1h\t49m ": 1.82,
            "2h": None,
            "18m": None,
            "1h36m": None,
        },
    ),
    "lenient runtime": (
        partial(fields.parse_runtime_hours, lenient=True),
        {"2h": 2.0, "18m": 0.3, "1H36M": 1.6, "95 min": 1.58, "95": None, "": None},
    ),
    "money": (
        fields.parse_money,
        {
            "$449,326,618.00": 449326618.0,
            " $0 ": 0.0,
            "N/A": None,
            "$1e3": None,
            "-$5": None,
        },
    ),
    "id": (
        fields.parse_id,
        {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, " 7": None},
    ),
    "genres": (
        fields.genre_labels,
        {"['Hài', 'Nhạc', 'Hài']": ["Hài", "Nhạc"], "['N/A', '', '-']": [], "[]": []},
    ),
    "time": (
        clock.parse_time,
        {
            "2025-03-09 02:30:00": make_timestamp(hours=2.5),
            "2025-02-30 10:00:00": None,
            "2025-03-09 24:00:00": None,
            "2025-03-09": None,
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_parsers_return_expected_values_and_preserve_nulls(spark, case):
    parser, expected = CASES[case]
    assert apply_column_function(spark, parser, [*expected, None]) == [
        *expected.values(),
        None,
    ]


def test_runtime_hours_are_rounded_to_two_decimals(spark):
    hours = apply_column_function(
        spark, fields.parse_runtime_hours, [f"1h {n}m" for n in range(1000)]
    )
    assert hours == [round(1 + n / 60, 2) for n in range(1000)]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    def derive_time_fields(timestamp):
        hour_later = clock.add_seconds(timestamp, clock.SECONDS_PER_HOUR)
        columns = (
            clock.snapshot_name(timestamp),
            clock.truncate_to_hour(timestamp),
            clock.truncate_to_second(timestamp),
        )
        return F.struct(
            *columns, hour_later, clock.seconds_between(timestamp, hour_later)
        )

    (row,) = apply_column_function(
        spark,
        derive_time_fields,
        [make_timestamp(hours=2.5, seconds=0.75)],
        "timestamp_ntz",
    )
    assert tuple(row) == (
        "json_data_20250309023000",
        make_timestamp(hours=2),
        make_timestamp(hours=2.5),
        make_timestamp(hours=3.5, seconds=0.75),
        3600.0,
    )


def test_parse_object_preserves_original_field_text(spark):
    json_like_text = 'says "id": 5, \\'
    expected = {
        '{"id": 12345678.0}': "12345678.0",
        '{"id" :\n 77.50}': "77.50",
        '{"id": 1e3}': "1e3",
        '{"id": NaN}': "NaN",
        '{"id": "\\u00e9"}': "é",
        '{"id": null}': None,
        '{"ID": 1, "other": {"id": 2}}': None,
        json.dumps({"id": json_like_text}): json_like_text,
    }
    parsed = apply_column_function(
        spark, lambda text: parse_object(text, ["id"]), expected
    )
    assert [row["id"] for row in parsed] == list(expected.values())


def test_parse_object_returns_null_unless_input_is_single_valid_object(spark):
    # Intentionally invalid inputs.
    texts = [
        None,
        "",
        "null",
        "5",
        '"id"',
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1} x',
        "{'id': 1}",
    ]
    texts += ['{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}', '{"id": 1}]}']
    texts += [
        '{"id": 01}',
        '{"id": 1,}',
        '{"id":1},{"_end":"x"}',
        '{"id":1},{"_end":""}]}',
    ]
    assert apply_column_function(
        spark, lambda text: parse_object(text, ["id"]), texts
    ) == [None] * len(texts)
