"""Tests for row-level functions against hand-computed expected values. Malformed inputs are synthetic."""

import json
import tracemalloc
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, from_json

from dealmill.functions import cells, dates, free_json, offers, strict_json, text


@pytest.fixture
def check(spark):
    """Return a helper asserting that a single-column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"given {data_type}"
        )
        assert (
            dict(input_df.select("given", column_fn(F.col("given"))).collect()) == cases
        )

    return assert_cases


def test_parse_date_text_converts_to_utc_and_truncates_to_seconds(check):
    check(
        dates.parse_date_text,
        {
            "2024-03-01T23:30:00.999-05:00": datetime(2024, 3, 2, 4, 30),
            "2025-01-01 00:10+05:30": datetime(2024, 12, 31, 18, 40),
            "2025-01-01T00:00:59.9999999999Z": datetime(2025, 1, 1, 0, 0, 59),
            "2025-01-01T00:00:00-00:30": datetime(2025, 1, 1, 0, 30),
            "2025-01-02T00:00:00+23:59": datetime(2025, 1, 1, 0, 1),
            "1969-12-31T23:59:59.5": datetime(1969, 12, 31, 23, 59, 59),
            "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
            "2024-02-29": datetime(2024, 2, 29),
        },
    )


def test_parse_date_text_returns_null_for_invalid_input(check):
    out_of_range = [
        "2025-02-29",
        "2025-13-01",
        "2025-04-31",
        "2025-01-01T24:00",
        "2025-01-01T10:00:60",
        dates.ZERO_DATE,
    ]
    malformed = [
        "2025-1-1",
        "2025-01-01Z",
        "2025-01-01T10",
        "2025-01-01T10:00+0100",
        " 2025-01-01",
        "2025-01-01\n",
    ]
    check(
        dates.parse_date_text,
        dict.fromkeys(
            [*out_of_range, *malformed, "05:00:00", "today", "٢٠٢٥-٠١-٠١", "", None]
        ),
    )


def test_timestamp_conversions_ignore_session_timezone_dst_gap(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 5, 7, 900)
    check(
        dates.database_date_text,
        {dst_gap_time: "2025-03-09 02:05:07", None: "0000-00-00 00:00:00"},
        "timestamp_ntz",
    )
    expected_micros = {
        dst_gap_time: 1_741_485_907_000_900,
        datetime(1969, 12, 31): -86_400_000_000,
    }
    check(dates.epoch_micros, expected_micros, "timestamp_ntz")
    check(
        cells.time_cell,
        {
            dst_gap_time: "3/9/2025, 2:05:07 AM",
            datetime(2025, 12, 31): "12/31/2025, 12:00:00 AM",
            datetime(2025, 1, 1, 12): "1/1/2025, 12:00:00 PM",
            None: "N/A",
        },
        "timestamp_ntz",
    )


def test_time_literal_converts_aware_datetime_to_utc(spark):
    aware_datetime = datetime(2025, 7, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.time_literal(aware_datetime)).first()[
        0
    ] == datetime(2025, 7, 1)


def test_parse_strict_accepts_only_valid_json_of_expected_shape(check):
    trailing_content = [
        '[{"a":1}] x',
        '[{"a":1}]]',
        '[{"a":1}],[]',
        '[{"a":1}],"k":1',
        '[{"a":1}],"whole":true}',
        "[] []",
    ]
    nonstandard_json = [
        '[{"a":1},]',
        "[{'a':1}]",
        '[{"b":NaN}]',
        '[{"b":01}]',
        '[{"b":"\t"}]',
        '[{"b":"\\x"}]',
        "[/**/]",
    ]
    check(
        lambda col: strict_json.parse_strict(col, "array<struct<a:int>>")["a"],
        {
            ' [{"a":1}, null, {"A":2}, {"a":"wrong type"}]\n': [1, None, None, None],
            "[]": [],
            **dict.fromkeys(
                [
                    *trailing_content,
                    *nonstandard_json,
                    '[{"a":1}',
                    '{"a":1}',
                    "null",
                    "",
                    None,
                ]
            ),
        },
    )


def test_parses_photo_path_arrays(check):
    large_array = '["' + "p" * 200_000 + '"' + ',"q"' * 20_000 + "]"
    check(lambda col: array_size(strict_json.string_array(col)), {large_array: 20_001})
    check(
        strict_json.string_array,
        {'["a","b\\"c"]': ["a", 'b"c'], "[]": [], '["a",1]': None, '["a",null]': None},
    )
    check(
        strict_json.leading_string,
        {'["a",1]': "a", '[1,"a"]': None, '["a"': None, "a.jpg": None, "[]": None},
    )


def test_indented_json_preserves_key_order_and_number_format(check):
    check(
        free_json.indented,
        {
            '{"b":1,"a":[1.25,{}],"b":[]}': '{\n  "b": [],\n  "a": [\n    1.25,\n    {}\n  ]\n}',
            "[123456789012345678901234567890, 0.0000001]": "[\n  123456789012345678901234567890,\n  0.0000001\n]",
            ' "\\u00e9\\/\\u000a\\u001f\\ud83c" ': '"é/\\n\\u001f\\ud83c"',
            "null": "null",
            "0": "0",
            '""': '""',
            **dict.fromkeys(
                [
                    "12 volts",
                    "true story",
                    '{"a":1} x',
                    "[1,]",
                    "NaN",
                    "-Infinity",
                    "{'a':1}",
                    "",
                    None,
                ]
            ),
        },
    )


def test_deeply_nested_json_does_not_fail_the_job(check):
    check(
        lambda col: free_json.indented(col).isNotNull(),
        {"[" * 1_200 + "]" * 1_200: True, "[" * 90_000: False},
    )


def test_json_of_any_depth_is_recognized(check):
    nested_json = "[" * 20_000 + "]" * 20_000
    check(
        free_json.is_json,
        {
            nested_json: True,
            '{"a":' * 50_000 + "1" + "}" * 50_000: True,
            nested_json + "]": False,
            None: False,
        },
    )
    check(free_json.indented, {nested_json: nested_json})


def test_iterative_parser_matches_json_loads():
    def try_parse(parse_fn, *args):
        try:
            return [parse_fn(*args)]
        except ValueError:
            return []

    # Synthetic corruption: substitute each replacement for each character of valid JSON, one at a time.
    valid_json = ' {"a" : [1, {}, [ ], "x"], "b":{"c":null,"c":-2.5}} '
    for body in (
        valid_json[:i] + replacement + valid_json[i + 1 :]
        for i in range(len(valid_json))
        for replacement in ["", *'[]{}",:1 ']
    ):
        assert try_parse(
            free_json._load_iteratively, body, json.JSONDecoder()
        ) == try_parse(json.loads, body)


def test_json_udf_limits_arrow_batch_size_and_decodes_strings_lazily(spark):
    max_batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(max_batch_bytes_key)
    length_udf = free_json._make_json_udf(len, "int")
    assert int(spark.conf.get(max_batch_bytes_key).removesuffix("b")) <= 8 << 20

    batch = pa.array(["x" * 50_000 + "\N{PACKAGE}"] * 100 + [None])
    tracemalloc.start()
    try:
        lengths, (_, peak_bytes) = (
            length_udf.func(batch),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert lengths.to_pylist() == [50_001] * 100 + [None]
    assert peak_bytes < batch.nbytes / 10


def test_object_members_returns_key_value_pairs(check):
    json_text = '{"s":"a\\"b","n":1.50,"o":{"z": 1, "a": [true]},"s":"é","none":null}'
    expected_members = [
        ("s", "é"),
        ("n", "1.50"),
        ("o", '{"z":1,"a":[true]}'),
        ("none", None),
    ]
    check(
        free_json.object_members,
        {json_text: expected_members, "{}": [], "[1]": None, "{": None},
    )


def test_column_limits_count_code_points_or_bytes(check):
    check(
        lambda col: text.fits_column_type(col, "varchar(2)"),
        {"🎁🎁": True, "ab ": False, None: True},
    )
    check(
        lambda col: text.fits_column_type(col, "text"),
        {"é" * 32_767 + "e": True, "é" * 32_768: False},
    )
    check(
        lambda col: text.fits_column_type(col, "decimal(3,1)"),
        {"12.5": True, "123.5": False, "twelve": False, None: True},
    )


def test_tokenizes_words_and_strips_html(check):
    check(
        text.words,
        {
            "Crème-K9, 軽量 🎁 crème": ["crème", "k9", "軽量", "crème"],
            " -- ": [],
            None: [],
        },
    )
    check(text.plain_text, {"<ul><li>a &amp;lt; b<li><i>3 < 4": "\n\na &lt; b\n 3 < 4"})


def test_attribute_value_uses_first_exact_key_match(check):
    def get_color(col):
        return offers.attribute_value(
            from_json(col, "array<struct<key:string,value:string>>"), "Color"
        )

    check(
        get_color,
        {
            '[null,{"key":"Color","value":"Red"},{"key":"Color","value":"Blue"}]': "Red",
            '[{"key":"Color","value":""},{"key":"Color","value":"Red"}]': None,
            '[{"key":"color","value":"Red"}]': None,
            "[]": None,
            None: None,
        },
    )


def test_cells_format_values_and_escape_html(check):
    check(
        cells.price_cell,
        {Decimal(1234): "$1234.00", Decimal(0): "$0.00", None: "N/A"},
        "decimal(10,0)",
    )
    check(
        cells.text_cell,
        {
            '<a> &amp; "b"': "&lt;a&gt; &amp;amp; &quot;b&quot;",
            " ": " ",
            "": "N/A",
            None: "N/A",
        },
    )
    check(
        cells.image_cell,
        {
            '["a\\"b"]': '<img src="a&quot;b" alt="Deal Image">',
            "[]": "No Image",
            None: "No Image",
        },
    )
    check(
        cells.link_cell,
        {"u?a&b": '<a href="u?a&amp;b" target="_blank">View offer</a>', "": "N/A"},
    )
