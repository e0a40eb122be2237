"""Test column expressions on inputs where they differ from Spark's default behavior."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions import casts, dates, images, text
from tests.awkward_tables import DST_GAP_TIMESTAMP
from tests.support import make_df, settings


def assert_maps(spark, column_fn, cases, input_type="string"):
    df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
    actual = df.select(column_fn("value")).toArrow().column(0).to_pylist()
    assert dict(zip(cases, actual)) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_casts_accept_only_in_range_ascii_integers(spark, ansi):
    invalid_inputs = [
        "",
        " ",
        "+",
        "1.0",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "١",
        "0x1",
        "2147483648",
        None,
    ]
    cases = {" 12 ": 12, "+007": 7, "-2147483648": -(2**31), "0" * 40 + "5": 5}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, casts.to_int, cases | dict.fromkeys(invalid_inputs))
        assert_maps(
            spark, casts.to_bigint, {str(2**63 - 1): 2**63 - 1, str(2**63): None}
        )


def test_to_date_requires_valid_date_with_four_digit_year(spark):
    invalid_inputs = [
        "1999",
        "1999-03",
        "1999-03-04 junk",
        "04-03-1999",
        "1900-02-29",
        "0000-01-01",
        "",
    ]
    cases = {" 2024-2-29 ": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    assert_maps(spark, casts.to_date, cases | dict.fromkeys(invalid_inputs))


def test_table_name_is_derived_from_file_name(spark):
    cases = {
        "D:\\in\\2024 sales-Q1.v2.csv": "_2024_sales_Q1_v2",
        "/data.d/Orders": "Orders",
        "é😀\n.csv": "___",
        "/in/": "",
    }
    assert_maps(spark, text.table_name_from_path, cases)


def test_split_items_trims_only_spaces(spark):
    assert_maps(
        spark, text.split_items, {"a, ,\tb ": ["a", "", "\tb"], "": [""], None: None}
    )
    assert_maps(
        spark, lambda column: text.split_items(column, "|"), {"a|b,c": ["a", "b,c"]}
    )
    assert_maps(spark, text.item_count, {"": 0, " ": 1, ",": 2, None: None})


def test_fit_width_trims_and_pads_spaces_without_truncating_content(spark):
    assert_maps(
        spark,
        lambda v: text.fit_width(v, 2),
        {"a   ": "a ", "😀😀": "😀😀", "abc": "abc"},
    )
    assert_maps(
        spark, lambda v: text.fit_width(v, 2, padded=True), {"": "  ", None: None}
    )


def test_row_image_is_compact_json_and_preserves_nulls(spark):
    def build_row_image(column):
        return images.to_row_image(
            F.struct(column, F.lit(None).cast("string").alias("age"))
        )

    assert_maps(spark, build_row_image, {'é"\n': '{"value":"é\\"\\n","age":null}'})


def test_parse_row_image_accepts_only_json_objects(spark):
    # The malformed inputs are synthetic test data.
    invalid_inputs = [
        "",
        "null",
        "7",
        '[{"a":"1"}]',
        '{"a":"1"} x',
        '{"a":"1"},{}',
        "{'a':'1'}",
        '{"a"',
    ]
    invalid_inputs += ['{"a":"1"}] junk', '{"a":"1"},{}] junk', '{"a":"1"},null]']
    cases = {
        ' {"b":[], "a":"\\u00e9"} ': {"a": "é"},
        "{}": {"a": None},
    } | dict.fromkeys(invalid_inputs)
    assert_maps(
        spark,
        lambda v: images.parse_row_image(v, StructType.fromDDL("a string")),
        cases,
    )


def test_hour_start_handles_dst_gap(spark):
    assert_maps(
        spark,
        dates.hour_start,
        {DST_GAP_TIMESTAMP: datetime(2025, 3, 30, 2)},
        "timestamp_ntz",
    )
