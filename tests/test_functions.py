"""Tests for scalar SQL expressions, each evaluated by Spark on a list of inputs."""

import csv
import hashlib
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.rows import at
from touchline.functions import casts, csv_text, dates, seasons
from touchline.functions.columns import literal
from touchline.functions.keys import surrogate_key
from touchline.functions.results import match_points, result_label
from touchline.session import create_small_df


def evaluate(spark, expression: str, values, data_type: str = "string") -> dict:
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return dict(
        zip(values, df.selectExpr(expression).toArrow()[0].to_pylist(), strict=True)
    )


def assert_maps(
    spark, expression: str, expected: dict, data_type: str = "string"
) -> None:
    assert evaluate(spark, expression, list(expected), data_type) == expected


def test_parses_day_first_dates_with_two_or_four_digit_years(spark):
    expected = {
        "17/08/2024": date(2024, 8, 17),
        "17/08/24": date(2024, 8, 17),
        "03/04/2025": date(2025, 4, 3),
        " 5/1/2021\t": date(2021, 1, 5),
        "29/02/00": date(2000, 2, 29),
        "15/08/68": date(2068, 8, 15),
        "15/08/69": date(1969, 8, 15),
    }
    assert_maps(spark, dates.parse_match_date("x"), expected)


def test_invalid_dates_parse_to_null(spark):
    invalid_dates = [
        None,
        "",
        "TBC",
        "31/02/2025",
        "10/25/2025",
        "2025-04-03",
        "7/9/202",
        "1/1/0000",
        "١/١/٢٠٢٥",
    ]
    assert_maps(spark, dates.parse_match_date("x"), dict.fromkeys(invalid_dates))


def test_load_times_are_bucketed_in_utc(spark):
    expected_dates = {
        at(0): date(2026, 12, 1),
        at(0.99): date(2026, 12, 1),
        at(-21000.5): date(1969, 6, 2),
    }
    assert_maps(spark, dates.utc_date("x"), expected_dates, "timestamp")
    expected_seconds = {at(1): 86400, at(-0.5 / 86400): -1}
    assert_maps(
        spark,
        dates.seconds_between(dates.timestamp_literal(at(0)), "x"),
        expected_seconds,
        "timestamp",
    )


def test_season_code_requires_two_consecutive_years(spark):
    invalid_codes = ["9999", "2626", "262", "abcd", " 2627", "2627\n", "", None]
    expected = {
        "2627": True,
        "0102": True,
        "9900": True,
        **dict.fromkeys(invalid_codes, False),
    }
    assert_maps(spark, seasons.is_valid_season("x"), expected)


def test_season_runs_from_july_to_june_inclusive(spark):
    expected = {
        date(2026, 6, 30): False,
        date(2026, 7, 1): True,
        date(2027, 6, 30): True,
        date(2027, 7, 1): False,
        None: False,
    }
    assert_maps(spark, seasons.JULY_TO_JUNE.contains("'2627'", "x"), expected, "date")
    extended_window = seasons.SeasonWindow(closes=(8, 31))
    assert_maps(
        spark,
        extended_window.contains("'1920'", "x"),
        {date(2020, 7, 26): True},
        "date",
    )


def test_season_attributes_do_not_validate_season_code(spark):
    assert_maps(
        spark,
        seasons.season_label("x"),
        {"2425": "2024/25", "9999": "2099/99", "7": "207/"},
    )
    assert_maps(
        spark,
        seasons.season_start_year("x"),
        {"2425": 2024, "0102": 2001, "+102": None, "7": None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_accept_only_feed_number_formats(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    integers = {"3": 3, " +03\t": 3, "-1": -1, "2147483647": 2147483647, None: None}
    invalid_values = ["3.0", "", " ", "-", "1e1", "2147483648", "\x011", "٣", "1L"]
    assert_maps(
        spark, casts.tolerant_int("x"), integers | dict.fromkeys(invalid_values)
    )
    assert_maps(spark, casts.strict_int("x"), integers)
    with pytest.raises(PySparkException, match=r"x is not an integer: 3\.0"):
        evaluate(spark, casts.strict_int("x"), ["3.0"])

    decimals = {
        "2.5": 2.5,
        " 3.6e0 ": 3.6,
        ".5": 0.5,
        "2.": 2.0,
        "-1": -1.0,
        "9e99": 9e99,
    }
    invalid_values = ["2,10", "NaN", "Infinity", "1e999", "1d", "0x1p1", ".", ""]
    assert_maps(
        spark, casts.tolerant_double("x"), decimals | dict.fromkeys(invalid_values)
    )


def test_clean_text_trims_only_leading_and_trailing_spaces(spark):
    assert_maps(
        spark,
        casts.clean_text("x"),
        {" A  B ": "A  B", "A\t": "A\t", "  ": None, None: None},
    )


def test_surrogate_key_is_md5_hash_sensitive_to_null_position(spark):
    digest = hashlib.md5("2026-08-01-Ёлка".encode()).hexdigest()
    assert_maps(spark, surrogate_key("DATE '2026-08-01'", "x"), {"Ёлка": digest})
    assert_maps(
        spark,
        f"{surrogate_key('x', 'NULL')} = {surrogate_key('NULL', 'x')}",
        {"Ash": False},
    )


def test_unknown_result_code_counts_as_loss(spark):
    expected = {"H": "W", "D": "D", "A": "L", "h": "L", "H ": "L", None: "L"}
    assert_maps(spark, result_label(match_points("x", "H")), expected)


def test_literal_escapes_special_characters(spark):
    text = "it's a \\ \"test\" \\' ${x}\n"
    assert_maps(spark, f"x = {literal(text)}", {text: True})


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trips_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    expected = dict(zip(buffer.getvalue().splitlines(), rows, strict=True))
    assert_maps(spark, csv_text.csv_fields("x"), expected)
