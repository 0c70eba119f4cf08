"""Tests for column expressions on typical and edge-case values."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from hoopmart.functions import dates, ids, numbers
from hoopmart.functions.cells import infer_narrowest_type
from hoopmart.operators.reshape import tag_side
from tests.compare import assert_rows
from tests.rows import NAN, make_df


def assert_maps(spark, column_fn, input_type, cases):
    df = make_df(spark, f"value {input_type}", [(value,) for value in cases])
    assert_rows(df.select("value", column_fn(F.col("value"))), cases.items())


def test_normalize_game_id_strips_leading_zeros_and_requires_ascii_digits(spark):
    long_id = "9" * 40
    valid = {"0022200001": "22200001", "10": "10", "000": "0", f"00{long_id}": long_id}
    invalid = dict.fromkeys(["TBD", "", " 1", "1\n", "-1", "1.0", "١٢", None])
    assert_maps(spark, ids.normalize_game_id, "string", valid | invalid)


def test_request_id_prepends_two_zeros_regardless_of_length(spark):
    cases = {"7": "007", "2221000060553": "002221000060553", None: None}
    assert_maps(spark, ids.request_id, "string", cases)


def test_season_from_code_drops_first_digit(spark):
    cases = {22022: 2022, 42020: 2020, 2: None, 205: 5, None: None}
    assert_maps(spark, ids.season_from_code, "bigint", cases)


def test_composite_key_is_null_if_any_part_is_null(spark):
    df = make_df(spark, "a string, b bigint", [("7", 1), ("7", None), (None, 1)])
    assert_rows(df.select(ids.composite_key(df.a, df.b)), [("7-1",), (None,), (None,)])


def test_clock_parses_to_minutes_or_null_if_malformed(spark):
    valid = {
        "36:30": 36.5,
        "24.000000:45": 24.75,
        "1:30:59": 1.5,
        "-3:00": -3.0,
        " 7:30 ": 7.5,
    }
    malformed = dict.fromkeys(
        ["34", "17:", ":30", "", "--:--", "1e1:00", "NaN:00", "1:2x", None]
    )
    assert_maps(spark, dates.clock_to_minutes, "string", valid | malformed)


def test_parse_game_date_uses_first_ten_characters(spark):
    valid = dict.fromkeys(["2023-04-09", "2023-04-09T00:00:00"], date(2023, 4, 9))
    invalid = dict.fromkeys(["2023-02-30", "2023-4-9", "2023", "0000-01-01", "", None])
    assert_maps(spark, dates.parse_game_date, "string", valid | invalid)


def test_timestamps_convert_to_utc_dates(spark):
    millis_cases = {
        1681084799999: date(2023, 4, 9),
        -1: date(1969, 12, 31),
        2**62: None,
        None: None,
    }
    assert_maps(spark, dates.date_from_millis, "bigint", millis_cases)
    end_of_day = datetime(2023, 4, 9, 23, 59, 59, 999999, tzinfo=UTC)
    assert_maps(spark, dates.utc_date, "timestamp", {end_of_day: date(2023, 4, 9)})


def test_numeric_parsers_accept_only_values_valid_for_target_type(spark):
    integers = {"12": 12, "-3": -3, "12.0": 12, "9007199254740993": 9007199254740993}
    integers |= {
        "1.2e1": 12,
        "-100E-2": -1,
        "0e-999": 0,
        "9.007199254740993e15": 9007199254740993,
    }
    invalid = dict.fromkeys(["12.5", "9" * 20, "NaN", "true", "", None])
    invalid |= dict.fromkeys(
        ["1.25e1", "1e19", "1e999", "1e-999999999", "1." + "0" * 30 + "1e1"]
    )
    assert_maps(spark, numbers.parse_bigint, "string", integers | invalid)
    doubles = {".475": 0.475, "-3": -3.0, "1.0E-4": 0.0001}
    invalid = dict.fromkeys(["NaN", "Infinity", "1e999", "1d", "—", "", None])
    assert_maps(spark, numbers.parse_double, "string", doubles | invalid)


def test_threshold_flag_is_inclusive_and_zero_for_null(spark):
    cases = {29.9: 0, 30.0: 1, None: 0}
    assert_maps(spark, lambda value: numbers.threshold_flag(value, 30), "double", cases)
    assert_maps(spark, numbers.nan_to_null, "double", {NAN: None, 1.5: 1.5})


def test_tag_side_requires_exact_home_marker(spark):
    cases = {
        "A vs. B": "hg",
        "A @ B": "ag",
        "A vs B": "ag",
        "A VS. B": "ag",
        "": "ag",
        None: None,
    }
    assert_maps(spark, tag_side, "string", cases)


def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = [
        ("bigint", ["1", None, "-20"]),
        ("double", ["1", ".5"]),
        ("double", ["9" * 20]),
        ("boolean", ["TRUE", "false"]),
        ("string", ["1", "true"]),
        ("string", [None]),
    ]
    cells = [(i, text) for i, (_, texts) in enumerate(cases) for text in texts]
    inferred_type = infer_narrowest_type(F.col("text"), ["bigint", "double", "boolean"])
    actual_df = (
        make_df(spark, "n bigint, text string", cells).groupBy("n").agg(inferred_type)
    )
    assert_rows(actual_df, [(i, type_name) for i, (type_name, _) in enumerate(cases)])
