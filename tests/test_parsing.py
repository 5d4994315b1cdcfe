"""Test CSV field parsing. All malformed values and SSNs here are fictitious test data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from understudy.functions import parsing
from understudy.functions.columns import epoch_seconds, from_epoch_seconds


@pytest.fixture
def assert_reads(frame):
    def check(parser, expected):
        df = frame("cell string", *zip(expected))
        assert dict(df.select("cell", parser(F.col("cell"))).collect()) == expected

    return check


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(assert_reads):
    assert_reads(
        parsing.trim, {None: "", "\xa0\t a b\r\n　": "a b", "​x": "​x", "\x85": ""}
    )


def test_parse_integer_rounds_half_to_even(assert_reads):
    assert_reads(
        parsing.parse_integer,
        {"$1,204": 1204, "2.5": 2, "3.5": 4, "-0.5": 0, "+7": 7, "4e0": 4, "5.": 5},
    )


def test_parse_integer_returns_null_for_malformed_or_out_of_range_values(assert_reads):
    invalid = [
        "",
        "$",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1 2",
        "٣",
        "1\n",
        "1e400",
        "9223372036854775808",
        None,
    ]
    assert_reads(parsing.parse_integer, dict.fromkeys(invalid))


def test_parse_boolean_treats_only_true_literal_as_true(assert_reads):
    assert_reads(
        parsing.parse_boolean,
        {"TRUE": True, "tRue": True, "yes": False, "1": False, "": None},
    )


def test_parse_timestamp_accepts_all_supported_formats(assert_reads):
    base_date = datetime(2019, 3, 4)
    expected = dict.fromkeys(
        ["2019-03-04", "03/04/2019", "3/4/2019", "4 March 2019", "04 MARCH 2019"],
        base_date,
    )
    expected |= dict.fromkeys(
        ["2019-03-04 10:00:00", "2019-03-04T10:00:00", "1551693600"],
        base_date.replace(hour=10),
    )
    assert_reads(
        parsing.parse_timestamp, expected | {"24/03/2019": base_date.replace(day=24)}
    )


def test_parse_timestamp_returns_null_for_invalid_dates_and_unsupported_formats(
    assert_reads,
):
    invalid = [
        "2019-02-29",
        "2019-03-04 24:00:00",
        "2019-03-04 10:00:60",
        "13/13/2019",
        "2/30/2019",
        "0/1/2019",
    ]
    unsupported = [
        "Monday",
        "March",
        "4 Mar 2019",
        "2019",
        "2019-3-4",
        "12345678",
        "2019-03-04Z",
        "0000-01-01",
    ]
    assert_reads(parsing.parse_timestamp, dict.fromkeys(invalid + unsupported))


def test_custom_date_formats_ignore_time_zone(assert_reads):
    expected = {
        "04.03.2019 10:00": datetime(2019, 3, 4, 10),
        "10.03.2024 02:30": datetime(2024, 3, 10, 2, 30),
    }
    assert_reads(
        lambda col: parsing.parse_timestamp(col, ["dd.MM.yyyy HH:mm"]),
        expected | {"x": None},
    )


def test_epoch_seconds_round_trip(frame):
    df = frame(
        "moment timestamp_ntz",
        [datetime(1969, 12, 31, 23, 59, 59)],
        [datetime(2024, 3, 10, 2, 30)],
    )
    seconds = epoch_seconds(F.col("moment"))
    actual = df.select(
        seconds, from_epoch_seconds(seconds) == F.col("moment")
    ).collect()
    assert actual == [(-1, True), (1710037800, True)]


def test_null_markers_match_after_stripping_only_leading_spaces(assert_reads):
    expected = dict.fromkeys(["  N/A", "<NULL>", " ", "?"]) | {
        "na": "na",
        "NA ": "NA ",
        "\tNA": "\tNA",
        " a": "a",
    }
    assert_reads(lambda col: parsing.clean_cell(col, ["?"]), expected)


def test_ssns_are_normalised_to_canonical_format(assert_reads):
    valid = {
        " 987-65-4321": "987-65-4321",
        "7": "000-00-0007",
        "0000000000012-": "000-00-0012",
    }
    invalid = dict.fromkeys(
        [None, "000-00-0000", "1000000000", "+12", "12 ", "9" * 30, "--"]
    )
    assert_reads(
        lambda col: parsing.format_ssn(parsing.parse_ssn(col)), valid | invalid
    )
