"""Parsers that convert CSV strings to typed values, returning null for unparseable input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    ltrim,
    overlay,
    regexp_replace,
    replace,
    rint,
    split_part,
    try_to_timestamp,
    unix_seconds,
    when,
)

from understudy.functions.columns import (
    collection_literal,
    finite_or_null,
    from_epoch_seconds,
    to_bigint,
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Missing-value markers: the common set applies to all CSV input, the extended set to input with no data model.
COMMON_MISSING_MARKERS = ("", "NULL", "N/A", "NA", "NaN", "nan")
MISSING_MARKERS = (*COMMON_MISSING_MARKERS, "<NULL>")

MONTHS = "january february march april may june july august september october november december".split()

DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
YEAR = r"((?!0000)[0-9]{4})"
ISO_DATE = rf"\A{YEAR}-[0-9][0-9]-[0-9][0-9](?:[ T][0-9][0-9]:[0-9][0-9]:[0-9][0-9])?\z"
SLASHED_DATE = rf"\A([0-9][0-9]?)/([0-9][0-9]?)/{YEAR}\z"
STARTS_WITH_MONTH = r"\A(?:0?[1-9]|1[0-2])/"
MONTH_NAME_DATE = rf"\A[0-9][0-9]? [A-Za-z]+ {YEAR}\z"
EPOCH_DIGITS = r"\A[0-9]{9,10}\z"
DIGITS = r"\A[0-9]+\z"

MAX_SSN = 999_999_999


def trim(cell: Column) -> Column:
    """Strip leading and trailing whitespace, treating null as an empty string."""
    return btrim(coalesce(cell, lit("")), lit(WHITE_SPACE))


def clean_cell(cell: Column, extra_markers: Sequence[str] = ()) -> Column:
    """Strip leading spaces and replace missing-value markers with null."""
    text = ltrim(cell)
    return when(
        ~array_contains(
            collection_literal([*MISSING_MARKERS, *extra_markers], "array<string>"),
            text,
        ),
        text,
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent."""
    return when(text.rlike(DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse an amount such as ``$1,204`` or ``2.5`` as an integer, rounding half to even."""
    numeric_text = replace(replace(text, lit("$")), lit(","))
    return when(
        numeric_text.rlike(DECIMAL_NUMBER),
        to_bigint(rint(numeric_text.try_cast("double"))),
    )


def parse_boolean(text: Column) -> Column:
    """Return true for ``true`` (case-insensitive), null for null or empty input, and false otherwise."""
    return when(text != "", text.rlike(r"(?i)\Atrue\z"))


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a date formatted as ``2019-03-04`` (with an optional time), ``3/4/2019`` or ``4 March 2019``.

    Slash-separated dates are parsed month first where possible, and day first otherwise. Input that
    matches none of these formats falls back to the Spark datetime patterns in ``extra_formats``.
    """

    def to_timestamp(iso_text: Column) -> Column:
        return iso_text.try_cast("timestamp_ntz")

    month_first = to_timestamp(regexp_replace(text, SLASHED_DATE, "$3-$1-$2"))
    day_first = to_timestamp(regexp_replace(text, SLASHED_DATE, "$3-$2-$1"))
    day, month_name, year = (
        split_part(text, lit(" "), lit(part)) for part in (1, 2, 3)
    )
    month = array_position(
        collection_literal(MONTHS, "array<string>"), lower(month_name)
    ).cast("string")
    parsed = (
        when(text.rlike(ISO_DATE), to_timestamp(text))
        .when(
            text.rlike(SLASHED_DATE),
            when(text.rlike(STARTS_WITH_MONTH), month_first).otherwise(day_first),
        )
        .when(
            text.rlike(MONTH_NAME_DATE), to_timestamp(concat_ws("-", year, month, day))
        )
    )
    return coalesce(
        parsed, *(_parse_by_pattern(text, pattern) for pattern in extra_formats)
    )


def parse_timestamp(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp with `parse_date`, falling back to epoch seconds."""
    epoch_timestamp = from_epoch_seconds(
        when(text.rlike(EPOCH_DIGITS), text.try_cast("bigint"))
    )
    return coalesce(parse_date(text, extra_formats), epoch_timestamp)


def _parse_by_pattern(text: Column, pattern: str) -> Column:
    # Append an explicit UTC offset; otherwise Spark uses the session time zone, which may have DST gaps.
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return from_epoch_seconds(unix_seconds(instant))


def parse_ssn(text: Column) -> Column:
    """Parse a Social Security number (SSN), with or without dashes, as an integer."""
    digits = replace(ltrim(text), lit("-"))
    ssn = digits.try_cast("bigint")
    return when(digits.rlike(DIGITS), when(ssn.between(1, MAX_SSN), ssn))


def format_ssn(ssn: Column) -> Column:
    """Format an SSN as AAA-GG-SSSS."""
    digits = lpad(ssn.cast("string"), 9, "0")
    dash = lit("-")
    return overlay(overlay(digits, dash, 6, 0), dash, 4, 0)
