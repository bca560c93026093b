"""Edge-case tests for the shared column expressions."""

import sys
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from lakeproducts.dates import as_utc, validate_iso_date
from lakeproducts.functions import arrays, numbers, text, times
from lakeproducts.schemas import BIGINT, STRING, STRINGS, struct


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates a column expression on each value, preserving input order."""

    def evaluate_expression(expression, values, data_type=STRING):
        df = frame(struct(value=data_type), *({"value": value} for value in values))
        return [result for (result,) in df.select(expression(col("value"))).collect()]

    return evaluate_expression


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITESPACE) == spaces - separators


def test_blank_to_null_trims_only_leading_and_trailing_whitespace(evaluate):
    cases = {
        "\xa0\t a\xa0b \u3000\r\n": "a\xa0b",
        "à": "à",
        " \xa0": None,
        "": None,
        None: None,
    }
    assert evaluate(text.blank_to_null, cases) == list(cases.values())


@pytest.mark.usefixtures("any_ansi_mode")
def test_whole_number_accepts_only_ascii_digits(evaluate):
    valid = {"2024": 2024, "007": 7, "999999999": 999_999_999}
    invalid = ["+1", "-1", "1.0", "1e3", "1000000000", "12\n", "٢٠", "", None]
    assert evaluate(text.whole_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.usefixtures("any_ansi_mode")
def test_finite_decimal_is_stricter_than_cast(evaluate):
    valid = {"5": 5.0, "+5.": 5.0, "-.5": -0.5, "1.25E3": 1250.0, "1e-999": 0.0}
    invalid = [
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "5d",
        "5f",
        "0x1p3",
        "1,5",
        "1_0",
        ".",
        "e5",
        None,
    ]
    assert evaluate(text.finite_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.usefixtures("any_ansi_mode")
def test_timestamps_are_normalized_to_utc_with_microsecond_precision(evaluate):
    cases = {
        "2026-09-23": "2026-09-23T00:00:00.000000",
        "2026-09-23T05:00:35": "2026-09-23T05:00:35.000000",
        "2026-09-23T05:00:35.09": "2026-09-23T05:00:35.090000",
        "2026-03-08T02:30:00.000001": "2026-03-08T02:30:00.000001",
        "2026-09-23T05:00:00Z": "2026-09-23T05:00:00.000000",
        "2026-09-23T00:15:00+05:30": "2026-09-22T18:45:00.000000",
        "2026-09-23T23:00:00-01:30": "2026-09-24T00:30:00.000000",
        "": None,
        None: None,
    }
    normalized = evaluate(
        lambda value: times.format_timestamp(times.parse_timestamp(value)), cases
    )
    assert normalized == list(cases.values())


@pytest.mark.usefixtures("any_ansi_mode")
@pytest.mark.parametrize("parse", [times.parse_date, times.parse_timestamp])
@pytest.mark.parametrize(
    "malformed", ["2026", "2026-02-30", "23/09/2026", "today", " "]
)
def test_parsing_invalid_iso_string_raises(evaluate, parse, malformed):
    with pytest.raises(SparkRuntimeException, match="not an ISO date"):
        evaluate(parse, [malformed])


def test_parse_date_returns_null_for_empty_input(evaluate):
    assert evaluate(times.parse_date, ["2026-09-23", "", None]) == [
        date(2026, 9, 23),
        None,
        None,
    ]


def test_share_rounds_half_up_and_returns_null_for_zero_denominator(evaluate):
    shares = evaluate(
        lambda total: numbers.share(lit(3), total), [20_000, 96, 0], BIGINT
    )
    assert shares == [0.0002, 0.0313, None]


def test_array_deduplication_preserves_first_occurrence_order(evaluate):
    values = [["b", None, "", "a", "b", "B"], [None], None]
    assert evaluate(arrays.distinct_present, values, STRINGS) == [
        ["b", "", "a", "B"],
        [],
        None,
    ]
    assert evaluate(arrays.distinct_filled, values, STRINGS) == [
        ["b", "a", "B"],
        [],
        None,
    ]


def test_has_elements_counts_null_elements(evaluate):
    assert evaluate(arrays.has_elements, [[None], [], None], STRINGS) == [
        True,
        False,
        False,
    ]


def test_concatenated_skips_null_inner_arrays(evaluate):
    nested = [[["a"], None, [], ["b", None]], None]
    assert evaluate(arrays.concatenated, nested, ArrayType(STRINGS)) == [
        ["a", "b", None],
        None,
    ]


@pytest.mark.parametrize(
    "malformed", ["20260923", "2026-9-23", "2026-W39-3", "2026-13-01", None]
)
def test_validate_iso_date_accepts_only_yyyy_mm_dd(malformed):
    assert validate_iso_date("2026-09-23") == "2026-09-23"
    with pytest.raises(ValueError, match="expected a day"):
        validate_iso_date(malformed)


def test_as_utc_converts_only_timezone_aware_datetimes():
    noon = datetime(2026, 10, 6, 12)
    assert as_utc(noon) == noon
    assert as_utc(noon.replace(tzinfo=timezone(timedelta(hours=2)))) == noon.replace(
        hour=10
    )
