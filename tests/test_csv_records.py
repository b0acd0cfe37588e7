"""Tests for CSV record parsing. All records, including the invalid ones, are synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_rows, collect_as_strings
from tests.samples import make_df
from tillwind.sources.csv_records import find_bad_records, parse_records
from tillwind.sources.schemas import COUNTRY, ORDER_DETAIL, ORDER_HEADER
from tillwind.sources.tables import TableSpec

BAD, MALFORMED = "bad_value", "malformed"


def assert_parses_as(data_type: str, expected: dict[str, str | None]) -> None:
    """Assert that each single-field record yields its expected value or rejection reason."""
    records_df = make_df("record_text string", *zip(expected))
    parsed_df = parse_records(records_df, TableSpec("one", f"value {data_type}"))
    rows = collect_as_strings(parsed_df, "record_text", "reason", "value")
    assert {text: reason or value for text, reason, value in rows} == expected


def test_parses_strings():
    long_text = 'x"' * 50_000
    assert_parses_as(
        "string",
        {
            "": None,
            r"\N": None,
            '""': "",
            r'"\N"': r"\N",
            " padded ": " padded ",
            '"a,""b"""': 'a,"b"',
            "霧凪浜 🚚\r": "霧凪浜 🚚\r",
            '"' + long_text.replace('"', '""') + '"': long_text,
            'stray"quote': MALFORMED,
            '"open': MALFORMED,
            '"closed"early': MALFORMED,
            ' "padded"': MALFORMED,
            "one,too many": MALFORMED,
            "trailing,": MALFORMED,
        },
    )


def test_parses_integers():
    valid = {"-007": "-7", '"12"': "12", str(-(2**63)): str(-(2**63))}
    invalid = [str(2**63), "+1", " 1", "1.0", "1e3", "٣", '""', '"1\n"']
    assert_parses_as("bigint", valid | dict.fromkeys(invalid, BAD))


def test_decimals_round_half_away_from_zero():
    valid = {"0.00005": "0.0001", "-0.00005": "-0.0001", "9" * 34: "9" * 34 + ".0000"}
    invalid = ["9" * 34 + ".99995", '"1,20"', ".5", "5.", "1e3"]
    assert_parses_as("decimal(38,4)", valid | dict.fromkeys(invalid, BAD))


def test_parses_doubles():
    assert_parses_as(
        "double", {"1001.5": "1001.5", "NaN": BAD, "1d": BAD, "9" * 400: BAD}
    )


def test_parses_dates():
    assert_parses_as(
        "date", {"2020-02-29": "2020-02-29", "2022-02-29": BAD, "2022-2-1": BAD}
    )


def test_timestamps_truncate_to_microseconds_without_timezone_shift():
    valid = {
        "2022-02-28 23:59:59.999999999": "2022-02-28 23:59:59.999999",
        "2022-03-13 02:30:00": "2022-03-13 02:30:00",
    }
    invalid = [
        "2022-02-28 24:00:00",
        "2022-02-28T10:00:00",
        "2022-02-28",
        "2022-02-28 10:00:00Z",
    ]
    assert_parses_as("timestamp_ntz", valid | dict.fromkeys(invalid, BAD))


def test_parses_json():
    valid = {'"{""a"":\n [1, 2]}"': '{"a":[1,2]}', "7": "7"}
    invalid = ['"{""a"": 1"', "{} {}", "1]", '"1,2"', '""']
    assert_parses_as("variant", valid | dict.fromkeys(invalid, BAD))


def test_reports_first_column_violating_a_constraint():
    cases = [
        (COUNTRY, "1,Norvelia,NVKK,XAA,x,,", "iso_currency"),
        (ORDER_DETAIL, "1,1,1,,1,100000,x,,", "quantity"),
        (
            ORDER_HEADER,
            "1,1,1,1,,1,23:59:59.123456789,24:00:00,,,,,,,,",
            "shift_end_time",
        ),
    ]
    for spec, text, column in cases:
        bad_records_df = find_bad_records(make_df("record_text string", (text,)), spec)
        assert collect_rows(bad_records_df) == [(text, BAD, column)]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(*[st.text(',"\\N \né')] * 2), min_size=30))
def test_quoted_strings_round_trip(rows):
    def to_csv_record(row: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="").writerow(row)
        return buffer.getvalue()

    records_df = make_df("record_text string", *zip(map(to_csv_record, rows)))
    parsed_df = parse_records(records_df, TableSpec("two", "a string, b string"))
    assert collect_rows(parsed_df, "a", "b") == sorted(rows)
