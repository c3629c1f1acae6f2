"""Test the line parsers against a Python reference. All lines, including the malformed ones, are synthetic."""

import csv
import random
import re

import pytest

from tests.helpers import row_multiset, make_df, collect_rows
from tillbeat.sources.delimited import (
    PlainLineParser,
    QuotedLineParser,
    integer_pattern,
)
from tillbeat.sources.deliveries import PLAIN_ORDERS_PARSER
from tillbeat.sources.layouts import BOOLEAN, DOUBLE, INT, LONG, STRING, build_schema

FIELD_VALUES = [
    "",
    "",
    "7",
    "7",
    "7",
    "-007",
    "+1",
    "2147483648",
    "9" * 19,
    "1.5",
    "1.",
    " 1",
    "x",
    "true",
]
FIELD_VALUES += ['"', '""', '"7"', '"a,""b"']


def make_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "raw_line string")


def random_lines(count):
    rng = random.Random(3)
    return list(
        {
            ",".join(rng.choices(FIELD_VALUES, k=rng.choice([1, 3, 4, 4, 4, 5, 6])))
            for _ in range(count)
        }
    )


def parse_integer(field, bits):
    is_valid = re.fullmatch(r"[+-]?[0-9]+", field) and -(2 ** (bits - 1)) <= int(
        field
    ) < 2 ** (bits - 1)
    return int(field) if is_valid else None


def parse_amount(field):
    return (
        float(field) if re.fullmatch(r"[+-]?[0-9]{1,9}(\.[0-9]{1,2})?", field) else None
    )


@pytest.mark.parametrize("bits", [32, 64])
def test_integer_pattern_matches_exact_signed_range(bits):
    limit = 2 ** (bits - 1)
    magnitudes = {
        abs(limit + step * 10**exponent)
        for exponent in range(21)
        for step in range(-9, 10)
    } | set(range(200))
    for field in (
        f"{sign}{zeros}{n}"
        for n in magnitudes
        for sign in ("", "+", "-")
        for zeros in ("", "0" * 25)
    ):
        assert bool(re.fullmatch(integer_pattern(bits), field)) == (
            parse_integer(field, bits) is not None
        ), field


def test_plain_parser_matches_python_reference(spark):
    parser = PlainLineParser(
        build_schema(id=LONG, quantity=INT, price=DOUBLE, note=STRING)
    )
    lines = random_lines(30_000)
    expected_records = []
    expected_rejects = []
    for line in lines:
        fields = line.rstrip(",").split(",")
        if len(fields) < 4:
            expected_rejects.append((line, "missing_field", None))
            continue
        values = (
            parse_integer(fields[0], 64),
            parse_integer(fields[1], 32),
            parse_amount(fields[2]),
            fields[3],
        )
        if None in values:
            expected_rejects.append(
                (line, "bad_number", parser.layout.names[values.index(None)])
            )
        else:
            expected_records.append((line, *values))
    assert len(expected_records) > 100
    assert row_multiset(
        parser.records(make_lines_df(spark, lines), keep=["raw_line"])
    ) == row_multiset(expected_records)
    assert row_multiset(parser.rejects(make_lines_df(spark, lines))) == row_multiset(
        expected_rejects
    )


def test_quoted_parser_matches_python_reference(spark):
    parser = QuotedLineParser(
        build_schema(id=LONG, note=STRING, flag=BOOLEAN, number=INT)
    )
    lines = random_lines(30_000)
    expected_records = []
    expected_rejects = []
    for line in lines:
        fields = next(csv.reader([line]), [])
        if not re.fullmatch(r'(("([^"]|"")*"|[^,"]*),)+', f"{line},"):
            expected_rejects.append((line, "broken_quoting", None))
        elif len(fields) != 4:
            expected_rejects.append((line, "wrong_field_count", None))
        elif parse_integer(fields[0], 64) is None:
            expected_rejects.append((line, "bad_number", "id"))
        else:
            key, note, flag, number = fields
            expected_records.append(
                (
                    line,
                    int(key),
                    note or None,
                    flag == "true" or None,
                    parse_integer(number, 32),
                )
            )
    assert len(expected_records) > 100
    assert row_multiset(
        parser.records(make_lines_df(spark, lines), keep=["raw_line"])
    ) == row_multiset(expected_records)
    assert row_multiset(parser.rejects(make_lines_df(spark, lines))) == row_multiset(
        expected_rejects
    )


def test_very_long_fields_are_not_truncated(spark):
    value = 'a,"é' * 100_000
    quoted = '"' + value.replace('"', '""') + '"'
    parser = QuotedLineParser(build_schema(id=LONG, note=STRING))
    lines_df = make_lines_df(
        spark, [f"1,{quoted}", f"2,{quoted[:-1]}", "0" * 100_000 + "x,a"]
    )
    assert collect_rows(parser.records(lines_df)) == [(1, value)]
    assert row_multiset(parser.rejects(lines_df).select("reason")) == row_multiset(
        [("broken_quoting",), ("bad_number",)]
    )


def test_invalid_field_rejects_line_even_when_not_selected(spark):
    records_df = PLAIN_ORDERS_PARSER.records(
        make_lines_df(
            spark, ["1,2021-01-01,5,OPEN", "x,2021-01-02,5,OPEN", "3,2021-01-03,5,"]
        )
    )
    assert collect_rows(records_df.select("order_date")) == [("2021-01-01",)]
    assert records_df.count() == 1


def test_headers_are_neither_records_nor_rejects(spark):
    parser = PlainLineParser(
        build_schema(id=STRING, day=STRING),
        header=("day", "Date"),
        rules={"day": lambda day: day != "never"},
    )
    lines_df = make_lines_df(
        spark, ["Id,Date", "1,Dated", "Id,Date,More", "2,never", "Date,3"]
    )
    assert row_multiset(parser.records(lines_df)) == row_multiset(
        [("1", "Dated"), ("Date", "3")]
    )
    assert collect_rows(parser.rejects(lines_df)) == [("2,never", "bad_value", "day")]
