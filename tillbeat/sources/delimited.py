"""Parse comma-delimited lines into typed records and report why malformed lines are rejected.

Spark's CSV reader isn't used here, because it validates only the columns that a query selects
and accepts numbers such as ``1e3``. Each parser validates the whole line with one regular expression, so
every query sees the same records, and a line is split only after validation.

All methods take a DataFrame with a ``raw_line`` column, batch or streaming.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_like,
    split,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from tillbeat.functions.dates import real_time
from tillbeat.functions.text import empty_as_null, unquote_field
from tillbeat.sources import layouts

_FIELD_END = r"(?=,|\z)"
_PLAIN_FIELD = r"[^,]*+"
_QUOTABLE_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_AMOUNT = r"[+-]?\d{1,9}(?:\.\d{1,2})?"


def integer_pattern(bits: int) -> str:
    """Build a regex matching optionally signed digits whose value fits a signed integer of ``bits`` bits."""
    limit = str(2 ** (bits - 1))
    below_limit = [rf"\d{{1,{len(limit) - 1}}}"]
    for position, digit in enumerate(limit):
        if digit != "0":
            below_limit.append(
                rf"{limit[:position]}[0-{int(digit) - 1}]\d{{{len(limit) - position - 1}}}"
            )
    return rf"[+-]?0*(?:{'|'.join(below_limit)})|-0*{limit}"


_VALUE_PATTERNS = {
    layouts.INT: integer_pattern(32),
    layouts.LONG: integer_pattern(64),
    layouts.FLOAT: _AMOUNT,
    layouts.DOUBLE: _AMOUNT,
    layouts.BOOLEAN: "true|false",
}


def _whole_field(pattern: str) -> str:
    return f"(?>(?:{pattern}){_FIELD_END})"


def _is_valid_value(text: Column, data_type: DataType) -> Column:
    return text.rlike(rf"\A(?:{_VALUE_PATTERNS[data_type]})\z")


def _line_starts_with(pattern: str) -> Column:
    return regexp_like("raw_line", lit(rf"\A{pattern}"))


def _error_struct(reason: str, column: str | None = None) -> Column:
    return struct(
        lit(reason).alias("reason"), lit(column).cast("string").alias("bad_column")
    )


@dataclass(frozen=True)
class LineParser(ABC):
    """Base parser that classifies each line as exactly one of header, valid record or malformed line.

    ``header`` is a (field name, label) pair that identifies a header line anywhere in the input.
    ``rules`` holds additional per-field validations; each takes the field's text and must never return null.
    """

    layout: StructType
    header: tuple[str, str] | None = None
    rules: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    def is_header(self) -> Column:
        """Return whether the configured header field equals the header label."""
        if self.header is None:
            return lit(False)
        name, label = self.header
        return _line_starts_with(
            f"(?:{_PLAIN_FIELD},){{{self._position(name)}}}{re.escape(label)}{_FIELD_END}"
        )

    def is_record(self) -> Column:
        """Return whether the line is valid and not a header."""
        return self._passes() & ~self.is_header()

    def is_malformed(self) -> Column:
        """Return whether the line is neither valid nor a header."""
        return ~self._passes() & ~self.is_header()

    def records(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Parse the valid lines, returning the input's ``keep`` columns followed by the schema columns."""
        split_df = lines.filter(self.is_record()).select(
            *keep, self._fields().alias("_fields")
        )
        return split_df.select(*keep, *self._values("_fields"))

    def parsed(self, lines: DataFrame) -> DataFrame:
        """Return all lines with ``is_record``, ``is_malformed`` and the schema columns (null for non-records)."""
        split_df = lines.withColumn("_fields", when(self.is_record(), self._fields()))
        is_record = isnotnull("_fields")
        flags = is_record.alias("is_record"), (~is_record & ~self.is_header()).alias(
            "is_malformed"
        )
        return split_df.select(*lines.columns, *flags, *self._values("_fields"))

    def rejects(self, lines: DataFrame) -> DataFrame:
        """The malformed lines as they are, with the ``reason`` and ``bad_column`` of their first fault."""
        rule_errors = [
            when(
                ~rule(get("_fields", self._position(name))),
                _error_struct("bad_value", name),
            )
            for name, rule in self.rules.items()
        ]
        return (
            lines.filter(self.is_malformed())
            .withColumn("_fields", self._fields())
            .withColumn("_problem", coalesce(*self._problems("_fields"), *rule_errors))
            .select(*lines.columns, "_problem.*")
        )

    def _position(self, name: str) -> int:
        return self.layout.names.index(name)

    def _values(self, fields_col: str) -> list[Column]:
        return [
            self._typed(get(fields_col, position), column.dataType).alias(column.name)
            for position, column in enumerate(self.layout)
        ]

    def _passes(self) -> Column:
        is_valid = _line_starts_with(self._line_pattern())
        for name, rule in self.rules.items():
            is_valid &= rule(get(self._fields(), self._position(name)))
        return is_valid

    @abstractmethod
    def _line_pattern(self) -> str:
        """Return a regex that matches the start of a valid line."""

    @abstractmethod
    def _fields(self) -> Column:
        """Split the line into an array of string fields."""

    @abstractmethod
    def _typed(self, text: Column, data_type: DataType) -> Column:
        """Convert one field of a valid line to ``data_type``."""

    @abstractmethod
    def _problems(self, fields_col: str) -> list[Column]:
        """Return error expressions in order of precedence, each null if the error doesn't apply to the line."""


class PlainLineParser(LineParser):
    """Parser that splits on every comma, drops trailing empty fields, ignores extra fields and doesn't trim.

    A line is malformed if a schema field is missing or holds an invalid number. A truncated header is also malformed.
    """

    def is_header(self) -> Column:
        return super().is_header() & self._is_complete()

    def _is_complete(self) -> Column:
        return _line_starts_with(
            f"(?:{_PLAIN_FIELD},){{{len(self.layout) - 1}}},*+[^,]"
        )

    def _line_pattern(self) -> str:
        patterns = [
            _whole_field(_VALUE_PATTERNS.get(column.dataType, _PLAIN_FIELD))
            for column in self.layout
        ]
        # Trailing empty fields are dropped, so the last schema field exists only if it or a later field is non-empty.
        patterns[-1] = f"(?=,*+[^,]){patterns[-1]}"
        return ",".join(patterns)

    def _fields(self) -> Column:
        return split("raw_line", ",", len(self.layout) + 1)

    def _typed(self, text: Column, data_type: DataType) -> Column:
        return text if data_type == layouts.STRING else text.try_cast(data_type)

    def _problems(self, fields_col: str) -> list[Column]:
        number_errors = [
            when(
                ~_is_valid_value(get(fields_col, position), column.dataType),
                _error_struct("bad_number", column.name),
            )
            for position, column in enumerate(self.layout)
            if column.dataType != layouts.STRING
        ]
        return [
            when(~self._is_complete(), _error_struct("missing_field")),
            *number_errors,
        ]


class QuotedLineParser(LineParser):
    """Parser that allows commas and doubled quotes inside double-quoted fields. Empty fields become null.

    A line is malformed if it has any other quote, a field count that differs from the schema, or a
    non-integer first field. Any other value that is invalid for its type becomes null.
    """

    def _line_pattern(self) -> str:
        number_pattern = _VALUE_PATTERNS[self.layout[0].dataType]
        return (
            _whole_field(f'{number_pattern}|"(?:{number_pattern})"')
            + self._later_fields()
        )

    def _later_fields(self) -> str:
        return rf"(?:,{_QUOTABLE_FIELD}){{{len(self.layout) - 1}}}\z"

    def _fields(self) -> Column:
        raw_fields = regexp_extract_all(
            concat("raw_line", lit(",")), lit(rf"\G({_QUOTABLE_FIELD}),"), 1
        )
        return when(contains("raw_line", lit('"')), raw_fields).otherwise(
            split("raw_line", ",")
        )

    def _typed(self, text: Column, data_type: DataType) -> Column:
        text = unquote_field(text)
        if data_type == layouts.STRING:
            return empty_as_null(text)
        if data_type == layouts.TIMESTAMP_NTZ:
            return real_time(text)
        return when(_is_valid_value(text, data_type), text.try_cast(data_type))

    def _problems(self, fields_col: str) -> list[Column]:
        first_field = self.layout[0]
        return [
            when(
                ~_line_starts_with(rf"{_QUOTABLE_FIELD}(?:,{_QUOTABLE_FIELD})*+\z"),
                _error_struct("broken_quoting"),
            ),
            when(
                ~_line_starts_with(_QUOTABLE_FIELD + self._later_fields()),
                _error_struct("wrong_field_count"),
            ),
            when(
                ~_line_starts_with(self._line_pattern()),
                _error_struct("bad_number", first_field.name),
            ),
        ]
