"""Column expressions for strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    nullif,
    replace,
    substring,
    translate,
    trim,
    when,
)


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def folded(text: Column | str) -> Column:
    """Normalize text for matching: trim spaces, lowercase only A-Z, and return null if the result is empty."""
    return empty_as_null(
        translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)
    )


def digits_as_id(text: str) -> Column:
    """Parse a string column as a bigint id; null unless it is all ASCII digits (leading zeros allowed)."""
    value = col(text)
    return when(value.rlike(r"\A\d+\z"), value.try_cast("bigint"))


def quoted_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting as needed. Null becomes an empty field; an empty string is quoted."""
    text = value.cast("string")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'\A\z|[,"\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def unquote_field(field: Column) -> Column:
    """Strip a quoted CSV field's enclosing quotes and unescape its doubled quotes."""
    unquoted = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)
