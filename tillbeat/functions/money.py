"""Money expressions. Amounts are summed as integer cents, so totals compare equal regardless of summation order.

A 64-bit cents value supports totals of up to 9 * 10^16 currency units.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, try_divide, when


def to_cents(amount: str) -> Column:
    """Convert a floating-point column to integer cents, rounding half away from zero."""
    value = col(amount).cast("double")
    scaled = value * 100
    rounded = rint(scaled)
    # Decimal casts are slow, so use them only for amounts that aren't already close to whole cents.
    decimal_fallback = (value.cast("decimal(18,2)") * 100).cast("bigint")
    return when(F.abs(scaled - rounded) < 0.25, rounded.cast("bigint")).otherwise(
        decimal_fallback
    )


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to currency units as a double."""
    return try_divide(cents, lit(100)).cast("double")


def cents_as_text(cents: str) -> Column:
    """Format a cents column as an amount with two decimal places and no exponent, such as ``-0.25``."""
    return (col(cents).cast("decimal(19,0)") / 100).cast("decimal(19,2)").cast("string")
