"""Helpers for parsing, rounding, summing and formatting numbers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    rpad,
    rtrim,
    substring,
    translate,
    when,
)

from ledgerloom.functions.columns import ColumnOrName, column, evaluate_once

AMOUNT_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(38,4)"

_NUMERIC_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_MAX_DOUBLE_FRACTION_DIGITS = 340


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def zero_to_null(number: ColumnOrName) -> Column:
    """Replace 0 with null."""
    return nullif(number, lit(0))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: sum ``amount`` over the rows matching ``where``, returning 0 if there are no values.

    Cast the result to ``TOTAL_TYPE`` only after any further arithmetic, because Spark reduces the scale of a result
    whose precision would exceed 38 digits.
    """
    return or_zero(F.sum(amount if where is None else when(where, column(amount))))


def sum_decimal_array(amounts: ColumnOrName, scale: int) -> Column:
    """Return the exact sum of an array of decimals as ``decimal(38, scale)``. Null elements count as 0."""
    acc_type = f"decimal(37,{scale})"
    summed = aggregate(
        amounts,
        lit(0).cast(acc_type),
        lambda acc, amount: (acc + or_zero(amount)).cast(acc_type),
    )
    return summed.cast(f"decimal(38,{scale})")


def cast_to_total_type(*names: str) -> list[Column]:
    """Cast the named amount columns to ``TOTAL_TYPE``, the type that reports use for sums."""
    return [col(name).cast(TOTAL_TYPE).alias(name) for name in names]


def round_money(value: Column) -> Column:
    """Round a double to cents using its binary value, with ties toward +infinity: 0.125 to 0.13, -0.125 to -0.12.

    Consumers of the purchase-order feed reconcile against this rule. Spark's ``round`` uses the decimal string
    representation and would differ by a cent.
    """
    shifted = value * 100 + 0.5
    # floor returns a bigint. Doubles that would overflow it are already whole numbers.
    return when(F.abs(shifted) < 2.0**53, floor(shifted)).otherwise(shifted) / 100


def multiply_and_round_money(amount: ColumnOrName, factor: ColumnOrName) -> Column:
    """Multiply an amount by a 19-digit rate or share, rounding once to two places with ties away from zero."""
    amount = column(amount).cast("decimal(24,4)")
    factor = column(factor)
    # Spark implicitly rounds products wider than 38 digits, so multiply by the factor's fractional part separately.
    # Truncating that partial product to four places cannot move the sum across a half-cent boundary.
    partial = amount * (factor % 1)
    truncated = (partial - partial % Decimal("0.0001")).cast("decimal(24,4)")
    return F.round(
        amount * factor.cast("bigint").cast("decimal(15,0)") + truncated, 2
    ).cast("decimal(34,2)")


def is_numeric(trimmed: Column) -> Column:
    """Check whether a trimmed string is a decimal number in ASCII digits, in plain or scientific notation."""
    return trimmed.rlike(_NUMERIC_PATTERN)


def parse_decimal(trimmed: Column, decimal_type: str) -> Column:
    """Parse a string as ``decimal_type``, rounding ties away from zero; return null if non-numeric or on overflow."""
    # A direct decimal cast would try to expand an extreme exponent such as the one in 1e-999999999.
    is_zero = trimmed.try_cast("double") == 0
    return when(
        is_numeric(trimmed),
        when(is_zero, "0").otherwise(trimmed).try_cast(decimal_type),
    )


def parse_digits(text: ColumnOrName) -> Column:
    """Parse a string of ASCII digits as a number; return null for any other string."""
    text = column(text)
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("decimal(38,0)"))


def format_decimal(number: Column) -> Column:
    """Format a decimal of nonzero scale without trailing zeros or a trailing decimal point: 12.50 as ``12.5``."""
    return rtrim(rtrim(number.cast("string"), lit("0")), lit("."))


def format_rounded(trimmed: Column, places: int) -> Column:
    """Format a numeric string like ``format_decimal``, rounded to ``places`` with ties away from zero.

    Numbers outside the range of a double become ``Infinity`` or ``-Infinity``. Non-numeric strings become null.
    """

    def format_overflow(text: Column) -> Column:
        number = text.try_cast("double")
        return when(
            F.abs(number) < float("inf"), _round_as_text(text, places)
        ).otherwise(number.cast("string"))

    return coalesce(
        format_decimal(parse_decimal(trimmed, f"decimal(38,{places})")),
        evaluate_once(when(is_numeric(trimmed), trimmed), format_overflow),
    )


def _round_as_text(number: Column, places: int) -> Column:
    """Expand and round a number that is too large for any decimal type, using string operations on its digits."""
    sign, integer, fraction, exponent = (
        regexp_extract(number, r"\+?(-?)([0-9]*)\.?([0-9]*)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    width = length(integer) + or_zero(exponent.try_cast("int")) + places + 2

    def drop_last(digits: Column, count: int = 1) -> Column:
        return left(digits, length(digits) - count)

    def round_off_last_digit(digits: Column) -> Column:
        prefix = rtrim(drop_last(digits), lit("9"))
        incremented = concat(
            drop_last(prefix),
            translate(substring(prefix, -1, 1), "012345678", "123456789"),
        )
        rounded_up = rpad(incremented, length(digits) - 1, "0")
        return when(substring(digits, -1, 1) >= "5", rounded_up).otherwise(
            drop_last(digits)
        )

    def insert_decimal_point(digits: Column) -> Column:
        integer_digits = ltrim(drop_last(digits, places), lit("0"))
        return format_decimal(
            concat(sign, integer_digits, lit("."), substring(digits, -places, places))
        )

    # Keep one extra digit at each end: the leading one absorbs a carry, and the trailing one determines the rounding.
    shifted = rpad(concat(lit("0"), integer, fraction), width, "0")
    return evaluate_once(
        evaluate_once(shifted, round_off_last_digit), insert_decimal_point
    )


def format_double(number: Column) -> Column:
    """Format a finite double in its shortest form without scientific notation; return null for infinity."""
    pattern = lit("0." + "#" * _MAX_DOUBLE_FRACTION_DIGITS)
    return when(number == 0, "0").when(
        F.abs(number) < float("inf"), call_function("format_number", number, pattern)
    )
