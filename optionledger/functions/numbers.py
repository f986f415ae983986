"""Number parsing and exact arithmetic on monetary amounts.

Amounts are decimal(38, 9). That is Spark's maximum precision, so `a - b` and `a * n` silently
reduce the scale to make room for a carry. These functions preserve all nine decimal places by using
a narrower type when the value fits, and unscaled integers (units of 1e-9) otherwise.
"""

import operator
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    try_divide,
    when,
)

from optionledger.functions.text import first_line_or_empty

MONEY = "decimal(38,9)"
_UNSCALED_TYPE = "decimal(38,0)"

_DIGITS = r"(?:\d++\.?+\d*+|\.\d++)"
_WHOLE_NUMBER = r"\d++"
_DECIMAL_NUMBER = rf"{_DIGITS}(?:[eE][+-]?+0*\d{{1,4}})?"
# Representations of zero that make a cast hang or overflow, such as 1e-999999999 and 0e50.
_EXTREME_ZERO = rf"{_DIGITS}[eE]-0*+\d{{5,}}|(?=[0.]++[eE]){_DIGITS}[eE]\+?\d++"


def parse_whole(text: Column) -> Column:
    """Parse the first non-empty line as a signed ASCII bigint; null if invalid or out of range."""
    return when(
        _matches_number(text, _WHOLE_NUMBER),
        first_line_or_empty(text).try_cast("bigint"),
    )


def parse_amount(text: Column) -> Column:
    """Parse the first non-empty line as a decimal in plain or scientific notation.

    Rounds half away from zero to nine decimal places. Returns null for invalid text or more than
    29 integer digits.
    """
    return coalesce(
        when(
            _matches_number(text, _DECIMAL_NUMBER),
            first_line_or_empty(text).try_cast(MONEY),
        ),
        when(_matches_number(text, _EXTREME_ZERO), zero()),
    )


def zero() -> Column:
    """Return a zero literal of type `MONEY`."""
    return lit(0).cast(MONEY)


def or_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, zero())


def plus(left: Column | str, right: Column | str) -> Column:
    """Add two amounts without losing precision."""
    return _combine_exact(operator.add, _to_column(left), _to_column(right))


def minus(left: Column | str, right: Column | str) -> Column:
    """Subtract `right` from `left` without losing precision."""
    return _combine_exact(operator.sub, _to_column(left), _to_column(right))


def times(amount: Column | str, count: Column | str) -> Column:
    """Multiply an amount by an integer without losing precision."""
    amount = _to_column(amount)
    count = _to_column(count)
    return coalesce(
        amount.try_cast("decimal(25,9)") * count.try_cast("decimal(12,0)"),
        _from_unscaled(_to_unscaled(amount) * count),
    )


def percent_of(amount: Column | str, percent: int) -> Column:
    """Return `percent` (0 to 100) of an amount, rounded half away from zero to nine places."""
    amount = _to_column(amount)
    rate = Decimal(percent).scaleb(-2)
    # The unscaled amount is 100 * `quotient` + remainder; only the remainder term needs rounding.
    quotient = regexp_replace(_to_string(amount), r"\.|..\z", "").cast(_UNSCALED_TYPE)
    remainder_term = (amount % Decimal("1e-7") * (percent * 10**7)).cast("decimal(3,0)")
    return coalesce(
        (amount.try_cast("decimal(34,9)") * rate).cast(MONEY),
        _from_unscaled(quotient * percent + remainder_term),
    )


def mean(amount: Column | str) -> Column:
    """Aggregate non-null amounts to their mean, rounding once. Spark's `avg` rounds twice."""
    return divide(F.sum(amount), F.count(amount))


def divide(amount: Column | str, count: Column | str) -> Column:
    """Divide an amount by an integer, to nine decimal places; null if the divisor is 0."""
    return try_divide(amount, count).cast(MONEY)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two numbers as doubles; null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def _matches_number(text: Column, pattern: str) -> Column:
    """Check whether the first non-empty line matches `pattern`, allowing a sign and spaces."""
    return text.rlike(rf"\A\n*+ *+[+-]?+(?:{pattern}) *+(?![^\n])")


def _combine_exact(
    op: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    return coalesce(
        op(left.try_cast("decimal(37,9)"), right.try_cast("decimal(37,9)")),
        _from_unscaled(op(_to_unscaled(left), _to_unscaled(right))),
    )


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _to_string(amount: Column) -> Column:
    # Unlike `cast`, `try_cast` prints all nine places in plain notation under any ANSI setting.
    return amount.try_cast("string")


def _to_unscaled(amount: Column) -> Column:
    return replace(_to_string(amount), lit(".")).cast(_UNSCALED_TYPE)


def _from_unscaled(unscaled: Column) -> Column:
    return concat(unscaled.cast("string"), lit("e-9")).cast(MONEY)
