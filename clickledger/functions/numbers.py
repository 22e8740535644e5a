"""Money and ratio expressions. Sums and thresholds use decimals; only reported ratios are cast to double."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 3)
MONEY_TOTAL = DecimalType(28, 3)


def decimal_literal(number: float | Decimal) -> Column:
    """Build a decimal literal from the number's string form, avoiding floating-point error in values like 0.02."""
    return F.lit(Decimal(str(number)))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum the amounts, returning zero for empty or all-null input."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is null or zero."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def exceeds_relative_threshold(
    difference: Column, base: Column, threshold: float | Decimal
) -> Column:
    """Check whether |difference| > threshold * |base|, without dividing."""
    return F.abs(difference) > decimal_literal(threshold) * F.abs(base)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded half to even to one decimal place."""
    quotient = F.try_divide(
        (part * 100).cast("decimal(19,0)"), total.cast("decimal(18,0)")
    )
    return F.bround(quotient, 1).cast("double")


def median(values: Column) -> Column:
    """Return the exact median of a small, non-empty array of decimals."""
    sorted_values = F.array_sort(values)
    size = F.size(values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return (lower + upper) * decimal_literal(0.5)


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
