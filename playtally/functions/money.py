"""Monetary sums that are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TYPE = "decimal(28,12)"
_DECIMAL_LIMIT = 1e13


def total(amount: Column | str) -> Column:
    """Return an aggregate expression for the sum of `amount` as a double, or null if there are no values.

    Amounts are summed as decimals. Outliers that could overflow the decimal type are summed as doubles, so
    they neither fail the job nor get dropped. Totals can be re-aggregated losslessly up to 15 digits.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    fits_decimal = F.abs(amount) < _DECIMAL_LIMIT
    decimal_sum = F.sum(F.when(fits_decimal, amount.try_cast(_DECIMAL_TYPE))).cast(
        "double"
    )
    outlier_sum = F.sum(F.when(~fits_decimal, amount))
    return F.coalesce(decimal_sum + outlier_sum, decimal_sum, outlier_sum)


def total_or_zero(amount: Column | str) -> Column:
    return F.coalesce(total(amount), F.lit(0.0))


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, with ties rounded away from zero (HALF_UP)."""
    return F.round(amount, 2)
