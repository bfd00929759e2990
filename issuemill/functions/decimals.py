"""Exact, order-independent decimal sums.

Amounts use Spark's maximum precision of 38 digits, so a partial sum can overflow even when the
total fits. Summing the integer and fractional parts separately leaves ten digits of headroom each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,10)"


def integer_part(amount: str) -> Column:
    """Return the amount truncated toward zero."""
    return F.expr(f"CAST({amount} - mod({amount}, 1) AS decimal(28,0))")


def fractional_part(amount: str) -> Column:
    """Return the amount minus its :func:`integer_part`, preserving the sign."""
    return F.expr(f"CAST(mod({amount}, 1) AS decimal(10,10))")


def combine_parts(integer_sum: str, fraction_sum: str) -> Column:
    """Combine summed integer and fractional parts into an amount, or null on overflow."""
    # Decimal arithmetic near 38 digits loses scale, so compute the unscaled integer value.
    # Borrowing one from the integer part prevents overflow for totals near the range limits.
    remainder = f"mod({fraction_sum}, 1)"
    integer_total = (
        f"({integer_sum} + CAST({fraction_sum} - {remainder} AS decimal(28,0)))"
    )
    borrow = f"CAST(sign({integer_total}) AS int)"
    unscaled = (
        f"try_add(try_multiply({integer_total} - {borrow}, 10000000000),"
        f" CAST(({remainder} + {borrow}) * 10000000000 AS bigint))"
    )
    return F.expr(
        f"try_cast(concat(CAST({unscaled} AS string), 'E-10') AS {AMOUNT_TYPE})"
    )
