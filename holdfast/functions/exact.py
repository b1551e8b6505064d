"""Fixed-point sums and means that do not depend on row order.

Averaging 0.1 and 0.7 as doubles gives just under 0.4, which would flip a churn signal. Values are
therefore scaled to integers, summed and divided once. The scaled integers are stored as doubles:
this is exact up to 2**53 units (90 trillion at cent precision) and much faster than wide decimals,
and an extreme amount in one message loses precision instead of failing the job with an overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = 100
MILLIONTHS = 1_000_000


def units(expression: str, per_one: int) -> Column:
    """Scale a column or SQL expression by ``per_one`` and round to the nearest integer."""
    return F.expr(f"rint(({expression}) * {per_one})")


def to_cents(expression: str) -> Column:
    """Convert a monetary amount to whole cents."""
    return units(expression, CENTS)


def from_cents(expression: str) -> Column:
    """Convert whole cents to a monetary amount, treating null as zero."""
    return F.expr(f"coalesce({expression}, 0) / {CENTS}")


def exact_sum(expression: str, per_one: int = CENTS) -> Column:
    """Return the group sum, exact to ``1 / per_one``, or null if there are no non-null values."""
    return F.sum(units(expression, per_one)) / per_one


def exact_mean(expression: str, per_one: int = MILLIONTHS) -> Column:
    """Return the double nearest the exact group mean, or null if there are no non-null values."""
    return F.try_divide(
        F.sum(units(expression, per_one)), F.count(F.expr(expression)) * per_one
    )


def rounded_mean(expression: str, decimal_places: int, weight: str = "1") -> Column:
    """Return the exact group mean, rounded half up, for values with at most six decimal places.

    ``weight`` is a SQL expression giving each value's integer frequency weight.
    """
    weighted_sum = (
        f"sum(CAST(rint(({expression}) * {MILLIONTHS}) AS BIGINT) * {weight})"
    )
    divisor = f"sum(if(isnull({expression}), 0, {weight})) * {MILLIONTHS // 10**decimal_places}"
    rounded = f"sign({weighted_sum}) * ((2 * abs({weighted_sum}) + {divisor}) div nullif(2 * {divisor}, 0))"
    return F.expr(f"{rounded} / {10**decimal_places}")
