"""Exact sums of dollar amounts.

Money arrives as doubles with at most two decimals. A double sum depends on the
order rows meet in, so two runs over the same data could differ in the last bit
and a rerun would not reproduce a mart. Summing the amounts as decimals is exact
and order-free; the result is cast back to double once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Sum of a money column as a double; NULL inputs are skipped, no rows give NULL."""
    return F.sum(_col(c).cast(MONEY_TYPE)).cast("double")


def money_mean(c) -> Column:
    """Mean of a money column as a double, over its non-NULL values."""
    return (F.sum(_col(c).cast(MONEY_TYPE)) / F.count(_col(c))).cast("double")
