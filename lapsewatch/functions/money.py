"""Deterministic monetary totals, independent of summation order.

Spend is ranked, so two customers who spent the same must get the same double regardless of
partitioning. A floating-point sum does not guarantee that, and a decimal sum is several
times slower. Instead each amount is split into whole units and billionths. Both are integers,
which doubles add exactly, and both can be stored and updated incrementally.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, rint


def amount_parts(amount: Column) -> tuple[Column, Column]:
    """Split an amount into its nearest whole unit and the remainder in billionths."""
    units = rint(amount)
    return units, rint((amount - units) * 1e9)


def amount_from_parts(units: Column, billionths: Column) -> Column:
    """Combine summed parts into one amount, rounded half up to six decimal places."""
    return (units * 1e6 + floor(billionths / 1e3 + 0.5)) / 1e6
