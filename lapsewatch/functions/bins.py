"""Right-closed bins. A value on an edge belongs to the bin below it."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, when

# Recency bin edges, in days since the last purchase.
RECENCY_EDGES = (0, 7, 14, 30, 60, 90, 120, 180)


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bin index, or null if out of range. Bin 0 includes the lowest edge."""
    if len(edges) < 2:
        return lit(None).cast("int")
    index = when(value < edges[0], None)
    for position, upper_edge in enumerate(edges[1:]):
        index = index.when(value <= upper_edge, position)
    return index


def bin_bounds(index: Column, edges: Sequence[float]) -> tuple[Column, Column]:
    """Return the lower and upper edges of a bin."""
    edge_array = lit([float(edge) for edge in edges]).cast("array<double>")
    return get(edge_array, index), get(edge_array, index + 1)


def recency_bin(edges: Sequence[int] = RECENCY_EDGES) -> Column:
    """Return the bin index of a snapshot row's `recency_days`."""
    return bin_index(col("recency_days"), edges)
