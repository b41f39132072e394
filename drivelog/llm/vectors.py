"""Embedding vectors as whole numbers, so that sums over them are exact in any order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Steps between two whole numbers of a component.
SCALE = 256


def whole_components(vector: Column) -> Column:
    """Each component in 256ths, rounded down, as a long; null for a null vector or one with a null or
    non-finite component."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))
