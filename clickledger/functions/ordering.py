"""Reversible sort orders. Ascending and descending keys both sort nulls last unless the order is reversed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Descending:
    """A descending sort key in an `Order`. Plain column names sort ascending."""

    column: str


Order = Sequence[str | Descending]


def sort_columns(order: Order, reverse: bool = False) -> list[Column]:
    """Build sort expressions for `order`. `reverse` inverts both the direction and the null ordering."""
    if reverse:
        ascending, descending = F.desc_nulls_first, F.asc_nulls_first
    else:
        ascending, descending = F.asc_nulls_last, F.desc_nulls_last
    return [
        descending(key.column) if isinstance(key, Descending) else ascending(key)
        for key in order
    ]
