"""Small helpers shared by the expression modules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def to_col(col: ColumnOrName) -> Column:
    """Return ``col`` as a Column, resolving a name."""
    return F.col(col) if isinstance(col, str) else col
