"""Key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop every row in which any of ``columns`` is null.

    Only null counts as missing: an empty or all-space value stays.  The
    predicate is a plain ``IS NOT NULL``, which reaches the Parquet scan.
    """
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return df.where(cond)


def splittable_key(df: DataFrame, key: str) -> DataFrame:
    """Hide from the planner that ``df`` is already partitioned by its text column ``key``.

    A table that was just deduplicated joins without a shuffle of its own, but
    then adaptive execution cannot split a key that holds very many rows of the
    other table.  For one more shuffle of ``df``, this makes such splits possible.
    """
    return df.withColumn(key, F.concat(F.col(key), F.lit("")))
