"""Deduplication by key with a fixed choice of the surviving row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    method: str = "aggregate",
) -> DataFrame:
    """Keep one row per key: the first by ``order_by``, each ascending, nulls last.

    ``order_by`` defaults to every other column in schema order.  Doubles order
    NaN above all numbers.  Repeated identical rows collapse to one, and a null
    key counts as one key value.  Columns outside ``keys`` and ``order_by`` ride
    along with the chosen row and play no part in choosing it (among rows tied on
    ``order_by`` any one may be kept).

    Both methods reduce each task's rows to one per key before the shuffle, so
    a key holding a large share of the rows costs no more than any other key:

    * ``aggregate`` takes a ``min`` over a struct of (is-null flag, value)
      pairs, an ordinary partial and final aggregate.  Its result is proven
      unique on ``keys`` to the optimizer, which can then drop an unused left
      join against it; use it for dimension tables.
    * ``window`` keeps ``row_number() = 1`` in key order; Spark plans a
      partial group limit before the shuffle and sorts instead of building
      struct buffers, which is faster on wide fact tables.
    """
    keys = list(keys)
    order = list(order_by) if order_by is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]

    if method == "window":
        spec = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
        ranked = df.withColumn("_first_rank", F.row_number().over(spec))
        return ranked.where(F.col("_first_rank") == 1).drop("_first_rank")
    if method != "aggregate":
        raise ValueError(f"unknown method: {method}")

    fields = []
    for i, name in enumerate(order):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    for j, name in enumerate(rest):
        fields.append(F.col(name).alias(f"r{j}"))

    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    picked = {name: F.col(f"_first.v{i}") for i, name in enumerate(order)}
    picked.update({name: F.col(f"_first.r{j}") for j, name in enumerate(rest)})
    return best.select(
        *[F.col(c) if c in keys else picked[c].alias(c) for c in df.columns]
    )
