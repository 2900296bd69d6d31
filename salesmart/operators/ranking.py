"""Ranking and period-over-period operators."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import MONEY, half_up_ratio_pct


def dense_rank_desc(df: DataFrame, measure: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: the dense rank of ``measure``, highest first.

    Equal values share a rank and ranks have no gaps (30, 30, 10 give 1, 1, 2);
    a null measure gets a null rank.  Rows are dealt out by ranges of values
    that are fixed beforehand, 64 between a number and its double, and ranked
    within their range.  The number of different values in all higher ranges is
    then added, a running sum over a few thousand ranges at most.  So no task
    sorts all rows, and building the plan runs no job.
    """
    steps = F.floor(F.log2(F.abs(F.col(measure).cast("double")) + 1) * 64)
    ranged = df.withColumn("_range", F.when(F.col(measure) < 0, -steps).otherwise(steps))
    order = Window.partitionBy("_range").orderBy(F.desc(measure))
    higher = F.sum("_values").over(Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1))
    sizes = ranged.where("_range IS NOT NULL").groupBy("_range").agg(F.countDistinct(measure).alias("_values"))
    offsets = sizes.select("_range", F.coalesce(higher, F.lit(0)).alias("_higher"))
    local = ranged.withColumn("_local", F.dense_rank().over(order))
    ranked = local.join(F.broadcast(offsets), "_range", "left")
    return ranked.select(*df.columns, (F.col("_local") + F.col("_higher")).cast("int").alias(rank_col))


def _value_ranges(values: DataFrame, buckets: int) -> DataFrame:
    """Add ``_range``: how many of the approximate quantile edges of ``_value`` lie above the row's value."""
    v = F.col("_value")
    probs = [i / buckets for i in range(1, buckets)]
    edges = values.select(F.percentile_approx(v, probs, 10_000).alias("e")).scalar()
    above = [F.when(edges.getItem(i) > v, 1).otherwise(0) for i in range(len(probs))]
    return values.withColumn("_range", reduce(operator.add, above, F.lit(0)))


def share_below_score(df: DataFrame, measure: str, parts: int, buckets: int = 16) -> Column:
    """A score for the rows of ``df``: ``1 + floor(parts * k / n)``, where ``k`` of all ``n`` rows have a strictly lower ``measure``.

    ``measure`` holds no nulls.  The limits between scores are exact order
    statistics: running counts within value ranges, plus the rows of the lower
    ranges, so no task sorts more than a range.  Finding them runs ``df``'s plan
    at once; store ``df`` first if that is costly.
    """
    v = F.col("_value")
    counts = _value_ranges(df.groupBy(F.col(measure).alias("_value")).agg(F.count("*").alias("_n")), buckets)
    sizes = counts.groupBy("_range").agg(F.sum("_n").alias("_rows"))
    lower = F.coalesce(F.sum("_rows").over(Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_range", lower.alias("_lower"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    upto = F.sum("_n").over(Window.partitionBy("_range").orderBy("_value")) + F.col("_lower")
    running = counts.join(F.broadcast(offsets), "_range").select("_value", "_all", upto.alias("_upto"))
    # A row scores above i when at least i / parts of all rows are lower.
    limits = [F.min(F.when(F.col("_upto") * parts >= F.col("_all") * i, v)) for i in range(1, parts)]
    passed = [F.when(F.col(measure) > F.lit(limit), 1).otherwise(0) for limit in running.agg(*limits).first()]
    return reduce(operator.add, passed, F.lit(1))


def dense_rank_desc_small(df: DataFrame, measure: str, rank_col: str) -> DataFrame:
    """Add the dense rank of ``measure``, highest first, for a table of a few rows.

    For tables whose size is bounded by a short list, such as one row per
    product category: the window runs in a single partition.
    """
    w = Window.orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_col, F.when(F.col(measure).isNotNull(), F.dense_rank().over(w).cast("int")))


def previous_value_growth(
    df: DataFrame,
    period: str,
    value: str,
    previous: str,
    growth: str,
) -> DataFrame:
    """Add the previous period's ``value`` and the growth from it, in percent.

    ``df`` holds one row per period that has data, such as one row per month,
    so it stays small however large the underlying data is; the window runs
    over those few rows in one partition.  The previous period is the nearest
    earlier period present: gaps are skipped, not filled.  Growth is
    ``100 * (value - previous) / previous`` rounded half up to two places, null
    for the first period or when the previous value is 0.
    """
    prev = F.lag(F.col(value)).over(Window.orderBy(F.col(period).asc_nulls_first()))
    with_prev = df.withColumn(previous, prev.cast(MONEY))
    return with_prev.withColumn(
        growth, half_up_ratio_pct(F.col(value) - F.col(previous), F.col(previous))
    )
