"""Default values and imputation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.money import finite_or_null


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace missing values with per-column defaults.

    For a double column NaN and the infinities count as missing too; for any
    other column only null does.  Other columns are unchanged.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    filled: dict[str, Column] = {}
    for name, value in defaults.items():
        col = F.col(name)
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            col = finite_or_null(col)
        filled[name] = F.coalesce(col, F.lit(value).cast(types[name]))
    return df.withColumns(filled)


def whole_mean(col: str) -> Column:
    """Aggregate: the mean of the non-null values of an integer column, rounded half up.

    Computed exactly on the integer sum and count; null when there is no value.
    """
    total = F.sum(F.col(col).cast("long"))
    n = F.count(F.col(col))
    q = F.call_function("div", F.abs(total) * 2 + n, n * 2)
    signed = F.when(total < 0, -q).otherwise(q)
    return F.when(n > 0, signed)


def impute_mean(df: DataFrame, column: str, fallback: int, over: DataFrame | None = None) -> DataFrame:
    """Fill nulls in an integer column with the whole-number mean of its values.

    The mean is taken over ``over`` (default ``df`` itself), every row counted,
    and rounded half up; ``fallback`` is used when there is no value or the
    rounded mean is 0.  The mean is a scalar subquery, so building the plan runs
    no job and the value is computed once, inside the query that uses it.
    """
    source = df if over is None else over
    mean = source.select(whole_mean(column).alias("m")).select(
        F.when(F.col("m").isNull() | (F.col("m") == 0), F.lit(fallback)).otherwise(F.col("m"))
    ).scalar()
    dtype = dict((f.name, f.dataType) for f in df.schema.fields)[column]
    return df.withColumn(column, F.coalesce(F.col(column), mean.cast(dtype)))
