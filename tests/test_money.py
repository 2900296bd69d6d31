from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from salesmart.functions.money import FACTOR, half_up_mean, half_up_ratio_pct, line_total, to_decimal
from salesmart.operators.ranking import previous_value_growth


def _totals(spark, rows):
    df = spark.createDataFrame(rows, "q int, p double, d double, t double")
    expr = line_total(F.col("q"), to_decimal("p", FACTOR), to_decimal("d", FACTOR), F.col("t"))
    return [r[0] for r in df.select(expr).collect()]


def test_line_total_repairs_missing_and_non_positive(spark):
    rows = [(3, 10.0, 0.25, None), (3, 10.0, 0.25, 0.0), (3, 10.0, 0.25, -1.0), (3, 10.0, 0.25, float("nan"))]
    assert _totals(spark, rows) == [Decimal("22.50")] * 4


def test_line_total_trusts_positive_supplied_total(spark):
    assert _totals(spark, [(3, 10.0, 0.25, 99.0), (1, 5.0, 0.0, 0.001), (1, 1.0, 0.0, 1.005)]) == [
        Decimal("99.00"),
        Decimal("0.00"),
        Decimal("1.01"),
    ]


def test_line_total_keeps_negative_rebuilt_total(spark):
    assert _totals(spark, [(1, 10.0, 1.5, None)]) == [Decimal("-5.00")]


def test_line_total_is_exact_on_half_cents(spark):
    # 1.005 and 2.675 sit exactly on a half cent in decimal but just below it as doubles.
    assert _totals(spark, [(1, 1.005, 0.0, None)]) == [Decimal("1.01")]
    assert _totals(spark, [(1, 2.675, 0.0, None)]) == [Decimal("2.68")]
    assert _totals(spark, [(2, 0.5025, 0.0, None)]) == [Decimal("1.01")]


def test_line_total_keeps_large_values(spark):
    rows = [(1, 2e10, 0.0, None), (2, 10.0, 1500.0, None), (3, 10.0, 0.25, float("inf")), (1, 1.0, 0.0, 9e15)]
    assert _totals(spark, rows) == [Decimal("20000000000.00"), Decimal("-29980.00"), Decimal("22.50"), Decimal("9000000000000000.00")]


def test_a_value_that_cannot_fit_is_an_error(spark):
    with pytest.raises(ArithmeticException):
        _totals(spark, [(1, 1.0, 0.0, 1e17)])


def test_half_up_mean(spark):
    df = spark.createDataFrame(
        [(Decimal("20.01"), 2), (Decimal("-0.05"), 2), (Decimal("0.00"), 0), (Decimal("1.00"), 3)],
        "s decimal(18,2), n long",
    )
    got = [r[0] for r in df.select(half_up_mean("s", "n")).collect()]
    assert got == [Decimal("10.01"), Decimal("-0.03"), None, Decimal("0.33")]


def test_ratio_pct(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("3.00")), (Decimal("-2.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.00")), (Decimal("9e15"), Decimal("6e15"))],
        "a decimal(18,2), b decimal(18,2)",
    )
    got = [r[0] for r in df.select(half_up_ratio_pct("a", "b")).collect()]
    assert got == [Decimal("33.33"), Decimal("-66.67"), None, Decimal("150.00")]


def test_growth_skips_gaps_and_zero_base(spark):
    df = spark.createDataFrame(
        [("2025-01", Decimal("100")), ("2025-03", Decimal("150")), ("2025-04", Decimal("0")), ("2025-05", Decimal("20"))],
        "m string, v decimal(18,2)",
    )
    out = previous_value_growth(df, "m", "v", "prev", "g").orderBy("m").collect()
    assert [r.prev for r in out] == [None, Decimal("100.00"), Decimal("150.00"), Decimal("0.00")]
    assert [r.g for r in out] == [None, Decimal("50.00"), Decimal("-100.00"), None]
