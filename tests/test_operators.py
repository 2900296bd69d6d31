import random
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.operators.dedupe import first_per_key
from salesmart.operators.defaults import fill_defaults, impute_mean
from salesmart.operators.keys import require_keys
from salesmart.operators.ranking import dense_rank_desc, dense_rank_desc_small, share_below_score

NAN = float("nan")


def test_first_per_key_orders_nulls_last_and_nan_high(spark):
    rows = [
        ("a", None, 1.0),
        ("a", "x", NAN),
        ("a", "x", 5.0),
        ("b", "y", NAN),
        ("b", "y", None),
        ("c", "z", 1.0),
        ("c", "z", 1.0),
        (None, "k", 2.0),
        (None, "j", 3.0),
    ]
    df = spark.createDataFrame(rows, "k string, s string, v double")
    got = first_per_key(df, ["k"]).collect()
    by_key = {r.k: r for r in got}
    assert len(got) == 4
    assert (by_key["a"].s, by_key["a"].v) == ("x", 5.0)
    assert by_key["b"].v != by_key["b"].v  # NaN sorts above numbers but before null
    assert (by_key["c"].s, by_key["c"].v) == ("z", 1.0)
    assert (by_key[None].s, by_key[None].v) == ("j", 3.0)


def test_first_per_key_carries_other_columns(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "early")], "k string, o int, note string")
    got = first_per_key(df, ["k"], order_by=["o"]).collect()
    assert [tuple(r) for r in got] == [("a", 1, "early")]


def test_first_per_key_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice(["a", "b", "c", None]), rng.choice([None, 1, 2, 3]), rng.choice([None, NAN, 0.5, 1.5]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "k string, x int, y double")

    def sort_key(row):
        x, y = row[1], row[2]
        return (x is None, x if x is not None else 0, y is None, (y != y, y if y == y else 0) if y is not None else (0, 0))

    expected = {}
    for row in rows:
        if row[0] not in expected or sort_key(row) < sort_key(expected[row[0]]):
            expected[row[0]] = row
    got = {r.k: (r.k, r.x, r.y) for r in first_per_key(df, ["k"]).collect()}
    assert set(got) == set(expected)
    for k, row in expected.items():
        assert repr(got[k]) == repr(row)


def test_require_keys_keeps_blank_ids(spark):
    df = spark.createDataFrame([("", "x"), (None, "y"), ("  ", None), ("a", "b")], "a string, b string")
    assert sorted(tuple(r) for r in require_keys(df, ["a"]).collect()) == [("", "x"), ("  ", None), ("a", "b")]


def test_fill_defaults_treats_nan_and_infinity_as_missing(spark):
    df = spark.createDataFrame(
        [(None, NAN, float("inf"), None), (2, 3.0, 0.1, 7.0)], "q int, p double, d double, t double"
    )
    got = [tuple(r) for r in fill_defaults(df, {"q": 1, "p": 0.0, "d": 0.0}).collect()]
    assert got == [(1, 0.0, 0.0, None), (2, 3.0, 0.1, 7.0)]


def test_impute_mean(spark):
    df = spark.createDataFrame([("x", 20), ("x", 20), ("y", 50), ("z", None)], "id string, age int")
    got = {r.id: r.age for r in impute_mean(df, "age", 35).collect() if r.id == "z"}
    assert got == {"z": 30}
    none = spark.createDataFrame([("z", None)], "id string, age int")
    assert impute_mean(none, "age", 35).collect()[0].age == 35
    zero = spark.createDataFrame([("a", 1), ("b", -1), ("z", None)], "id string, age int")
    assert [r.age for r in impute_mean(zero, "age", 35).collect()] == [1, -1, 35]
    half = spark.createDataFrame([("a", 1), ("b", 2), ("z", None)], "id string, age int")
    assert impute_mean(half, "age", 35).where("id = 'z'").collect()[0].age == 2


def test_dense_rank_small_example(spark):
    df = spark.createDataFrame([("a", Decimal("30")), ("b", Decimal("30")), ("c", Decimal("10"))], "k string, v decimal(18,2)")
    for ranked in (dense_rank_desc(df, "v", "r"), dense_rank_desc_small(df, "v", "r")):
        assert sorted((r.k, r.r) for r in ranked.collect()) == [("a", 1), ("b", 1), ("c", 2)]


def test_dense_rank_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(f"k{i}", Decimal(rng.randint(-50, 400)) / 4) for i in range(2000)] + [("null", None)]
    df = spark.createDataFrame(rows, "k string, v decimal(18,2)")
    distinct = sorted({v for _, v in rows if v is not None}, reverse=True)
    expected = {k: (distinct.index(v) + 1 if v is not None else None) for k, v in rows}
    got = {r.k: r.r for r in dense_rank_desc(df, "v", "r").collect()}
    assert got == expected


def test_scores_by_share_below(spark):
    rows = spark.createDataFrame([(v,) for v in (10, 20, 20, 20, 50)], "v int")
    assert sorted(map(tuple, rows.select("v", share_below_score(rows, "v", 5)).collect())) == [(10, 1), (20, 2), (20, 2), (20, 2), (50, 5)]
    many = spark.range(1000).selectExpr("id % 333 AS v")
    for v, score in many.select("v", share_below_score(many, "v", 5)).distinct().collect():
        below = sum(x % 333 < v for x in range(1000))
        assert score == 1 + 5 * below // 1000
