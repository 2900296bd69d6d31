"""Cleaning and id checks on hand-written rows."""

from decimal import Decimal

from salesmart.plans import audits, silver


def test_products_are_tidied_and_priced(spark):
    rows = [
        ("P1", "  acme   oat DRINK ", "dairy", None, 1.005, 2.5),
        ("P1", "acme oat drink", "dairy", "milk", None, None),  # a copy without a price never counts
        ("P2", None, "  ", "snacks", float("nan"), 0.005),
        ("P3", "free", "x", "y", 1.0, 0.004),
        (None, "no id", "x", "y", 1.0, 2.0),
    ]
    table = spark.createDataFrame(rows, "product_id string, product_name string, category string, subcategory string, unit_cost double, unit_price double")
    found = {r.product_id: tuple(r)[1:] for r in silver.clean_products(table).collect()}
    assert found["P1"] == ("Acme Oat Drink", "Dairy", "Unknown", Decimal("1.01"), Decimal("2.50"))
    assert found["P2"][0] is None and found["P2"][2:] == ("Snacks", Decimal("0.00"), Decimal("0.01"))
    assert set(found) == {"P1", "P2"}


def one_edit(a, b):
    """Whether one added, missing or replaced character turns one text into the other."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_near_ids_match_brute_force(spark):
    known = ["P12", "P13", "P123", "aab", "é1", "", "PPPP"]
    sold = ["p12", " P12", "P1", "P21", "P124", "aaab", "ab", "ba", "e1", "é", "x", "PPP", "PPPPP", "P12 ", "unrelated"]
    sales = spark.createDataFrame([(k, k, k, Decimal(i)) for i, k in enumerate(sold + sold[:3])], "product_id string, customer_id string, store_id string, total_amount decimal(18,2)")
    dimension = lambda key: spark.createDataFrame([(k,) for k in known], f"{key} string")
    found = audits.suggest_ids(sales, dimension("product_id"), dimension("customer_id"), dimension("store_id")).collect()
    assert len(found) == 3 * len(sold)
    for r in found:
        near = [k for k in known if one_edit(k, r.unmatched_id)]
        assert (r.near_ids, r.suggested_id) == (len(near), near[0] if len(near) == 1 else None), r
        assert r.sales_count == (2 if r.unmatched_id in sold[:3] else 1)


def test_near_ids_are_found_without_a_broadcast(spark):
    # Each id is listed some twenty times, so ids that pass as a small table are not small once listed.
    ids = spark.range(20).selectExpr("concat('P', id) AS product_id", "concat('C', id) AS customer_id", "concat('S', id) AS store_id", "CAST(id AS decimal(18,2)) AS total_amount")
    found = audits.suggest_ids(ids, *(ids.where("total_amount > 9").select(key).distinct() for key in ("product_id", "customer_id", "store_id")))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("near_ids > 0").count() == 30
