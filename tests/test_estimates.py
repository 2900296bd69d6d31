"""Approximate summaries held to their error bounds against exact answers."""

from pyspark.sql import functions as F

from salesmart import queries
from salesmart.plans import insights


def test_approx_unique_customers_within_bounds(spark, mid_dir):
    approx = queries.approx_daily_unique_customers(spark, mid_dir)
    sales = queries.silver_transactions(spark, mid_dir)
    exact = sales.groupBy("transaction_date").agg(
        F.countDistinct("customer_id").alias("exact"), F.countDistinct("transaction_id").alias("orders")
    )
    rows = approx.join(exact, "transaction_date", "full").collect()
    assert rows and all(r.approx_unique_customers is not None and r.exact is not None for r in rows)
    errors = [abs(r.approx_unique_customers - r.exact) / r.exact for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(r.exact_orders == r.orders for r in rows)


def test_line_value_quantiles_within_rank_bounds(spark, mid_dir):
    est = {r.year_month: r for r in queries.approx_line_value_quantiles(spark, mid_dir).collect()}
    sales = queries.silver_transactions(spark, mid_dir).select("year_month", "total_amount").collect()
    by_month = {}
    for r in sales:
        by_month.setdefault(r.year_month, []).append(r.total_amount)
    assert set(est) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        row = est[month]
        assert row.line_count == n
        for q, got in ((0.5, row.median_line_value), (0.9, row.p90_line_value)):
            assert got in values
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = q * n
            # Some rank held by the estimate lies within 1% of the lines of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_month_overlap_is_close_to_exact_sets(spark, scratch):
    # Two months of 60,000 and 50,000 customers, 30,000 of them in both, and one month apart.
    days = "SELECT date('2025-01-05') AS transaction_date, id FROM range(60000) UNION ALL SELECT date('2025-02-03'), id FROM range(30000, 80000) UNION ALL SELECT date('2025-03-01'), -1"
    sales = spark.sql(f"SELECT transaction_date, concat('S', pmod(id, 7)) AS store_id, cast(id AS string) AS customer_id FROM ({days}) LATERAL VIEW explode(array(1, 2)) AS copy")
    rows = {(r[0], r[1]): tuple(r)[2:] for r in insights.month_customer_overlap(insights.customer_sketches(sales)).collect()}
    a, b, both, either = rows["2025-01", "2025-02"]
    assert len(rows) == 6 and rows["2025-01", "2025-03"][2] == 0 and rows["2025-03", "2025-03"] == (1, 1, 1, 1)
    for found, exact in ((a, 60_000), (b, 50_000), (either, 80_000)):
        assert abs(found - exact) < 0.03 * exact
    assert abs(both - 30_000) < 0.03 * 80_000


def test_month_overlap_of_the_sample_is_exact(spark, small_dir, scratch):
    sets = {}
    for r in queries.silver_transactions(spark, small_dir).select("year_month", "customer_id").distinct().collect():
        sets.setdefault(r[0], set()).add(r[1])
    wanted = {(a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a in sets for b in sets if a <= b}
    assert {tuple(r) for r in queries.month_customer_overlap(spark, small_dir, root=scratch).collect()} == wanted
