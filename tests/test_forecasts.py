"""Forecasts beat simple guesses on the sample tables and use no sale of the days they forecast."""

import datetime as dt
from statistics import mean

from pyspark.sql import functions as F

from salesmart.plans.forecasts import customer_return_forecast, store_orders_forecast
from salesmart.queries import silver_transactions
from salesmart.sources.tables import materialize

SCHEMA = "transaction_id string, store_id string, customer_id string, transaction_date date"


def without_some(sales, days):
    """The sales without half of those in the last ``days`` days, of which the last day stays."""
    last = sales.agg(F.max("transaction_date")).first()[0]
    recent = F.col("transaction_date").between(last - dt.timedelta(days - 1), last - dt.timedelta(1))
    return sales.where(~(recent & (F.crc32("transaction_id") % 2 == 0)))


def test_store_orders(spark, mid_dir):
    sales = materialize(silver_transactions(spark, mid_dir), "sales")
    rows = {(r.store_id, r.transaction_date): r for r in store_orders_forecast(sales).collect()}
    last = max(day for _, day in rows)
    start = last - dt.timedelta(27)
    counts = {(r.store_id, r.transaction_date): r["count"] for r in sales.groupBy("store_id", "transaction_date").count().collect()}
    stores = {s for s, day in counts if day < start}
    assert set(rows) == {(s, start + dt.timedelta(i)) for s in stores for i in range(28)}
    assert all(r.actual_orders == counts.get(key, 0) and r.forecast_orders >= 0 for key, r in rows.items())
    guess = {s: sum(counts.get((s, start - dt.timedelta(i)), 0) for i in range(1, 29)) / 28 for s in stores}
    error = sum((r.actual_orders - r.forecast_orders) ** 2 for r in rows.values())
    assert error <= 0.75 * sum((r.actual_orders - guess[s]) ** 2 for (s, _), r in rows.items())
    again = {(r.store_id, r.transaction_date): r.forecast_orders for r in store_orders_forecast(without_some(sales, 28)).collect()}
    assert again == {key: r.forecast_orders for key, r in rows.items()}


def test_returning_customers(spark, mid_dir):
    sales = materialize(silver_transactions(spark, mid_dir), "sales")
    rows = {r.customer_id: r for r in customer_return_forecast(sales).collect()}
    bought = {(r.customer_id, r.transaction_date) for r in sales.select("customer_id", "transaction_date").distinct().collect()}
    start = max(day for _, day in bought) - dt.timedelta(89)
    assert set(rows) == {c for c, day in bought if day < start}
    back = {c for c, day in bought if day >= start}
    assert all(r.returned == (c in back) and 0 <= r.return_probability <= 1 for c, r in rows.items())
    share = mean(r.returned for r in rows.values())
    assert mean((r.returned - r.return_probability) ** 2 for r in rows.values()) <= 0.55 * share * (1 - share)
    again = {r.customer_id: r.return_probability for r in customer_return_forecast(without_some(sales, 90)).collect()}
    assert again == {c: r.return_probability for c, r in rows.items()}


def test_short_histories(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert store_orders_forecast(none).count() == customer_return_forecast(none).count() == 0
    day = dt.date(2025, 3, 1)
    rows = [("1", "S1", "C1", day), ("2", "S1", "C1", day + dt.timedelta(100)), ("3", "S2", "C2", day + dt.timedelta(100))]
    few = spark.createDataFrame(rows, SCHEMA)
    stores = store_orders_forecast(few).collect()
    assert {r.store_id for r in stores} == {"S1"} and len(stores) == 28
    assert sum(r.actual_orders for r in stores) == 1 and all(r.forecast_orders == 0 for r in stores)
    assert [tuple(r) for r in customer_return_forecast(few).collect()] == [("C1", 0.5, True)]
