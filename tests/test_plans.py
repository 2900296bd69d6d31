"""Plan checks: built-in expressions only, filters at the scan, no plan-time jobs."""

import pytest
from pyspark.sql import functions as F

from salesmart import queries
from salesmart.plans import audits, gold
from salesmart.sources.raw import RawTables
from salesmart.sources.schemas import TRANSACTIONS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_filters_reach_the_scan(spark, small_dir):
    plan = _plan(queries.silver_transactions(spark, small_dir))
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(customer_id), IsNotNull(store_id), IsNotNull(product_id)]" in plan


def test_summaries_read_only_needed_columns(spark, small_dir):
    sales = RawTables.load(spark, small_dir).transactions
    plan = gold.daily_summary(sales.select("transaction_id", "customer_id", "quantity", F.to_date("transaction_ts").alias("transaction_date"), F.col("total_amount").cast("decimal(18,2)").alias("total_amount"), "payment_method"))
    scan = plan._jdf.queryExecution().sparkPlan().collectLeaves().head().schema().fieldNames()
    assert set(scan) == {"transaction_id", "transaction_ts", "customer_id", "quantity", "total_amount"}


def test_unused_dimension_joins_are_pruned(spark, small_dir):
    plan = _plan(queries.customer_behavior_summary(spark, small_dir))
    assert "store_name" not in plan and "product_name" not in plan


def test_daily_summary_is_in_date_order(spark, small_dir):
    days = [r.transaction_date for r in queries.daily_sales_summary(spark, small_dir).collect()]
    assert days == sorted(days) and len(days) > 300


def test_rejecting_sales_compares_only_repeated_ids(spark):
    sale = ("T1", "2024-03-01 10:00:00", "C1", "S1", "P1", 1, 2.0, 0.0, 2.0, "Cash", "Online")
    other = ("T2", *sale[1:])
    rows = [sale, other, other, ("T2", *sale[1:5], 3, *sale[6:]), ("T3", "never", *sale[2:]), ("T4", *sale[1:5], 0, *sale[6:])]
    rejected = audits.rejected_sales(spark.createDataFrame(rows, TRANSACTIONS))
    found = sorted((r.transaction_id, r.quantity, r.reason) for r in rejected.collect())
    assert found == [("T2", 1, "duplicate"), ("T2", 3, "duplicate"), ("T3", 1, "bad_time"), ("T4", 0, "bad_quantity")]
    # All sales are read for the invalid ones alone.
    leaves = rejected._jdf.queryExecution().sparkPlan().collectLeaves().mkString("\n")
    assert leaves.count("ExistingRDD") == 1


@pytest.fixture()
def small_partitions(spark):
    """Settings under which a customer with many sales of a small sample counts as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_customer_with_very_many_sales_is_split(spark, mid_dir, small_partitions):
    wide = queries.sales_enriched(spark, mid_dir)
    wide.collect()
    assert "skew=true" in _plan(wide)
