"""Gold marts: the wide sales table and the five standard summaries.

Conventions shared by every summary:

* revenue is the exact ``decimal(18,2)`` sum of ``total_amount``;
* an average is the exact mean of ``total_amount`` rounded half up to two places;
* orders are the distinct ``transaction_id`` values.  Clean sales hold one row
  per ``transaction_id``, so this is the row count, which spares Spark a
  distinct-count expansion and a second shuffle;
* only entities and days with sales appear.

Summaries aggregate before they rank or compare periods, so windows only ever
see one row per month, day, product or store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import MONEY, half_up_mean, money_sum
from salesmart.functions.text import full_name
from salesmart.operators.ranking import dense_rank_desc, dense_rank_desc_small, previous_value_growth


def orders() -> F.Column:
    """Orders: distinct transaction ids, which are unique in clean sales."""
    return F.count(F.col("transaction_id"))


def sales_enriched(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Join each clean sale to its product, customer and store: one wide row per sale.

    Three left equi-joins on exactly equal ids (case and spaces count), so a
    sale that matches nothing survives with null dimension columns and an empty
    ``customer_name``.  The sale's own ``unit_price`` is kept (the catalogue
    price is not carried); ``unit_cost`` comes from the catalogue.

    Each dimension is projected and renamed before its join, and no join
    strategy is forced: Spark broadcasts a dimension only when its measured
    size is under the broadcast threshold and shuffles otherwise.  Adaptive
    execution can split a customer with very many sales where the dimensions are
    stored, or cleaned in the same plan and passed through ``splittable_key``.
    Dimensions are unique on their key, so the optimizer drops a join whose
    columns a summary does not use.
    """
    p = products.select(
        "product_id",
        F.col("product_name").alias("_product_name"),
        F.col("category").alias("_category"),
        F.col("subcategory").alias("_subcategory"),
        F.col("unit_cost").alias("_unit_cost"),
    )
    c = customers.select(
        "customer_id",
        F.col("first_name").alias("_first_name"),
        F.col("last_name").alias("_last_name"),
        F.col("gender").alias("_gender"),
        F.col("age").alias("_age"),
        F.col("city").alias("_customer_city"),
        F.col("state").alias("_customer_state"),
    )
    s = stores.select(
        "store_id",
        F.col("store_name").alias("_store_name"),
        F.col("store_type").alias("_store_type"),
        F.col("city").alias("_store_city"),
        F.col("state").alias("_store_state"),
        F.col("region").alias("_region"),
    )
    joined = sales.join(p, "product_id", "left").join(c, "customer_id", "left").join(s, "store_id", "left")
    return joined.select(
        "transaction_id",
        "transaction_ts",
        "transaction_date",
        "year_month",
        "customer_id",
        full_name("_first_name", "_last_name").alias("customer_name"),
        F.col("_gender").alias("gender"),
        F.col("_age").alias("age"),
        F.col("_customer_city").alias("customer_city"),
        F.col("_customer_state").alias("customer_state"),
        "store_id",
        F.col("_store_name").alias("store_name"),
        F.col("_store_type").alias("store_type"),
        F.col("_store_city").alias("store_city"),
        F.col("_store_state").alias("store_state"),
        F.col("_region").alias("region"),
        "product_id",
        F.col("_product_name").alias("product_name"),
        F.col("_category").alias("category"),
        F.col("_subcategory").alias("subcategory"),
        "quantity",
        F.col("_unit_cost").cast(MONEY).alias("unit_cost"),
        "unit_price",
        "discount_pct",
        "total_amount",
        "payment_method",
        "sales_channel",
    )


def daily_summary(sales: DataFrame) -> DataFrame:
    """Per sale day: orders, distinct customers, units, revenue and average line value.

    Works on clean sales or the wide table alike, since it uses no dimension.
    """
    agg = sales.groupBy("transaction_date").agg(
        orders().alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("long").alias("items_sold"),
        money_sum("total_amount").alias("daily_revenue"),
        F.count("total_amount").alias("_lines"),
    )
    return agg.select(
        "transaction_date",
        "total_orders",
        "unique_customers",
        "items_sold",
        "daily_revenue",
        half_up_mean("daily_revenue", "_lines").alias("average_order_value"),
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Per month: revenue, the previous month's revenue and the growth between them.

    The previous month is the nearest earlier month with sales; growth is null
    for the first month or a zero base.
    """
    monthly = sales.groupBy("year_month").agg(money_sum("total_amount").alias("monthly_revenue"))
    return previous_value_growth(
        monthly, "year_month", "monthly_revenue", "previous_month_revenue", "revenue_growth_pct"
    ).select("year_month", "monthly_revenue", "previous_month_revenue", "revenue_growth_pct")


def product_totals(enriched: DataFrame) -> DataFrame:
    """Every sold product with units, revenue and orders.

    Name and category are null for products unknown to the catalogue.
    """
    return enriched.groupBy("product_id", "product_name", "category").agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        money_sum("total_amount").alias("total_revenue"),
        orders().alias("orders_count"),
    )


def product_ranking(enriched: DataFrame) -> DataFrame:
    """``product_totals`` with each product's dense revenue rank.  No limit."""
    return dense_rank_desc(product_totals(enriched), "total_revenue", "sales_rank").select(
        "product_id", "product_name", "category", "units_sold", "total_revenue", "orders_count", "sales_rank"
    )


def best_products(enriched: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` of ``product_ranking`` by revenue, then id; no other product is ranked."""
    order = F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    return dense_rank_desc_small(product_totals(enriched).orderBy(*order).limit(rows), "total_revenue", "sales_rank")


def customer_behavior(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buying customer: orders, spend, average line value, last purchase and distinct products.

    Sales are summed up before they meet the clean customers, so the guest
    account joins as one row like any other customer.  Unknown customers have an
    empty name and no gender or age.
    """
    agg = sales.groupBy("customer_id").agg(
        orders().alias("orders_count"),
        money_sum("total_amount").alias("total_spent"),
        F.count("total_amount").alias("_lines"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.countDistinct("product_id").alias("unique_products_purchased"),
    )
    known = customers.select("customer_id", "first_name", "last_name", "gender", "age")
    return agg.join(known, "customer_id", "left").select(
        "customer_id",
        full_name("first_name", "last_name").alias("customer_name"),
        "gender",
        "age",
        "orders_count",
        "total_spent",
        half_up_mean("total_spent", "_lines").alias("avg_order_value"),
        "last_purchase_date",
        "unique_products_purchased",
    )


def store_performance(enriched: DataFrame) -> DataFrame:
    """Per selling store: orders, revenue, units, distinct customers and average line value.

    Store attributes are null for stores unknown to the store list.
    """
    keys = ("store_id", "store_name", "store_type", "region", "store_city", "store_state")
    agg = enriched.groupBy(*keys).agg(
        orders().alias("orders_count"),
        money_sum("total_amount").alias("total_sales"),
        F.sum("quantity").cast("long").alias("items_sold"),
        F.countDistinct("customer_id").alias("customer_count"),
        F.count("total_amount").alias("_lines"),
    )
    return agg.select(
        *keys,
        "orders_count",
        "total_sales",
        "items_sold",
        "customer_count",
        half_up_mean("total_sales", "_lines").alias("avg_order_value"),
    )
