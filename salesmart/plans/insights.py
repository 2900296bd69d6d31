"""Further sales summaries over the clean sales and the wide sales table.

Same conventions as :mod:`salesmart.plans.gold`: exact decimal revenue, exact
half-up means, orders as the row count of clean sales (one row per
transaction id), and only groups with sales.  Null group keys form groups of
their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import iso_weekday, month_key, utc_hour
from salesmart.functions.money import MONEY, half_up_mean, half_up_ratio, half_up_ratio_pct, money_sum
from salesmart.operators.ranking import dense_rank_desc, dense_rank_desc_small, previous_value_growth, share_below_score
from salesmart.plans.gold import orders
from salesmart.sources.tables import materialize


def _units() -> F.Column:
    return F.sum("quantity").cast("long")


def category_sales(enriched: DataFrame) -> DataFrame:
    """Per product category: revenue, units, orders, distinct products and a dense revenue rank."""
    agg = enriched.groupBy("category").agg(
        money_sum("total_amount").alias("revenue"),
        _units().alias("units_sold"),
        orders().alias("orders_count"),
        F.countDistinct("product_id").alias("product_count"),
    )
    # One row per department: a short list, ranked in one partition.
    return dense_rank_desc_small(agg, "revenue", "revenue_rank").select(
        "category", "revenue", "units_sold", "orders_count", "product_count", "revenue_rank"
    )


def region_sales(enriched: DataFrame) -> DataFrame:
    """Per store region: distinct stores, orders, revenue, units and distinct customers."""
    return enriched.groupBy("region").agg(
        F.countDistinct("store_id").alias("store_count"),
        orders().alias("orders_count"),
        money_sum("total_amount").alias("revenue"),
        _units().alias("units_sold"),
        F.countDistinct("customer_id").alias("customer_count"),
    )


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Per payment method: orders, revenue and share of all revenue in percent.

    The share's denominator is a sum over the per-method rows, so the window
    sees one row per method only.
    """
    agg = sales.groupBy("payment_method").agg(
        orders().alias("orders_count"),
        money_sum("total_amount").alias("revenue"),
    )
    everything = F.sum("revenue").over(Window.partitionBy())
    return agg.withColumn("_all", everything).select(
        "payment_method",
        "orders_count",
        "revenue",
        half_up_ratio_pct(F.col("revenue"), F.col("_all")).alias("revenue_share_pct"),
    )


def sales_channel_monthly(sales: DataFrame) -> DataFrame:
    """Per month and sales channel: orders, units and revenue."""
    return sales.groupBy("year_month", "sales_channel").agg(
        orders().alias("orders_count"),
        _units().alias("units_sold"),
        money_sum("total_amount").alias("revenue"),
    )


def _customer_totals(sales: DataFrame, customers: DataFrame, *columns: str | F.Column) -> DataFrame:
    """Per buying customer: orders, revenue and the given columns of the clean customer, null where unknown.

    Sales are summed up before the join, so the guest account joins as one row.
    """
    totals = sales.groupBy("customer_id").agg(
        orders().alias("orders_count"),
        money_sum("total_amount").alias("revenue"),
        (F.min("year_month") < F.max("year_month")).alias("repeated"),
    )
    return totals.join(customers.select("customer_id", *columns), "customer_id", "left")


def _customer_groups(totals: DataFrame, *keys: str) -> DataFrame:
    """Customers, orders and revenue per group of customers."""
    return totals.groupBy(*keys).agg(
        F.count("customer_id").alias("customer_count"),
        F.sum("orders_count").alias("orders_count"),
        money_sum("revenue").alias("revenue"),
    )


def customer_state_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer home state: distinct customers, orders, revenue and average line value.

    ``NA`` holds known customers without a state; null holds unknown customers.
    """
    states = _customer_groups(_customer_totals(sales, customers, F.col("state").alias("customer_state")), "customer_state")
    return states.withColumn("avg_line_value", half_up_mean("revenue", "orders_count"))


def product_margin(enriched: DataFrame) -> DataFrame:
    """Per catalogue product with sales: revenue, cost at catalogue unit cost, margin and margin percent.

    Sales of products unknown to the catalogue carry no unit cost and are left out.
    """
    matched = enriched.where(F.col("unit_cost").isNotNull())
    cost = F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost")
    agg = matched.groupBy("product_id", "product_name", "category").agg(
        money_sum("total_amount").alias("revenue"),
        F.sum(cost).cast(MONEY).alias("cost"),
    )
    margin = (F.col("revenue") - F.col("cost")).cast(MONEY)
    return agg.select(
        "product_id",
        "product_name",
        "category",
        "revenue",
        "cost",
        margin.alias("margin"),
        half_up_ratio_pct(margin, F.col("revenue")).alias("margin_pct"),
    )


def store_daily_sales(sales: DataFrame) -> DataFrame:
    """Per store and day: orders, units, revenue and distinct customers."""
    return sales.groupBy("store_id", "transaction_date").agg(
        orders().alias("orders_count"),
        _units().alias("units_sold"),
        money_sum("total_amount").alias("revenue"),
        F.countDistinct("customer_id").alias("customer_count"),
    )


def store_monthly_sales(sales: DataFrame) -> DataFrame:
    """Per store and month: orders and revenue."""
    return sales.groupBy("store_id", "year_month").agg(
        orders().alias("orders_count"),
        money_sum("total_amount").alias("revenue"),
    )


def hourly_profile(sales: DataFrame) -> DataFrame:
    """Per UTC hour of day: orders, units and revenue."""
    return (
        sales.withColumn("hour_of_day", utc_hour("transaction_ts"))
        .groupBy("hour_of_day")
        .agg(
            orders().alias("orders_count"),
            _units().alias("units_sold"),
            money_sum("total_amount").alias("revenue"),
        )
    )


def weekday_profile(sales: DataFrame) -> DataFrame:
    """Per weekday (1 Monday to 7 Sunday): orders, revenue and average line value."""
    agg = (
        sales.withColumn("weekday", iso_weekday("transaction_date"))
        .groupBy("weekday")
        .agg(
            orders().alias("orders_count"),
            money_sum("total_amount").alias("revenue"),
            F.count("total_amount").alias("_lines"),
        )
    )
    return agg.select(
        "weekday", "orders_count", "revenue", half_up_mean("revenue", "_lines").alias("avg_line_value")
    )


def daily_revenue_growth(sales: DataFrame) -> DataFrame:
    """Per sale day: revenue, the previous sale day's revenue and the growth in percent."""
    daily = sales.groupBy("transaction_date").agg(money_sum("total_amount").alias("daily_revenue"))
    return previous_value_growth(
        daily, "transaction_date", "daily_revenue", "previous_day_revenue", "growth_pct"
    ).select("transaction_date", "daily_revenue", "previous_day_revenue", "growth_pct")


def store_revenue_rank(store_summary: DataFrame) -> DataFrame:
    """Every store of the store summary with its dense rank by total sales, highest first."""
    return dense_rank_desc(store_summary.select("store_id", "total_sales"), "total_sales", "sales_rank")


def signup_cohort_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer sign-up month: buying customers, orders and revenue.

    Each sale takes the sign-up date of the clean customer with the same id;
    unknown customers and missing dates form the null month.
    """
    return _customer_groups(_customer_totals(sales, customers, month_key("signup_date").alias("signup_month")), "signup_month")


def customer_repeat_rate(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer sign-up month: buying customers, those with sales in more than one month, and their share in percent."""
    cohorts = _customer_totals(sales, customers, month_key("signup_date").alias("signup_month")).groupBy("signup_month")
    counted = cohorts.agg(F.count("customer_id").alias("customer_count"), F.count_if("repeated").alias("repeat_customers"))
    return counted.withColumn("repeat_rate_pct", half_up_ratio_pct("repeat_customers", "customer_count"))


def age_band_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per gender and ten-year age band: distinct customers, orders and revenue.

    The band is ``10 * floor(age / 10)`` (37 gives 30, -1 gives -10); null when
    the age is null, as for unknown customers.
    """
    band = (F.floor(F.col("age") / F.lit(10)) * F.lit(10)).cast("int")
    return _customer_groups(_customer_totals(sales, customers, "gender", band.alias("age_band")), "gender", "age_band")


def customer_rfm_scores(sales: DataFrame) -> DataFrame:
    """Per buying customer: last purchase, orders and spend, each with a score from 1 to 5.

    The score is ``1 + floor(5 * k / n)``, where ``k`` of all ``n`` customers
    have a strictly lower value, so 5 is best and equal values score alike.
    The customer table is stored once, since the score limits take a pass each.
    """
    customers = materialize(
        sales.groupBy("customer_id").agg(
            F.max("transaction_date").alias("last_purchase_date"),
            orders().alias("orders_count"),
            money_sum("total_amount").alias("total_spent"),
        ),
        "customers",
    )
    measures = {"recency_score": "last_purchase_date", "frequency_score": "orders_count", "monetary_score": "total_spent"}
    return customers.withColumns({score: share_below_score(customers, measure, 5) for score, measure in measures.items()})


def subcategory_cross_sell(enriched: DataFrame) -> DataFrame:
    """Per pair of subcategories bought by the same customers: buyers of each and of both, and the lift over chance.

    Customers with the same subcategories are counted together before pairs are
    formed.  A customer's list is never longer than the catalogue's list of
    subcategories, however many sales they have.
    """
    bought = enriched.where("subcategory IS NOT NULL").groupBy("customer_id").agg(F.array_sort(F.collect_set("subcategory")).alias("items"))
    baskets = bought.groupBy("items").agg(F.count("*").alias("customers"))
    # A subcategory paired with itself counts its buyers, the pair of nulls counts all customers.
    firsts = baskets.select("customers", "items", F.explode(F.concat("items", F.array(F.lit(None)))).alias("a"))
    pairs = firsts.select("customers", "a", F.explode(F.when(F.col("a").isNull(), F.array("a")).otherwise(F.filter("items", lambda b: b >= F.col("a")))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.sum("customers").alias("both"))
    own = F.when(F.col("a") == F.col("b"), F.col("both"))
    counted = counted.select(
        "a",
        "b",
        "both",
        F.max(own).over(Window.partitionBy("a")).alias("customers_a"),
        F.max(own).over(Window.partitionBy("b")).alias("customers_b"),
        F.max(F.when(F.col("a").isNull(), F.col("both"))).over(Window.partitionBy()).alias("everyone"),
    )
    whole = lambda name: F.col(name).cast("decimal(12,0)")
    lift = half_up_ratio(whole("both") * whole("everyone"), whole("customers_a") * whole("customers_b"))
    return counted.where("a < b").select(
        F.col("a").alias("subcategory_a"), F.col("b").alias("subcategory_b"), "customers_a", "customers_b", F.col("both").alias("customers_both"), lift.alias("lift")
    )


def store_weekly_sales(sales: DataFrame) -> DataFrame:
    """Per store and ISO week: orders, revenue and distinct customers.

    ``iso_year`` is the year the week belongs to: 2024-12-30 is in week 1 of 2025.
    """
    day = F.col("transaction_date")
    weeks = sales.withColumns({"iso_year": F.extract(F.lit("YEAROFWEEK"), day), "iso_week": F.weekofyear(day)})
    return weeks.groupBy("store_id", "iso_year", "iso_week").agg(
        orders().alias("orders_count"),
        money_sum("total_amount").alias("revenue"),
        F.countDistinct("customer_id").alias("customer_count"),
    )


def basket_size_profile(sales: DataFrame) -> DataFrame:
    """Per day, sales channel and quantity: sale lines with exactly that quantity, and their units."""
    return sales.groupBy("transaction_date", "sales_channel", "quantity").agg(F.count("*").alias("line_count"), _units().alias("units_sold"))


def discount_sales(sales: DataFrame) -> DataFrame:
    """Per discount level: lines, units and revenue (missing discounts count as 0)."""
    return sales.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("line_count"),
        _units().alias("units_sold"),
        money_sum("total_amount").alias("revenue"),
    )


def approx_daily_unique_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per sale day: an estimate of distinct customers, and the exact order count.

    The estimate is a HyperLogLog++ sketch with relative standard deviation
    ``rsd``; sketches merge across tasks, so no customer list is ever gathered.
    """
    return sales.groupBy("transaction_date").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_unique_customers"),
        orders().alias("exact_orders"),
    )


def approx_line_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact line count and estimated median and 90th percentile line value.

    Estimates come from mergeable quantile summaries; with ``accuracy`` the rank
    error is at most ``1 / accuracy`` of the month's lines, and every estimate
    is a value that occurs in the month.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    agg = sales.groupBy("year_month").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
    return agg.select(
        "year_month",
        "line_count",
        F.col("_q")[0].cast(MONEY).alias("median_line_value"),
        F.col("_q")[1].cast(MONEY).alias("p90_line_value"),
    )


def customer_sketches(sales: DataFrame) -> DataFrame:
    """Per day and store: a sketch of the distinct customers, which can be merged with any others.

    A sketch holds up to 16,384 hashes; below that it counts exactly, above it
    the usual error is 0.8 percent.
    """
    return sales.groupBy("transaction_date", "store_id").agg(F.theta_sketch_agg("customer_id", 14).alias("customers"))


def month_customer_overlap(sketches: DataFrame) -> DataFrame:
    """Per pair of months: estimated distinct customers of each, of both and of either, from ``customer_sketches``.

    Each month also stands with itself.  The sketches are merged by month first,
    so pairs are formed from one row per month.
    """
    months = sketches.groupBy(month_key("transaction_date").alias("month")).agg(F.theta_union_agg("customers", 14).alias("customers"))
    every = months.select(F.collect_list(F.struct("month", "customers"))).scalar()
    pairs = months.select("month", "customers", F.explode(every).alias("b")).where("b.month >= month")
    count = lambda sketch: F.theta_sketch_estimate(sketch)
    a, b = F.col("customers"), F.col("b.customers")
    return pairs.select(
        F.col("month").alias("month_a"),
        F.col("b.month").alias("month_b"),
        count(a).alias("customers_a"),
        count(b).alias("customers_b"),
        count(F.theta_intersection(a, b)).alias("customers_both"),
        count(F.theta_union(a, b, 14)).alias("customers_either"),
    )
