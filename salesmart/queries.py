"""Named queries over a folder of raw inputs.

Each function takes a session and a folder holding ``products``,
``customers``, ``stores`` and ``transactions`` (``<name>.parquet``) and
returns a lazy DataFrame.  They are thin compositions of the operators and
plans in this package; jobs that store tables write them under a fresh folder
inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_key, utc_date
from salesmart.functions.calendar import parse_calendar_date as _parse_date
from salesmart.functions.calendar import parse_sale_time as _parse_time
from salesmart.functions.money import FACTOR, decimal_or_zero, line_total
from salesmart.functions.text import full_name as join_names
from salesmart.functions.text import label_or_default, squeeze_whitespace as squeeze, title_case as titled
from salesmart.functions.text import upper_case as upped
from salesmart.operators.dedupe import first_per_key
from salesmart.operators.defaults import fill_defaults as fill
from salesmart.operators.defaults import impute_mean as impute
from salesmart.operators.keys import require_keys as require
from salesmart.operators.keys import splittable_key
from salesmart.plans import audits, forecasts, gold, insights, reports, silver
from salesmart.sources.raw import RawTables
from salesmart.sources.schemas import TRANSACTIONS
from salesmart.sources.tables import TableStore, materialize, read_table, stamp_load, work_root, write_table

RAW_SALE_COLUMNS = [f.name for f in TRANSACTIONS.fields]


@dataclass(frozen=True)
class Model:
    """The raw inputs, the clean tables and the wide sales table of one folder, all lazy."""

    raw: RawTables
    products: DataFrame
    customers: DataFrame
    stores: DataFrame
    sales: DataFrame
    enriched: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, raw_dir: str) -> "Model":
        raw = RawTables.load(spark, raw_dir)
        p = silver.clean_products(raw.products)
        c = silver.clean_customers(raw.customers)
        s = silver.clean_stores(raw.stores)
        t = silver.clean_transactions(raw.transactions)
        return cls(raw, p, c, s, t, gold.sales_enriched(t, p, c, s))

    def with_stored_sales(self) -> "Model":
        """The same tables over a stored copy of the clean sales, for results that read these several times."""
        sales = materialize(self.sales, "clean-sales")
        return replace(self, sales=sales, enriched=gold.sales_enriched(sales, self.products, self.customers, self.stores))

    def summary(self, name: str) -> DataFrame:
        """One gold table."""
        build, source = {
            "sales_enriched": (lambda wide: wide, self.enriched),
            "daily_sales_summary": (gold.daily_summary, self.sales),
            "monthly_revenue_summary": (gold.monthly_revenue, self.sales),
            "top_selling_products": (gold.product_ranking, self.enriched),
            "customer_behavior_summary": (lambda sales: gold.customer_behavior(sales, self.customers), self.sales),
            "store_sales_summary": (gold.store_performance, self.enriched),
        }[name]
        return build(source)

    def unranked_summaries(self) -> dict[str, DataFrame]:
        """All summaries, with product totals in place of the product ranking."""
        names = ("daily_sales_summary", "monthly_revenue_summary", "customer_behavior_summary", "store_sales_summary")
        return {name: self.summary(name) for name in names} | {"top_selling_products": gold.product_totals(self.enriched)}


def _raw(spark: SparkSession, raw_dir: str) -> RawTables:
    return RawTables.load(spark, raw_dir)


# ------------------------------------------------------------ expressions

def squeeze_whitespace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product names with edge spaces cut and white space runs collapsed."""
    p = _raw(spark, raw_dir).products
    return p.select("product_id", "product_name", squeeze("product_name").alias("squeezed_name"))


def title_case(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer family names in title case."""
    c = _raw(spark, raw_dir).customers
    return c.select("customer_id", "last_name", titled("last_name").alias("titled_last_name"))


def upper_case(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer state codes squeezed and upper-cased."""
    c = _raw(spark, raw_dir).customers
    return c.select("customer_id", "state", upped("state").alias("upper_state"))


def full_name(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer display names from title-cased first and last names."""
    c = _raw(spark, raw_dir).customers
    return c.select("customer_id", join_names(titled("first_name"), titled("last_name")).alias("customer_name"))


def parse_sale_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sale time text read as UTC timestamps, unreadable times null."""
    t = _raw(spark, raw_dir).transactions
    return t.select("transaction_id", "transaction_ts", _parse_time("transaction_ts").alias("sale_ts"))


def parse_calendar_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sign-up day text read as dates, unreadable dates null."""
    c = _raw(spark, raw_dir).customers
    return c.select("customer_id", "signup_date", _parse_date("signup_date").alias("signup_day"))


def calendar_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sale day and ``yyyy-MM`` month of each sale time (null when the time is unreadable)."""
    t = _raw(spark, raw_dir).transactions
    day = utc_date(_parse_time("transaction_ts"))
    return t.select("transaction_id", day.alias("sale_date"), month_key(day).alias("year_month"))


def label_defaults(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer gender, city and state tidied, with ``Unknown`` / ``NA`` for missing ones."""
    c = _raw(spark, raw_dir).customers
    return c.select(
        "customer_id",
        label_or_default("gender", "Unknown").alias("gender"),
        label_or_default("city", "Unknown").alias("city"),
        label_or_default("state", "NA", style=upped).alias("state"),
    )


def impute_mean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer ages with missing ones filled by the whole-number mean age."""
    c = _raw(spark, raw_dir).customers
    return impute(c, "age", silver.DEFAULT_AGE).select("customer_id", "age")


def repair_amount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw sale line with its trusted or rebuilt line total."""
    t = _raw(spark, raw_dir).transactions
    quantity = F.coalesce(F.col("quantity"), F.lit(1))
    return t.select(
        "transaction_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "total_amount",
        line_total(quantity, decimal_or_zero("unit_price", FACTOR), decimal_or_zero("discount_pct", FACTOR), F.col("total_amount")).alias("line_total"),
    )


def load_stamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw sale row stamped with one load time, 2026-01-01 00:00:00 UTC."""
    t = _raw(spark, raw_dir).transactions
    return stamp_load(t, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))


# -------------------------------------------------------------- operators

def dedupe_by_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One raw sale row per transaction id, the first by the other columns (nulls last)."""
    return first_per_key(_raw(spark, raw_dir).transactions, ["transaction_id"], method="window")


def require_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sale rows that carry all four ids."""
    return require(_raw(spark, raw_dir).transactions, list(silver.SALE_KEYS))


def valid_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sale rows with a readable time, a positive quantity and a positive price."""
    return silver.valid_sale_rows(_raw(spark, raw_dir).transactions).select(*RAW_SALE_COLUMNS)


def fill_defaults(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sale rows with missing quantity, price and discount defaulted."""
    return fill(_raw(spark, raw_dir).transactions, silver.SALE_DEFAULTS)


# ----------------------------------------------------------------- silver

def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.clean_products(_raw(spark, raw_dir).products)


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.clean_customers(_raw(spark, raw_dir).customers)


def silver_stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.clean_stores(_raw(spark, raw_dir).stores)


def silver_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.clean_transactions(_raw(spark, raw_dir).transactions)


# ------------------------------------------------------------------- gold

def sales_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One wide row per clean sale; a product, customer or store with very many sales can be split."""
    m = Model.load(spark, raw_dir)
    products, customers, stores = map(splittable_key, (m.products, m.customers, m.stores), ("product_id", "customer_id", "store_id"))
    return gold.sales_enriched(m.sales, products, customers, stores)


def daily_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The daily summary, by date."""
    return gold.daily_summary(silver_transactions(spark, raw_dir)).orderBy(F.col("transaction_date").asc_nulls_last())


def monthly_revenue_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.monthly_revenue(silver_transactions(spark, raw_dir))


def top_selling_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.product_ranking(Model.load(spark, raw_dir).enriched)


def customer_behavior_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Model.load(spark, raw_dir).summary("customer_behavior_summary")


def store_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.store_performance(Model.load(spark, raw_dir).enriched)


# ---------------------------------------------------------------- reports

def _report(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Run a report with only the table that it reads registered."""
    table = reports.REPORTS[name]
    reports.register_views({table: Model.load(spark, raw_dir).summary(table)})
    return reports.run_report(spark, name)


def report_daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _report(spark, raw_dir, "daily_sales")


def report_monthly_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _report(spark, raw_dir, "monthly_growth")


def report_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    reports.register_views({"top_selling_products": gold.best_products(Model.load(spark, raw_dir).enriched)})
    return reports.run_report(spark, "top_products")


def report_top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _report(spark, raw_dir, "top_customers")


def report_category_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _report(spark, raw_dir, "category_trend")


def report_store_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _report(spark, raw_dir, "store_performance")


def summary_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.summary_preview(Model.load(spark, raw_dir).with_stored_sales().unranked_summaries())


# --------------------------------------------------------------- insights

def category_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.category_sales(Model.load(spark, raw_dir).enriched)


def region_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.region_sales(Model.load(spark, raw_dir).enriched)


def payment_method_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.payment_method_mix(silver_transactions(spark, raw_dir))


def sales_channel_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.sales_channel_monthly(silver_transactions(spark, raw_dir))


def customer_state_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Model.load(spark, raw_dir)
    return insights.customer_state_sales(m.sales, m.customers)


def product_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.product_margin(Model.load(spark, raw_dir).enriched)


def store_daily_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.store_daily_sales(silver_transactions(spark, raw_dir))


def store_monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.store_monthly_sales(silver_transactions(spark, raw_dir))


def hourly_sales_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.hourly_profile(silver_transactions(spark, raw_dir))


def weekday_sales_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.weekday_profile(silver_transactions(spark, raw_dir))


def daily_revenue_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.daily_revenue_growth(silver_transactions(spark, raw_dir))


def store_revenue_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.store_revenue_rank(store_sales_summary(spark, raw_dir))


def signup_cohort_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return insights.signup_cohort_sales(
        silver.clean_transactions(raw.transactions), silver.clean_customers(raw.customers)
    )


def age_band_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Model.load(spark, raw_dir)
    return insights.age_band_sales(m.sales, m.customers)


def customer_repeat_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Model.load(spark, raw_dir)
    return insights.customer_repeat_rate(m.sales, m.customers)


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.customer_rfm_scores(silver_transactions(spark, raw_dir))


def subcategory_cross_sell(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.subcategory_cross_sell(Model.load(spark, raw_dir).enriched)


def store_weekly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.store_weekly_sales(silver_transactions(spark, raw_dir))


def basket_size_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.basket_size_profile(silver_transactions(spark, raw_dir))


def discount_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.discount_sales(silver_transactions(spark, raw_dir))


def approx_daily_unique_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.approx_daily_unique_customers(silver_transactions(spark, raw_dir))


def month_customer_overlap(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Store a customer sketch per day and store, then compare all months by the stored sketches alone."""
    uri = f"{root or work_root(spark, 'sketches')}/daily_store_customers"
    write_table(insights.customer_sketches(silver_transactions(spark, raw_dir)), uri)
    return insights.month_customer_overlap(read_table(spark, uri))


def approx_line_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.approx_line_value_quantiles(silver_transactions(spark, raw_dir))


# ----------------------------------------------------------------- audits

def raw_data_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.column_profile(_raw(spark, raw_dir).as_dict())


def store_orders_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecasts.store_orders_forecast(Model.load(spark, raw_dir).sales)


def customer_return_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return forecasts.customer_return_forecast(Model.load(spark, raw_dir).sales)


def unmatched_sales_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Model.load(spark, raw_dir)
    return audits.unmatched_sales(m.sales, m.products, m.customers, m.stores)


def unmatched_id_suggestions(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Model.load(spark, raw_dir)
    return audits.suggest_ids(m.sales, m.products, m.customers, m.stores)


def rejected_transactions(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Raw sale rows that cleaning drops, with reasons, written to a quarantine table and read back."""
    root = root or work_root(spark, "quarantine")
    uri = f"{root.rstrip('/')}/rejected_transactions"
    write_table(audits.rejected_sales(_raw(spark, raw_dir).transactions), uri)
    return read_table(spark, uri)


def cleaning_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Model.load(spark, raw_dir)
    clean = {"products": m.products, "customers": m.customers, "stores": m.stores, "transactions": m.sales}
    return audits.cleaning_counts(m.raw.as_dict(), clean)


def revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = Model.load(spark, raw_dir).with_stored_sales()
    s = m.unranked_summaries() | {"sales_enriched": m.enriched}
    reports.register_views({"sales_enriched": m.enriched})
    trend = reports.run_report(spark, "category_trend")
    return audits.revenue_reconciliation(
        {
            "silver_transactions": (m.sales, "total_amount"),
            "daily_sales_summary": (s["daily_sales_summary"], "daily_revenue"),
            "monthly_revenue_summary": (s["monthly_revenue_summary"], "monthly_revenue"),
            "top_selling_products": (s["top_selling_products"], "total_revenue"),
            "customer_behavior_summary": (s["customer_behavior_summary"], "total_spent"),
            "store_sales_summary": (s["store_sales_summary"], "total_sales"),
            "report_category_trend": (trend, "category_revenue"),
        }
    )


def repaired_amounts_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.repaired_amounts(_raw(spark, raw_dir).transactions)


def duplicate_ids_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.duplicate_ids(_raw(spark, raw_dir).transactions)


# ------------------------------------------------------------- layer jobs


# -------------------------------------------------------------- streaming

def _feed_glob(raw_dir: str) -> str:
    """A glob that matches only the transactions file: file sources watch folders or globs."""
    return f"{raw_dir.rstrip('/')}/transactions.parque[t]"
