"""SQL reports over the gold tables, and the summary preview.

Gold tables are registered as temporary views under their table names, so
these reports, and any ad hoc SQL, can refer to them by name.  Report text
lives in the ``reports`` folder next to this module.
"""

from __future__ import annotations

from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GOLD_TABLES = (
    "sales_enriched",
    "daily_sales_summary",
    "monthly_revenue_summary",
    "top_selling_products",
    "customer_behavior_summary",
    "store_sales_summary",
)

# The gold table that each report reads.
REPORTS = {
    "daily_sales": "daily_sales_summary",
    "monthly_growth": "monthly_revenue_summary",
    "top_products": "top_selling_products",
    "top_customers": "customer_behavior_summary",
    "category_trend": "sales_enriched",
    "store_performance": "store_sales_summary",
}


def report_sql(name: str) -> str:
    """The SQL text of report ``name``."""
    return resources.files("salesmart.plans").joinpath("reports", f"{name}.sql").read_text()


def register_views(tables: dict[str, DataFrame]) -> None:
    """Make each table queryable in SQL under its name (session temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_report(spark: SparkSession, name: str) -> DataFrame:
    """Run report ``name`` against the registered gold views."""
    return spark.sql(report_sql(name))


# How each summary is ordered for its preview: (summary, key, measure or None).
PREVIEW_ORDER = (
    ("daily_sales_summary", "transaction_date", None),
    ("monthly_revenue_summary", "year_month", None),
    ("top_selling_products", "product_id", "total_revenue"),
    ("customer_behavior_summary", "customer_id", "total_spent"),
    ("store_sales_summary", "store_id", "total_sales"),
)


def summary_preview(summaries: dict[str, DataFrame], rows: int = 10) -> DataFrame:
    """The first ``rows`` rows of each summary in report order, as (summary, position, row_key).

    Dated summaries run by key ascending; the others by their measure
    descending, ties to the smaller key, a null key last.  ``row_key`` is the
    key as text (dates as ``yyyy-MM-dd``).  Each preview is a top-k
    (``orderBy().limit()``), which Spark runs as a per-task top-k and a merge of
    at most ``rows`` rows per task.
    """
    parts = []
    for name, key, measure in PREVIEW_ORDER:
        order = [F.col(key).asc_nulls_last()]
        if measure is not None:
            order = [F.col(measure).desc_nulls_last()] + order
        top = summaries[name].orderBy(*order).limit(rows)
        ordered = top.select(
            F.lit(name).alias("summary"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
            F.col(key).cast("string").alias("row_key"),
        )
        parts.append(ordered)
    return reduce(DataFrame.unionByName, parts)
