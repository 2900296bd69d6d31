"""Silver cleaners: one clean row per key for each raw input.

Each cleaner filters first, then deduplicates on the raw values, then tidies
only the surviving rows.  The surviving row of a key is the first when the
rows are ordered by their raw columns in schema order, each ascending, nulls
last, NaN above all numbers.  Because invalid rows are dropped before the
choice, a bad copy can never displace a good one.  Ids are kept exactly as
given: no trimming or case folding.

Extra columns on the input, such as a bronze ``ingestion_timestamp``, ride
along with the kept row without affecting the choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_key, parse_calendar_date, parse_sale_time, utc_date
from salesmart.functions.money import DISCOUNT, FACTOR, MONEY, PRICE, decimal_or_zero, finite_or_null, line_total
from salesmart.functions.text import label_or_default, title_case, upper_case
from salesmart.operators.dedupe import first_per_key
from salesmart.operators.defaults import impute_mean
from salesmart.operators.keys import require_keys
from salesmart.sources.schemas import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS

SALE_KEYS = ("transaction_id", "customer_id", "store_id", "product_id")

# Defaults of the numeric sale fields: a missing quantity is one unit, a
# missing price or discount is 0.  The total is never defaulted; it is repaired.
SALE_DEFAULTS = {"quantity": 1, "unit_price": 0.0, "discount_pct": 0.0}

# Fallback for a missing age when the input has no usable mean.
DEFAULT_AGE = 35


def _raw_columns(schema) -> list[str]:
    return [f.name for f in schema.fields]


def _extras(df: DataFrame, schema) -> list[str]:
    known = set(_raw_columns(schema))
    return [c for c in df.columns if c not in known and c != "_ts"]


# ---------------------------------------------------------------- products

def clean_products(products: DataFrame) -> DataFrame:
    """One row per product id with tidy labels, default costs and a positive list price.

    Costs and prices that are null, NaN or infinite count as 0, and both round
    half up to two places; rows whose rounded price is not above 0 go (0.004
    goes, 0.005 stays as 0.01).  The name is title-cased and stays null when
    null; category and subcategory are title-cased or ``Unknown``.
    """
    extras = _extras(products, PRODUCTS)
    priced = require_keys(products, ["product_id"]).withColumn(
        "_price", decimal_or_zero("unit_price", MONEY)
    )
    valid = priced.where(F.col("_price") > 0).drop("_price")
    kept = first_per_key(
        valid.select(*_raw_columns(PRODUCTS), *extras),
        ["product_id"],
        order_by=_raw_columns(PRODUCTS)[1:],
    )
    return kept.select(
        "product_id",
        title_case("product_name").alias("product_name"),
        label_or_default("category", "Unknown").alias("category"),
        label_or_default("subcategory", "Unknown").alias("subcategory"),
        decimal_or_zero("unit_cost", MONEY).alias("unit_cost"),
        decimal_or_zero("unit_price", MONEY).alias("unit_price"),
        *extras,
    )


# --------------------------------------------------------------- customers

def clean_customers(customers: DataFrame, ages: DataFrame | None = None) -> DataFrame:
    """One row per customer id with tidy names and places, an imputed age and a typed sign-up date.

    A null age takes the whole-number mean of every raw row's age (repeats and
    null-id rows included), or 35 when there is none or it rounds to 0; odd
    ages such as -1 or 200 are kept.  Gender and city default to ``Unknown``,
    state (upper-cased) to ``NA``; names stay null when null.  A sign-up date
    that is not a real ``yyyy-MM-dd`` day becomes null and the row stays.  The
    mean is taken over ``ages`` instead, where ``customers`` are only some of
    the raw rows.
    """
    extras = _extras(customers, CUSTOMERS)
    kept = first_per_key(
        require_keys(customers, ["customer_id"]).select(*_raw_columns(CUSTOMERS), *extras),
        ["customer_id"],
        order_by=_raw_columns(CUSTOMERS)[1:],
    )
    # The mean is a scalar over all raw rows, so fill after choosing the row.
    filled = impute_mean(kept, "age", DEFAULT_AGE, over=customers if ages is None else ages)
    return filled.select(
        "customer_id",
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        label_or_default("gender", "Unknown").alias("gender"),
        F.col("age"),
        label_or_default("city", "Unknown").alias("city"),
        label_or_default("state", "NA", style=upper_case).alias("state"),
        parse_calendar_date("signup_date").alias("signup_date"),
        *extras,
    )


# ------------------------------------------------------------------ stores

def clean_stores(stores: DataFrame) -> DataFrame:
    """One row per store id with tidy labels and a typed opening date.

    Name, type and city are title-cased and state upper-cased, all staying null
    when null; region is title-cased or ``Unknown``.  An opening date that is
    not a real ``yyyy-MM-dd`` day becomes null and the row stays.
    """
    extras = _extras(stores, STORES)
    kept = first_per_key(
        require_keys(stores, ["store_id"]).select(*_raw_columns(STORES), *extras),
        ["store_id"],
        order_by=_raw_columns(STORES)[1:],
    )
    return kept.select(
        "store_id",
        title_case("store_name").alias("store_name"),
        title_case("store_type").alias("store_type"),
        title_case("city").alias("city"),
        upper_case("state").alias("state"),
        label_or_default("region", "Unknown").alias("region"),
        parse_calendar_date("open_date").alias("open_date"),
        *extras,
    )


# ------------------------------------------------------------ transactions

def sale_checks(transactions: DataFrame) -> DataFrame:
    """Add the parsed sale time and the validity flags of each raw sale row.

    Adds ``_ts`` (the parsed time), ``_keys_ok``, ``_time_ok``,
    ``_quantity_ok`` (a null quantity counts as 1) and ``_price_ok`` (a number
    above 0; null, NaN and infinity fail).
    """
    keys_ok = F.lit(True)
    for name in SALE_KEYS:
        keys_ok = keys_ok & F.col(name).isNotNull()
    price = finite_or_null(F.col("unit_price"))
    return transactions.withColumns(
        {
            "_ts": parse_sale_time("transaction_ts"),
        }
    ).withColumns(
        {
            "_keys_ok": keys_ok,
            "_time_ok": F.col("_ts").isNotNull(),
            "_quantity_ok": F.coalesce(F.col("quantity"), F.lit(1)) > 0,
            "_price_ok": F.coalesce(price > 0, F.lit(False)),
        }
    )


def valid_sale_rows(transactions: DataFrame) -> DataFrame:
    """The raw sale rows with a readable time, a positive quantity and a positive price.

    A null quantity counts as 1.  Discount and total are not tested, nor are
    the keys.  All raw columns are returned unchanged, plus the parsed ``_ts``.
    """
    checked = sale_checks(transactions)
    valid = checked.where(F.col("_time_ok") & F.col("_quantity_ok") & F.col("_price_ok"))
    return valid.drop("_keys_ok", "_time_ok", "_quantity_ok", "_price_ok")


def kept_sale_rows(transactions: DataFrame) -> DataFrame:
    """The raw sale rows that survive cleaning: one per transaction id.

    Rows missing any of the four ids, or failing :func:`valid_sale_rows`, go
    first; then the first row per id by the raw columns is kept.  Raw columns
    are returned unchanged, with any extra columns and the parsed ``_ts``.
    """
    extras = _extras(transactions, TRANSACTIONS)
    raw = _raw_columns(TRANSACTIONS)
    valid = valid_sale_rows(require_keys(transactions, SALE_KEYS))
    return first_per_key(
        valid.select(*raw, *extras, "_ts"), ["transaction_id"], order_by=raw[1:], method="window"
    )


def finish_sales(kept: DataFrame, extras: list[str] | None = None) -> DataFrame:
    """Turn kept raw sale rows (with ``_ts``) into clean silver rows."""
    extras = extras if extras is not None else _extras(kept, TRANSACTIONS)
    quantity = F.coalesce(F.col("quantity"), F.lit(1))
    price = decimal_or_zero("unit_price", PRICE)
    discount = decimal_or_zero("discount_pct", DISCOUNT)
    day = utc_date("_ts")
    return kept.select(
        "transaction_id",
        F.col("_ts").alias("transaction_ts"),
        "customer_id",
        "store_id",
        "product_id",
        quantity.cast("int").alias("quantity"),
        price.alias("unit_price"),
        discount.alias("discount_pct"),
        line_total(quantity, decimal_or_zero("unit_price", FACTOR), decimal_or_zero("discount_pct", FACTOR), F.col("total_amount")).alias("total_amount"),
        title_case("payment_method").alias("payment_method"),
        title_case("sales_channel").alias("sales_channel"),
        day.alias("transaction_date"),
        month_key(day).alias("year_month"),
        *extras,
    )


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """One valid row per transaction id, with defaults, a repaired total and calendar keys.

    Rows missing any of the four ids, with an unreadable time, a quantity of 0
    or below (a null quantity counts as 1) or a price that is not a number above
    0 are dropped; the first remaining row per id by the raw columns is kept.
    Prices and discounts keep four places (missing ones count as 0), the total
    is the trusted or rebuilt line total (see
    :func:`salesmart.functions.money.line_total`), tender and channel are
    title-cased, and ``transaction_date`` / ``year_month`` come from the UTC
    sale time.
    """
    extras = _extras(transactions, TRANSACTIONS)
    return finish_sales(kept_sale_rows(transactions), extras)
