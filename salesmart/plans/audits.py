"""Data-quality audits: what cleaning dropped, what failed to match, what adds up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import MONEY, finite_or_null, money_sum
from salesmart.plans.silver import SALE_KEYS, finish_sales, kept_sale_rows, sale_checks
from salesmart.sources.schemas import TRANSACTIONS
from salesmart.sources.tables import materialize

RAW_SALE_COLUMNS = [f.name for f in TRANSACTIONS.fields]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def unmatched_ids(sales: DataFrame, products: DataFrame, customers: DataFrame, stores: DataFrame) -> list[DataFrame]:
    """For products, customers and stores: each sold id without a clean row, with its sales and their revenue.

    An id is unmatched when no clean row has an exactly equal one, so lower-case
    or padded ids count as unmatched.  Sales are summed up by id first, so an id
    with very many sales meets the other table as one row.  Both sides are then
    dealt out by id, so a merge join moves neither again nor sends one to the driver.
    """
    parts = []
    for name, key, known in (("product", "product_id", products), ("customer", "customer_id", customers), ("store", "store_id", stores)):
        sold = sales.groupBy(key).agg(F.count("*").alias("sales_count"), money_sum("total_amount").alias("revenue"))
        missing = sold.join(known.select(key).hint("merge"), key, "left_anti")
        parts.append(missing.select(F.lit(name).alias("dimension"), F.col(key).alias("unmatched_id"), "sales_count", "revenue"))
    return parts


def unmatched_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Per dimension: clean sales whose key matches no clean dimension row.

    Each of product, customer and store gets a row, with zeros when every sale
    matched.
    """
    parts = []
    for name, missing in zip(("product", "customer", "store"), unmatched_ids(sales, products, customers, stores)):
        parts.append(
            missing.agg(
                F.coalesce(F.sum("sales_count"), F.lit(0)).alias("unmatched_sales"),
                F.coalesce(money_sum("revenue"), F.lit(0).cast(MONEY)).alias("unmatched_revenue"),
                F.count("*").alias("unmatched_keys"),
            ).select(F.lit(name).alias("dimension"), "*")
        )
    return _union(parts)


def suggest_ids(sales: DataFrame, products: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """For each unmatched id, the known id that is one edit away, if there is exactly one.

    An edit adds, leaves out or replaces one character.  Two ids are one edit
    apart if one is the other without a character, or if both are equal without
    the character at the same place.  So both sides list their ids with each
    character left out, and an ordinary equi-join finds all neighbours.  Spark
    takes these lists for as small as the ids, so it is told not to broadcast them.
    """
    parts = []
    known = (products.select("product_id"), customers.select("customer_id"), stores.select("store_id"))
    for missing, ids in zip(unmatched_ids(sales, products, customers, stores), known):
        left = _with_gaps(missing.select("unmatched_id"), whole="known longer", shorter="known shorter")
        right = _with_gaps(ids.toDF("known_id"), whole="known shorter", shorter="known longer")
        near = left.join(right.hint("merge"), ["form", "text"]).select("unmatched_id", "known_id").distinct()
        near = near.groupBy("unmatched_id").agg(F.count("*").alias("near_ids"), F.min("known_id").alias("first_id"))
        parts.append(missing.join(near.hint("merge"), "unmatched_id", "left"))
    only = F.when(F.col("near_ids") == 1, F.col("first_id"))
    return _union(parts).select("dimension", "unmatched_id", "sales_count", "revenue", F.coalesce("near_ids", F.lit(0)).alias("near_ids"), only.alias("suggested_id"))


def _with_gaps(ids: DataFrame, whole: str, shorter: str) -> DataFrame:
    """Add (form, text): the id itself, and without each character in turn, once for its place and once for any place.

    ``whole`` names the form in which the id itself meets the other side's
    shortened ids, ``shorter`` that of its shortened ids.
    """
    id = F.col(ids.columns[0])
    without = lambda i: F.concat(F.substring(id, F.lit(1), i - 1), F.substring(id, i + 1, F.char_length(id)))
    places = F.when(F.char_length(id) > 0, F.sequence(F.lit(1), F.char_length(id))).otherwise(F.array().cast("array<int>"))
    form = lambda name, text: F.struct(name.alias("form"), text.alias("text"))
    same_place = F.transform(places, lambda i: form(i.cast("string"), without(i)))
    any_place = F.transform(places, lambda i: form(F.lit(shorter), without(i)))
    return ids.select(id, F.inline(F.concat(F.array(form(F.lit(whole), id)), same_place, any_place)))


def rejected_sales(transactions: DataFrame) -> DataFrame:
    """Every raw sale row that cleaning does not keep, once per occurrence, with the reason.

    The reason is the first that applies: ``missing_key`` (one of the four ids
    is null), ``bad_time``, ``bad_quantity`` (0 or below), ``bad_price`` (not a
    number above 0), else ``duplicate`` (a valid row whose id kept another
    occurrence).  Duplicates are the valid rows minus the kept rows as a
    multiset (``exceptAll``): each group of identical rows is counted once by a
    partial aggregate and only the surplus copies are emitted, so a heavily
    repeated id never gathers in one place.  Only rows whose id comes more than
    once take part in this; they are stored first.  Clean rows plus rejected rows
    equal the raw rows.
    """
    checked = sale_checks(transactions)
    reason = (
        F.when(~F.col("_keys_ok"), "missing_key")
        .when(~F.col("_time_ok"), "bad_time")
        .when(~F.col("_quantity_ok"), "bad_quantity")
        .when(~F.col("_price_ok"), "bad_price")
    )
    flagged = checked.withColumn("reason", reason)
    invalid = flagged.where(F.col("reason").isNotNull()).select(*RAW_SALE_COLUMNS, "reason")
    valid = flagged.where(F.col("reason").isNull()).select(*RAW_SALE_COLUMNS)
    repeated = materialize(valid.groupBy("transaction_id").count().where("count > 1").select("transaction_id"), "repeated-ids")
    copies = materialize(valid.join(repeated, "transaction_id", "left_semi").select(*RAW_SALE_COLUMNS), "repeated-sales")
    duplicates = copies.exceptAll(kept_sale_rows(copies).select(*RAW_SALE_COLUMNS)).withColumn("reason", F.lit("duplicate"))
    return invalid.unionByName(duplicates)


def cleaning_counts(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Rows in and out of cleaning for each input table.

    Each side is counted by its own global aggregate; the per-table rows are
    then combined by name, a group of two rows each.
    """
    parts = []
    for name in ("products", "customers", "stores", "transactions"):
        for side, frames in (("raw_rows", raw), ("silver_rows", clean)):
            parts.append(
                frames[name].agg(F.count(F.lit(1)).alias("_n")).select(
                    F.lit(name).alias("table_name"), F.lit(side).alias("_side"), "_n"
                )
            )
    counted = _union(parts).groupBy("table_name").agg(
        F.sum(F.when(F.col("_side") == "raw_rows", F.col("_n"))).cast("long").alias("raw_rows"),
        F.sum(F.when(F.col("_side") == "silver_rows", F.col("_n"))).cast("long").alias("silver_rows"),
    )
    return counted.withColumn("dropped_rows", F.col("raw_rows") - F.col("silver_rows"))


def revenue_reconciliation(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per source table: its row count and the exact total of its revenue column.

    ``sources`` maps a source name to ``(table, revenue column)``.  Every total
    should be the same; a difference points at rows lost or counted twice.
    """
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(money_sum(col), F.lit(0).cast(MONEY)).alias("total_revenue"),
        ).select(F.lit(name).alias("source"), "row_count", "total_revenue")
        for name, (df, col) in sources.items()
    ]
    return _union(parts)


def repaired_amounts(transactions: DataFrame) -> DataFrame:
    """Per month: clean lines that kept the till total and lines whose total was rebuilt.

    A line is rebuilt when its raw total is null, NaN, infinite or not above 0.
    """
    kept = kept_sale_rows(transactions.select(*RAW_SALE_COLUMNS)).withColumn(
        "_supplied", F.col("total_amount")
    )
    clean = finish_sales(kept, extras=["_supplied"])
    s = F.col("_supplied")
    trusted = F.coalesce(finite_or_null(s) > 0, F.lit(False))
    return clean.groupBy("year_month").agg(
        F.count(F.when(trusted, 1)).alias("trusted_lines"),
        F.count(F.when(~trusted, 1)).alias("repaired_lines"),
        F.coalesce(money_sum(F.when(trusted, F.col("total_amount"))), F.lit(0).cast(MONEY)).alias(
            "trusted_revenue"
        ),
        F.coalesce(money_sum(F.when(~trusted, F.col("total_amount"))), F.lit(0).cast(MONEY)).alias(
            "repaired_revenue"
        ),
    )


def duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Sale ids that arrive in more than one raw row, with copies and distinct versions.

    ``versions`` counts distinct rows over all eleven columns (nulls equal
    nulls, NaN equals NaN); 1 means plain repeats.  Two aggregates: identical
    rows first collapse with their count, then the versions of each id are
    counted, so repeats are combined before any shuffle.
    """
    raw = transactions.select(*RAW_SALE_COLUMNS).where(F.col("transaction_id").isNotNull())
    versions = raw.groupBy(*RAW_SALE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


__all__ = [
    "SALE_KEYS",
    "cleaning_counts",
    "duplicate_ids",
    "rejected_sales",
    "repaired_amounts",
    "revenue_reconciliation",
    "unmatched_sales",
]


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, missing, blank, NaN and distinct values, and the range.

    Text has a text range and numbers a number range, which leaves out NaN; a
    column without values has neither.  Equal values are counted together
    first, so one shuffle of distinct values serves all columns.
    """
    return reduce(DataFrame.unionByName, [_profile(name, df) for name, df in tables.items()])


def _profile(name: str, df: DataFrame) -> DataFrame:
    cells, empty = [], []
    for field, kind in df.dtypes:
        text, number = (F.col(field), F.lit(None)) if kind == "string" else (F.lit(None), F.col(field))
        cells.append(F.struct(F.lit(field).alias("column_name"), text.cast("string").alias("text"), number.cast("double").alias("number")))
        empty.append(F.struct(F.lit(field).alias("column_name")))
    values = df.select(F.inline(F.array(*cells))).groupBy("column_name", "text", "number").agg(F.count("*").alias("n"))
    # One row of weight 0 for each column keeps the columns of an empty table.
    columns = df.sparkSession.range(1).select(F.inline(F.array(*empty)))
    values = values.union(columns.selectExpr("column_name", "CAST(NULL AS STRING)", "CAST(NULL AS DOUBLE)", "0L"))
    rows_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    text, number = F.col("text"), F.col("number")
    some = text.isNotNull() | number.isNotNull()
    real = F.when(~F.isnan(number), number)
    return values.groupBy(F.lit(name).alias("table_name"), "column_name").agg(
        F.sum("n").alias("row_count"),
        rows_where(~some).alias("null_count"),
        rows_where(text.rlike(r"\A[\x20\x09-\x0D]*\z")).alias("blank_count"),
        rows_where(F.isnan(number)).alias("nan_count"),
        F.count_if(some).alias("distinct_count"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
        F.min(real).alias("min_number"),
        F.max(real).alias("max_number"),
    )
