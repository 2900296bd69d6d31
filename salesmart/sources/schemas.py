"""Fixed schemas of the four raw point-of-sale inputs.

Inputs are never schema-inferred: every field is nullable and typed as a typed
CSV read gives it.  Column order is the file order, which CSV binds by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("product_id", _S),
    ("product_name", _S),
    ("category", _S),
    ("subcategory", _S),
    ("unit_cost", _D),
    ("unit_price", _D),
)

CUSTOMERS = _schema(
    ("customer_id", _S),
    ("first_name", _S),
    ("last_name", _S),
    ("gender", _S),
    ("age", _I),
    ("city", _S),
    ("state", _S),
    ("signup_date", _S),
)

STORES = _schema(
    ("store_id", _S),
    ("store_name", _S),
    ("store_type", _S),
    ("city", _S),
    ("state", _S),
    ("region", _S),
    ("open_date", _S),
)

TRANSACTIONS = _schema(
    ("transaction_id", _S),
    ("transaction_ts", _S),
    ("customer_id", _S),
    ("store_id", _S),
    ("product_id", _S),
    ("quantity", _I),
    ("unit_price", _D),
    ("discount_pct", _D),
    ("total_amount", _D),
    ("payment_method", _S),
    ("sales_channel", _S),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "stores": STORES,
    "transactions": TRANSACTIONS,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The key column of each raw input.
KEYS: dict[str, str] = {
    "products": "product_id",
    "customers": "customer_id",
    "stores": "store_id",
    "transactions": "transaction_id",
}
