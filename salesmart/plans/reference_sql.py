"""Reference SQL: each query restated in DuckDB SQL over the raw inputs.

These statements are independent restatements of what the Spark queries
compute, used by the tests to check the Spark plans on real tables.  Every
constant is one self-contained ``WITH ... SELECT`` statement over the raw
tables ``products``, ``customers``, ``stores`` and ``transactions``.

The small functions below only spell out repeated SQL expressions.
"""

from __future__ import annotations

from salesmart.sources.schemas import RAW_SCHEMAS


def squeeze(x: str) -> str:
    """Cut edge spaces, collapse white space runs to one space."""
    return f"regexp_replace(trim({x}, ' '), '[ \\t\\n\\v\\f\\r]+', ' ', 'g')"


def titled(x: str) -> str:
    """Full lower case, then each word's first character upper-cased by the single-character map."""
    low = f"lower(replace({squeeze(x)}, 'İ', 'i' || chr(775)))"
    first = "CASE WHEN length(upper(w[1])) = 1 AND upper(w[1]) <> 'ẞ' THEN upper(w[1]) ELSE w[1] END"
    return f"array_to_string(list_transform(string_split({low}, ' '), lambda w: ({first}) || w[2:]), ' ')"


def upped(x: str) -> str:
    """Full upper case after squeezing."""
    return f"replace(upper({squeeze(x)}), 'ẞ', 'SS')"


def finite(x: str) -> str:
    return f"(CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END)"


def dec(x: str, t: str) -> str:
    """A double at its shortest decimal form, rounded half up to type ``t``; missing gives 0."""
    return f"coalesce(try_cast({finite(x)}::varchar AS {t}), 0::{t})"


def day_of(s: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({s}, '\\s*\\d{{4}}-\\d{{2}}-\\d{{2}}\\s*') "
        f"THEN try_strptime(regexp_extract({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}'), '%Y-%m-%d')::DATE END)"
    )


def sale_time(s: str) -> str:
    full = "'\\s*\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:[0-5]\\d:[0-5]\\d(\\.\\d{1,6})?\\s*'"
    parts = "'(\\d{4}-\\d{2}-\\d{2})[ T](\\d{2}:\\d{2}:\\d{2})'"
    frac = f"coalesce(rpad(nullif(regexp_extract({s}, '\\.(\\d{{1,6}})', 1), ''), 6, '0')::BIGINT, 0)"
    base = (
        f"try_strptime(regexp_extract({s}, {parts}, 1) || ' ' || regexp_extract({s}, {parts}, 2), "
        f"'%Y-%m-%d %H:%M:%S')"
    )
    return f"(CASE WHEN regexp_full_match({s}, {full}) THEN {base} + to_microseconds({frac}) END)"


def half_up_mean(total: str, n: str) -> str:
    """Exact half-up mean of two-place money over ``n`` lines."""
    return (
        f"(CASE WHEN {n} > 0 THEN (sign({total}) * ((2 * abs({total} * 100)::HUGEINT + {n}) "
        f"// (2 * {n})))::DECIMAL(38,0) / 100 END)::DECIMAL(18,2)"
    )


def half_up_pct(a: str, b: str) -> str:
    """Exact half-up ``100 * a / b`` for two-place money."""
    ac = f"abs(({a}) * 100)::HUGEINT"
    bc = f"abs(({b}) * 100)::HUGEINT"
    return (
        f"(CASE WHEN ({b}) <> 0 THEN (sign({a}) * sign({b}) * ((2 * {ac} * 10000 + {bc}) // (2 * {bc})))"
        f"::DECIMAL(38,0) / 100 END)::DECIMAL(18,2)"
    )


def _order(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


SALE_ORDER = _order(
    "transaction_ts, customer_id, store_id, product_id, quantity, unit_price, discount_pct, "
    "total_amount, payment_method, sales_channel"
)

SILVER_PRODUCTS_CTE = f"""
silver_products AS (
    SELECT product_id,
           {titled('product_name')} AS product_name,
           coalesce({titled('category')}, 'Unknown') AS category,
           coalesce({titled('subcategory')}, 'Unknown') AS subcategory,
           {dec('unit_cost', 'DECIMAL(18,2)')} AS unit_cost,
           {dec('unit_price', 'DECIMAL(18,2)')} AS unit_price
    FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
               {_order('product_name, category, subcategory, unit_cost, unit_price')}) AS rn
        FROM products
        WHERE product_id IS NOT NULL AND {dec('unit_price', 'DECIMAL(18,2)')} > 0
    ) WHERE rn = 1
)"""

MEAN_AGE = (
    "(SELECT CASE WHEN count(age) = 0 THEN 35 "
    "WHEN (2 * abs(sum(age)) + count(age)) // (2 * count(age)) = 0 THEN 35 "
    "ELSE sign(sum(age)) * ((2 * abs(sum(age)) + count(age)) // (2 * count(age))) END FROM customers)"
)

SILVER_CUSTOMERS_CTE = f"""
silver_customers AS (
    SELECT customer_id,
           {titled('first_name')} AS first_name,
           {titled('last_name')} AS last_name,
           coalesce({titled('gender')}, 'Unknown') AS gender,
           coalesce(age, {MEAN_AGE})::INTEGER AS age,
           coalesce({titled('city')}, 'Unknown') AS city,
           coalesce({upped('state')}, 'NA') AS state,
           {day_of('signup_date')} AS signup_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
               {_order('first_name, last_name, gender, age, city, state, signup_date')}) AS rn
        FROM customers WHERE customer_id IS NOT NULL
    ) WHERE rn = 1
)"""

SILVER_STORES_CTE = f"""
silver_stores AS (
    SELECT store_id,
           {titled('store_name')} AS store_name,
           {titled('store_type')} AS store_type,
           {titled('city')} AS city,
           {upped('state')} AS state,
           coalesce({titled('region')}, 'Unknown') AS region,
           {day_of('open_date')} AS open_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY
               {_order('store_name, store_type, city, state, region, open_date')}) AS rn
        FROM stores WHERE store_id IS NOT NULL
    ) WHERE rn = 1
)"""

SALE_ROWS_CTE = f"""
sale_rows AS (
    SELECT *,
           {sale_time('transaction_ts')} AS ts,
           (transaction_id IS NOT NULL AND customer_id IS NOT NULL
            AND store_id IS NOT NULL AND product_id IS NOT NULL) AS keys_ok,
           coalesce(quantity, 1) > 0 AS quantity_ok,
           coalesce({finite('unit_price')} > 0, false) AS price_ok
    FROM transactions
),
kept_sales AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {SALE_ORDER}) AS rn
        FROM sale_rows WHERE keys_ok AND ts IS NOT NULL AND quantity_ok AND price_ok
    ) WHERE rn = 1
)"""

_PRICE = dec("unit_price", "DECIMAL(14,4)")
_DISC = dec("discount_pct", "DECIMAL(7,4)")

SILVER_TRANSACTIONS_CTE = f"""
silver_transactions AS (
    SELECT transaction_id,
           ts AS transaction_ts,
           customer_id, store_id, product_id,
           coalesce(quantity, 1)::INTEGER AS quantity,
           {_PRICE} AS unit_price,
           {_DISC} AS discount_pct,
           CASE WHEN total_amount > 0 AND NOT isnan(total_amount)
                THEN try_cast(total_amount::varchar AS DECIMAL(18,2))
                ELSE round(coalesce(quantity, 1)::DECIMAL(10,0) * {_PRICE}
                           * (1::DECIMAL(1,0) - {_DISC}), 2)::DECIMAL(18,2)
           END AS total_amount,
           {titled('payment_method')} AS payment_method,
           {titled('sales_channel')} AS sales_channel,
           ts::DATE AS transaction_date,
           strftime(ts, '%Y-%m') AS year_month
    FROM kept_sales
)"""

SALES_ENRICHED_CTE = """
sales_enriched AS (
    SELECT t.transaction_id, t.transaction_ts, t.transaction_date, t.year_month,
           t.customer_id, concat_ws(' ', c.first_name, c.last_name) AS customer_name,
           c.gender, c.age, c.city AS customer_city, c.state AS customer_state,
           t.store_id, s.store_name, s.store_type, s.city AS store_city, s.state AS store_state, s.region,
           t.product_id, p.product_name, p.category, p.subcategory,
           t.quantity, p.unit_cost, t.unit_price, t.discount_pct, t.total_amount,
           t.payment_method, t.sales_channel
    FROM silver_transactions t
    LEFT JOIN silver_products p ON t.product_id = p.product_id
    LEFT JOIN silver_customers c ON t.customer_id = c.customer_id
    LEFT JOIN silver_stores s ON t.store_id = s.store_id
)"""

SILVER = ",".join(
    [SILVER_PRODUCTS_CTE, SILVER_CUSTOMERS_CTE, SILVER_STORES_CTE, SALE_ROWS_CTE, SILVER_TRANSACTIONS_CTE,
     SALES_ENRICHED_CTE]
)


def with_silver(select: str) -> str:
    """One statement: the silver and wide-table definitions, then ``select``."""
    return f"WITH {SILVER}\n{select}"


def _profile(table: str, column: str, text: bool) -> str:
    """Missing, blank, NaN and distinct values and the range of one raw column."""
    blank = f"count(*) FILTER (WHERE regexp_full_match({column}, '[ \\t\\n\\v\\f\\r]*'))" if text else "0"
    nan = "0" if text else f"count(*) FILTER (WHERE isnan({column}::DOUBLE))"
    low, high = ((f"{f}({column}) FILTER (WHERE {'true' if text else f'NOT isnan({column}::DOUBLE)'})") for f in ("min", "max"))
    ranges = f"{low}, {high}, NULL::DOUBLE, NULL::DOUBLE" if text else f"NULL::VARCHAR, NULL::VARCHAR, {low}::DOUBLE, {high}::DOUBLE"
    return (
        f"SELECT '{table}', '{column}', count(*), count(*) - count({column}), {blank}, {nan}, "
        f"count(DISTINCT {column}), {ranges} FROM {table}"
    )


# Reference statements by query name.

_REV = "sum(total_amount)::DECIMAL(18,2)"
_UNITS = "sum(quantity)::BIGINT"
_ORDERS = "count(DISTINCT transaction_id)"
_RAW_SALE = (
    "transaction_id, transaction_ts, customer_id, store_id, product_id, quantity, unit_price, "
    "discount_pct, total_amount, payment_method, sales_channel"
)

DAILY = f"""
daily AS (
    SELECT transaction_date,
           {_ORDERS} AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           {_UNITS} AS items_sold,
           {_REV} AS daily_revenue,
           {half_up_mean('sum(total_amount)', 'count(total_amount)')} AS average_order_value
    FROM silver_transactions GROUP BY transaction_date
)"""

MONTHLY = f"""
monthly AS (
    SELECT year_month, monthly_revenue, prev AS previous_month_revenue,
           {half_up_pct('monthly_revenue - prev', 'prev')} AS revenue_growth_pct
    FROM (SELECT year_month, {_REV} AS monthly_revenue,
                 lag({_REV}) OVER (ORDER BY year_month) AS prev
          FROM silver_transactions GROUP BY year_month)
)"""

PRODUCTS = f"""
product_sales AS (
    SELECT product_id, product_name, category, {_UNITS} AS units_sold, {_REV} AS total_revenue,
           {_ORDERS} AS orders_count,
           (dense_rank() OVER (ORDER BY {_REV} DESC))::INTEGER AS sales_rank
    FROM sales_enriched GROUP BY product_id, product_name, category
)"""

CUSTOMERS = f"""
customer_sales AS (
    SELECT customer_id, customer_name, gender, age, {_ORDERS} AS orders_count, {_REV} AS total_spent,
           {half_up_mean('sum(total_amount)', 'count(total_amount)')} AS avg_order_value,
           max(transaction_date) AS last_purchase_date,
           count(DISTINCT product_id) AS unique_products_purchased
    FROM sales_enriched GROUP BY customer_id, customer_name, gender, age
)"""

STORES = f"""
store_sales AS (
    SELECT store_id, store_name, store_type, region, store_city, store_state,
           {_ORDERS} AS orders_count, {_REV} AS total_sales, {_UNITS} AS items_sold,
           count(DISTINCT customer_id) AS customer_count,
           {half_up_mean('sum(total_amount)', 'count(total_amount)')} AS avg_order_value
    FROM sales_enriched GROUP BY store_id, store_name, store_type, region, store_city, store_state
)"""

TREND = f"""
trend AS (
    SELECT year_month, category, {_REV} AS category_revenue, {_UNITS} AS units_sold
    FROM sales_enriched GROUP BY year_month, category
)"""


def _with(ctes: list[str], select: str) -> str:
    return with_silver(("," + ",".join(ctes) if ctes else "") + "\n" + select)


_KEEP_REASON = f"""
reasons AS (
    SELECT {_RAW_SALE},
           CASE WHEN NOT keys_ok THEN 'missing_key'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN NOT quantity_ok THEN 'bad_quantity'
                WHEN NOT price_ok THEN 'bad_price'
                WHEN row_number() OVER (PARTITION BY transaction_id, keys_ok AND ts IS NOT NULL
                                        AND quantity_ok AND price_ok ORDER BY {SALE_ORDER}) > 1 THEN 'duplicate'
           END AS reason
    FROM sale_rows
)"""

QUERIES: dict[str, str] = {
    "squeeze_whitespace": f"SELECT product_id, product_name, {squeeze('product_name')} AS squeezed_name FROM products",
    "title_case": f"SELECT customer_id, last_name, {titled('last_name')} AS titled_last_name FROM customers",
    "upper_case": f"SELECT customer_id, state, {upped('state')} AS upper_state FROM customers",
    "full_name": (
        f"SELECT customer_id, concat_ws(' ', {titled('first_name')}, {titled('last_name')}) AS customer_name "
        "FROM customers"
    ),
    "parse_sale_time": f"SELECT transaction_id, transaction_ts, {sale_time('transaction_ts')} AS sale_ts FROM transactions",
    "parse_calendar_date": f"SELECT customer_id, signup_date, {day_of('signup_date')} AS signup_day FROM customers",
    "calendar_keys": (
        f"SELECT transaction_id, {sale_time('transaction_ts')}::DATE AS sale_date, "
        f"strftime({sale_time('transaction_ts')}, '%Y-%m') AS year_month FROM transactions"
    ),
    "label_defaults": (
        f"SELECT customer_id, coalesce({titled('gender')}, 'Unknown') AS gender, "
        f"coalesce({titled('city')}, 'Unknown') AS city, coalesce({upped('state')}, 'NA') AS state FROM customers"
    ),
    "impute_mean": f"SELECT customer_id, coalesce(age, {MEAN_AGE})::INTEGER AS age FROM customers",
    "repair_amount": (
        f"SELECT transaction_id, quantity, unit_price, discount_pct, total_amount, "
        f"CASE WHEN total_amount > 0 AND NOT isnan(total_amount) "
        f"THEN try_cast(total_amount::varchar AS DECIMAL(18,2)) "
        f"ELSE round(coalesce(quantity, 1)::DECIMAL(10,0) * {_PRICE} * (1::DECIMAL(1,0) - {_DISC}), 2)::DECIMAL(18,2) "
        f"END AS line_total FROM transactions"
    ),
    "load_stamp": f"SELECT {_RAW_SALE}, TIMESTAMP '2026-01-01 00:00:00' AS ingestion_timestamp FROM transactions",
    "dedupe_by_key": (
        f"SELECT {_RAW_SALE} FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id "
        f"ORDER BY {SALE_ORDER}) AS rn FROM transactions) WHERE rn = 1"
    ),
    "require_keys": (
        f"SELECT {_RAW_SALE} FROM transactions WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL "
        "AND store_id IS NOT NULL AND product_id IS NOT NULL"
    ),
    "valid_rows": with_silver(f"SELECT {_RAW_SALE} FROM sale_rows WHERE ts IS NOT NULL AND quantity_ok AND price_ok"),
    "fill_defaults": (
        "SELECT transaction_id, transaction_ts, customer_id, store_id, product_id, coalesce(quantity, 1) AS quantity, "
        f"coalesce({finite('unit_price')}, 0.0) AS unit_price, coalesce({finite('discount_pct')}, 0.0) AS discount_pct, "
        "total_amount, payment_method, sales_channel FROM transactions"
    ),
    "silver_products": with_silver("SELECT * FROM silver_products"),
    "silver_customers": with_silver("SELECT * FROM silver_customers"),
    "silver_stores": with_silver("SELECT * FROM silver_stores"),
    "silver_transactions": with_silver("SELECT * FROM silver_transactions"),
    "sales_enriched": with_silver("SELECT * FROM sales_enriched"),
    "daily_sales_summary": _with([DAILY], "SELECT * FROM daily ORDER BY transaction_date"),
    "monthly_revenue_summary": _with([MONTHLY], "SELECT * FROM monthly ORDER BY year_month"),
    "top_selling_products": _with([PRODUCTS], "SELECT * FROM product_sales"),
    "customer_behavior_summary": _with([CUSTOMERS], "SELECT * FROM customer_sales"),
    "store_sales_summary": _with([STORES], "SELECT * FROM store_sales"),
    "summary_preview": _with(
        [DAILY, MONTHLY, PRODUCTS, CUSTOMERS, STORES],
        """SELECT * FROM (
            SELECT 'daily_sales_summary' AS summary,
                   (row_number() OVER (ORDER BY transaction_date ASC NULLS LAST))::INTEGER AS position,
                   strftime(transaction_date, '%Y-%m-%d') AS row_key FROM daily
            UNION ALL
            SELECT 'monthly_revenue_summary', (row_number() OVER (ORDER BY year_month ASC NULLS LAST))::INTEGER,
                   year_month FROM monthly
            UNION ALL
            SELECT 'top_selling_products',
                   (row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST))::INTEGER,
                   product_id FROM product_sales
            UNION ALL
            SELECT 'customer_behavior_summary',
                   (row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS LAST))::INTEGER,
                   customer_id FROM customer_sales
            UNION ALL
            SELECT 'store_sales_summary',
                   (row_number() OVER (ORDER BY total_sales DESC NULLS LAST, store_id ASC NULLS LAST))::INTEGER,
                   store_id FROM store_sales
        ) WHERE position <= 10""",
    ),
    "category_sales_summary": with_silver(
        f"""SELECT category, {_REV} AS revenue, {_UNITS} AS units_sold, {_ORDERS} AS orders_count,
               count(DISTINCT product_id) AS product_count,
               (dense_rank() OVER (ORDER BY {_REV} DESC))::INTEGER AS revenue_rank
        FROM sales_enriched GROUP BY category"""
    ),
    "region_sales_summary": with_silver(
        f"""SELECT region, count(DISTINCT store_id) AS store_count, {_ORDERS} AS orders_count, {_REV} AS revenue,
               {_UNITS} AS units_sold, count(DISTINCT customer_id) AS customer_count
        FROM sales_enriched GROUP BY region"""
    ),
    "payment_method_mix": with_silver(
        f"""SELECT payment_method, orders_count, revenue, {half_up_pct('revenue', 'all_revenue')} AS revenue_share_pct
        FROM (SELECT payment_method, {_ORDERS} AS orders_count, {_REV} AS revenue,
                     sum({_REV}) OVER () AS all_revenue
              FROM silver_transactions GROUP BY payment_method)"""
    ),
    "sales_channel_monthly": with_silver(
        f"""SELECT year_month, sales_channel, {_ORDERS} AS orders_count, {_UNITS} AS units_sold, {_REV} AS revenue
        FROM silver_transactions GROUP BY year_month, sales_channel"""
    ),
    "customer_repeat_rate": with_silver(
        f"""SELECT signup_month, count(*) AS customer_count, count(*) FILTER (WHERE months > 1) AS repeat_customers,
                   {half_up_pct('count(*) FILTER (WHERE months > 1)', 'count(*)')} AS repeat_rate_pct
            FROM (SELECT t.customer_id, strftime(any_value(c.signup_date), '%Y-%m') AS signup_month,
                         count(DISTINCT t.year_month) AS months
                  FROM silver_transactions t LEFT JOIN silver_customers c ON t.customer_id = c.customer_id GROUP BY 1)
            GROUP BY 1"""
    ),
    "customer_rfm_scores": with_silver(
        f"""SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
                   (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
                   (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS monetary_score
            FROM (SELECT customer_id, max(transaction_date) AS last_purchase_date, {_ORDERS} AS orders_count,
                         {_REV} AS total_spent FROM silver_transactions GROUP BY 1)"""
    ),
    "subcategory_cross_sell": with_silver(
        """, bought AS (SELECT DISTINCT customer_id, subcategory FROM sales_enriched WHERE subcategory IS NOT NULL),
           buyers AS (SELECT subcategory, count(*) AS n FROM bought GROUP BY 1),
           pairs AS (SELECT a.subcategory AS a, b.subcategory AS b, count(*) AS n FROM bought a
                     JOIN bought b ON a.customer_id = b.customer_id AND a.subcategory < b.subcategory GROUP BY 1, 2)
           SELECT a, b, x.n AS customers_a, y.n AS customers_b, p.n AS customers_both,
                  (((20000 * p.n * (SELECT count(DISTINCT customer_id) FROM bought) + x.n * y.n) // (2 * x.n * y.n))
                  ::DECIMAL(30,4) / 10000)::DECIMAL(18,4) AS lift
           FROM pairs p JOIN buyers x ON a = x.subcategory JOIN buyers y ON b = y.subcategory"""
    ),
    "store_weekly_sales": with_silver(
        f"""SELECT store_id, isoyear(transaction_date)::INTEGER AS iso_year, weekofyear(transaction_date)::INTEGER AS iso_week,
                   {_ORDERS} AS orders_count, {_REV} AS revenue, count(DISTINCT customer_id) AS customer_count
            FROM silver_transactions GROUP BY 1, 2, 3"""
    ),
    "basket_size_profile": with_silver(
        f"""SELECT transaction_date, sales_channel, quantity, count(*) AS line_count, {_UNITS} AS units_sold
            FROM silver_transactions GROUP BY 1, 2, 3"""
    ),
    "raw_data_profile": " UNION ALL ".join(
        _profile(table, field.name, field.dataType.typeName() == "string") for table, schema in RAW_SCHEMAS.items() for field in schema
    ),
    "customer_state_sales": with_silver(
        f"""SELECT customer_state, count(DISTINCT customer_id) AS customer_count, {_ORDERS} AS orders_count,
               {_REV} AS revenue, {half_up_mean('sum(total_amount)', 'count(total_amount)')} AS avg_line_value
        FROM sales_enriched GROUP BY customer_state"""
    ),
    "product_margin": with_silver(
        f"""SELECT product_id, product_name, category, revenue, cost, (revenue - cost)::DECIMAL(18,2) AS margin,
               {half_up_pct('revenue - cost', 'revenue')} AS margin_pct
        FROM (SELECT t.product_id, p.product_name, p.category, sum(t.total_amount)::DECIMAL(18,2) AS revenue,
                     sum(t.quantity::DECIMAL(10,0) * p.unit_cost)::DECIMAL(18,2) AS cost
              FROM silver_transactions t JOIN silver_products p ON t.product_id = p.product_id
              GROUP BY t.product_id, p.product_name, p.category)"""
    ),
    "store_daily_sales": with_silver(
        f"""SELECT store_id, transaction_date, {_ORDERS} AS orders_count, {_UNITS} AS units_sold, {_REV} AS revenue,
               count(DISTINCT customer_id) AS customer_count
        FROM silver_transactions GROUP BY store_id, transaction_date"""
    ),
    "store_monthly_sales": with_silver(
        f"""SELECT store_id, year_month, {_ORDERS} AS orders_count, {_REV} AS revenue
        FROM silver_transactions GROUP BY store_id, year_month"""
    ),
    "hourly_sales_profile": with_silver(
        f"""SELECT hour(transaction_ts)::INTEGER AS hour_of_day, {_ORDERS} AS orders_count, {_UNITS} AS units_sold,
               {_REV} AS revenue
        FROM silver_transactions GROUP BY 1"""
    ),
    "weekday_sales_profile": with_silver(
        f"""SELECT isodow(transaction_date)::INTEGER AS weekday, {_ORDERS} AS orders_count, {_REV} AS revenue,
               {half_up_mean('sum(total_amount)', 'count(total_amount)')} AS avg_line_value
        FROM silver_transactions GROUP BY 1"""
    ),
    "daily_revenue_growth": with_silver(
        f"""SELECT transaction_date, daily_revenue, prev AS previous_day_revenue,
               {half_up_pct('daily_revenue - prev', 'prev')} AS growth_pct
        FROM (SELECT transaction_date, {_REV} AS daily_revenue,
                     lag({_REV}) OVER (ORDER BY transaction_date) AS prev
              FROM silver_transactions GROUP BY transaction_date)"""
    ),
    "store_revenue_rank": _with(
        [STORES],
        "SELECT store_id, total_sales, (dense_rank() OVER (ORDER BY total_sales DESC))::INTEGER AS sales_rank "
        "FROM store_sales",
    ),
    "signup_cohort_sales": with_silver(
        f"""SELECT strftime(c.signup_date, '%Y-%m') AS signup_month, count(DISTINCT t.customer_id) AS customer_count,
               count(DISTINCT t.transaction_id) AS orders_count, sum(t.total_amount)::DECIMAL(18,2) AS revenue
        FROM silver_transactions t LEFT JOIN silver_customers c ON t.customer_id = c.customer_id
        GROUP BY 1"""
    ),
    "age_band_sales": with_silver(
        f"""SELECT gender, (floor(age / 10) * 10)::INTEGER AS age_band, count(DISTINCT customer_id) AS customer_count,
               {_ORDERS} AS orders_count, {_REV} AS revenue
        FROM sales_enriched GROUP BY 1, 2"""
    ),
    "discount_sales_summary": with_silver(
        f"""SELECT discount_pct, count(*) AS line_count, {_UNITS} AS units_sold, {_REV} AS revenue
        FROM silver_transactions GROUP BY discount_pct"""
    ),
    "unmatched_sales_audit": with_silver(
        """SELECT 'product' AS dimension, count(*) AS unmatched_sales,
                  coalesce(sum(total_amount), 0)::DECIMAL(18,2) AS unmatched_revenue,
                  count(DISTINCT product_id) AS unmatched_keys
           FROM silver_transactions t WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = t.product_id)
           UNION ALL
           SELECT 'customer', count(*), coalesce(sum(total_amount), 0)::DECIMAL(18,2), count(DISTINCT customer_id)
           FROM silver_transactions t
           WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = t.customer_id)
           UNION ALL
           SELECT 'store', count(*), coalesce(sum(total_amount), 0)::DECIMAL(18,2), count(DISTINCT store_id)
           FROM silver_transactions t WHERE NOT EXISTS (SELECT 1 FROM silver_stores s WHERE s.store_id = t.store_id)"""
    ),
    "rejected_transactions": _with(
        [_KEEP_REASON], f"SELECT {_RAW_SALE}, reason FROM reasons WHERE reason IS NOT NULL"
    ),
    "cleaning_counts": with_silver(
        """SELECT table_name, raw_rows, silver_rows, raw_rows - silver_rows AS dropped_rows FROM (
             SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS raw_rows,
                    (SELECT count(*) FROM silver_products) AS silver_rows
             UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM silver_customers)
             UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM silver_stores)
             UNION ALL SELECT 'transactions', (SELECT count(*) FROM transactions),
                              (SELECT count(*) FROM silver_transactions))"""
    ),
    "repaired_amounts_summary": with_silver(
        """SELECT strftime(k.ts, '%Y-%m') AS year_month,
                  count(*) FILTER (WHERE k.total_amount > 0 AND NOT isnan(k.total_amount)) AS trusted_lines,
                  count(*) FILTER (WHERE NOT coalesce(k.total_amount > 0 AND NOT isnan(k.total_amount), false))
                      AS repaired_lines,
                  coalesce(sum(t.total_amount) FILTER (WHERE k.total_amount > 0 AND NOT isnan(k.total_amount)), 0)
                      ::DECIMAL(18,2) AS trusted_revenue,
                  coalesce(sum(t.total_amount) FILTER (WHERE NOT coalesce(k.total_amount > 0
                      AND NOT isnan(k.total_amount), false)), 0)::DECIMAL(18,2) AS repaired_revenue
           FROM kept_sales k JOIN silver_transactions t ON k.transaction_id = t.transaction_id
           GROUP BY 1"""
    ),
    "duplicate_ids_audit": f"""
        SELECT transaction_id, sum(n)::BIGINT AS copies, count(*) AS versions
        FROM (SELECT {_RAW_SALE}, count(*) AS n FROM transactions WHERE transaction_id IS NOT NULL
              GROUP BY ALL)
        GROUP BY transaction_id HAVING sum(n) > 1""",
}
