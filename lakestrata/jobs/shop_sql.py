"""Reference SQL (DuckDB) for the shop jobs, over views named after the raw tables.

Each statement states a job's result the direct way: staging CTEs, row-level joins,
then aggregates. Money totals are exact decimal sums given as double.
"""

STAGING_CTES = """
stg_customers AS (SELECT id AS customer_id, first_name, last_name FROM shop_customers),
stg_orders AS (SELECT id AS order_id, user_id AS customer_id, order_date, status FROM shop_orders),
stg_payments AS (
    SELECT id AS payment_id, order_id, payment_method, CAST(amount AS DOUBLE) / 100 AS amount
    FROM shop_payments
)"""

STAGED_CUSTOMERS_SQL = "SELECT id AS customer_id, first_name, last_name FROM shop_customers"

STAGED_ORDERS_SQL = (
    "SELECT id AS order_id, user_id AS customer_id, order_date, status FROM shop_orders"
)

STAGED_PAYMENTS_SQL = """
SELECT id AS payment_id, order_id, payment_method, CAST(amount AS DOUBLE) / 100 AS amount
FROM shop_payments"""

PAYMENTS_WITH_CUSTOMER_SQL = f"""
WITH {STAGING_CTES}
SELECT p.payment_id, p.order_id, p.payment_method, p.amount, o.customer_id
FROM stg_payments p LEFT JOIN stg_orders o ON p.order_id = o.order_id"""

CUSTOMER_ORDER_STATS_SQL = f"""
WITH {STAGING_CTES}
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
       count(order_id) AS number_of_orders
FROM stg_orders GROUP BY customer_id"""

CUSTOMER_PAYMENT_TOTALS_SQL = f"""
WITH {STAGING_CTES},
pwc AS (
    SELECT p.amount, o.customer_id
    FROM stg_payments p LEFT JOIN stg_orders o ON p.order_id = o.order_id
)
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount
FROM pwc GROUP BY customer_id"""

CUSTOMER_MART_SQL = f"""
WITH {STAGING_CTES},
order_stats AS (
    SELECT customer_id, min(order_date) AS first_order, max(order_date) AS most_recent_order,
           count(order_id) AS number_of_orders
    FROM stg_orders GROUP BY customer_id
),
pwc AS (
    SELECT p.amount, o.customer_id
    FROM stg_payments p LEFT JOIN stg_orders o ON p.order_id = o.order_id
),
totals AS (
    SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount
    FROM pwc GROUP BY customer_id
)
SELECT c.customer_id, c.first_name, c.last_name, s.first_order, s.most_recent_order,
       s.number_of_orders, t.total_amount AS customer_lifetime_value
FROM stg_customers c
LEFT JOIN order_stats s ON c.customer_id = s.customer_id
LEFT JOIN totals t ON c.customer_id = t.customer_id"""

_METHOD_SUMS = ",\n".join(
    f"    CAST(sum(CAST(CASE WHEN payment_method = '{m}' THEN amount ELSE 0 END AS DECIMAL(38,2))) AS DOUBLE) AS {m}_amount"
    for m in ("credit_card", "coupon", "bank_transfer", "gift_card")
)

PAYMENT_METHOD_PIVOT_SQL = f"""
WITH {STAGING_CTES}
SELECT order_id,
{_METHOD_SUMS},
    CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount
FROM stg_payments GROUP BY order_id"""

ORDER_MART_SQL = f"""
WITH {STAGING_CTES},
pay AS (
    SELECT order_id,
{_METHOD_SUMS},
        CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_amount
    FROM stg_payments GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_date, o.status, p.credit_card_amount, p.coupon_amount,
       p.bank_transfer_amount, p.gift_card_amount, p.total_amount AS amount
FROM stg_orders o LEFT JOIN pay p ON o.order_id = p.order_id"""

REPEATED_ORDER_FANOUT_SQL = f"""
WITH {STAGING_CTES},
copies AS (
    SELECT order_id, count(*) AS copies FROM stg_orders
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
),
pay AS (
    SELECT order_id, count(*) AS payments, sum(CAST(amount AS DECIMAL(38,2))) AS total
    FROM stg_payments GROUP BY order_id
)
SELECT c.order_id, c.copies, coalesce(p.payments, 0) AS payments,
       CAST(p.total AS DOUBLE) AS payment_total,
       CAST(p.total * (c.copies - 1) AS DOUBLE) AS extra_value
FROM copies c LEFT JOIN pay p ON c.order_id = p.order_id"""


def _unique(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'unique' AS check_name, '{col}' AS column_name, "
        f"(SELECT count(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
        f"GROUP BY {col} HAVING count(*) > 1)) AS failures"
    )


def _not_null(table: str, col: str) -> str:
    return (
        f"SELECT '{table}', 'not_null', '{col}', "
        f"(SELECT count(*) FROM {table} WHERE {col} IS NULL)"
    )


def _accepted(table: str, col: str, values: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT '{table}', 'accepted_values', '{col}', "
        f"(SELECT count(DISTINCT {col}) FROM {table} WHERE {col} NOT IN ({listed}))"
    )


_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")
_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

STAGING_CHECKS_SQL = f"""
WITH {STAGING_CTES}
{_unique('stg_customers', 'customer_id')}
UNION ALL {_not_null('stg_customers', 'customer_id')}
UNION ALL {_unique('stg_orders', 'order_id')}
UNION ALL {_not_null('stg_orders', 'order_id')}
UNION ALL {_accepted('stg_orders', 'status', _STATUSES)}
UNION ALL {_unique('stg_payments', 'payment_id')}
UNION ALL {_not_null('stg_payments', 'payment_id')}
UNION ALL {_accepted('stg_payments', 'payment_method', _METHODS)}"""

MART_CHECKS_SQL = f"""
WITH customers AS ({CUSTOMER_MART_SQL}),
orders AS ({ORDER_MART_SQL})
{_unique('customers', 'customer_id')}
UNION ALL {_not_null('customers', 'customer_id')}
UNION ALL {_unique('orders', 'order_id')}
UNION ALL {_not_null('orders', 'order_id')}
UNION ALL {_not_null('orders', 'customer_id')}
UNION ALL SELECT 'orders', 'relationships', 'customer_id',
    (SELECT count(*) FROM orders o WHERE o.customer_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
UNION ALL {_accepted('orders', 'status', _STATUSES)}
UNION ALL {_not_null('orders', 'amount')}
UNION ALL {_not_null('orders', 'credit_card_amount')}
UNION ALL {_not_null('orders', 'coupon_amount')}
UNION ALL {_not_null('orders', 'bank_transfer_amount')}
UNION ALL {_not_null('orders', 'gift_card_amount')}"""

CHECK_UNIQUE_ORDER_ID_SQL = """
SELECT id AS value, count(*) AS occurrences FROM shop_orders
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

CHECK_NOT_NULL_PAYMENT_AMOUNT_SQL = "SELECT * FROM shop_payments WHERE amount IS NULL"

CHECK_ACCEPTED_ORDER_STATUS_SQL = f"""
SELECT status AS value, count(*) AS occurrences FROM shop_orders
WHERE status IS NOT NULL AND status NOT IN ({", ".join(f"'{v}'" for v in _STATUSES)})
GROUP BY status"""

CHECK_ORDER_CUSTOMER_RELATIONSHIP_SQL = """
SELECT o.* FROM shop_orders o
WHERE o.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.user_id)"""

CHECK_PAYMENT_PRIMARY_KEY_SQL = """
SELECT id, count(*) AS occurrences FROM shop_payments
GROUP BY id HAVING count(*) > 1 OR id IS NULL"""

CHECK_PAYMENT_ORDER_FOREIGN_KEY_SQL = """
SELECT p.* FROM shop_payments p
WHERE p.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = p.order_id)"""

ORDER_NULL_COUNTS_SQL = """
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM shop_orders
UNION ALL SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL), count(*) FROM shop_orders
UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL), count(*) FROM shop_orders"""

PAYMENT_UNITS_SQL = "SELECT id, amount, CAST(amount AS DOUBLE) / 100 AS amount_units FROM shop_payments"

PAYMENT_METHOD_AMOUNTS_SQL = f"""
WITH {STAGING_CTES}
SELECT payment_id, order_id,
{",".join(chr(10) + f"    CASE WHEN payment_method = '{m}' THEN amount ELSE 0 END AS {m}_amount" for m in _METHODS)}
FROM stg_payments"""
