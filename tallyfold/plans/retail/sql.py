"""Reference DuckDB SQL for the retail queries and extracts, using plain joins and not optimised for scale."""

from tallyfold.functions.sql import strict_cast, rounded_ratio
from tallyfold.sources.sql import (
    LATEST_ITEM_CHANGES,
    LATEST_ORDER_CHANGES,
    LATEST_PRODUCT_CHANGES,
    VALID_ORDER_CHANGES,
)

# Orders with day and month columns, and their join to order lines, first with duplicates and then deduplicated.
_ORDERS = f"""(
    SELECT *, {strict_cast("left(order_date, 10)", "DATE")} AS order_day, date_trunc('month', order_day)::DATE AS order_month
    FROM retail_orders
)"""
_PAIRED = f"{_ORDERS} JOIN retail_order_items ON order_item_order_id = order_id"
PAIRED_ONCE = f"""
    (SELECT DISTINCT * FROM {_ORDERS}) JOIN (SELECT DISTINCT * FROM retail_order_items)
        ON order_item_order_id = order_id
"""
_PRODUCT = "JOIN retail_products ON product_id = order_item_product_id"
_CATEGORY = "JOIN retail_categories ON category_id = product_category_id"
_DEPARTMENT = "JOIN retail_departments ON department_id = category_department_id"
_REVENUE = "sum(order_item_subtotal)::DECIMAL(28,2)"
_PER_ORDER = rounded_ratio(_REVENUE, "count(DISTINCT order_id)", 18, 2)

ORDER_COUNT = "SELECT count(*) AS order_count FROM retail_orders"

ORDERS_BY_STATUS = """
    SELECT order_status, count(*) AS order_count, sum(order_id)::DECIMAL(38,0) AS order_id_sum
    FROM retail_orders GROUP BY ALL
"""

LARGE_CANCELLED_ORDERS = f"""
    SELECT order_id, {_REVENUE} AS total_revenue FROM {_PAIRED}
    WHERE order_status = 'CANCELED' GROUP BY ALL HAVING total_revenue > 1000
"""

AVERAGE_ORDER_REVENUE = f"SELECT {_PER_ORDER} AS average_revenue FROM {_PAIRED}"

DAILY_AVERAGE_REVENUE = (
    f"SELECT order_day, {_PER_ORDER} AS average_revenue FROM {_PAIRED} GROUP BY ALL"
)

MONTHLY_AVERAGE_REVENUE = f"""
    SELECT year(order_day)::INT AS year_num, month(order_day)::INT AS month_num,
           {rounded_ratio(_REVENUE, "count(order_item_subtotal)", 18, 2)} AS average_revenue
    FROM {_PAIRED} GROUP BY ALL
"""

MOST_EXPENSIVE_PRODUCTS = """
    SELECT * FROM retail_products WHERE product_price = (SELECT max(product_price) FROM retail_products)
"""

PRODUCT_REVENUE = f"SELECT product_id, product_name, {_REVENUE} AS total_revenue FROM {_PAIRED} {_PRODUCT} GROUP BY ALL"

CATEGORY_UNITS = f"""
    SELECT *, {rounded_ratio("100 * total_units", "sum(total_units) OVER ()", 18, 1)} AS unit_percent
    FROM (SELECT category_id, category_name, sum(order_item_quantity)::BIGINT AS total_units
          FROM {_PAIRED} {_PRODUCT} {_CATEGORY} GROUP BY ALL)
"""

CATEGORY_SHARES = f"SELECT * FROM ({CATEGORY_UNITS}) WHERE unit_percent IS NOT NULL"

DEPARTMENT_REVENUE = f"""
    SELECT department_id, department_name, {_REVENUE} AS total_revenue,
           (sum(order_item_subtotal) FILTER (order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')))::DECIMAL(28,2)
               AS net_revenue,
           (rank() OVER (ORDER BY total_revenue DESC NULLS LAST))::INT AS revenue_rank
    FROM {_PAIRED} {_PRODUCT} {_CATEGORY} {_DEPARTMENT}
    WHERE order_status IS NOT NULL GROUP BY department_id, department_name
"""

BEST_DEPARTMENT = f"""
    SELECT department_id, department_name, total_revenue FROM ({DEPARTMENT_REVENUE})
    ORDER BY revenue_rank, department_id LIMIT 1
"""

BEST_NET_DEPARTMENT = f"""
    SELECT department_id, department_name, net_revenue FROM ({DEPARTMENT_REVENUE})
    ORDER BY net_revenue DESC NULLS LAST, department_id LIMIT 1
"""

FREQUENT_CUSTOMERS = f"""
    SELECT customer_id, customer_fname, customer_lname,
           count(*) AS purchase_count, count(DISTINCT order_id) AS distinct_orders
    FROM {_PAIRED} JOIN retail_customers ON customer_id = order_customer_id
    WHERE order_month = DATE '2013-08-01' GROUP BY ALL HAVING purchase_count > 5
"""

INSIGHTS_JOB = f"""
    WITH best AS ({BEST_DEPARTMENT})
    SELECT ({ORDER_COUNT}) AS order_count, ({AVERAGE_ORDER_REVENUE}) AS average_revenue,
           (SELECT department_id FROM best) AS department_id, (SELECT department_name FROM best) AS department_name,
           (SELECT total_revenue FROM best) AS department_revenue,
           (SELECT max(product_price) FROM retail_products) AS max_price,
           (SELECT count(*) FROM ({MOST_EXPENSIVE_PRODUCTS})) AS max_price_products,
           (SELECT count(*) FROM ({FREQUENT_CUSTOMERS})) AS frequent_customers
"""

UPSERT_ORDERS = f"""
    WITH delivered AS ({LATEST_ORDER_CHANGES}), kept AS (SELECT DISTINCT * FROM retail_orders)
    SELECT *, 'inserted' AS merge_action FROM delivered ANTI JOIN kept USING (order_id)
    UNION ALL SELECT *, 'updated' FROM (FROM delivered SEMI JOIN kept USING (order_id) EXCEPT FROM kept)
    UNION ALL SELECT *, 'unchanged' FROM (FROM delivered INTERSECT FROM kept)
    UNION ALL SELECT *, 'unchanged' FROM kept ANTI JOIN delivered USING (order_id)
"""

_MERGED_TABLES = ", ".join(
    f"merged_{table} AS (WITH delivered AS ({latest_changes}) "
    f"FROM delivered UNION FROM retail_{table} ANTI JOIN delivered USING ({key}))"
    for table, key, latest_changes in (
        ("orders", "order_id", LATEST_ORDER_CHANGES),
        ("order_items", "order_item_id", LATEST_ITEM_CHANGES),
        ("products", "product_id", LATEST_PRODUCT_CHANGES),
    )
)

DELIVERY_JOB = f"""
    WITH {_MERGED_TABLES}
    SELECT date_trunc('month', {strict_cast("left(order_date, 10)", "DATE")})::DATE AS order_month, department_id,
           count(*) AS line_count, count(DISTINCT order_id) AS order_count, {_REVENUE} AS total_revenue,
           (sum(order_item_subtotal) FILTER (order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')))::DECIMAL(28,2)
               AS net_revenue
    FROM merged_orders JOIN merged_order_items ON order_item_order_id = order_id
    JOIN merged_products ON product_id = order_item_product_id {_CATEGORY} {_DEPARTMENT}
    WHERE order_status IS NOT NULL GROUP BY 1, 2
"""

ORDER_STATUS_HISTORY = f"""
    WITH versions AS (FROM ({VALID_ORDER_CHANGES}) UNION BY NAME FROM retail_orders),
    starts AS (
        FROM versions WINDOW arrival AS (PARTITION BY order_id ORDER BY landed_at NULLS FIRST, file_name, line_no)
        QUALIFY row_number() OVER arrival = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER arrival
    )
    SELECT order_id, (row_number() OVER arrival)::INT AS period_no, order_status, landed_at AS valid_from,
           lead(landed_at) OVER arrival AS valid_to, lead(order_id) OVER arrival IS NULL AS is_current
    FROM starts WINDOW arrival AS (PARTITION BY order_id ORDER BY landed_at NULLS FIRST, file_name, line_no)
"""

INTEGRITY_AUDIT = f"""
    SELECT 'order_repeated' AS check_name, count(*) AS rows_checked, count(*) - count(DISTINCT order_id) AS rows_failed
    FROM retail_orders
    UNION ALL SELECT 'line_repeated', count(*), count(*) - count(DISTINCT order_item_id) FROM retail_order_items
    UNION ALL SELECT 'order_bad_date', count(*), count(*) - count(order_day) FROM {_ORDERS}
    UNION ALL SELECT 'order_without_customer', count(*), count(*) - count(customer_id)
        FROM retail_orders LEFT JOIN retail_customers ON customer_id = order_customer_id
    UNION ALL SELECT 'order_without_lines', count(*), count(*) - count(id)
        FROM retail_orders LEFT JOIN (SELECT DISTINCT order_item_order_id AS id FROM retail_order_items)
            ON id = order_id
    UNION ALL SELECT 'line_without_order', count(*), count(*) - count(id)
        FROM retail_order_items LEFT JOIN (SELECT DISTINCT order_id AS id FROM retail_orders)
            ON id = order_item_order_id
    UNION ALL SELECT 'line_without_product', count(*), count(*) - count(product_id)
        FROM retail_order_items LEFT {_PRODUCT}
    UNION ALL SELECT 'line_bad_subtotal', count(*),
        count(*) - count(*) FILTER (order_item_subtotal = order_item_quantity * order_item_product_price::DECIMAL(28,2))
        FROM retail_order_items
    UNION ALL SELECT 'product_without_category', count(*), count(*) - count(category_id)
        FROM retail_products LEFT {_CATEGORY}
    UNION ALL SELECT 'category_without_department', count(*), count(*) - count(department_id)
        FROM retail_categories LEFT {_DEPARTMENT}
"""

BUILD_SALES_FACT = f"""
    SELECT order_item_id, order_item_order_id AS order_id, order_day, order_status, order_customer_id AS customer_id,
           customer_state, order_item_product_id AS product_id, product_name, product_category_id AS category_id,
           category_name, department_name, order_item_quantity AS quantity, order_item_subtotal AS subtotal
    FROM (SELECT DISTINCT * FROM retail_order_items)
    LEFT JOIN (SELECT DISTINCT * FROM {_ORDERS}) ON order_id = order_item_order_id
    LEFT JOIN retail_customers ON customer_id = order_customer_id
    LEFT {_PRODUCT} LEFT {_CATEGORY} LEFT {_DEPARTMENT}
"""

REVENUE_ROLLUP = f"""
    SELECT order_month,
           CASE WHEN department_id IS NULL THEN 'all' WHEN category_id IS NULL THEN 'department' ELSE 'category' END
               AS level_name,
           department_id, category_id, coalesce({_REVENUE}, 0) AS revenue,
           coalesce(sum(order_item_quantity), 0)::BIGINT AS units, count(DISTINCT order_id) AS order_count
    FROM {_PAIRED} {_PRODUCT} {_CATEGORY} {_DEPARTMENT}
    WHERE order_day IS NOT NULL GROUP BY order_month, ROLLUP (department_id, category_id)
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
    SELECT order_month, category_id, product_id, product_name, {_REVENUE} AS revenue,
           (rank() OVER (PARTITION BY order_month, category_id ORDER BY revenue DESC))::INT AS revenue_rank
    FROM {_PAIRED} {_PRODUCT} {_CATEGORY}
    WHERE order_day IS NOT NULL AND order_item_subtotal IS NOT NULL
    GROUP BY order_month, category_id, product_id, product_name QUALIFY revenue_rank <= 3
"""

ABC_CLASSES = f"""
    SELECT product_id, total_revenue AS revenue, row_number() OVER best_first AS sales_position,
           sum(total_revenue) OVER best_first AS cumulative_revenue,
           CASE WHEN (cumulative_revenue - revenue) * 100 < sum(total_revenue) OVER () * 80 THEN 'A'
                WHEN (cumulative_revenue - revenue) * 100 < sum(total_revenue) OVER () * 95 THEN 'B'
                ELSE 'C' END AS abc_class
    FROM ({PRODUCT_REVENUE}) WHERE total_revenue > 0 WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
"""

CUSTOMER_VALUE = f"""
    WITH lines AS (SELECT order_customer_id AS customer_id, * FROM {PAIRED_ONCE} LEFT {_PRODUCT})
    SELECT customer_id, coalesce(order_count, 0) AS order_count, first_day, last_day,
           coalesce(revenue, 0) AS revenue, favourite_category_id
    FROM retail_customers
    LEFT JOIN (SELECT order_customer_id AS customer_id, count(DISTINCT order_id) AS order_count,
                      min(order_day) AS first_day, max(order_day) AS last_day
                      FROM {_ORDERS} GROUP BY ALL) USING (customer_id)
    LEFT JOIN (SELECT customer_id, {_REVENUE} AS revenue FROM lines GROUP BY ALL) USING (customer_id)
    LEFT JOIN (SELECT customer_id, product_category_id AS favourite_category_id FROM lines
               WHERE product_category_id IS NOT NULL GROUP BY customer_id, product_category_id
               QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category_id) = 1
    ) USING (customer_id)
"""

COHORT_RETENTION = f"""
    WITH placed AS (
        SELECT order_customer_id, order_month, min(order_month) OVER (PARTITION BY order_customer_id) AS cohort_month
        FROM {_ORDERS} WHERE order_customer_id IS NOT NULL AND order_day IS NOT NULL
    )
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
           count(DISTINCT order_customer_id) AS active_customers, cohort_size,
           100 * active_customers / cohort_size AS retention_percent
    FROM placed
    JOIN (SELECT cohort_month, count(DISTINCT order_customer_id) AS cohort_size FROM placed GROUP BY ALL)
        USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_size
"""

BOUGHT_TOGETHER = """
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS orders
        FROM (SELECT DISTINCT order_item_order_id AS basket, order_item_product_id AS product FROM retail_order_items)
        WHERE basket IS NOT NULL AND product IS NOT NULL
    )
    SELECT *, shared_orders * (SELECT count(DISTINCT basket) FROM members) / (orders_a * orders_b) AS lift
    FROM (SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_orders,
                 a.orders AS orders_a, b.orders AS orders_b
          FROM members a JOIN members b ON a.basket = b.basket AND a.product < b.product GROUP BY ALL)
    WHERE shared_orders >= 3
"""

# Ground truth for evaluating the estimates and models.

EXACT_BUYERS = f"""
    SELECT product_category_id AS category_id, order_month, count(DISTINCT order_customer_id) AS buyers
    FROM {_PAIRED} {_PRODUCT}
    WHERE order_day IS NOT NULL AND order_customer_id IS NOT NULL AND product_category_id IS NOT NULL
    GROUP BY product_category_id, ROLLUP (order_month)
"""

ORDER_VALUES = f"""
    SELECT order_id, order_month, {_REVENUE} AS order_value FROM {_PAIRED} GROUP BY ALL HAVING order_value IS NOT NULL
"""

FRAUD_LABELS = f"""
    SELECT DISTINCT order_id, coalesce(order_status = 'SUSPECTED_FRAUD', false) AS is_fraud
    FROM {_PAIRED} WHERE order_day >= DATE '2014-04-01'
"""

CUSTOMER_FIGURES = f"""
    SELECT order_customer_id AS customer_id, (max(max(order_day)) OVER () - max(order_day))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, coalesce({_REVENUE}, 0) AS revenue
    FROM (SELECT DISTINCT * FROM {_ORDERS})
    LEFT JOIN (SELECT DISTINCT * FROM retail_order_items) ON order_item_order_id = order_id
    WHERE order_day IS NOT NULL AND order_customer_id IS NOT NULL GROUP BY order_customer_id
"""

JUNE_UNITS = f"""
    SELECT category_id, order_day, coalesce(units, 0)::BIGINT AS actual_units
    FROM (SELECT category_id, DATE '2014-06-03' + unnest(range(28))::INT AS order_day FROM retail_categories)
    LEFT JOIN (SELECT product_category_id AS category_id, order_day, sum(order_item_quantity) AS units
               FROM {PAIRED_ONCE} {_PRODUCT} GROUP BY ALL) USING (category_id, order_day)
"""

DATED_PURCHASES = f"""
    SELECT order_customer_id AS customer_id, product_id, product_category_id AS category_id, order_day,
           order_item_quantity AS quantity
    FROM {PAIRED_ONCE} {_PRODUCT} WHERE order_day IS NOT NULL
"""

# Extract queries.

CUSTOMER_DIRECTORY = """
    SELECT customer_id, customer_lname, customer_fname, customer_city, customer_state FROM retail_customers
"""

CUSTOMER_ORDER_COUNTS = """
    SELECT customer_id, count(order_id) AS order_count
    FROM retail_customers LEFT JOIN retail_orders ON order_customer_id = customer_id GROUP BY ALL
"""

TOP_CUSTOMERS = f"""
    SELECT order_customer_id AS customer_id, {_REVENUE} AS revenue FROM {_PAIRED}
    WHERE order_customer_id IS NOT NULL GROUP BY ALL ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 10
"""

PRICE_LIST = "SELECT product_id, product_category_id, product_name, product_price FROM retail_products"

PRICE_RANGE = """
    SELECT min(product_price) AS min_price, avg(product_price) AS mean_price, max(product_price) AS max_price
    FROM retail_products
"""

PRICE_HISTOGRAM = """
    WITH span AS (
        SELECT if(min(product_price) = max(product_price), 0.5, 0) AS margin,
               min(product_price) - margin AS low, max(product_price) + margin AS high
        FROM retail_products HAVING low IS NOT NULL
    ),
    bins AS (
        SELECT bin_no, (low + (high - low) * (bin_no - 1) * 0.1)::DECIMAL(18,3) AS bin_low,
               (low + (high - low) * bin_no * 0.1)::DECIMAL(18,3) AS bin_high
        FROM (SELECT *, unnest(range(1, 11))::INT AS bin_no FROM span)
    )
    SELECT bins.*, count(product_id) AS product_count
    FROM bins LEFT JOIN retail_products ON product_price >= bin_low AND (product_price < bin_high OR bin_no = 10)
    GROUP BY ALL
"""

PREMIUM_PRODUCTS = """
    SELECT product_id, product_name, product_price FROM retail_products
    WHERE product_price > (SELECT avg(product_price) FROM retail_products)
"""

CATEGORY_MEAN_PRICES = "SELECT product_category_id, avg(product_price) AS mean_price FROM retail_products GROUP BY ALL"

CATEGORY_SIZES = f"""
    SELECT category_id, category_name, count(*) AS product_count FROM retail_products {_CATEGORY} GROUP BY ALL
"""

CATALOGUE_TREE = f"""
    SELECT department_name, category_name, product_id, product_name FROM retail_products {_CATEGORY} {_DEPARTMENT}
"""

LINE_DIFFERENCES = """
    SELECT order_item_id, order_item_quantity AS quantity, order_item_product_price AS unit_price,
           order_item_subtotal AS subtotal, (quantity * unit_price::DECIMAL(28,2))::DECIMAL(29,2) AS expected,
           (subtotal - expected)::DECIMAL(30,2) AS difference
    FROM retail_order_items
"""

REALISED_UNIT_PRICES = """
    SELECT order_item_product_id AS product_id,
           sum(order_item_subtotal)::DOUBLE / nullif(sum(order_item_quantity), 0) AS unit_price
    FROM retail_order_items WHERE order_item_subtotal IS NOT NULL AND order_item_quantity IS NOT NULL GROUP BY ALL
"""

LINE_STATISTICS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT order_item_{column}::DOUBLE AS x FROM retail_order_items)
    """
    for name, column in {
        "quantity": "quantity",
        "subtotal": "subtotal",
        "unit_price": "product_price",
    }.items()
)

SUSPECTED_FRAUD_ORDERS = (
    "SELECT * FROM retail_orders WHERE order_status = 'SUSPECTED_FRAUD'"
)

OPEN_ORDER_COUNT = """
    SELECT count(*) AS open_orders FROM retail_orders WHERE order_status IN ('PENDING', 'AWAITING_PAYMENT', 'ON_HOLD')
"""

ORDERS_BY_STAGE = """
    SELECT CASE WHEN order_status IN ('PENDING', 'AWAITING_PAYMENT', 'ON_HOLD') THEN 'open'
                WHEN order_status IN ('SHIPPED', 'COMPLETE') THEN 'fulfilled'
                WHEN order_status IN ('RETURNED', 'CANCELED', 'SUSPECTED_FRAUD') THEN 'lost' END AS stage,
           count(*) AS order_count
    FROM retail_orders GROUP BY ALL
"""

ORDERS_BY_YEAR = f"SELECT year(order_day)::INT AS year_num, count(*) AS order_count FROM {_ORDERS} GROUP BY ALL"

ORDERS_BY_HOUR = """
    SELECT hour(TRY_CAST(order_date AS TIMESTAMP))::INT AS hour_num, count(*) AS order_count
    FROM retail_orders GROUP BY ALL
"""

CANCELLATION_RATES = f"""
    SELECT order_month, 100 * count(*) FILTER (order_status = 'CANCELED') / count(*) AS cancelled_percent
    FROM {_ORDERS} GROUP BY ALL
"""

LARGEST_ORDER = f"""
    SELECT order_id, order_day, {_REVENUE} AS revenue FROM {_PAIRED}
    GROUP BY ALL ORDER BY revenue DESC NULLS LAST, order_id DESC LIMIT 1
"""
