"""DuckDB reference SQL for the restaurant queries and extracts. Not optimized for scale."""

from tallyfold.functions.sql import strict_cast, rounded_ratio

# Shared SQL fragments: sales with parsed dates, member join dates, and points per purchase.
SALES = f"(SELECT customer_id, {strict_cast('order_date', 'DATE')} AS order_date, product_id FROM dining_sales)"
PURCHASES = f"{SALES} JOIN dining_menu USING (product_id)"
MEMBERS = f"""(
    FROM (SELECT customer_id, min({strict_cast("join_date", "DATE")}) AS join_date FROM dining_members GROUP BY ALL)
    WHERE customer_id IS NOT NULL AND join_date IS NOT NULL
)"""
POINTS = "price * if(product_id = '3', 20, 10)"
VISITS = f"""(
    SELECT customer_id, order_date, count(*) AS purchases FROM {SALES}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)"""

_FIRST_AS_MEMBER = f"""(
    FROM {SALES} JOIN {MEMBERS} USING (customer_id) WHERE order_date >= join_date
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date) = 1
)"""
_LAST_AS_GUEST = f"""(
    FROM {SALES} JOIN {MEMBERS} USING (customer_id) WHERE order_date < join_date
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY order_date DESC) = 1
)"""

CUSTOMER_SPEND = f"SELECT customer_id, sum(price)::BIGINT AS total_price FROM {PURCHASES} GROUP BY ALL"

VISIT_DAYS = f"SELECT customer_id, count(DISTINCT order_date) AS total_visits FROM {SALES} GROUP BY ALL"

FIRST_ITEMS = f"""
    SELECT customer_id, product_id, product_name
    FROM (FROM {SALES} QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id))
    JOIN dining_menu USING (product_id)
"""

TOP_ITEM = f"""
    SELECT product_id, product_name, count(*) AS total_orders FROM {PURCHASES}
    GROUP BY ALL ORDER BY total_orders DESC, product_id LIMIT 1
"""

FAVOURITE_ITEMS = f"""
    SELECT customer_id, product_id, product_name, count(*) AS total_count FROM {PURCHASES}
    GROUP BY customer_id, product_id, product_name
    QUALIFY total_count = max(total_count) OVER (PARTITION BY customer_id)
"""

FIRST_AFTER_JOINING = f"""
    SELECT customer_id, order_date, product_name FROM {_FIRST_AS_MEMBER} JOIN dining_menu USING (product_id)
"""

LAST_BEFORE_JOINING = f"""
    SELECT customer_id, order_date, product_name, price FROM {_LAST_AS_GUEST} JOIN dining_menu USING (product_id)
"""

TOTALS_BEFORE_JOINING = f"""
    SELECT customer_id, count(DISTINCT product_id) AS total_items, sum(price)::BIGINT AS amount_spent
    FROM {PURCHASES} JOIN {MEMBERS} USING (customer_id) WHERE order_date < join_date GROUP BY ALL
"""

MEMBER_FLAG = f"""
    SELECT customer_id, order_date, product_name, price, if(join_date IS NULL, 'N', 'Y') AS is_member
    FROM {PURCHASES} LEFT JOIN {MEMBERS} USING (customer_id)
"""

MEMBER_RANKING = f"""
    SELECT customer_id, order_date, product_name, price, if(order_date >= join_date, 'Y', 'N') AS is_member,
           if(is_member = 'Y', rank() OVER (PARTITION BY customer_id, is_member ORDER BY order_date), NULL)::INT
               AS member_rank
    FROM {PURCHASES} LEFT JOIN {MEMBERS} USING (customer_id)
"""

INSIGHTS_JOB = MEMBER_RANKING

MEMBERSHIP_EFFECT = f"""
    SELECT customer_id, join_date,
           count(DISTINCT order_date) FILTER (order_date < join_date) AS visits_before,
           count(DISTINCT order_date) FILTER (order_date >= join_date) AS visits_after,
           coalesce(sum(price) FILTER (order_date < join_date), 0)::BIGINT AS spend_before,
           coalesce(sum(price) FILTER (order_date >= join_date), 0)::BIGINT AS spend_after,
           spend_before / nullif(visits_before, 0) AS spend_per_visit_before,
           spend_after / nullif(visits_after, 0) AS spend_per_visit_after
    FROM {PURCHASES} JOIN {MEMBERS} USING (customer_id) WHERE order_date IS NOT NULL GROUP BY customer_id, join_date
"""

LOYALTY_POINTS = f"SELECT customer_id, sum({POINTS})::BIGINT AS total_points FROM {PURCHASES} GROUP BY ALL"

POINTS_STATEMENT = f"""
    WITH earned AS (
        SELECT customer_id, date_trunc('month', order_date)::DATE AS statement_month, sum({POINTS}) AS points
        FROM {PURCHASES} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
    ),
    months AS (
        SELECT customer_id, unnest(generate_series(min(statement_month), max(statement_month), INTERVAL 1 MONTH))::DATE
            AS statement_month
        FROM earned GROUP BY customer_id
    )
    SELECT customer_id, statement_month, coalesce(points, 0)::BIGINT AS points_earned,
           (sum(points_earned) OVER (PARTITION BY customer_id ORDER BY statement_month))::BIGINT AS points_balance
    FROM months LEFT JOIN earned USING (customer_id, statement_month)
"""

# Ground truth for evaluating the approximate queries and models.

EXACT_ACTIVE_CUSTOMERS = f"""
    SELECT days.order_date, days.purchases, count(DISTINCT customer_id) AS active_customers
    FROM (SELECT order_date, sum(purchases)::BIGINT AS purchases FROM {VISITS} GROUP BY ALL) days
    JOIN {VISITS} seen ON seen.order_date BETWEEN days.order_date - 27 AND days.order_date GROUP BY ALL
"""

RETURN_LABELS = f"""
    SELECT customer_id, count(*) FILTER (order_date < DATE '2023-04-01') AS visit_days,
           bool_or(order_date BETWEEN DATE '2023-04-01' AND DATE '2023-06-30') AS came_back
    FROM {VISITS} GROUP BY ALL HAVING visit_days > 0
"""

# Reference queries for the extracts.

PRICED_PURCHASES = (
    f"SELECT customer_id, order_date, product_id, product_name, price FROM {PURCHASES}"
)

PURCHASE_POINTS = (
    f"SELECT customer_id, order_date, product_id, {POINTS} AS points FROM {PURCHASES}"
)

MEMBER_PURCHASES = f"""
    SELECT customer_id, join_date, order_date, product_name, price
    FROM {PURCHASES} JOIN {MEMBERS} USING (customer_id) WHERE order_date >= join_date
"""

SALES_BETWEEN = f"SELECT * FROM {SALES} WHERE year(order_date) = 2023"

DISH_REVENUE = f"SELECT product_id, product_name, sum(price)::BIGINT AS revenue FROM {PURCHASES} GROUP BY ALL"

DISH_REVENUE_SHARES = f"""
    SELECT *, {rounded_ratio("100 * revenue", "sum(revenue) OVER ()", 18, 1)} AS revenue_percent FROM ({DISH_REVENUE})
"""

DISH_REACH = """
    SELECT product_id, count(*) AS sales, count(DISTINCT customer_id) AS customers FROM dining_sales GROUP BY ALL
"""

SALES_BY_DISH_NUMBER = """
    SELECT TRY_CAST(product_id AS INT) AS dish_number, count(*) AS sales FROM dining_sales GROUP BY ALL
"""

SALES_BY_MONTH = f"SELECT month(order_date)::INT AS month_num, count(*) AS sales FROM {SALES} GROUP BY ALL"

BUSIEST_DAY = f"""
    SELECT order_date, count(*) AS sales FROM {SALES} WHERE order_date IS NOT NULL
    GROUP BY ALL ORDER BY sales DESC, order_date LIMIT 1
"""

REGULARS = f"SELECT customer_id, count(*) AS visit_days FROM {VISITS} GROUP BY ALL HAVING visit_days >= 10"

SPEND_PER_VISIT = f"""
    SELECT customer_id, sum(price) / count(DISTINCT order_date) AS spend_per_visit
    FROM {PURCHASES} WHERE order_date IS NOT NULL GROUP BY ALL
"""

DISHES_BY_VISIT = f"""
    SELECT customer_id, order_date, product_id, count(*) AS portions,
           (dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date))::INT AS visit_no
    FROM {SALES} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id, order_date, product_id
"""

CUSTOMER_MEMBERSHIP = f"""
    SELECT DISTINCT customer_id, customer_id IN (SELECT customer_id FROM {MEMBERS}) AS is_member
    FROM dining_sales WHERE customer_id IS NOT NULL
"""

MONTHLY_SIGN_UPS = f"""
    SELECT year(join_date)::INT AS year_num, month(join_date)::INT AS month_num, count(*) AS new_members
    FROM {MEMBERS} GROUP BY ALL
"""

MEMBER_VISIT_NUMBERS = f"""
    SELECT customer_id, order_date,
           nullif(count(*) FILTER (order_date >= join_date) OVER (PARTITION BY customer_id ORDER BY order_date), 0)::INT
               AS stamp_no
    FROM {VISITS} LEFT JOIN {MEMBERS} USING (customer_id)
"""

FIRST_MEMBER_VISITS = f"SELECT customer_id, order_date, count(*) AS dishes FROM {_FIRST_AS_MEMBER} GROUP BY ALL"

LAST_GUEST_VISITS = f"SELECT customer_id, order_date, count(*) AS dishes FROM {_LAST_AS_GUEST} GROUP BY ALL"
