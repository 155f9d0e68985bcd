"""DuckDB reference queries for the expected results of the streaming jobs once all input is processed."""

from tallyfold.plans.dining import sql as dining
from tallyfold.plans.league import sql as league
from tallyfold.plans.retail import sql as retail
from tallyfold.plans.stock import sql as stock
from tallyfold.sources.sql import LATEST_ORDER_CHANGES, VALID_QUOTES

DAILY_REVENUE = f"""
    SELECT order_day, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
           coalesce(sum(order_item_subtotal), 0)::DECIMAL(28,2) AS revenue
    FROM {retail.PAIRED_ONCE} GROUP BY ALL
"""

ORDER_STATUSES = f"SELECT order_status, count(*) AS order_count FROM ({LATEST_ORDER_CHANGES}) GROUP BY ALL"

LOYALTY_BALANCES = f"""
    SELECT customer_id, count(*) AS purchases, coalesce(sum({dining.POINTS}), 0)::BIGINT AS total_points,
           coalesce(sum({dining.POINTS}) FILTER (order_date >= join_date), 0)::BIGINT AS member_points,
           max(order_date) AS last_visit
    FROM {dining.PURCHASES} LEFT JOIN {dining.MEMBERS} USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY ALL
"""

VISIT_STREAKS = f"""
    WITH visits AS {dining.VISITS},
    starts AS (
        SELECT customer_id, order_date AS first_day FROM visits
        QUALIFY coalesce(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) > 7, true)
    )
    SELECT visits.customer_id, first_day, max(order_date) AS last_day, count(*) AS visit_days,
           sum(purchases)::BIGINT AS purchases
    FROM visits ASOF JOIN starts ON starts.customer_id = visits.customer_id AND order_date >= first_day GROUP BY ALL
"""

LIVE_TABLES = f"""
    SELECT league, division, season, team, count(*) AS played, sum(3 * won + tied)::BIGINT AS points,
           sum(coalesce(scored, 0) - coalesce(conceded, 0))::BIGINT AS goal_difference,
           (rank() OVER (PARTITION BY league, division, season ORDER BY points DESC, goal_difference DESC))::INT
               AS team_rank
    FROM (SELECT DISTINCT * FROM {league.explode_by_team(league.DECIDED_MATCHES)})
    WHERE division IS NOT NULL AND season IS NOT NULL GROUP BY league, division, season, team
"""

MERGED_CLOSES = f"""
    SELECT symbol, trade_date, close_price, volume, file_name,
           count(*) OVER (PARTITION BY symbol, trade_date) AS versions
    FROM ({VALID_QUOTES})
    WINDOW newest_first AS (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, file_name DESC, line_no DESC)
    QUALIFY row_number() OVER newest_first = 1
"""

FOUR_WEEK_RANGES = f"""
    SELECT symbol, date_trunc('week', trade_date)::DATE - days_back AS window_start, count(*) AS row_count,
           max(high_price) AS max_high, min(low_price) AS min_low, sum(volume)::BIGINT AS total_volume
    FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM {stock.ROUNDED}) WHERE trade_date IS NOT NULL GROUP BY ALL
"""
