"""DuckDB reference SQL for the stock queries and extracts, not optimized for scale."""

from tallyfold.functions.sql import rounded_price, rounded_ratio
from tallyfold.plans.profiling import TABLE_PROFILE
from tallyfold.sources.sql import ORDER_BY_LATEST, VALID_QUOTES

# Shared subqueries: quotes rounded to cents, and daily closes and returns per symbol.
ROUNDED = f"""(
    SELECT symbol, trade_date, {rounded_price("open_price")} AS open_price, {rounded_price("high_price")} AS high_price,
           {rounded_price("low_price")} AS low_price, {rounded_price("close_price")} AS close_price, volume,
           {rounded_price("adj_close")} AS adj_close
    FROM stock_prices
)"""
_BY_DAY = "PARTITION BY symbol ORDER BY trade_date"
_DAYS = f"""(
    SELECT *,
           (close_price - lag(close_price) OVER ({_BY_DAY}))::DOUBLE / lag(close_price) OVER ({_BY_DAY}) AS daily_return
    FROM (SELECT symbol, trade_date, max(close_price) AS close_price
          FROM (FROM {ROUNDED} WHERE trade_date IS NOT NULL AND close_price > 0) GROUP BY ALL)
)"""
_MEAN_CLOSE = rounded_ratio("sum(close_price)", "count(close_price)", 14, 6)

QUOTE_PROFILE = f"SELECT * EXCLUDE (table_name) FROM ({TABLE_PROFILE}) WHERE table_name = 'stock_prices'"

ANALYSIS_JOB = f"""
    SELECT symbol, count(*) AS row_count, {_MEAN_CLOSE} AS mean_close, max(volume) AS max_volume,
           min(volume) AS min_volume,
           count(*) FILTER (close_price < 60) AS days_close_below_60,
           100 * count(*) FILTER (high_price > 80) / count(*) AS percent_high_above_80
    FROM {ROUNDED} GROUP BY ALL
"""

DELIVERY_JOB = f"""
    WITH delivered AS (
        FROM ({VALID_QUOTES}) QUALIFY row_number() OVER (PARTITION BY symbol, trade_date {ORDER_BY_LATEST}) = 1
    ),
    merged AS (FROM delivered UNION ALL BY NAME FROM stock_prices ANTI JOIN delivered USING (symbol, trade_date))
    SELECT symbol, year(trade_date)::INT AS year_num, count(*) AS row_count, count(file_name) AS landed_rows,
           {_MEAN_CLOSE} AS mean_close, max(high_price) AS max_high, max(volume) AS max_volume,
           min(volume) AS min_volume, count(*) FILTER (close_price < 60) AS days_close_below_60,
           100 * count(*) FILTER (high_price > 80) / count(*) AS percent_high_above_80
    FROM (
        SELECT * REPLACE ({rounded_price("high_price")} AS high_price, {rounded_price("close_price")} AS close_price)
        FROM merged
    ) GROUP BY 1, 2
"""

MEAN_CLOSE = f"SELECT symbol, mean_close FROM ({ANALYSIS_JOB})"

VOLUME_EXTREMES = f"SELECT symbol, max_volume, min_volume FROM ({ANALYSIS_JOB})"

DAYS_CLOSE_BELOW = f"SELECT symbol, days_close_below_60 FROM ({ANALYSIS_JOB})"

PERCENT_HIGH_ABOVE = f"SELECT symbol, percent_high_above_80 FROM ({ANALYSIS_JOB})"

SUMMARY = " UNION ALL ".join(
    f"""
    SELECT symbol, '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
           stddev_samp(x) AS stddev_value,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT symbol, if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS x FROM stock_prices) GROUP BY symbol
    """
    for name in (
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "adj_close",
        "volume",
    )
)

NORMALIZED_PRICES = f"SELECT *, {rounded_ratio('high_price', 'volume::HUGEINT', 17, 8)} AS hv_ratio FROM {ROUNDED}"

YEARLY_MAX_HIGH = f"""
    SELECT symbol, year(trade_date)::INT AS year_num, max(high_price) AS max_high FROM {ROUNDED} GROUP BY ALL
"""

MONTHLY_AVERAGE_CLOSE = f"""
    SELECT symbol, month(trade_date)::INT AS month_num, {_MEAN_CLOSE} AS avg_close FROM {ROUNDED} GROUP BY ALL
"""

PEAK_HIGH_DAY = f"""
    SELECT DISTINCT ON (symbol) symbol, trade_date, high_price, close_price, volume FROM {ROUNDED}
    WHERE high_price IS NOT NULL
    ORDER BY high_price DESC, trade_date NULLS LAST, volume DESC NULLS LAST, close_price DESC NULLS LAST
"""

CLOSE_HISTOGRAM = f"""
    WITH closes AS (FROM {ROUNDED} WHERE close_price IS NOT NULL),
    spans AS (
        SELECT symbol, if(min(close_price) = max(close_price), 0.5, 0) AS margin,
               min(close_price) - margin AS low, max(close_price) + margin AS high
        FROM closes GROUP BY symbol
    ),
    bins AS (
        SELECT symbol, bin_no, (low + (high - low) * (bin_no - 1) * 0.1)::DECIMAL(12,3) AS bin_low,
               (low + (high - low) * bin_no * 0.1)::DECIMAL(12,3) AS bin_high
        FROM (SELECT *, unnest(range(1, 11))::INT AS bin_no FROM spans)
    )
    SELECT bins.*, count(*) FILTER (close_price >= bin_low AND (close_price < bin_high OR bin_no = 10)) AS row_count
    FROM bins JOIN closes USING (symbol) GROUP BY ALL
"""

PRICE_AUDIT = f"""
    WITH days AS (
        SELECT symbol, count(*) AS quotes, count(DISTINCT close_price) AS closes,
               trade_date - lag(trade_date) OVER ({_BY_DAY}) AS gap
        FROM {ROUNDED} WHERE trade_date IS NOT NULL GROUP BY symbol, trade_date
    ),
    checked AS (SELECT *, open_price + high_price + low_price + close_price IS NOT NULL AS priced FROM {ROUNDED})
    SELECT symbol, count(*) AS row_count, count(DISTINCT trade_date) AS trading_days,
           (SELECT count(*) FROM days WHERE days.symbol = checked.symbol AND quotes > 1) AS repeated_days,
           (SELECT count(*) FROM days WHERE days.symbol = checked.symbol AND closes > 1) AS restated_days,
           count(*) FILTER (NOT priced OR trade_date IS NULL OR volume IS NULL) AS incomplete_rows,
           count(*) FILTER (priced AND (low_price <= 0 OR open_price NOT BETWEEN low_price AND high_price
                                        OR close_price NOT BETWEEN low_price AND high_price)) AS impossible_rows,
           count(*) FILTER (volume = 0) AS zero_volume_rows,
           (SELECT max(gap)::INT FROM days WHERE days.symbol = checked.symbol) AS longest_gap_days
    FROM checked GROUP BY symbol
"""

MONTHLY_BARS = f"""
    SELECT symbol, date_trunc('month', trade_date)::DATE AS bar_month, first(o ORDER BY trade_date) AS open_price,
           max(h) AS high_price, min(l) AS low_price, last(c ORDER BY trade_date) AS close_price,
           coalesce(sum(v), 0)::BIGINT AS volume, count(*) AS trading_days
    FROM (SELECT symbol, trade_date, max(open_price) AS o, max(high_price) AS h, min(low_price) AS l,
                 max(close_price) AS c, max(volume) AS v
          FROM {ROUNDED} WHERE trade_date IS NOT NULL AND open_price + high_price + low_price + close_price IS NOT NULL
          GROUP BY ALL)
    GROUP BY ALL
"""

ROLLING_INDICATORS = f"""
    SELECT *, if(count(*) OVER short = 20, avg(close_price) OVER short, NULL) AS average_20,
           if(count(*) OVER long = 50, avg(close_price) OVER long, NULL) AS average_50,
           if(count(daily_return) OVER short = 20, stddev_samp(daily_return) OVER short, NULL) AS volatility_20
    FROM {_DAYS} WINDOW short AS ({_BY_DAY} ROWS 19 PRECEDING), long AS ({_BY_DAY} ROWS 49 PRECEDING)
"""

MAX_DRAWDOWN = f"""
    WITH days AS (SELECT *, max(close_price) OVER ({_BY_DAY}) AS peak FROM {_DAYS}),
    troughs AS (
        SELECT DISTINCT ON (symbol) * FROM days
        ORDER BY (close_price * 100)::HUGEINT * 10000000000000000000000 // (peak * 100)::HUGEINT, trade_date
    )
    SELECT symbol, (t.peak - t.close_price)::DOUBLE / t.peak AS max_drawdown,
           min(d.trade_date) FILTER (t.close_price < t.peak AND d.close_price = t.peak) AS peak_date,
           if(t.close_price < t.peak, t.trade_date, NULL) AS trough_date,
           min(d.trade_date) FILTER (t.close_price < t.peak AND d.close_price >= t.peak AND d.trade_date > t.trade_date)
               AS recovery_date
    FROM troughs t JOIN days d USING (symbol) GROUP BY ALL
"""

CROSSOVER_BACKTEST = f"""
    WITH tested AS (
        SELECT *, 5 * sum(close_price) OVER ({_BY_DAY} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
                  > 2 * sum(close_price) OVER ({_BY_DAY} ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS held
        FROM {_DAYS} QUALIFY row_number() OVER ({_BY_DAY}) > 50
    )
    SELECT symbol, count(*) AS tested_days, count(*) FILTER (held) AS held_days, count(*) FILTER (bought) AS trades,
           product(if(held, 1 + daily_return, 1)) AS strategy_growth, product(1 + daily_return) AS holding_growth
    FROM (SELECT *, held AND NOT lag(held, 1, false) OVER ({_BY_DAY}) AS bought FROM tested) GROUP BY symbol
"""

# Correlations of all comparable symbol pairs, used as ground truth for evaluating the selected peers.
PAIR_CORRELATIONS = f"""
    WITH returns AS (FROM {_DAYS} WHERE daily_return IS NOT NULL)
    SELECT a.symbol, b.symbol AS peer_symbol, count(*) AS shared_days,
           corr(a.daily_return, b.daily_return) AS correlation
    FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol GROUP BY 1, 2
    HAVING shared_days >= 200 AND min(a.daily_return) < max(a.daily_return)
       AND min(b.daily_return) < max(b.daily_return)
"""

MARKET_BETA = f"""
    SELECT symbol, count(*) AS return_days, covar_samp(daily_return, market) / nullif(var_samp(market), 0) AS beta,
           if(var_samp(market) > 0 AND var_samp(daily_return) > 0, corr(daily_return, market), NULL) AS correlation
    FROM (SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market FROM {_DAYS})
    WHERE daily_return IS NOT NULL GROUP BY symbol HAVING return_days >= 30
"""

# Ground truth for evaluating the range forecast.

DAILY_RANGES = f"""
    SELECT symbol, trade_date, (max(high_price) - min(low_price))::DOUBLE / min(low_price) AS actual_range,
           lag(actual_range) OVER ({_BY_DAY}) AS previous_range
    FROM {ROUNDED} WHERE trade_date IS NOT NULL AND low_price > 0 AND low_price <= high_price
    GROUP BY symbol, trade_date QUALIFY previous_range IS NOT NULL AND trade_date >= DATE '2016-01-01'
"""

# Extract queries.

CLOSING_PRICES = f"SELECT symbol, trade_date, close_price, adj_close FROM {ROUNDED}"

HIGH_TO_VOLUME_RATIOS = f"SELECT symbol, trade_date, high_price, volume, hv_ratio FROM ({NORMALIZED_PRICES})"

LOW_CLOSES = (
    f"SELECT symbol, trade_date, close_price FROM {ROUNDED} WHERE close_price < 60"
)

INTRADAY_CHANGES = f"""
    SELECT symbol, trade_date,
           {rounded_ratio("100 * (close_price - open_price)", "open_price", 18, 2)} AS change_percent
    FROM {ROUNDED}
"""

BUSIEST_DAYS = """
    SELECT DISTINCT symbol, trade_date, volume FROM stock_prices
    WHERE trade_date IS NOT NULL QUALIFY volume = max(volume) OVER (PARTITION BY symbol)
"""

SYMBOLS_BY_VOLUME = (
    "SELECT symbol, sum(volume)::BIGINT AS total_volume FROM stock_prices GROUP BY ALL"
)
