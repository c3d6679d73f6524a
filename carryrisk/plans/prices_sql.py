"""DuckDB SQL equivalents of the price queries, run on views named after the input tables."""

QUOTED_CURVE_CTE = """
curve AS (
    SELECT series_id, price_date, price, quote_id
    FROM price_quotes
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, price_date ORDER BY published_at DESC, quote_id DESC) = 1
)"""

FILE_CURVE_CTE = r"""
fields AS (
    SELECT series_id, regexp_extract(
        raw_line,
        '^ *(\d\d?)/(\d\d?)/(\d\d) *, *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *$',
        ['m', 'd', 'y', 'price']) AS part
    FROM price_lines
),
typed AS (
    SELECT series_id,
           try_cast(concat(if(part.y >= '69', '19', '20'), part.y, '-', part.m, '-', part.d)
                    AS DATE) AS price_date,
           try_cast(part.price AS DECIMAL(18, 4)) AS price
    FROM fields
),
curve AS (
    SELECT series_id, price_date, min(price) AS price, count(*) AS line_count
    FROM typed
    WHERE price_date IS NOT NULL AND price IS NOT NULL
    GROUP BY series_id, price_date
    HAVING count(DISTINCT price) = 1
)"""


def _price_models_cte(source_table: str) -> str:
    """Build the trend (``lines``) and seasonality (``seasons``) CTEs for ``source_table``."""
    return f"""
timed AS (
    SELECT series_id, price_date, price::DOUBLE AS price,
           date_diff('month', min(price_date) OVER (PARTITION BY series_id), price_date) AS t
    FROM {source_table}
),
lines AS (
    SELECT series_id, count(*) AS points, min(price_date) AS first_date,
           max(price_date) AS last_date,
           if(max(t) > 0, regr_slope(price, t), NULL) AS slope,
           if(max(t) > 0, regr_intercept(price, t), NULL) AS intercept,
           if(max(t) > 0 AND min(price) < max(price), regr_r2(price, t), NULL) AS r_squared
    FROM timed
    GROUP BY series_id
),
seasons AS (
    SELECT series_id, month(price_date) AS month_of_year, count(*) AS points,
           avg(price - intercept - slope * t) AS seasonal
    FROM timed JOIN lines USING (series_id)
    GROUP BY ALL
)"""


FORECAST_CTE = f"""{_price_models_cte("curve")},
future AS (
    SELECT *, last_day(last_date + to_months(unnest(range(1, 13))::INT)) AS price_date
    FROM lines
    WHERE slope IS NOT NULL
),
forecast AS (
    SELECT f.series_id, price_date,
           intercept + slope * date_diff('month', first_date, price_date) AS trend,
           coalesce(s.seasonal, 0) AS seasonal,
           trend + coalesce(s.seasonal, 0) AS price
    FROM future f
    LEFT JOIN seasons s ON s.series_id = f.series_id AND month_of_year = month(price_date)
)"""

PRICE_FILES_LOAD = f"WITH {FILE_CURVE_CTE} SELECT * FROM curve"

PRICE_FORECAST_JOB = f"WITH {FILE_CURVE_CTE}, {FORECAST_CTE} SELECT * FROM forecast"

PRICE_FORECAST = f"WITH {QUOTED_CURVE_CTE}, {FORECAST_CTE} SELECT * FROM forecast"

PRICE_CURVE_MERGE = f"WITH {QUOTED_CURVE_CTE} SELECT * FROM curve"

PRICE_KEY_CONFLICTS = """
SELECT series_id, price_date, count(DISTINCT quote_id) AS quote_count,
       count(DISTINCT price) AS price_count, min(price) AS min_price, max(price) AS max_price
FROM price_quotes
WHERE price IS NOT NULL
GROUP BY series_id, price_date
HAVING price_count > 1
"""

PRICE_CURVE_GAPS = f"""
WITH {QUOTED_CURVE_CTE},
days AS (
    SELECT series_id,
           unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM curve
    GROUP BY series_id
),
missing AS (
    SELECT series_id, day,
           year(day) * 12 + month(day) - row_number() OVER (PARTITION BY series_id ORDER BY day)
               AS run
    FROM days ANTI JOIN curve ON curve.series_id = days.series_id AND price_date = day
    WHERE day = last_day(day)
)
SELECT series_id, min(day) AS first_missing, max(day) AS last_missing,
       count(*)::INT AS missing_months
FROM missing
GROUP BY series_id, run
"""

PRICE_SERIES_SUMMARY = f"""
WITH {QUOTED_CURVE_CTE}
SELECT series_id, count(*) AS points, min(price_date) AS first_date, max(price_date) AS last_date,
       avg(price::DOUBLE) AS mean, stddev_samp(price::DOUBLE) AS std_dev, min(price) AS minimum,
       quantile_cont(price::DOUBLE, 0.25) AS q25, quantile_cont(price::DOUBLE, 0.5) AS q50,
       quantile_cont(price::DOUBLE, 0.75) AS q75, max(price) AS maximum
FROM curve
GROUP BY series_id
"""

PRICE_TREND = f"""
WITH {QUOTED_CURVE_CTE}, {_price_models_cte("curve")}
SELECT series_id, points, slope, intercept, r_squared FROM lines
"""

PRICE_SEASONALITY = f"""
WITH {QUOTED_CURVE_CTE}, {_price_models_cte("curve")},
months AS (
    SELECT series_id, unnest(range(1, 13))::INT AS month_of_year FROM lines WHERE slope IS NOT NULL
)
SELECT series_id, month_of_year, coalesce(points, 0) AS points, coalesce(seasonal, 0) AS seasonal
FROM months LEFT JOIN seasons USING (series_id, month_of_year)
"""

PRICE_FORECAST_BACKTEST = f"""
WITH {QUOTED_CURVE_CTE},
aged AS (
    SELECT *, date_diff('month', price_date, max(price_date) OVER (PARTITION BY series_id)) AS age
    FROM curve
),
train AS (SELECT * FROM aged WHERE age >= 12),
{_price_models_cte("train")},
errors AS (
    SELECT a.series_id, l.points AS train_points,
           intercept + slope * date_diff('month', first_date, price_date) - price AS trend_error,
           trend_error + coalesce(seasonal, 0) AS miss
    FROM aged a
    JOIN lines l ON l.series_id = a.series_id
    LEFT JOIN seasons s ON s.series_id = a.series_id AND month_of_year = month(price_date)
    WHERE age < 12 AND slope IS NOT NULL
)
SELECT series_id, train_points, count(*) AS test_points, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(trend_error)) AS trend_only_mae
FROM errors
GROUP BY series_id, train_points
"""

SEASONAL_STRATEGY_BACKTEST = f"""
WITH {QUOTED_CURVE_CTE},
years AS (
    SELECT series_id, (year(price_date) - (month(price_date) <= 2)::INT)::INT AS start_year,
           sum(price) FILTER (month(price_date) IN (6, 7, 8)) * 500000 AS purchase_cost,
           sum(price) FILTER (month(price_date) IN (12, 1, 2)) * 500000 AS sale_revenue,
           sale_revenue - purchase_cost - 9 * 100000 - 6 * (50000 + 10000) AS net_margin
    FROM curve
    WHERE price_date = last_day(price_date) AND month(price_date) IN (6, 7, 8, 12, 1, 2)
    GROUP BY series_id, start_year
    HAVING count(*) = 6
)
SELECT *, rank() OVER (PARTITION BY start_year ORDER BY net_margin DESC) AS year_rank FROM years
"""

STREAM_PRICE_TREND = f"""
WITH {QUOTED_CURVE_CTE}, {_price_models_cte("curve")}
SELECT lines.series_id, points, last_date, price AS last_price, slope
FROM lines JOIN curve ON curve.series_id = lines.series_id AND price_date = last_date
"""
