"""The storage queries in plain DuckDB SQL, over views named after the input tables."""

from carryrisk.plans.prices_sql import FILE_CURVE_CTE, FORECAST_CTE, QUOTED_CURVE_CTE

_LEGS_CTE = """
legs AS (
    SELECT leg_id, side, leg_date, c.*,
           if(side = 'inject', injection_rate, -withdrawal_rate) AS signed_volume,
           transport_fee + if(side = 'inject', injection_fee, withdrawal_fee) AS fee
    FROM (SELECT DISTINCT * FROM contract_legs) JOIN storage_contracts c USING (contract_id)
    WHERE side IN ('inject', 'withdraw')
)"""

_RENT_DATES_CTE = """
periods AS (
    SELECT contract_id, series_id, monthly_rent,
           min(leg_date) FILTER (side = 'inject') AS opens,
           max(leg_date) FILTER (side = 'withdraw') AS closes
    FROM legs
    GROUP BY ALL
),
rent_dates AS (
    SELECT *
    FROM (SELECT *, unnest(generate_series(opens, closes, INTERVAL 1 DAY))::DATE AS month_end
          FROM periods)
    WHERE month_end = last_day(month_end)
)"""

_INVENTORY_CTE = """
stocks AS (
    SELECT *,
           sum(signed_volume) OVER (
               PARTITION BY contract_id ORDER BY leg_date, side, leg_id)::BIGINT AS stock,
           coalesce(stock > capacity, false) AS over_capacity,
           stock < 0 AS below_zero
    FROM legs
    WHERE leg_date IS NOT NULL
)"""


def _priced_legs_cte(curve_name: str) -> str:
    """Build the CTEs that join each leg to its ``price`` on the named curve."""
    return f"""{_LEGS_CTE},
priced AS (
    SELECT legs.*, price, -signed_volume * price AS cash_flow
    FROM legs LEFT JOIN {curve_name} p ON p.series_id = legs.series_id AND price_date = leg_date
)"""


def _contract_margins_cte(curve_name: str) -> str:
    """Build the CTEs that compute each contract's ``margins`` on the named curve."""
    return f"""{_priced_legs_cte(curve_name)}, {_RENT_DATES_CTE},
rented AS (SELECT contract_id, count(*) AS months FROM rent_dates GROUP BY contract_id),
totals AS (
    SELECT c.contract_id, c.series_id, c.monthly_rent,
           count(*) FILTER (side = 'inject') AS injections,
           count(*) FILTER (side = 'withdraw') AS withdrawals,
           count(leg_id) - count(price) AS missing_prices,
           coalesce(-sum(cash_flow) FILTER (side = 'inject'), 0) AS bought,
           coalesce(sum(cash_flow) FILTER (side = 'withdraw'), 0) AS sold,
           coalesce(sum(fee), 0)::DECIMAL(38, 4) AS handling_fees
    FROM storage_contracts c LEFT JOIN priced USING (contract_id)
    GROUP BY ALL
),
margins AS (
    SELECT contract_id, series_id, injections, withdrawals, missing_prices,
           if(missing_prices = 0, bought, NULL) AS purchase_cost,
           if(missing_prices = 0, sold, NULL) AS sale_revenue,
           sale_revenue - purchase_cost AS gross_margin,
           coalesce(months, 0)::INT AS storage_months,
           storage_months * monthly_rent::DECIMAL(38, 4) AS storage_cost,
           handling_fees,
           gross_margin - storage_cost - handling_fees AS net_margin
    FROM totals LEFT JOIN rented USING (contract_id)
)"""


STORAGE_VALUATION_JOB = f"""
WITH {FILE_CURVE_CTE}, {_contract_margins_cte("curve")}
SELECT * EXCLUDE (series_id) FROM margins
"""

STORAGE_RELEASE_JOB = f"""
WITH {FILE_CURVE_CTE}, {_contract_margins_cte("curve")},
blockers AS (
    SELECT series_id, leg_id, leg_date
    FROM priced
    WHERE price IS NULL
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY leg_date NULLS LAST, leg_id) = 1
)
SELECT m.series_id, count(*) AS contracts, sum(missing_prices)::BIGINT AS missing_prices,
       if(leg_id IS NULL, 'released', 'failed') AS status,
       leg_id AS blocking_leg_id, leg_date AS blocking_date,
       if(leg_id IS NULL, sum(net_margin), NULL) AS released_margin
FROM margins m LEFT JOIN blockers b ON b.series_id IS NOT DISTINCT FROM m.series_id
GROUP BY m.series_id, leg_id, leg_date
"""

CONTRACT_VALUE_BACKTEST = f"""
WITH {QUOTED_CURVE_CTE}, {_contract_margins_cte("curve")},
booked AS (
    SELECT contract_id, series_id, min(booked_at) AS booked_at
    FROM contract_legs JOIN storage_contracts USING (contract_id)
    WHERE side IN ('inject', 'withdraw')
    GROUP BY ALL
),
known AS (
    SELECT contract_id, price_date, price::DOUBLE AS y,
           date_diff('month', DATE '2020-01-01', price_date) AS x
    FROM booked JOIN price_quotes USING (series_id)
    WHERE price IS NOT NULL AND published_at <= booked_at
    QUALIFY row_number() OVER (
        PARTITION BY contract_id, price_date ORDER BY published_at DESC, quote_id DESC) = 1
),
trends AS (
    SELECT contract_id, count(*) AS points, regr_intercept(y, x) AS intercept,
           if(min(x) < max(x), regr_slope(y, x), NULL) AS slope
    FROM known
    GROUP BY contract_id
),
seasons AS (
    SELECT contract_id, month(price_date) AS season, avg(y - intercept - slope * x) AS term
    FROM known JOIN trends USING (contract_id)
    GROUP BY ALL
),
hoped AS (
    SELECT l.contract_id, coalesce(points, 0) AS known_points,
           -signed_volume * coalesce(y, intercept + coalesce(term, 0)
               + slope * date_diff('month', DATE '2020-01-01', leg_date)) AS cash
    FROM legs l
    LEFT JOIN trends t ON t.contract_id = l.contract_id
    LEFT JOIN known k ON k.contract_id = l.contract_id AND price_date = leg_date
    LEFT JOIN seasons s ON s.contract_id = l.contract_id AND season = month(leg_date)
)
SELECT contract_id, known_points,
       if(count(cash) = count(*), sum(cash) - storage_cost - handling_fees, NULL)
           AS expected_margin,
       net_margin AS realised_margin
FROM hoped JOIN margins USING (contract_id)
GROUP BY contract_id, known_points, storage_cost, handling_fees, net_margin
"""

VALUE_CONTRACTS = f"""
WITH {QUOTED_CURVE_CTE}, {_contract_margins_cte("curve")}
SELECT * EXCLUDE (series_id) FROM margins
"""

LEG_PROBLEMS = f"""
WITH {QUOTED_CURVE_CTE}
SELECT DISTINCT leg_id, l.contract_id, leg_date, side, c.series_id,
       CASE WHEN c.contract_id IS NULL THEN 'unknown_contract'
            WHEN coalesce(side, '') NOT IN ('inject', 'withdraw') THEN 'bad_side'
            WHEN leg_date IS NULL THEN 'no_date'
            WHEN c.series_id IS NULL THEN 'no_series'
            WHEN price IS NULL THEN 'no_price' END AS problem
FROM contract_legs l
LEFT JOIN storage_contracts c ON c.contract_id = l.contract_id
LEFT JOIN curve ON curve.series_id = c.series_id AND price_date = leg_date
WHERE problem IS NOT NULL
"""

LEG_PRICES = f"""
WITH {QUOTED_CURVE_CTE}, {_priced_legs_cte("curve")}
SELECT leg_id, contract_id, series_id, side, leg_date,
       if(side = 'inject', injection_rate, withdrawal_rate) AS volume, price,
       cash_flow::DECIMAL(38, 4) AS cash_flow
FROM priced
"""

LEG_PRICE_ESTIMATES = f"""
WITH {QUOTED_CURVE_CTE}, {_priced_legs_cte("curve")}
SELECT leg_id, contract_id, leg_date, a.price_date AS date_before, b.price_date AS date_after,
       (a.price::DOUBLE * (date_after - leg_date) + b.price::DOUBLE * (leg_date - date_before))
           / (date_after - date_before) AS estimated_price
FROM (SELECT * FROM priced WHERE price IS NULL AND leg_date IS NOT NULL) l
ASOF LEFT JOIN curve a ON a.series_id = l.series_id AND leg_date > a.price_date
ASOF LEFT JOIN curve b ON b.series_id = l.series_id AND leg_date < b.price_date
"""

STORAGE_RENT_CALENDAR = f"""
WITH {_LEGS_CTE}, {_RENT_DATES_CTE}
SELECT contract_id, month_end,
       row_number() OVER (PARTITION BY contract_id ORDER BY month_end)::INT AS month_no,
       monthly_rent AS rent, month_no * monthly_rent::DECIMAL(38, 2) AS rent_to_date
FROM rent_dates
"""

INVENTORY_PROFILE = f"""
WITH {_LEGS_CTE}, {_INVENTORY_CTE}
SELECT leg_id, contract_id, leg_date, side, signed_volume, stock, over_capacity, below_zero
FROM stocks
"""

CONTRACT_SCHEDULE_AUDIT = f"""
WITH {_LEGS_CTE},
booked AS (SELECT DISTINCT * FROM contract_legs),
known AS (SELECT * FROM booked SEMI JOIN storage_contracts USING (contract_id)),
sound AS (SELECT * FROM legs WHERE leg_date IS NOT NULL),
findings AS (
    SELECT contract_id, 'unknown_contract' AS issue
    FROM booked ANTI JOIN storage_contracts USING (contract_id)
    UNION ALL
    SELECT contract_id, 'no_legs' FROM storage_contracts ANTI JOIN booked USING (contract_id)
    UNION ALL
    SELECT contract_id, 'bad_side' FROM known WHERE coalesce(side, '') NOT IN ('inject', 'withdraw')
    UNION ALL
    SELECT contract_id, 'no_date' FROM known WHERE leg_date IS NULL
    UNION ALL
    SELECT contract_id, 'not_month_end' FROM known WHERE leg_date <> last_day(leg_date)
    UNION ALL
    SELECT contract_id, 'over_monthly_rate'
    FROM sound GROUP BY contract_id, side, last_day(leg_date) HAVING count(*) > 1
    UNION ALL
    SELECT contract_id, 'unbalanced' FROM sound GROUP BY contract_id HAVING sum(signed_volume) <> 0
)
SELECT contract_id, issue, count(*) AS occurrences FROM findings GROUP BY ALL
"""

_EXTENDED_CURVE_CTE = f"""{QUOTED_CURVE_CTE}, {FORECAST_CTE},
extended AS (
    SELECT series_id, price_date, price::DOUBLE AS price FROM curve
    UNION ALL
    SELECT series_id, price_date, price FROM forecast
)"""

CONTRACT_VALUES_ON_ESTIMATES = f"""
WITH {_EXTENDED_CURVE_CTE},
stretches AS (
    SELECT *, coalesce(lead(price_date) OVER later - price_date, 1) AS days,
           coalesce(lead(price) OVER later - price, 0) AS rise
    FROM extended
    WINDOW later AS (PARTITION BY series_id ORDER BY price_date)
),
daily AS (
    SELECT series_id, price_date + day::INT AS price_date, price + rise * day / days AS price
    FROM (SELECT *, unnest(range(days)) AS day FROM stretches)
),
{_contract_margins_cte("daily")},
estimated AS (
    SELECT contract_id, count(price) AS estimated_legs
    FROM priced ANTI JOIN curve ON curve.series_id = priced.series_id AND price_date = leg_date
    GROUP BY contract_id
)
SELECT contract_id, estimated_legs, missing_prices, net_margin
FROM margins JOIN estimated USING (contract_id)
WHERE estimated_legs > 0
"""

CONTRACT_VALUES_ON_FORECAST = f"""
WITH {_EXTENDED_CURVE_CTE}, {_contract_margins_cte("extended")},
ahead AS (
    SELECT contract_id, count(*) AS forecast_legs
    FROM legs JOIN forecast f ON f.series_id = legs.series_id AND price_date = leg_date
    GROUP BY contract_id
)
SELECT contract_id, forecast_legs, missing_prices, net_margin
FROM margins JOIN ahead USING (contract_id)
"""

CONTRACT_REVALUATION = f"""
WITH moves AS (
    SELECT series_id, price_date,
           last(price ORDER BY published_at, quote_id)::DECIMAL(38, 4)
               - first(price ORDER BY published_at, quote_id) AS price
    FROM price_quotes
    WHERE price IS NOT NULL
    GROUP BY series_id, price_date
),
{_priced_legs_cte("moves")}
SELECT contract_id, series_id, count(*) AS repriced_legs,
       coalesce(-sum(cash_flow) FILTER (side = 'inject'), 0) AS purchase_change,
       coalesce(sum(cash_flow) FILTER (side = 'withdraw'), 0) AS revenue_change,
       sum(cash_flow) AS margin_change
FROM priced
WHERE price <> 0
GROUP BY contract_id, series_id
"""

STORAGE_MONTHLY_CASH_FLOW = f"""
WITH {QUOTED_CURVE_CTE}, {_priced_legs_cte("curve")}, {_RENT_DATES_CTE},
traded AS (
    SELECT series_id, last_day(leg_date) AS month_end, count(*) - count(price) AS unpriced,
           sum(cash_flow) AS cash, sum(fee) AS charged, sum(signed_volume) AS volume
    FROM priced
    WHERE leg_date IS NOT NULL
    GROUP BY ALL
),
rented AS (SELECT series_id, month_end, sum(monthly_rent) AS owed FROM rent_dates GROUP BY ALL)
SELECT series_id, month_end, coalesce(unpriced, 0) AS unpriced_legs,
       coalesce(cash, 0) AS trading_cash, coalesce(charged, 0)::DECIMAL(38, 4) AS fees,
       coalesce(owed, 0)::DECIMAL(38, 4) AS rent, trading_cash - fees - rent AS net_cash,
       sum(coalesce(volume, 0)) OVER (PARTITION BY series_id ORDER BY month_end)::BIGINT AS stock
FROM traded FULL JOIN rented USING (series_id, month_end)
WHERE series_id IS NOT NULL
"""

STORAGE_BOOK_BY_SERIES = f"""
WITH {QUOTED_CURVE_CTE}, {_contract_margins_cte("curve")},
book AS (SELECT *, if(injections + withdrawals > 0, net_margin, NULL) AS margin FROM margins)
SELECT series_id, count(*) AS contracts, count(margin) AS valued,
       count(*) FILTER (margin > 0) AS profitable, coalesce(sum(margin), 0) AS total_net_margin,
       first(contract_id ORDER BY margin DESC, contract_id) FILTER (margin IS NOT NULL)
           AS best_contract_id,
       max(margin) AS best_net_margin
FROM book
WHERE series_id IS NOT NULL
GROUP BY series_id
"""

STREAM_CONTRACT_VALUES = f"""
WITH {QUOTED_CURVE_CTE}, {_contract_margins_cte("curve")}
SELECT contract_id, injections + withdrawals AS leg_count, missing_prices, net_margin
FROM margins
WHERE leg_count > 0
"""

STREAM_INVENTORY_BREACHES = f"""
WITH {_LEGS_CTE}, {_INVENTORY_CTE}
SELECT contract_id, count(*) FILTER (over_capacity OR below_zero) AS breach_legs,
       min(leg_date) FILTER (over_capacity OR below_zero) AS first_breach_date,
       max(stock) AS peak_stock, min(stock) AS lowest_stock,
       sum(signed_volume)::BIGINT AS closing_stock
FROM stocks
GROUP BY contract_id
HAVING breach_legs > 0
"""
