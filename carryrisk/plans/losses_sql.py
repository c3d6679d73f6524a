"""DuckDB SQL equivalents of the expected loss queries, run on views named after the input tables."""

from carryrisk.plans.evaluation_sql import SCORED_PAIRS_CTE
from carryrisk.plans.loans_sql import RATING_EXPR

_ROUNDED_PD_EXPR = "round_even(pd * 100, 0) / 100"

_BOOK_CTE = f"""
newest AS (
    SELECT customer_id, model_id, {_ROUNDED_PD_EXPR} AS pd
    FROM pd_scores
    WHERE pd BETWEEN 0 AND 1 AND NOT isnan(pd)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1
),
book AS (
    SELECT customer_id, portfolio_id, model_id, pd,
           if(isfinite(loan_amt_outstanding), loan_amt_outstanding, NULL) AS amount,
           0.9 * amount AS lgd, pd * lgd AS expected_loss
    FROM loans LEFT JOIN newest USING (customer_id)
),
losses AS (SELECT * FROM book WHERE expected_loss IS NOT NULL)"""

LOAN_EXPECTED_LOSS = (
    f"WITH {_BOOK_CTE} SELECT customer_id, model_id, pd, lgd, expected_loss FROM book"
)

EXPECTED_LOSS_RANKING = f"""
WITH {_BOOK_CTE}
SELECT customer_id, pd, expected_loss,
       row_number() OVER (ORDER BY expected_loss DESC, customer_id) AS loss_rank
FROM losses
"""

PORTFOLIO_EXPECTED_LOSS = f"""
WITH {_BOOK_CTE}
SELECT CASE grouping(product, portfolio_id)
           WHEN 0 THEN 'portfolio' WHEN 1 THEN 'product' ELSE 'book' END AS grain,
       product, portfolio_id, count(*) AS loan_count, count(expected_loss) AS scored_loans,
       coalesce(sum(amount), 0) AS exposure, coalesce(sum(expected_loss), 0) AS expected_loss
FROM book LEFT JOIN portfolios USING (portfolio_id)
GROUP BY ROLLUP (product, portfolio_id)
"""

LOSS_CONCENTRATION = f"""
WITH {_BOOK_CTE},
grouped AS (
    SELECT 'portfolio' AS grain, portfolio_id, customer_id, expected_loss
    FROM losses
    WHERE portfolio_id IS NOT NULL
    UNION ALL
    SELECT 'book', NULL, customer_id, expected_loss FROM losses
)
SELECT grain, portfolio_id, row_number() OVER down::INT AS loss_rank, customer_id, expected_loss,
       expected_loss / nullif(sum(expected_loss) OVER whole, 0) AS share,
       sum(expected_loss) OVER down / nullif(sum(expected_loss) OVER whole, 0) AS running_share
FROM grouped
WINDOW whole AS (PARTITION BY grain, portfolio_id),
       down AS (PARTITION BY grain, portfolio_id ORDER BY expected_loss DESC, customer_id)
QUALIFY loss_rank <= 10
"""

LOSS_DRIVERS_COUNT = f"""
WITH {_BOOK_CTE},
running AS (
    SELECT expected_loss, row_number() OVER down AS place, count(*) OVER () AS loans,
           sum(expected_loss::DECIMAL(38, 8)) OVER down AS so_far,
           sum(expected_loss::DECIMAL(38, 8)) OVER () AS whole
    FROM losses
    WHERE expected_loss > 0
    WINDOW down AS (ORDER BY expected_loss DESC, customer_id)
)
SELECT loss_percent, min(place) AS borrowers, min(place / loans) AS borrower_share,
       arg_min(expected_loss, place) AS smallest_loss
FROM (SELECT *, unnest([10, 25, 50, 80, 95]) AS loss_percent FROM running)
WHERE so_far * 100 >= whole * loss_percent
GROUP BY loss_percent
"""

EXPECTED_LOSS_STRESS = f"""
WITH {_BOOK_CTE},
recoveries AS (SELECT *, unnest([0, 10, 40]) AS recovery_percent FROM losses)
SELECT portfolio_id, recovery_percent, pd_factor, count(*) AS loan_count,
       sum(least(pd * pd_factor, 1) * (1 - recovery_percent / 100) * amount) AS expected_loss
FROM (SELECT *, unnest([1, 2, 3]) AS pd_factor FROM recoveries)
GROUP BY portfolio_id, recovery_percent, pd_factor
"""

EXPECTED_VS_REALISED_LOSS = f"""
WITH {SCORED_PAIRS_CTE}
SELECT model_id, {RATING_EXPR} AS rating, count(*) AS loan_count,
       sum({_ROUNDED_PD_EXPR} * 0.9 * loan_amt_outstanding) AS expected_loss,
       sum(is_default * 0.9 * loan_amt_outstanding) AS realised_loss,
       expected_loss / nullif(realised_loss, 0) AS coverage
FROM pairs
WHERE isfinite(loan_amt_outstanding)
GROUP BY model_id, rating
"""

STREAM_PORTFOLIO_LOSS = f"""
WITH {SCORED_PAIRS_CTE}
SELECT model_id, portfolio_id, count(*) AS scored_loans,
       count(*) FILTER (pd > 0.6::DOUBLE) AS flagged_loans,
       sum({_ROUNDED_PD_EXPR} * 0.9 * loan_amt_outstanding) AS expected_loss
FROM scores JOIN loans USING (customer_id)
WHERE isfinite(loan_amt_outstanding)
GROUP BY model_id, portfolio_id
"""

EXPECTED_LOSS_ROLL_FORWARD = f"""
WITH times AS (
    SELECT date_trunc('month', changed_at) AS opens FROM loan_updates
    UNION SELECT date_trunc('month', scored_at) FROM pd_scores
),
months AS (
    SELECT last_day(unnest(generate_series(min(opens), max(opens), INTERVAL 1 MONTH))) AS month_end
    FROM times
),
states AS (
    SELECT month_end, customer_id, is_closed, 0.9 * loan_amt_outstanding AS lgd
    FROM months JOIN (FROM loan_updates UNION ALL BY NAME SELECT *, false AS is_closed FROM loans)
        ON changed_at IS NULL OR changed_at::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
scores AS (
    SELECT month_end, customer_id, {_ROUNDED_PD_EXPR} AS pd
    FROM months JOIN pd_scores ON scored_at::DATE <= month_end
    WHERE pd BETWEEN 0 AND 1 AND NOT isnan(pd)
    QUALIFY row_number() OVER (
        PARTITION BY month_end, customer_id ORDER BY scored_at DESC, score_id DESC) = 1
),
counted AS (
    SELECT month_end, customer_id, pd, lgd
    FROM states JOIN scores USING (month_end, customer_id)
    WHERE NOT is_closed AND isfinite(lgd)
),
carried AS (
    SELECT last_day(month_end + 1) AS month_end, customer_id, pd AS old_pd, lgd AS old_lgd
    FROM counted
)
SELECT month_end, count(pd) AS scored_loans, coalesce(sum(pd * lgd), 0) AS expected_loss,
       coalesce(sum(pd * lgd) FILTER (old_pd IS NULL), 0) AS entered,
       coalesce(sum(old_pd * old_lgd) FILTER (pd IS NULL), 0) AS exited,
       coalesce(sum(old_pd * (lgd - old_lgd)), 0) AS amount_effect,
       coalesce(sum((pd - old_pd) * lgd), 0) AS pd_effect
FROM months LEFT JOIN (FROM counted FULL JOIN carried USING (month_end, customer_id))
    USING (month_end)
GROUP BY month_end
"""
