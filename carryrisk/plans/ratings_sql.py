"""The rating queries in plain DuckDB SQL, over views named after the input tables."""

from carryrisk.plans.loans_sql import FINAL_BOOK_CTE, RATING_EXPR

_EXPOSURE_EXPR = (
    "coalesce(sum(loan_amt_outstanding) FILTER (isfinite(loan_amt_outstanding)), 0)"
)

DEFAULT_RATE_BY_RATING = f"""
SELECT {RATING_EXPR} AS rating, count(*) AS loan_count,
       count(*) FILTER (is_default IN (0, 1)) AS labelled,
       count(*) FILTER (is_default = 1) AS defaults, defaults / nullif(labelled, 0) AS default_rate
FROM loans
GROUP BY rating
"""

RATING_LABEL_COUNTS = f"""
SELECT *, row_number() OVER (ORDER BY loan_count, rating, is_default)::INT AS sort_position
FROM (SELECT {RATING_EXPR} AS rating, is_default, count(*) AS loan_count
      FROM loans
      WHERE is_default IS NOT NULL
      GROUP BY ALL)
"""

PORTFOLIO_SCALE_RATINGS = """
SELECT customer_id, fico_score, p.scale_id, count(rating)::INT AS matching_bands,
       coalesce(min(rating), 0) AS rating
FROM loans
LEFT JOIN portfolios p USING (portfolio_id)
LEFT JOIN rating_bands b ON b.scale_id = p.scale_id AND lo <= fico_score AND fico_score < hi
GROUP BY customer_id, fico_score, p.scale_id
"""

RATING_ORDER_CHECK = f"""
WITH rates AS (
    SELECT portfolio_id, {RATING_EXPR} AS rating, count(*) AS loan_count,
           count(*) FILTER (is_default = 1) AS defaults, defaults / loan_count AS default_rate
    FROM loans
    WHERE rating > 0 AND portfolio_id IS NOT NULL AND is_default IN (0, 1)
    GROUP BY portfolio_id, rating
)
SELECT *, lag(rating) OVER ladder AS previous_rating,
       lag(default_rate) OVER ladder AS previous_rate,
       coalesce(default_rate < previous_rate, false) AS is_inverted
FROM rates
WINDOW ladder AS (PARTITION BY portfolio_id ORDER BY rating)
"""

FICO_CUTOFF_TABLE = """
WITH scores AS (
    SELECT fico_score, count(*) AS loan_count, count(*) FILTER (is_default = 1) AS defaults
    FROM loans
    WHERE fico_score BETWEEN 300 AND 850 AND is_default IN (0, 1)
    GROUP BY fico_score
)
SELECT s.*, sum(k.loan_count)::BIGINT AS kept_loans, sum(k.defaults)::BIGINT AS kept_defaults,
       kept_loans / (SELECT sum(loan_count) FROM scores) AS kept_share,
       kept_defaults / kept_loans AS kept_default_rate
FROM scores s JOIN scores k ON k.fico_score >= s.fico_score
GROUP BY s.fico_score, s.loan_count, s.defaults
"""

RATING_MIGRATION = f"""
WITH {FINAL_BOOK_CTE},
moves AS (
    SELECT coalesce(a.rating, -1) AS from_rating, coalesce(b.rating, -1) AS to_rating,
           count(*) AS borrowers
    FROM (SELECT customer_id FROM loans UNION SELECT customer_id FROM loan_updates)
    LEFT JOIN (SELECT customer_id, {RATING_EXPR} AS rating FROM loans) a USING (customer_id)
    LEFT JOIN (SELECT customer_id, {RATING_EXPR} AS rating FROM final_book) b USING (customer_id)
    GROUP BY ALL
)
SELECT *, borrowers / sum(borrowers) OVER (PARTITION BY from_rating) AS share FROM moves
"""

RATING_EXPOSURE_HISTORY = f"""
WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH))) AS month_end
    FROM loan_updates
),
states AS (
    SELECT *
    FROM months JOIN (FROM loans UNION ALL BY NAME FROM loan_updates)
        ON changed_at IS NULL OR changed_at::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT month_end, {RATING_EXPR} AS rating, count(*) AS open_loans, {_EXPOSURE_EXPR} AS exposure
FROM states
WHERE is_closed IS NOT true
GROUP BY ALL
"""

STREAM_RATING_EXPOSURE = f"""
WITH {FINAL_BOOK_CTE}
SELECT portfolio_id, {RATING_EXPR} AS rating, count(*) AS open_loans,
       count(*) FILTER (is_default = 1) AS defaults, {_EXPOSURE_EXPR} AS exposure
FROM final_book
GROUP BY ALL
"""
