"""The scorecard queries in plain DuckDB SQL, over views named after the input tables."""

SCORED_PAIRS_CTE = """
scores AS (
    SELECT model_id, customer_id, pd
    FROM pd_scores
    WHERE pd BETWEEN 0 AND 1 AND NOT isnan(pd)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, customer_id ORDER BY scored_at DESC, score_id DESC) = 1
),
pairs AS (
    SELECT *, (pd > 0.6::DOUBLE)::INT AS predicted
    FROM scores JOIN loans USING (customer_id)
    WHERE is_default IN (0, 1)
)"""

_SEGMENTS_CTE = f"""{SCORED_PAIRS_CTE},
segments AS (
    SELECT model_id, 'portfolio' AS grain, portfolio_id, pd, is_default
    FROM pairs
    WHERE portfolio_id IS NOT NULL
    UNION ALL
    SELECT model_id, 'book', NULL, pd, is_default FROM pairs
)"""

SCORES_WITH_LABELS = f"""
WITH {SCORED_PAIRS_CTE} SELECT model_id, customer_id, pd, is_default, predicted FROM pairs
"""

PD_DISTRIBUTION = f"""
WITH {SCORED_PAIRS_CTE},
counts AS (
    SELECT model_id, round_even(pd * 100, 0)::INT AS pd_percent, count(*) AS borrowers
    FROM scores
    GROUP BY ALL
)
SELECT *, (pd_percent > 60)::INT AS predicted,
       row_number() OVER (
           PARTITION BY model_id ORDER BY borrowers DESC, pd_percent)::INT AS sort_position
FROM counts
"""

CONFUSION_MATRIX = f"""
WITH {SCORED_PAIRS_CTE}
SELECT model_id, cell // 2 AS actual, cell % 2 AS predicted,
       count(*) FILTER (cell = outcome) AS loan_count
FROM (SELECT model_id, 2 * is_default + predicted AS outcome, unnest([0, 1, 2, 3]) AS cell
      FROM pairs)
GROUP BY model_id, cell
"""

CLASSIFICATION_REPORT = f"""
WITH {SCORED_PAIRS_CTE},
counts AS (
    SELECT model_id, label, count(*) FILTER (is_default = label AND predicted = label) AS hits,
           count(*) FILTER (predicted = label) AS calls,
           count(*) FILTER (is_default = label) AS support
    FROM (SELECT *, unnest([0, 1]) AS label FROM pairs)
    GROUP BY ALL
),
classes AS (
    SELECT *, coalesce(hits / nullif(calls, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts
)
SELECT model_id, if(label = 1, 'Default', 'Non-Default') AS report_line, p AS precision_score,
       r AS recall_score, f AS f1_score, support
FROM classes
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY model_id
"""

ACCURACY_BY_PORTFOLIO = f"""
WITH {_SEGMENTS_CTE}
SELECT model_id, grain, portfolio_id, count(*) AS loan_count,
       count(*) FILTER ((pd > 0.5)::INT = is_default) AS correct, correct / loan_count AS accuracy,
       greatest(avg(is_default), 1 - avg(is_default)) AS majority_share
FROM segments
GROUP BY model_id, grain, portfolio_id
"""

ROC_CURVE = f"""
WITH {SCORED_PAIRS_CTE},
steps AS (
    SELECT model_id, pd, sum(1 - is_default) AS n, sum(is_default) AS p FROM pairs GROUP BY ALL
),
points AS (
    SELECT model_id, pd AS threshold, sum(n) OVER down AS fp, sum(p) OVER down AS tp
    FROM steps
    WINDOW down AS (PARTITION BY model_id ORDER BY pd DESC)
    QUALIFY lag(n) OVER down IS NULL OR lead(n) OVER down IS DISTINCT FROM n
         OR lead(p) OVER down IS DISTINCT FROM p
    UNION ALL
    SELECT DISTINCT model_id, NULL, 0, 0 FROM steps
)
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY fp + tp) - 1 AS point_no,
       threshold, fp::BIGINT AS false_positives, tp::BIGINT AS true_positives,
       fp / nullif(max(fp) OVER (PARTITION BY model_id), 0) AS fpr,
       tp / nullif(max(tp) OVER (PARTITION BY model_id), 0) AS tpr
FROM points
"""

ROC_AUC = f"""
WITH {_SEGMENTS_CTE},
ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM segments
    WINDOW up AS (PARTITION BY model_id, grain, portfolio_id ORDER BY pd)
)
SELECT model_id, grain, portfolio_id, count(*) FILTER (is_default = 1) AS defaults,
       count(*) FILTER (is_default = 0) AS non_defaults,
       (sum(mid_rank * is_default) - defaults * (defaults + 1) / 2)
           / nullif(defaults * non_defaults, 0) AS auc
FROM ranked
GROUP BY model_id, grain, portfolio_id
"""

THRESHOLD_SWEEP = f"""
WITH {SCORED_PAIRS_CTE},
calls AS (
    SELECT *, pd > threshold_percent / 100::DOUBLE AS flagged
    FROM (SELECT model_id, pd, is_default, unnest(range(101))::INT AS threshold_percent FROM pairs)
),
counts AS (
    SELECT model_id, threshold_percent,
           count(*) FILTER (flagged AND is_default = 1) AS true_positives,
           count(*) FILTER (flagged AND is_default = 0) AS false_positives,
           count(*) FILTER (NOT flagged AND is_default = 1) AS false_negatives,
           count(*) FILTER (NOT flagged AND is_default = 0) AS true_negatives,
           coalesce(2 * true_positives
                    / nullif(2 * true_positives + false_positives + false_negatives, 0), 0)
               AS f1_score
    FROM calls
    GROUP BY model_id, threshold_percent
)
SELECT *,
       row_number() OVER (PARTITION BY model_id ORDER BY f1_score DESC, threshold_percent) = 1
           AS is_best
FROM counts
"""

PD_DECILE_CALIBRATION = f"""
WITH {SCORED_PAIRS_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY pd DESC, customer_id) - 1 AS i,
           count(*) OVER (PARTITION BY model_id) AS n
    FROM pairs
),
deciles AS (
    SELECT model_id, (1 + 10 * i // n)::INT AS decile, count(*) AS loan_count,
           sum(is_default)::BIGINT AS defaults, min(pd) AS min_pd, max(pd) AS max_pd,
           avg(pd) AS mean_pd, avg(is_default) AS observed_rate
    FROM placed
    GROUP BY ALL
)
SELECT *, sum(defaults) OVER (PARTITION BY model_id ORDER BY decile)
              / nullif(sum(defaults) OVER (PARTITION BY model_id), 0) AS captured_share
FROM deciles
"""

MODEL_AGREEMENT = f"""
WITH {SCORED_PAIRS_CTE},
calls AS (SELECT model_id, customer_id, pd, predicted = is_default AS hit FROM pairs)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS borrowers,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       avg(abs(a.pd - b.pd)) AS mean_abs_difference
FROM calls a JOIN calls b ON a.customer_id = b.customer_id AND a.model_id < b.model_id
GROUP BY ALL
"""

STREAM_DAILY_SCORE_MONITOR = """
SELECT model_id, scored_at::DATE AS score_date, count(*) AS score_count,
       count(*) - count(valid_pd) AS invalid_count,
       count(*) FILTER (valid_pd > 0.6::DOUBLE) AS flagged_count, avg(valid_pd) AS mean_pd
FROM (SELECT DISTINCT *, if(pd BETWEEN 0 AND 1 AND NOT isnan(pd), pd, NULL) AS valid_pd
      FROM pd_scores)
GROUP BY ALL
"""
