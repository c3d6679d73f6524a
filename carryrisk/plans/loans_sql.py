"""DuckDB SQL equivalents of the loan book queries, run on views named after the input tables."""

RATING_EXPR = """CASE WHEN fico_score BETWEEN 800 AND 850 THEN 1
                 WHEN fico_score BETWEEN 750 AND 799 THEN 2
                 WHEN fico_score BETWEEN 700 AND 749 THEN 3
                 WHEN fico_score BETWEEN 650 AND 699 THEN 4
                 WHEN fico_score BETWEEN 600 AND 649 THEN 5
                 WHEN fico_score BETWEEN 300 AND 599 THEN 6
                 ELSE 0 END"""

_FEATURE_COLUMNS = """credit_lines_outstanding, loan_amt_outstanding, total_debt_outstanding, income,
       years_employed, fico_score"""

CLEAN_LOANS_CTE = f"""
finite_loans AS (
    SELECT * REPLACE (
        if(isfinite(loan_amt_outstanding), loan_amt_outstanding, NULL) AS loan_amt_outstanding,
        if(isfinite(total_debt_outstanding), total_debt_outstanding, NULL)
            AS total_debt_outstanding,
        if(isfinite(income), income, NULL) AS income)
    FROM loans
),
clean AS (
    SELECT *,
           if(isfinite(income / nullif(total_debt_outstanding, 0)),
              income / total_debt_outstanding, NULL) AS income_to_debt,
           if(isfinite(income / nullif(loan_amt_outstanding, 0)),
              income / loan_amt_outstanding, NULL) AS income_to_loan,
           {RATING_EXPR} AS rating
    FROM finite_loans
)"""

FINAL_BOOK_CTE = f"""
last_updates AS (
    SELECT * FROM loan_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
),
final_book AS (
    SELECT customer_id, portfolio_id, {_FEATURE_COLUMNS}, is_default, update_id AS last_update_id
    FROM last_updates
    WHERE NOT is_closed
    UNION ALL
    SELECT *, NULL FROM loans ANTI JOIN last_updates USING (customer_id)
)"""

_MEASURES_CTE = f"""{CLEAN_LOANS_CTE},
measure_names(column_name, data_type) AS (
    VALUES ('credit_lines_outstanding', 'int'), ('loan_amt_outstanding', 'double'),
           ('total_debt_outstanding', 'double'), ('income', 'double'), ('years_employed', 'int'),
           ('fico_score', 'int'), ('is_default', 'int'), ('income_to_debt', 'double'),
           ('income_to_loan', 'double')
),
measures AS (
    SELECT customer_id, column_name, value
    FROM (UNPIVOT clean ON {_FEATURE_COLUMNS}, is_default, income_to_debt, income_to_loan
          INTO NAME column_name VALUE value)
)"""

_COHORTS_CTE = """
members AS (
    SELECT 'default' AS cohort, customer_id FROM loans WHERE is_default = 1
    UNION ALL SELECT 'non_default', customer_id FROM loans WHERE is_default = 0
    UNION ALL SELECT 'fico_600_up', customer_id FROM loans WHERE fico_score >= 600
    UNION ALL SELECT 'fico_below_600', customer_id FROM loans WHERE fico_score < 600
)"""

_HISTOGRAM_BINS_CTE = """
spans AS (
    SELECT cohort, column_name,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM points
    GROUP BY cohort, column_name
),
binned AS (
    SELECT cohort, column_name, customer_id,
           least(30, 1 + floor(30 * (value - low) / (high - low)))::INT AS bin_no
    FROM points JOIN spans USING (cohort, column_name)
),
bins AS (
    SELECT cohort, column_name, bin_no, low + (bin_no - 1) * (high - low) / 30 AS lower_edge,
           low + bin_no * (high - low) / 30 AS upper_edge, count(customer_id) AS loan_count
    FROM (SELECT *, unnest(range(1, 31))::INT AS bin_no FROM spans)
    LEFT JOIN binned USING (cohort, column_name, bin_no)
    GROUP BY ALL
)"""

LOAN_FILES_LOAD = r"""
WITH split AS (
    SELECT file_id, line_no,
           [trim(trim(trim(field[:-2], ' '), '"'), ' ') || if(field LIKE '%"%""%"%', '"', '')
            FOR field IN regexp_extract_all(line, '( *"([^"]|"")*" *|[^",]*),')] AS fields
    FROM (SELECT *, if(line_no = 1, ltrim(raw_line, ' ' || chr(65279)), raw_line) || ',' AS line
          FROM loan_lines)
    WHERE trim(raw_line, ' ') <> '' AND regexp_full_match(line, '(( *"([^"]|"")*" *|[^",]*),)+')
),
headers AS (
    SELECT file_id, [lower(name) FOR name IN fields] AS names FROM split WHERE line_no = 1
),
texts AS (
    SELECT file_id, line_no, name,
           nullif(nullif(fields[list_position(names, name)], ''), 'NaN') AS text
    FROM (SELECT *, unnest(['customer_id', 'credit_lines_outstanding', 'loan_amt_outstanding',
                            'total_debt_outstanding', 'income', 'years_employed', 'fico_score',
                            'default']) AS name
          FROM split JOIN headers USING (file_id)
          WHERE line_no <> 1 AND len(fields) = len(names))
),
records AS (
    SELECT file_id, line_no, map(list(name), list(text)) AS field
    FROM texts
    GROUP BY file_id, line_no
    HAVING bool_and(coalesce(CASE
        WHEN text IS NULL THEN name <> 'customer_id'
        WHEN name IN ('loan_amt_outstanding', 'total_debt_outstanding', 'income')
            THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(text AS DOUBLE))
        WHEN NOT regexp_full_match(text, '[+-]?\d+') THEN false
        WHEN name = 'customer_id' THEN try_cast(text AS BIGINT) IS NOT NULL
        WHEN name = 'default' THEN try_cast(text AS INT) IN (0, 1)
        ELSE try_cast(text AS INT) IS NOT NULL END, false))
)
SELECT try_cast(field['customer_id'] AS BIGINT) AS customer_id,
       try_cast(field['credit_lines_outstanding'] AS INT) AS credit_lines_outstanding,
       try_cast(field['loan_amt_outstanding'] AS DOUBLE) AS loan_amt_outstanding,
       try_cast(field['total_debt_outstanding'] AS DOUBLE) AS total_debt_outstanding,
       try_cast(field['income'] AS DOUBLE) AS income,
       try_cast(field['years_employed'] AS INT) AS years_employed,
       try_cast(field['fico_score'] AS INT) AS fico_score,
       try_cast(field['default'] AS INT) AS is_default, file_id, line_no
FROM records
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_id DESC, line_no DESC) = 1
"""

LOAN_BOOK_MERGE = f"WITH {FINAL_BOOK_CTE} SELECT * FROM final_book"

LOAN_PROFILE_JOB = f"""
WITH {_MEASURES_CTE}
SELECT column_name, data_type, (SELECT count(*) FROM loans) AS row_count, count(value) AS non_null,
       avg(value) AS mean, stddev_samp(value) AS std_dev, min(value) AS minimum,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS maximum
FROM measure_names LEFT JOIN measures USING (column_name)
GROUP BY column_name, data_type
"""

LOAN_FEATURE_TABLE = f"""
WITH {CLEAN_LOANS_CTE}
SELECT customer_id, {_FEATURE_COLUMNS}, income_to_debt, income_to_loan, rating,
       if(is_default IN (0, 1), is_default, NULL) AS is_default,
       list_count([{_FEATURE_COLUMNS}, income_to_debt, income_to_loan]) = 8 AS is_complete
FROM clean
"""

LOAN_COHORT_EXPORT = f"""
WITH {_COHORTS_CTE}
SELECT cohort, customer_id, {_FEATURE_COLUMNS}, is_default FROM members JOIN loans USING (customer_id)
"""

LOAN_BOOK_PREVIEW = """
SELECT 'head' AS book_end, row_number() OVER (ORDER BY customer_id)::INT AS sort_position, *
FROM (SELECT * FROM loans ORDER BY customer_id LIMIT 5)
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY customer_id)::INT, *
FROM (SELECT * FROM loans ORDER BY customer_id DESC LIMIT 10)
"""

# Compare NaN as a string: Parquet statistics omit NaN, so DuckDB may prune a numeric comparison.
LOAN_COLUMN_PROFILE = """
WITH filled AS (
    UNPIVOT (SELECT count(nullif(COLUMNS(*)::VARCHAR, 'nan')) FROM loans)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null
)
SELECT column_name, replace(lower(column_type), 'integer', 'int') AS data_type,
       (SELECT count(*) FROM loans) AS row_count, non_null
FROM (DESCRIBE loans) JOIN filled USING (column_name)
"""

DEFAULT_CLASS_COUNTS = """
SELECT is_default, count(*) AS loan_count, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, is_default)::INT AS sort_position
FROM loans
WHERE is_default IS NOT NULL
GROUP BY is_default
"""

DEFAULT_CROSSTAB = f"""
WITH {CLEAN_LOANS_CTE}
SELECT attribute, attribute_value, count(*) AS loan_count, count(is_default) AS labelled,
       count(*) FILTER (is_default = 0) AS non_defaults,
       count(*) FILTER (is_default = 1) AS defaults
FROM (UNPIVOT clean ON years_employed, credit_lines_outstanding, rating
      INTO NAME attribute VALUE attribute_value)
GROUP BY attribute, attribute_value
"""

CREDIT_LINE_MEANS = f"""
WITH {CLEAN_LOANS_CTE}
SELECT credit_lines_outstanding, count(*) AS loan_count,
       avg(total_debt_outstanding) AS mean_total_debt, avg(income_to_debt) AS mean_income_to_debt,
       avg(income_to_loan) AS mean_income_to_loan, avg(fico_score) AS mean_fico_score,
       row_number() OVER (ORDER BY credit_lines_outstanding)::INT AS sort_position
FROM clean
WHERE credit_lines_outstanding IS NOT NULL
GROUP BY credit_lines_outstanding
"""

FICO_HISTOGRAM = f"""
WITH {_MEASURES_CTE},
points AS (SELECT 'book' AS cohort, * FROM measures WHERE column_name = 'fico_score'),
{_HISTOGRAM_BINS_CTE}
SELECT bin_no, lower_edge, upper_edge, loan_count FROM bins
"""

COHORT_HISTOGRAMS = f"""
WITH {_MEASURES_CTE}, {_COHORTS_CTE},
points AS (
    SELECT *
    FROM members JOIN measures USING (customer_id)
    WHERE column_name IN ('income', 'loan_amt_outstanding', 'income_to_debt', 'income_to_loan')
       OR column_name = 'fico_score' AND cohort IN ('default', 'non_default')
),
{_HISTOGRAM_BINS_CTE}
SELECT * FROM bins
"""

FICO_INCOME_GRID = f"""
WITH {_MEASURES_CTE},
points AS (
    SELECT 'book' AS cohort, *
    FROM measures
    WHERE column_name IN ('fico_score', 'income')
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 2
),
{_HISTOGRAM_BINS_CTE},
cells AS (
    SELECT max(bin_no) FILTER (column_name = 'fico_score') AS fico_bin,
           max(bin_no) FILTER (column_name = 'income') AS income_bin
    FROM binned
    GROUP BY customer_id
),
counts AS (
    SELECT fico_bin, income_bin, count(*) AS loans
    FROM (FROM cells UNION ALL SELECT fico_bin, 0 FROM cells
          UNION ALL SELECT 0, income_bin FROM cells)
    GROUP BY ALL
),
grid AS (SELECT (range // 31)::INT AS fico_bin, (range % 31)::INT AS income_bin FROM range(1, 961))
SELECT fico_bin, income_bin, x.lower_edge AS fico_lower, y.lower_edge AS income_lower,
       coalesce(loans, 0) AS loan_count
FROM grid
LEFT JOIN counts USING (fico_bin, income_bin)
LEFT JOIN bins x ON x.column_name = 'fico_score' AND x.bin_no = fico_bin
LEFT JOIN bins y ON y.column_name = 'income' AND y.bin_no = income_bin
WHERE EXISTS (FROM cells)
"""

LOAN_CORRELATIONS = f"""
WITH {_MEASURES_CTE},
found AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pairs,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value),
              corr(a.value, b.value), NULL) AS correlation
    FROM measures a JOIN measures b USING (customer_id)
    GROUP BY ALL
),
wanted AS (
    SELECT column_name AS column_a,
           unnest((SELECT list(column_name) FROM measure_names)) AS column_b
    FROM measure_names
)
SELECT column_a, column_b, coalesce(pairs, 0) AS pair_count, correlation
FROM wanted LEFT JOIN found USING (column_a, column_b)
"""
