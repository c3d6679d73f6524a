"""Test that approximate queries stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, rand, randn

from carryrisk.operators.features import RATIOS
from carryrisk.operators.monitoring import estimate_borrower_coverage
from carryrisk.operators.roc import roc_auc, approx_roc_auc
from carryrisk.plans import evaluation, loans, losses
from carryrisk.plans.loans_sql import LOAN_FEATURE_TABLE
from carryrisk.plans.losses_sql import LOAN_EXPECTED_LOSS
from carryrisk.schemas import FEATURES
from tests.support import exact_auc, to_dicts, run_sql

VALID_SCORES_BY_MONTH_SQL = """
    SELECT *, date_trunc('month', scored_at)::DATE AS score_month
    FROM pd_scores WHERE pd BETWEEN 0 AND 1"""


def assert_rank_within_tolerance(estimate, values, percent):
    if not values:
        assert estimate is None
        return
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - len(values) * percent / 100).min() <= 0.001 * len(values) + 1


def test_approx_quartiles_within_rank_tolerance(spark, data_dir):
    feature_table = run_sql(data_dir, LOAN_FEATURE_TABLE)
    actual = to_dicts(loans.loan_quartiles_approx(spark, data_dir))
    assert sorted((row["column_name"], row["quantile_percent"]) for row in actual) == [
        (name, percent)
        for name in sorted(FEATURES + RATIOS)
        for percent in (25, 50, 75)
    ]
    for row in actual:
        values = feature_table[row["column_name"]].drop_null().to_pylist()
        assert row["non_null"] == len(values)
        assert_rank_within_tolerance(row["estimate"], values, row["quantile_percent"])


def test_approx_loss_quantiles_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT portfolio_id, list(expected_loss) AS losses
        FROM ({LOAN_EXPECTED_LOSS}) JOIN loans USING (customer_id)
        WHERE expected_loss IS NOT NULL GROUP BY portfolio_id"""
    losses_by_portfolio = {
        row["portfolio_id"]: row["losses"] for row in to_dicts(run_sql(data_dir, sql))
    }
    actual = to_dicts(losses.loss_quantiles_approx(spark, data_dir))
    assert len(actual) == 3 * len(losses_by_portfolio)
    for row in actual:
        assert row["loan_count"] == len(losses_by_portfolio[row["portfolio_id"]])
        assert_rank_within_tolerance(
            row["estimate"],
            losses_by_portfolio[row["portfolio_id"]],
            row["quantile_percent"],
        )


def test_approx_monthly_roc_auc_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT model_id, score_month, list(pd) AS pds, list(is_default) AS labels
        FROM ({VALID_SCORES_BY_MONTH_SQL} QUALIFY 1 = row_number() OVER (
            PARTITION BY model_id, score_month, customer_id ORDER BY scored_at DESC, score_id DESC))
        JOIN loans USING (customer_id) WHERE is_default IN (0, 1) GROUP BY ALL"""
    scores_by_model_month = {
        (row["model_id"], row["score_month"]): row
        for row in to_dicts(run_sql(data_dir, sql))
    }
    actual = to_dicts(evaluation.roc_auc_approx(spark, data_dir))
    assert len(actual) == len(scores_by_model_month)
    for row in actual:
        month_scores = scores_by_model_month[row["model_id"], row["score_month"]]
        labels = month_scores["labels"]
        assert (row["defaults"], row["non_defaults"]) == (
            labels.count(1),
            labels.count(0),
        )
        assert row["auc_estimate"] == pytest.approx(
            exact_auc(month_scores["pds"], labels), abs=0.003
        )


def test_approx_roc_auc_with_nearly_identical_probabilities(spark):
    label = (rand(1) < 0.1).cast("int")
    predictions_df = spark.range(200_000).select(label.alias("is_default"))
    predictions_df = predictions_df.withColumn(
        "pd", 0.5 + 1e-9 * (randn(2) + col("is_default"))
    )
    expected_auc = roc_auc(predictions_df).first().auc
    assert expected_auc > 0.7
    assert approx_roc_auc(predictions_df).first().auc_estimate == pytest.approx(
        expected_auc, abs=0.003
    )


def test_approx_borrower_coverage_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT model_id, score_month, list(customer_id) AS borrowers
        FROM ({VALID_SCORES_BY_MONTH_SQL}) GROUP BY ALL ORDER BY score_month"""
    borrowers_by_model, expected = {}, {}
    for month in to_dicts(run_sql(data_dir, sql)):
        borrowers_by_model.setdefault(month["model_id"], set()).update(
            month["borrowers"]
        )
        counts = (
            len(set(month["borrowers"])),
            len(borrowers_by_model[month["model_id"]]),
        )
        expected[month["model_id"], month["score_month"]] = pytest.approx(
            counts, rel=0.05, abs=2
        )
    actual = evaluation.scored_borrowers_approx(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_approx_borrower_coverage_when_cardinality_exceeds_sketch_registers(spark):
    scores_df = spark.range(600_000).selectExpr(
        "1 AS model_id",
        "id % 400000 AS customer_id",
        "0.5D AS pd",
        "make_timestamp_ntz(2025, 1 + int(id / 300000), 1, 0, 0, 0) AS scored_at",
    )
    actual = [
        row[2:]
        for row in estimate_borrower_coverage(scores_df)
        .orderBy("score_month")
        .collect()
    ]
    assert np.array(actual) == pytest.approx(
        np.array([[3e5, 3e5], [3e5, 4e5]]), rel=0.03
    )
