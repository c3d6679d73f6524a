"""Validate the credit default models against independent solvers and held-out loans."""

import hashlib
import threading
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import array, when

from carryrisk.functions.credit import is_held_out
from carryrisk.jobs import model_review
from carryrisk.jobs.modelling import (
    boosted_losses,
    logistic_losses,
    rating_model,
    score_book,
)
from carryrisk.models import validation
from carryrisk.models.boosting import BoostedModel, fit_boosted_trees
from carryrisk.models.logistic import fit_logistic
from carryrisk.models.newton import loss_sums
from carryrisk.models.recipes import (
    LOGISTIC,
    RATING_LOGISTIC,
    RATING_ONLY,
    STANDARD_RECIPES,
    Recipe,
    boosted_recipe,
)
from carryrisk.models.scoring import score_pd, filter_trainable_rows
from carryrisk.plans import loans_sql, modelling, report
from carryrisk.schemas import FEATURES
from carryrisk.sources.outputs import Outputs
from carryrisk.sources.tables import read_table
from tests.support import (
    exact_auc,
    make_df,
    to_dicts,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

INPUTS = list(LOGISTIC.inputs)
RATING_INPUTS = list(RATING_LOGISTIC.inputs)
FAST_MODEL_RECIPES = [*STANDARD_RECIPES[:3], boosted_recipe(trees=2)]


def load_model_inputs(data_dir, sql="FROM loans"):
    """Load loans or updates into pandas, adding derived features and the train/test split hash."""
    loans = run_sql(data_dir, sql).to_pandas().replace([np.inf, -np.inf], np.nan)
    loans["income_to_debt"] = loans["income"] / loans["total_debt_outstanding"]
    loans["income_to_loan"] = loans["income"] / loans["loan_amt_outstanding"]
    bands = pd.cut(
        loans["fico_score"], [299, 599, 649, 699, 749, 799, 850], labels=False
    )
    loans["known_rating"] = 6.0 - bands
    digests = [
        hashlib.md5(f"123:{key}".encode()).hexdigest() for key in loans["customer_id"]
    ]
    loans["draw"] = [int(digest[:8], 16) for digest in digests]
    return (
        loans.replace([np.inf, -np.inf], np.nan).set_index("customer_id").sort_index()
    )


def filter_valid_rows(loans, inputs):
    return loans[loans["is_default"].isin([0, 1])].dropna(subset=inputs)


def held_out(loans, test_fraction):
    return loans["draw"] < test_fraction * 2**32


def fit_logistic_regression(train, inputs, penalty=1):
    """Fit weights by damped iteratively reweighted least squares; NaN if a class is missing."""
    train = filter_valid_rows(train, inputs)
    x = np.column_stack([np.ones(len(train)), train[inputs]])
    y = train["is_default"].to_numpy()
    if len(set(y)) < 2:
        return np.full(x.shape[1], np.nan)
    weights = np.zeros(x.shape[1])
    ridge = np.sqrt(penalty) * np.eye(x.shape[1])[1:]
    for _ in range(80):
        p = np.clip(1 / (1 + np.exp(-x @ weights)), 1e-15, 1 - 1e-15)
        std = np.sqrt(p * (1 - p))
        target = np.concatenate([(y - p) / std, -ridge @ weights])
        weights += np.linalg.lstsq(np.vstack([x * std[:, None], ridge]), target)[0] / 2
    return weights


def predict(weights, loans, inputs):
    return 1 / (1 + np.exp(-weights[0] - loans[inputs].astype(float) @ weights[1:]))


def mean_log_loss(probabilities, labels):
    return -np.log((probabilities + labels - 1).abs()).mean()


def to_indexed_pandas(df, key="customer_id"):
    return df.toPandas().set_index(key).sort_index()


def assert_close(actual, expected):
    np.testing.assert_allclose(
        np.asarray(actual, float), expected, rtol=1e-7, atol=1e-10
    )


def assert_expected_losses_match(actual, loans):
    assert list(actual.index) == list(loans.index)
    assert_close(actual["pd"], actual["raw_pd"].round(2))
    assert_close(actual["lgd"], 0.9 * loans["loan_amt_outstanding"])
    assert_close(actual["expected_loss"], actual["pd"] * actual["lgd"])
    assert_close(
        actual["loss_rank"],
        actual["expected_loss"].rank(method="first", ascending=False),
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def loans_dir(request):
    return request.getfixturevalue(request.param)


def test_logistic_fit_matches_mllib(spark, sample_dir):
    train = filter_trainable_rows(
        LOGISTIC.prepare(read_table(spark, sample_dir, "loans")), INPUTS
    )
    mllib_model = LogisticRegression(
        labelCol="is_default",
        regParam=50 / train.count(),
        standardization=False,
        tol=1e-12,
    ).fit(VectorAssembler(inputCols=INPUTS, outputCol="features").transform(train))
    model = fit_logistic(train, INPUTS, penalty=50)
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-3
    )


def test_log_loss_is_numerically_stable_for_extreme_log_odds():
    log_odds = np.array([[-1000.0, 0.0, 1000.0]])
    ones = np.ones(3)
    loss, *derivatives = loss_sums(
        np.array([0.0, 1.0]), log_odds, loans=ones, defaults=ones
    )
    assert loss == pytest.approx(1000 + np.log(2))
    assert derivatives == pytest.approx([-1.5, 1000, 0.25, 0, 0, 0])


def test_logistic_fit_converges_on_separable_constant_and_duplicate_features(spark):
    rows = [(1e5 * x, 1e5 * x, 3.0, int(x > 0)) for x in range(-10, 12)]
    train = make_df(spark, "a double, b double, c double, is_default int", rows)
    model = fit_logistic(train, ["a", "b", "c"])
    scored = score_pd(model, train).toPandas()
    assert list(scored["raw_pd"]) == pytest.approx(list(scored["is_default"]), abs=1e-6)


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize(
    ("column", "value"),
    [("total_debt_outstanding", 1e-10), ("income", 1e15), ("income", 1e200)],
)
def test_outlier_does_not_cause_premature_convergence(
    spark, sample_dir, column, value, label
):
    inliers = (
        filter_valid_rows(load_model_inputs(sample_dir), INPUTS)[
            [*INPUTS, "is_default"]
        ]
        .iloc[:2000]
        .astype(float)
    )
    outlier = inliers.iloc[0].copy()
    outlier[[column, "is_default"]] = value, label
    outlier["income_to_debt"] = outlier["income"] / outlier["total_debt_outstanding"]
    outlier["income_to_loan"] = outlier["income"] / outlier["loan_amt_outstanding"]
    train = spark.createDataFrame(pd.concat([inliers, outlier.to_frame().T])).coalesce(
        1
    )
    actual = np.array([*fit_logistic(train, INPUTS).terms().values()])

    # The outlier's loss is negligible on one side of a hyperplane in weight space and huge on the
    # other. So the optimum is either the inlier-only fit or the best fit within that hyperplane.
    direction = outlier[INPUTS].to_numpy() / outlier[INPUTS].max()
    expected = fit_logistic_regression(inliers, INPUTS)
    if (expected[1:] @ direction > 0) != label:
        basis = np.linalg.svd(direction[None]).Vh[1:].T
        projected = (inliers[INPUTS] @ basis).assign(is_default=inliers["is_default"])
        intercept, *weights = fit_logistic_regression(
            projected, list(range(basis.shape[1]))
        )
        expected = np.array([intercept, *basis @ weights])
    assert (actual[0] + actual[1:] @ outlier[INPUTS]) * (2 * label - 1) > 10
    np.testing.assert_allclose(
        predict(actual, inliers, INPUTS),
        predict(expected, inliers, INPUTS),
        rtol=0,
        atol=1e-6,
    )


def test_holdout_labels_do_not_leak_into_training(spark, awkward_dir):
    loans = LOGISTIC.prepare(read_table(spark, awkward_dir, "loans"))
    label = F.col("is_default")
    flipped = loans.withColumn(
        "is_default", when(F.col("is_test"), 1 - label).otherwise(label)
    )
    assert LOGISTIC.fit(flipped).weights == pytest.approx(LOGISTIC.fit(loans).weights)


def test_logistic_losses_and_evaluation_metrics(spark, loans_dir, tmp_path):
    loans = load_model_inputs(loans_dir)
    actual = to_indexed_pandas(logistic_losses(spark, loans_dir, str(tmp_path)))
    loans["pd"] = predict(
        fit_logistic_regression(loans[~held_out(loans, 0.6)], INPUTS), loans, INPUTS
    )
    assert list(actual["is_test"]) == list(held_out(loans, 0.6))
    assert_close(actual["raw_pd"], loans["pd"])
    assert_expected_losses_match(actual, loans)

    test = filter_valid_rows(loans[held_out(loans, 0.6)], INPUTS)
    outputs = Outputs(spark, str(tmp_path))
    labels = test["is_default"]
    predicted = test["pd"] > 0.6
    assert to_sorted_tuples(
        outputs.read("test_confusion_matrix").drop("model_name")
    ) == [
        (a, p, ((labels == a) & (predicted == p)).sum()) for a in (0, 1) for p in (0, 1)
    ]
    is_correct = labels == (test["pd"] > 0.5)
    assert_close(outputs.read("test_accuracy").first().accuracy, is_correct.mean())
    assert_close(
        outputs.read("test_roc_area").first().auc, exact_auc(test["pd"], labels)
    )
    assert to_sorted_tuples(outputs.read("test_roc_curve").select("fpr", "tpr"))[
        -1
    ] == (1, 1)
    assert outputs.read("test_class_report").count() == 5
    predictions = to_indexed_pandas(outputs.read("test_predictions"))
    assert_close(predictions[["is_default", "pd"]], test[["is_default", "pd"]])
    pd_counts = to_indexed_pandas(outputs.read("test_pd_distribution"), "pd_percent")[
        "borrowers"
    ]
    assert pd_counts.to_dict() == (100 * test["pd"]).round().value_counts().to_dict()
    assert to_sorted_tuples(outputs.read("book_calls")) == [
        ((actual["pd"] > 0.6).sum(), (actual["pd"] <= 0.6).sum())
    ]


def test_rating_model(spark, loans_dir):
    loans = load_model_inputs(loans_dir)
    actual = to_indexed_pandas(modelling.rating_model_job(spark, loans_dir))
    weights = fit_logistic_regression(loans[~held_out(loans, 0.7)], RATING_INPUTS)
    assert_close(actual["raw_pd"], predict(weights, loans, RATING_INPUTS))
    assert_close(actual["pd"], actual["raw_pd"].round(2))
    assert_close(actual["rating"], loans["known_rating"].fillna(0))
    assert_close(actual["is_default"], loans["is_default"])


def test_coefficients(spark, loans_dir):
    loans = load_model_inputs(loans_dir)
    actual = to_indexed_pandas(
        modelling.logistic_coefficients(spark, loans_dir), "term"
    )
    train = filter_valid_rows(loans[~held_out(loans, 0.6)], INPUTS)
    actual = actual.loc[["intercept", *INPUTS]]
    assert_close(actual["weight"], fit_logistic_regression(train, INPUTS))
    assert_close(actual["input_std"], [np.nan, *train[INPUTS].std()])
    assert set(actual["train_loans"]) == {len(train)}


def test_cross_validation(spark, loans_dir):
    loans = filter_valid_rows(load_model_inputs(loans_dir), INPUTS)
    actual = to_indexed_pandas(
        modelling.logistic_cross_validation(spark, loans_dir), ["penalty", "fold"]
    )
    assert list(actual.index) == [
        (penalty, k) for penalty in (1, 100, 10_000) for k in range(5)
    ]
    for (penalty, fold), row in actual.iterrows():
        train = loans[loans["draw"] % 5 != fold]
        test = loans[loans["draw"] % 5 == fold]
        weights = fit_logistic_regression(train, INPUTS, penalty)
        loss = mean_log_loss(predict(weights, test, INPUTS), test["is_default"])
        assert_close(
            row, [len(train), len(test), loss, actual.loc[penalty, "log_loss"].mean()]
        )


def load_loans_with_prior(loans_dir):
    loans = filter_valid_rows(load_model_inputs(loans_dir), ["known_rating"])
    weights = fit_logistic_regression(loans[~held_out(loans, 0.7)], ["known_rating"])
    return loans.assign(prior=predict(weights, loans, ["known_rating"]))


def test_rating_priors(spark, loans_dir):
    actual = to_indexed_pandas(
        modelling.rating_only_model_job(spark, loans_dir), "rating"
    )
    assert list(actual.index) == [1, 2, 3, 4, 5, 6]
    for rating, loans in load_loans_with_prior(loans_dir).groupby("known_rating"):
        test = loans[held_out(loans, 0.7)]
        prior = loans["prior"].mean()
        rate = loans["is_default"].mean()
        accuracy = (test["is_default"] == (prior > 0.5)).mean()
        counts = [len(loans) - len(test), len(test)]
        assert_close(actual.loc[rating], [*counts, prior, rate, accuracy, prior - rate])


def test_prior_gaps(spark, loans_dir):
    loans = load_loans_with_prior(loans_dir).dropna(subset="income_to_debt")
    loans = loans.sort_values(["income_to_debt", "customer_id"])
    loans["fifth"] = 1 + 5 * np.arange(len(loans)) // len(loans)
    expected = loans.groupby(["known_rating", "fifth"]).agg(
        loans=("prior", "size"), rate=("is_default", "mean"), prior=("prior", "mean")
    )
    actual = to_indexed_pandas(
        modelling.rating_prior_gaps(spark, loans_dir), ["rating", "ratio_fifth"]
    )
    assert list(actual.index) == list(expected.index)
    assert_close(actual, expected.assign(gap=expected["prior"] - expected["rate"]))


def test_portfolio_models(spark, loans_dir):
    portfolios = filter_valid_rows(
        load_model_inputs(loans_dir), ["known_rating"]
    ).groupby("portfolio_id")
    actual = to_indexed_pandas(
        modelling.portfolio_rating_models(spark, loans_dir), "portfolio_id"
    )
    assert len(actual) == portfolios.ngroups
    for portfolio, loans in portfolios:
        train = loans[~held_out(loans, 0.7)]
        test = loans[held_out(loans, 0.7)]
        weights = fit_logistic_regression(train, ["known_rating"])
        loss = mean_log_loss(
            predict(weights, test, ["known_rating"]), test["is_default"]
        )
        counts = [len(train), train["is_default"].sum(), len(test)]
        assert_close(actual.loc[portfolio], [*counts, *weights, loss])


def test_updates_are_scored_by_model_trained_on_initial_snapshot(spark, loans_dir):
    loans = load_model_inputs(loans_dir)
    updates = load_model_inputs(loans_dir, "SELECT DISTINCT * FROM loan_updates")
    weights = fit_logistic_regression(loans[~held_out(loans, 0.6)], INPUTS)
    updates["pd"] = np.where(
        updates["is_closed"], np.nan, predict(weights, updates, INPUTS)
    )

    latest = (
        updates.sort_values(["changed_at", "update_id"])
        .groupby(level=0)
        .tail(1)
        .sort_index()
    )
    rescored = to_indexed_pandas(modelling.changed_loans_rescoring(spark, loans_dir))
    assert list(rescored["update_id"]) == list(latest["update_id"])
    assert_close(rescored["new_pd"], latest["pd"])
    assert_close(
        rescored["old_pd"], predict(weights, loans, INPUTS).reindex(latest.index)
    )

    open_updates = updates[~updates["is_closed"]].set_index("update_id").sort_index()
    streamed = to_indexed_pandas(
        modelling.stream_loan_scoring(spark, loans_dir), "update_id"
    )
    assert list(streamed.index) == list(open_updates.index)
    assert_close(streamed["raw_pd"], open_updates["pd"])
    assert_close(
        streamed["predicted"], (open_updates["pd"] > 0.6) + 0 * open_updates["pd"]
    )
    lgd = 0.9 * open_updates["loan_amt_outstanding"]
    assert_close(streamed["expected_loss"], open_updates["pd"].round(2) * lgd)


def test_boosted_model_outperforms_fico_score_on_holdout(spark, sample_dir):
    loans = load_model_inputs(sample_dir)
    actual = to_indexed_pandas(modelling.boosted_loss_job(spark, sample_dir))
    assert_expected_losses_match(actual, loans)
    test = filter_valid_rows(loans[held_out(loans, 0.3)], list(FEATURES))
    baseline_auc = exact_auc(-test["fico_score"], test["is_default"])
    assert (
        exact_auc(actual.loc[test.index, "raw_pd"], test["is_default"])
        > baseline_auc + 0.1
    )


def test_boosted_model_scores_only_loans_with_complete_features(
    spark, awkward_dir, tmp_path
):
    loans = load_model_inputs(awkward_dir)
    actual = to_indexed_pandas(
        boosted_losses(spark, awkward_dir, str(tmp_path), trees=3)
    )
    assert list(actual["raw_pd"].between(0, 1)) == list(
        loans[list(FEATURES)].notna().all(axis=1)
    )
    assert_expected_losses_match(actual, loans)


def test_boosted_model_is_unchanged_by_repartitioning_and_reloading(
    spark, sample_dir, tmp_path
):
    recipe = boosted_recipe(trees=3)
    outputs = Outputs(spark, str(tmp_path))
    loans = recipe.prepare(read_table(spark, sample_dir, "loans"))
    recipe.fit(loans.repartition(5)).save(outputs)
    scored = score_pd(
        BoostedModel.load(outputs), score_pd(recipe.fit(loans), loans), "again"
    )
    assert scored.where(~F.col("raw_pd").eqNullSafe(F.col("again"))).count() == 0


def test_boosted_model_does_not_depend_on_the_number_of_cores(spark):
    train = spark.range(120_000).selectExpr(
        "id AS customer_id",
        "hash(id) / 1e9 AS a",
        "hash(id, 1) / 1e9 AS b",
        "int(a * b > hash(id, 2) / 1e9) AS is_default",
    )
    ensembles = set()
    for cores in (2, 8):
        with mock.patch.object(SparkContext, "defaultParallelism", cores):
            model = fit_boosted_trees(train.repartition(cores), ["a", "b"], trees=2)
        ensembles.add(model.ensemble.toDebugString.partition("\n")[2])
    assert len(ensembles) == 1


def test_boosting_reduces_training_loss_on_small_dataset(spark, tmp_path):
    rows = [(n, 1, n % 2, 100.0, 200.0, 900.0, 4, 700, n % 2) for n in range(43)]
    data_dir = write_tables(tmp_path, loans=rows)
    curve = to_indexed_pandas(modelling.boosted_round_curve(spark, data_dir), "rounds")
    assert (
        curve.loc[100, "train_log_loss"] < curve.loc[10, "train_log_loss"] < np.log(2)
    )


def test_boosting_reduces_training_loss_monotonically_and_outperforms_base_rate(
    spark, sample_dir
):
    curve = to_indexed_pandas(
        modelling.boosted_round_curve(spark, sample_dir), "rounds"
    )
    loans = filter_valid_rows(load_model_inputs(sample_dir), list(FEATURES))
    train = loans[~held_out(loans, 0.3)]
    test = loans[held_out(loans, 0.3)]
    assert list(curve.index) == list(range(10, 101, 10))
    assert curve["train_log_loss"].is_monotonic_decreasing
    baseline_loss = mean_log_loss(train["is_default"].mean(), test["is_default"])
    assert curve["test_log_loss"].min() < baseline_loss


@pytest.mark.parametrize(
    ("job", "options"),
    [(boosted_losses, {"trees": 2, "ratios": True}), (rating_model, {})],
)
def test_saved_model_reproduces_training_job_scores(
    spark, awkward_dir, tmp_path, job, options
):
    expected = to_indexed_pandas(
        job(spark, awkward_dir, str(tmp_path / "fit"), **options)
    )
    scored = to_indexed_pandas(
        score_book(spark, awkward_dir, str(tmp_path / "out"), str(tmp_path / "fit"))
    )
    loans = load_model_inputs(awkward_dir)
    is_complete = loans[INPUTS if options else RATING_INPUTS].notna().all(axis=1)
    assert list(scored["raw_pd"].notna()) == list(is_complete)
    assert_close(scored["raw_pd"], expected["raw_pd"])
    assert_expected_losses_match(scored, loans)


def test_loan_file_scoring_reuses_fitted_models(spark, sample_dir, tmp_path):
    def run_scoring():
        dirs = sample_dir, str(tmp_path)
        scored = model_review.score_loan_files(spark, *dirs, recipes=FAST_MODEL_RECIPES)
        return to_indexed_pandas(scored, ["model_name", "customer_id"])

    actual = run_scoring()
    loans = load_model_inputs(sample_dir)
    new_loans = load_model_inputs(sample_dir, loans_sql.LOAN_FILES_LOAD)
    for recipe in FAST_MODEL_RECIPES[:3]:
        weights = fit_logistic_regression(
            loans[~held_out(loans, recipe.test_share)], list(recipe.inputs)
        )
        assert_close(
            actual.loc[recipe.name, "raw_pd"],
            predict(weights, new_loans, list(recipe.inputs)),
        )
    is_complete = new_loans[list(FEATURES)].notna().all(axis=1)
    assert list(actual.loc["boosted", "raw_pd"].between(0, 1)) == list(is_complete)
    assert_close(actual["lgd"], np.tile(0.9 * new_loans["loan_amt_outstanding"], 4))
    assert_close(actual["expected_loss"], actual["raw_pd"].round(2) * actual["lgd"])
    with mock.patch.object(Recipe, "fit", side_effect=AssertionError):
        pd.testing.assert_frame_equal(run_scoring(), actual)


def test_loan_files_load_concurrently_with_model_training(spark, awkward_dir, tmp_path):
    original_load = model_review.load_loans
    both_started = threading.Barrier(2, timeout=20)

    def learn_with_barrier(train):
        both_started.wait()
        return RATING_ONLY.learn(train)

    def load_with_barrier(*args):
        both_started.wait()
        return original_load(*args)

    recipe = Recipe(
        RATING_ONLY.name, RATING_ONLY.inputs, RATING_ONLY.test_share, learn_with_barrier
    )
    with mock.patch.object(model_review, "load_loans", load_with_barrier):
        scored = model_review.score_loan_files(
            spark, awkward_dir, str(tmp_path), recipes=[recipe]
        )
    new_loans = load_model_inputs(awkward_dir, loans_sql.LOAN_FILES_LOAD)
    assert list(to_indexed_pandas(scored).index) == list(new_loans.index)


def test_logistic_fit_converts_each_loan_to_arrow_only_once(spark):
    train = spark.range(0, 50_000, 1, 2).selectExpr(
        "hash(id) / 1e9 AS a", "int(a > hash(id, 1) / 1e9) AS is_default"
    )
    original_map_in_arrow = type(train).mapInArrow
    row_counts = []

    def map_in_arrow_spy(df, *args):
        row_counts.append(df.count())
        return original_map_in_arrow(df, *args)

    with mock.patch.object(type(train), "mapInArrow", map_in_arrow_spy):
        model = fit_logistic(train, ["a"])
    assert 50_000 <= sum(row_counts) < 50_500
    assert_close(
        list(model.terms().values()), fit_logistic_regression(train.toPandas(), ["a"])
    )


def test_loan_is_held_out_only_when_normalized_hash_is_below_test_fraction(spark):
    hashes = [
        int(hashlib.md5(f"123:{key}".encode()).hexdigest()[:8], 16)
        for key in range(300)
    ]
    boundaries = [min(hashes), hashes[0], max(hashes)]
    fractions = [
        -1,
        0,
        1,
        2,
        *[(h + offset) / 2**32 for h in boundaries for offset in (0, 0.5, 1)],
    ]
    keys = spark.range(-1, 300).selectExpr("nullif(id, -1) AS customer_id")
    actual = keys.withColumn("is_test", array(*map(is_held_out, fractions)))
    expected = [
        (key, [h < frac * 2**32 for frac in fractions]) for key, h in enumerate(hashes)
    ]
    assert to_sorted_tuples(actual) == [(None, [None] * len(fractions)), *expected]


def test_holdout_review_lists_test_loans_per_model(spark, awkward_dir, tmp_path):
    review = model_review.review_holdout(
        spark, awkward_dir, str(tmp_path), FAST_MODEL_RECIPES
    )
    actual = to_indexed_pandas(review, ["model_name", "customer_id"])
    loans = load_model_inputs(awkward_dir)
    counts = to_indexed_pandas(
        Outputs(spark, str(tmp_path)).read("test_counts"), "model_name"
    )
    for recipe in FAST_MODEL_RECIPES:
        inputs = list(recipe.inputs)
        is_test = held_out(loans, recipe.test_share)
        scored, test = actual.loc[recipe.name], filter_valid_rows(
            loans[is_test], inputs
        )
        assert scored["is_default"].to_dict() == test["is_default"].to_dict()
        if recipe.name != "boosted":
            assert_close(
                scored["raw_pd"],
                predict(fit_logistic_regression(loans[~is_test], inputs), test, inputs),
            )
        percents, predicted = (100 * scored["raw_pd"]).round(), scored["raw_pd"] > 0.6
        expected = np.column_stack(
            [predicted, percents, percents.map(percents.value_counts())]
        )
        assert_close(scored[["predicted", "pd_percent", "pd_frequency"]], expected)
        class_counts = [
            (col == n).sum() for col in (test["is_default"], predicted) for n in (0, 1)
        ]
        assert list(counts.loc[recipe.name]) == class_counts


def test_income_ratios_change_probabilities_predictions_and_losses(
    spark, sample_dir, tmp_path
):
    actual = to_indexed_pandas(
        model_review.compare_income_ratios(spark, sample_dir, str(tmp_path), trees=4)
    )
    metrics = to_indexed_pandas(
        Outputs(spark, str(tmp_path)).read("model_figures"), "model_name"
    )
    loans = load_model_inputs(sample_dir).dropna(subset=INPUTS)
    assert actual["is_test"].to_dict() == held_out(loans, 0.3).to_dict()
    assert actual["call_changed"].equals(
        (actual["base_pd"] > 0.6) != (actual["ratio_pd"] > 0.6)
    )
    assert actual["call_changed"].any()
    assert_close(
        actual["loss_rank"], actual["ratio_loss"].rank(method="first", ascending=False)
    )
    test = filter_valid_rows(loans[held_out(loans, 0.3)], INPUTS)
    for model in ("base", "ratio"):
        losses = actual[f"{model}_pd"].round(2) * 0.9 * loans["loan_amt_outstanding"]
        scores = actual.loc[test.index, f"{model}_pd"]
        labels = test["is_default"]
        expected = [
            losses.sum(),
            ((scores > 0.5) == labels).mean(),
            exact_auc(scores, labels),
        ]
        assert_close(actual[f"{model}_loss"], losses)
        assert_close(metrics.loc[model], expected)
        assert expected[-1] > exact_auc(-test["fico_score"], labels) + 0.05


def test_boosted_fits_run_sequentially_only_when_memory_is_limited(
    spark, sample_dir, tmp_path
):
    original_fit, events = Recipe.fit, []

    def fit_spy(recipe, book):
        events.append("start")
        model = original_fit(recipe, book)
        events.append("end")
        return model

    def run_comparison():
        events.clear()
        with mock.patch.object(Recipe, "fit", fit_spy):
            return to_indexed_pandas(
                model_review.compare_income_ratios(spark, sample_dir, str(tmp_path), 2)
            )

    concurrent_result = run_comparison()
    assert events == ["start", "start", "end", "end"]
    with mock.patch("carryrisk.models.boosting.cache_bytes", return_value=2_000_000):
        sequential_result = run_comparison()
    assert events == ["start", "end", "start", "end"]
    pd.testing.assert_frame_equal(
        sequential_result, concurrent_result, check_exact=True
    )


def test_boosting_curve_final_loss_matches_full_model(spark, loans_dir):
    loans = read_table(spark, loans_dir, "loans")
    recipe = boosted_recipe(trees=6)
    curve = to_indexed_pandas(
        validation.boosting_curve(loans, recipe, every=2), "rounds"
    )
    valid_loans = filter_trainable_rows(recipe.prepare(loans), recipe.inputs)
    test = score_pd(recipe.fit(valid_loans), valid_loans.where("is_test")).toPandas()
    assert list(curve.index) == [2, 4, 6]
    assert curve["train_log_loss"].is_monotonic_decreasing
    assert list(curve.index[curve["is_best"]]) == [curve["test_log_loss"].idxmin()]
    expected = [len(test), mean_log_loss(test["raw_pd"], test["is_default"])]
    assert_close(curve.loc[6, ["test_loans", "test_log_loss"]], expected)


def test_model_comparison(spark, loans_dir):
    recipes = [*STANDARD_RECIPES[:3], boosted_recipe(trees=5)]
    loans = read_table(spark, loans_dir, "loans")
    actual = to_indexed_pandas(validation.compare_models(loans, recipes), "model_name")
    valid_loans = filter_valid_rows(
        load_model_inputs(loans_dir), [*INPUTS, "known_rating"]
    )
    train = valid_loans[~held_out(valid_loans, 0.3)]
    test = valid_loans[held_out(valid_loans, 0.3)]
    for recipe in recipes[:3]:
        scores = predict(
            fit_logistic_regression(train, list(recipe.inputs)),
            test,
            list(recipe.inputs),
        )
        accuracy = ((scores > 0.5) == test["is_default"]).mean()
        expected = [
            len(train),
            len(test),
            accuracy,
            exact_auc(scores, test["is_default"]),
        ]
        assert_close(actual.loc[recipe.name], expected)
    if len(train) >= 5_000:
        assert actual.loc["boosted", "auc"] > actual.loc["rating_only", "auc"] + 0.05


def test_feature_importance_identifies_the_only_predictive_feature(spark):
    rng = np.random.default_rng(5)
    rows = [
        (
            n,
            1,
            lines,
            *rng.uniform(1, 9, 3),
            4,
            int(rng.integers(300, 850)),
            int(lines > 3),
        )
        for n, lines in enumerate(rng.integers(0, 6, 2_000).tolist())
    ]
    rows += [
        (-1, None, None, np.nan, np.inf, 0.0, 4, 999, 1),
        (-2, 1, 5, 1.0, 1.0, 1.0, 4, 0, 2),
    ]
    ranking = validation.feature_importance(
        make_df(spark, "loans", rows), boosted_recipe(trees=3)
    )
    first, *others = to_dicts(ranking.orderBy("importance_rank"))
    assert first["feature"] == "credit_lines_outstanding"
    assert first["gain_share"] > 0.9 and first["log_loss_increase"] > 0.5
    assert [row["log_loss_increase"] for row in others] == pytest.approx(
        [0] * 5, abs=0.01
    )


@pytest.mark.parametrize("size", [0, 30])
def test_dataset_without_defaults_produces_no_probabilities(spark, tmp_path, size):
    rows = [(n, 1, 2, 100.0, 200.0, 900.0 + n, 4, 700, 0) for n in range(size)]
    data_dir = write_tables(tmp_path, loans=rows)
    for query in (modelling.logistic_loss_job, modelling.rating_model_job):
        assert [row["raw_pd"] for row in to_dicts(query(spark, data_dir))] == [
            None
        ] * size
    for query in (
        modelling.logistic_coefficients,
        modelling.default_model_comparison,
        modelling.boosted_round_curve,
        modelling.boosted_feature_importance,
        modelling.holdout_review_job,
        modelling.income_ratio_impact_job,
        modelling.saved_model_scoring_job,
        modelling.changed_loans_rescoring,
        modelling.stream_loan_scoring,
    ):
        assert to_dicts(query(spark, data_dir)) == []
    folds = to_dicts(modelling.logistic_cross_validation(spark, data_dir))
    assert [row["mean_log_loss"] for row in folds] == [None] * 15
    assert to_sorted_tuples(report.risk_summary_report(spark, data_dir)) == [
        (None, 0, 0, size, 0, None, None, None, None, None)
    ]
