"""Validate the schedule and rating band optimisers against brute-force search."""

import itertools
import math
import random
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pytest

from carryrisk.operators.banding import least_squares_bands, max_likelihood_bands
from carryrisk.operators.schedules import optimize_schedules
from carryrisk.plans import ratings, storage
from carryrisk.plans.inputs import load_quoted_curve
from carryrisk.sources.tables import read_table
from tests.support import make_df, to_dicts, run_sql, to_sorted_tuples


def compute_schedule_margin(schedule, contract, price_points):
    """Return the schedule's net margin, or None if it is infeasible."""
    inventory, margin, trade_months = 0, 0, []
    for action, (day, price) in zip(schedule, price_points, strict=True):
        if action == "-":
            continue
        side = "injection" if action == "I" else "withdrawal"
        volume = contract[f"{side}_rate"] * (1 if action == "I" else -1)
        inventory += volume
        margin -= volume * price + contract["transport_fee"] + contract[f"{side}_fee"]
        trade_months.append(day.year * 12 + day.month)
        if inventory < 0 or (
            contract["capacity"] is not None and inventory > contract["capacity"]
        ):
            return None
    rent = (
        (trade_months[-1] - trade_months[0] + 1) * contract["monthly_rent"]
        if trade_months
        else 0
    )
    return None if inventory else margin - rent


def assert_schedules_valid(actual, contracts, curve, max_dates, exhaustive):
    prices_by_series = {}
    for row in sorted(to_dicts(curve), key=lambda row: row["price_date"]):
        if pd.Timestamp(row["price_date"]).is_month_end:
            prices_by_series.setdefault(row["series_id"], []).append(
                (row["price_date"], row["price"])
            )
    tradable = {
        terms["contract_id"]: terms
        for terms in to_dicts(contracts)
        if min(terms["injection_rate"], terms["withdrawal_rate"]) > 0
        and terms["series_id"] in prices_by_series
    }
    rows = to_dicts(actual)
    assert sorted(row["contract_id"] for row in rows) == sorted(tradable)
    for row in rows:
        contract = tradable[row["contract_id"]]
        price_points = prices_by_series[contract["series_id"]][-max_dates:]
        assert row["date_count"] == len(price_points)
        with localcontext(prec=60):
            assert (
                compute_schedule_margin(row["schedule"], contract, price_points)
                == row["best_net_margin"]
            )
            if exhaustive:
                candidates = itertools.product("-IW", repeat=len(price_points))
                margins = {
                    compute_schedule_margin(schedule, contract, price_points)
                    for schedule in candidates
                } - {None}
                assert row["best_net_margin"] == max(margins)


def test_optimal_schedule_margin_matches_brute_force(spark, awkward_dir):
    contracts = read_table(spark, awkward_dir, "storage_contracts")
    curve = load_quoted_curve(spark, awkward_dir)
    assert_schedules_valid(
        optimize_schedules(contracts, curve, dates=8),
        contracts,
        curve,
        8,
        exhaustive=True,
    )


def test_optimal_schedules_are_feasible_and_match_reported_margin(spark, data_dir):
    contracts = read_table(spark, data_dir, "storage_contracts")
    curve = load_quoted_curve(spark, data_dir)
    actual = storage.best_storage_schedule(spark, data_dir)
    assert_schedules_valid(actual, contracts, curve, 12, exhaustive=False)


def test_margins_beyond_64_bits_stay_exact(spark):
    days = pd.date_range("2020-01-31", periods=6, freq="2ME").date
    prices = [Decimal("1234567890123.4567") * factor for factor in (3, 1, 7, -2, 5, 6)]
    schema = "series_id bigint, price_date date, price decimal(18,4)"
    curve = make_df(
        spark, schema, [(1, day, price) for day, price in zip(days, prices)]
    )
    terms = [
        (rate, 1, "0.01", 2, 3, None, 2 * rate, rate, 7, None)
        for rate in (1, 2**61 + 1)
    ]
    contracts = make_df(spark, "storage_contracts", terms)
    assert_schedules_valid(
        optimize_schedules(contracts, curve), contracts, curve, 12, exhaustive=True
    )


def likelihood(loans):
    defaults = sum(label for _, label in loans)
    return sum(
        k * math.log(k / len(loans)) for k in (defaults, len(loans) - defaults) if k
    )


def squared_error(loans):
    return np.var([score for score, _ in loans]) * len(loans)


def enumerate_bandings(loans, num_bands):
    """Yield every split of (score, label) pairs into bands, in ascending boundary order."""
    scores = sorted({score for score, _ in loans})
    for cut_points in itertools.combinations(
        scores[1:], min(num_bands, len(scores)) - 1
    ):
        edges = [scores[0], *cut_points, math.inf]
        yield [
            [loan for loan in loans if a <= loan[0] < b]
            for a, b in itertools.pairwise(edges)
        ]


def generate_random_loans(seed, num_scores, default_rate):
    rng = random.Random(seed)
    scores = rng.sample(range(300, 851), num_scores)
    return [(rng.choice(scores), int(rng.random() < default_rate)) for _ in range(60)]


@pytest.mark.parametrize(
    ("distinct", "rate"), [(1, 0.5), (4, 0.5), (11, 0.4), (12, 0.04), (9, 0)]
)
def test_max_likelihood_bands_match_first_brute_force_optimum(spark, distinct, rate):
    loans = generate_random_loans(distinct, distinct, rate)
    invalid_rows = [(999, 1), (None, 0), (700, None), (700, 2)]
    actual = max_likelihood_bands(
        make_df(spark, "fico_score int, is_default int", loans + invalid_rows)
    )
    best_banding = max(
        enumerate_bandings(loans, 6),
        key=lambda banding: round(sum(map(likelihood, banding)), 9),
    )
    expected = []
    for rating, band in enumerate(reversed(best_banding), start=1):
        defaults = sum(label for _, label in band)
        stats = (rating, min(band)[0], max(band)[0], len(band), defaults)
        expected.append(pytest.approx((*stats, defaults / len(band), likelihood(band))))
    assert to_sorted_tuples(actual) == expected


def test_least_squares_bands_have_minimum_error_per_portfolio(spark):
    portfolios = {
        size: generate_random_loans(size, size, 0) for size in (1, 3, 6, 7, 10, 13)
    }
    rows = [
        (portfolio, score)
        for portfolio, loans in portfolios.items()
        for score, _ in loans
    ]
    invalid_rows = [(None, 700), (1, 0), (1, None), (2, 999)]
    actual = to_dicts(
        least_squares_bands(
            make_df(spark, "portfolio_id bigint, fico_score int", rows + invalid_rows)
        )
    )
    assert {row["portfolio_id"] for row in actual} == set(portfolios)
    for portfolio, loans in portfolios.items():
        candidates = list(enumerate_bandings(loans, 6))
        min_error = min(sum(map(squared_error, candidate)) for candidate in candidates)
        bands = [row for row in actual if row["portfolio_id"] == portfolio]
        bands.sort(key=lambda row: -row["rating"])
        banding = [
            [x for x in loans if b["min_score"] <= x[0] <= b["max_score"]]
            for b in bands
        ]
        assert banding in candidates
        for band, band_loans in zip(bands, banding):
            mean = np.mean([score for score, _ in band_loans])
            stats = [
                band[name] for name in ("loan_count", "mean_score", "squared_error")
            ]
            assert stats == pytest.approx(
                [len(band_loans), mean, squared_error(band_loans)], abs=1e-8
            )
            assert band["total_error"] == pytest.approx(min_error, abs=1e-8)


def test_bands_cover_all_eligible_loans(spark, data_dir):
    sql = """
        SELECT count(*) FILTER (is_default IN (0, 1)) AS labelled, count(portfolio_id) AS placed
        FROM loans WHERE fico_score BETWEEN 300 AND 850"""
    [expected_counts] = to_dicts(run_sql(data_dir, sql))
    max_likelihood_rows = to_dicts(ratings.rating_bands_max_likelihood(spark, data_dir))
    least_squares_rows = to_dicts(ratings.rating_bands_least_squares(spark, data_dir))
    assert (
        sum(row["loan_count"] for row in max_likelihood_rows)
        == expected_counts["labelled"]
    )
    assert (
        sum(row["loan_count"] for row in least_squares_rows)
        == expected_counts["placed"]
    )
