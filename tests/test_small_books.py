"""Test queries against hand-computed results for two small curves, six contracts and five loans."""

import datetime
import math
from decimal import Decimal

import pytest

from carryrisk.plans.catalog import named_queries
from tests.support import to_sorted_tuples, write_tables

EARLY, LATE = "2025-01-01", "2025-06-01"
JAN = "2021-01-31"
FEB = "2021-02-28"
MAR = "2021-03-31"
APR = "2021-04-30"
MAY = "2021-05-31"
JUN = "2021-06-30"
JUL = "2021-07-31"
MID_FEB = "2021-02-14"

# After corrections, series 1 is 12, 14 and 20: a linear trend with a slope of 2 per month.
QUOTES = [
    (1, 1, JAN, 10, EARLY),
    (2, 1, JAN, 12, LATE),
    (3, 1, JAN, None, LATE),
    *[(4, 1, FEB, 14, EARLY)] * 2,
    (5, 1, FEB, 14, LATE),
    (6, 1, MAY, 25, EARLY),
    (7, 1, MAY, 20, EARLY),
    (8, 2, "2020-01-31", 1, EARLY),
    (9, 2, "2020-02-29", 3, EARLY),
    (10, 2, "2020-03-31", 2, EARLY),
    (11, 2, FEB, 10, EARLY),
    (12, 2, MAR, 8, EARLY),
]
# Each leg moves 10 units. Fees are 4 per injection and 5 per withdrawal; monthly rent is 5.
CONTRACTS = [
    (contract_id, series_id, 1, 2, 3, 100, 10, 10, 5, None)
    for contract_id, series_id in enumerate([1, 1, 1, 1, None, 2], start=1)
]
LEGS = [
    *[(1, 1, "inject", JAN)] * 2,
    (2, 1, "withdraw", MAY),
    (3, 2, "inject", JAN),
    (4, 2, "withdraw", MAY),
    (5, 3, "inject", MID_FEB),
    (6, 3, "withdraw", JUN),
    (7, 4, "inject", FEB),
    (8, 4, "withdraw", JUL),
    (9, 5, "inject", JAN),
    (10, 5, "withdraw", None),
    (11, 1, "INJECT", JAN),
    (12, 99, "inject", JAN),
]
LOANS = [
    (1, 1, 1, 100, 200, 1000, 2, 800, 0),
    (2, 1, 1, 200, 0, 4000, 2, 810, 1),
    (3, 1, 3, 400, 500, 2500, None, 510, 0),
    (4, 2, 3, math.nan, 100, None, 5, 590, 1),
    (5, None, None, 100, 100, 1000, 5, None, None),
]
UPDATES = [
    (1, 1, 1, 1, 50, 50, 1000, 2, 700, 0, False, "2025-01-31 23:59:59", LATE),
    (2, 2, 1, 1, 70, 70, 4000, 2, 600, 1, False, "2025-03-01", LATE),
    (3, 2, *[None] * 8, True, "2025-03-01", EARLY),
    *[(4, 6, 1, 1, 10, 10, 1000, 2, 750, 0, False, "2025-03-02", LATE)] * 2,
]
# These scores give loans 1, 2 and 3 expected losses of 45, 45 and 43.2.
SCORES = [
    (1, 1, 1, 0.9, LATE),
    (2, 1, 1, 0.5, LATE),
    (3, 1, 1, 1.5, LATE),
    *[(4, 1, 2, 0.25, LATE)] * 2,
    (5, 1, 3, 0.125, LATE),
    (6, 1, 4, 0.604, LATE),
    (7, 1, 9, 0.5, LATE),
    (8, 2, 1, 0.7, EARLY),
    (9, 2, 2, 0.75, EARLY),
]

# These queries return many rows, so only the relevant subset is compared.
RESULT_FILTERS = {
    "cohort_histograms": "loan_count > 0 AND column_name = 'income'",
    "fico_income_grid": "loan_count > 0",
    "threshold_sweep": "is_best OR threshold_percent = 50",
}
EXPECTED_ROWS = {
    "price_key_conflicts": [(1, JAN, 2, 2, 10, 12), (1, MAY, 2, 2, 20, 25)],
    "price_curve_gaps": [(1, MAR, APR, 2), (2, "2020-04-30", JAN, 10)],
    "price_forecast_backtest": [(2, 3, 2, -0.5, 0.5, math.sqrt(0.5), 1.25)],
    "leg_prices": [
        (1, 1, 1, "inject", JAN, 10, 12, -120),
        (2, 1, 1, "withdraw", MAY, 10, 20, 200),
        (3, 2, 1, "inject", JAN, 10, 12, -120),
        (4, 2, 1, "withdraw", MAY, 10, 20, 200),
        (5, 3, 1, "inject", MID_FEB, 10, None, None),
        (6, 3, 1, "withdraw", JUN, 10, None, None),
        (7, 4, 1, "inject", FEB, 10, 14, -140),
        (8, 4, 1, "withdraw", JUL, 10, None, None),
        (9, 5, None, "inject", JAN, 10, None, None),
        (10, 5, None, "withdraw", None, 10, None, None),
    ],
    "leg_price_estimates": [
        (5, 3, MID_FEB, JAN, FEB, 13),
        (6, 3, JUN, MAY, None, None),
        (8, 4, JUL, MAY, None, None),
        (9, 5, JAN, None, None, None),
    ],
    "contract_values_on_forecast": [(3, 1, 1, None), (4, 1, 0, 240 - 140 - 9 - 30)],
    "contract_values_on_estimates": [(3, 2, 0, 220 - 130 - 9 - 25), (4, 1, 0, 61)],
    "contract_revaluation": [(1, 1, 2, 20, -50, -70), (2, 1, 2, 20, -50, -70)],
    "contract_value_backtest": [
        (1, 3, 200 - 100 - 9 - 25, 46),
        (2, 3, 66, 46),
        # At booking, the January price was 10, so the trend was 44/3 + 31/13 * (months - 5/3).
        (3, 3, 10 * (44 / 3 + 31 / 13 * 10 / 3) - 140 - 9 - 25, None),
        (4, 3, 10 * (44 / 3 + 31 / 13 * 13 / 3) - 140 - 9 - 30, None),
        (5, 0, None, None),
    ],
    "storage_monthly_cash_flow": [
        (1, JAN, 0, -240, 8, 10, -258, 20),
        (1, FEB, 1, -140, 8, 20, -168, 40),
        (1, MAR, 0, 0, 0, 20, -20, 40),
        (1, APR, 0, 0, 0, 20, -20, 40),
        (1, MAY, 0, 400, 10, 20, 370, 20),
        (1, JUN, 1, 0, 5, 10, -15, 10),
        (1, JUL, 1, 0, 5, 5, -10, 0),
    ],
    "storage_book_by_series": [(1, 4, 2, 2, 92, 1, 46), (2, 1, 0, 0, 0, None, None)],
    "loan_book_preview": [
        (section, loan[0], *loan) for section in ("head", "tail") for loan in LOANS
    ],
    "default_class_counts": [(0, 2, 0.5, 1), (1, 2, 0.5, 2)],
    "default_crosstab": [
        ("credit_lines_outstanding", 1, 2, 2, 1, 1),
        ("credit_lines_outstanding", 3, 2, 2, 1, 1),
        ("rating", 0, 1, 0, 0, 0),
        ("rating", 1, 2, 2, 1, 1),
        ("rating", 6, 2, 2, 1, 1),
        ("years_employed", 2, 2, 2, 1, 1),
        ("years_employed", 5, 2, 1, 0, 1),
    ],
    "credit_line_means": [(1, 2, 100, 5, 15, 805, 1), (3, 2, 300, 5, 6.25, 550, 2)],
    "cohort_histograms": [
        ("default", "income", 16, 4000, 4000 + 1 / 30, 1),
        ("fico_600_up", "income", 1, 1000, 1100, 1),
        ("fico_600_up", "income", 30, 3900, 4000, 1),
        ("fico_below_600", "income", 16, 2500, 2500 + 1 / 30, 1),
        ("non_default", "income", 1, 1000, 1050, 1),
        ("non_default", "income", 30, 2450, 2500, 1),
    ],
    "fico_income_grid": [
        (0, 1, None, 1000, 1),
        (0, 16, None, 2500, 1),
        (0, 30, None, 3900, 1),
        (1, 0, 510, None, 1),
        (1, 16, 510, 2500, 1),
        (30, 0, 800, None, 2),
        (30, 1, 800, 1000, 1),
        (30, 30, 800, 3900, 1),
    ],
    "rating_label_counts": [(1, 0, 1, 1), (1, 1, 1, 2), (6, 0, 1, 3), (6, 1, 1, 4)],
    "portfolio_scale_ratings": [
        (1, 800, 1, 2, 1),
        (2, 810, 1, 0, 0),
        (3, 510, 1, 1, 2),
        (4, 590, None, 0, 0),
        (5, None, None, 0, 0),
    ],
    "rating_order_check": [
        (1, 1, 2, 1, 0.5, None, None, False),
        (1, 6, 1, 0, 0, 1, 0.5, True),
        (2, 6, 1, 1, 1, None, None, False),
    ],
    "fico_cutoff_table": [
        (510, 1, 0, 4, 2, 1, 0.5),
        (590, 1, 1, 3, 2, 0.75, 2 / 3),
        (800, 1, 0, 2, 1, 0.5, 0.5),
        (810, 1, 1, 1, 1, 0.25, 1),
    ],
    "rating_migration": [
        (-1, 2, 1, 1),
        (0, 0, 1, 1),
        (1, -1, 1, 0.5),
        (1, 3, 1, 0.5),
        (6, 6, 2, 1),
    ],
    "rating_exposure_history": [
        (month, *group)
        for month, varying_group in [
            ("2025-01-31", (1, 1, 200)),
            ("2025-02-28", (1, 1, 200)),
            ("2025-03-31", (2, 1, 10)),
        ]
        for group in [(0, 1, 100), varying_group, (3, 1, 50), (6, 2, 400)]
    ],
    "pd_distribution": [
        (1, 12, 1, 0, 2),
        (1, 25, 1, 0, 3),
        (1, 50, 2, 0, 1),
        (1, 60, 1, 0, 4),
        (2, 70, 1, 1, 1),
        (2, 75, 1, 1, 2),
    ],
    "threshold_sweep": [
        (1, 13, 2, 1, 0, 1, 0.8, True),
        (1, 50, 1, 0, 1, 2, 2 / 3, False),
        (2, 50, 1, 1, 0, 0, 2 / 3, False),
        (2, 70, 1, 0, 0, 1, 1, True),
    ],
    "pd_decile_calibration": [
        (1, 1, 1, 1, 0.604, 0.604, 0.604, 1, 0.5),
        (1, 3, 1, 0, 0.5, 0.5, 0.5, 0, 0.5),
        (1, 6, 1, 1, 0.25, 0.25, 0.25, 1, 1),
        (1, 8, 1, 0, 0.125, 0.125, 0.125, 0, 1),
        (2, 1, 1, 1, 0.75, 0.75, 0.75, 1, 1),
        (2, 6, 1, 0, 0.7, 0.7, 0.7, 0, 1),
    ],
    "model_agreement": [(1, 2, 2, 0, 1, 1, 0, 0.35)],
    "portfolio_expected_loss": [
        ("book", None, None, 5, 3, 800, 133.2),
        ("portfolio", None, None, 1, 0, 100, 0),
        ("portfolio", None, 2, 1, 0, 0, 0),
        ("portfolio", "cards", 1, 3, 3, 700, 133.2),
        ("product", None, None, 2, 0, 100, 0),
        ("product", "cards", None, 3, 3, 700, 133.2),
    ],
    "loss_concentration": [
        (*group, rank, rank, loss, loss / 133.2, cumulative_loss / 133.2)
        for group in [("book", None), ("portfolio", 1)]
        for rank, loss, cumulative_loss in [(1, 45, 45), (2, 45, 90), (3, 43.2, 133.2)]
    ],
    "expected_loss_stress": [
        (1, recovery_percent, pd_factor, 3, gross_loss * (100 - recovery_percent) / 100)
        for recovery_percent in (0, 10, 40)
        for pd_factor, gross_loss in [
            (1, 50 + 50 + 48),
            (2, 100 + 100 + 96),
            (3, 100 + 150 + 144),
        ]
    ],
    "expected_loss_roll_forward": [
        ("2025-01-31", 2, 31.5 + 135, 166.5, 0, 0, 0),
        ("2025-02-28", 2, 166.5, 0, 0, 0, 0),
        ("2025-03-31", 1, 31.5, 0, 135, 0, 0),
        ("2025-04-30", 1, 31.5, 0, 0, 0, 0),
        ("2025-05-31", 1, 31.5, 0, 0, 0, 0),
        ("2025-06-30", 2, 22.5 + 43.2, 43.2, 0, 0, -9),
    ],
    "expected_vs_realised_loss": [
        (1, 1, 2, 90, 180, 0.5),
        (1, 6, 1, 43.2, 0, None),
        (2, 1, 2, 198, 180, 1.1),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small"),
        price_quotes=[(*quote, LATE) for quote in QUOTES],
        storage_contracts=CONTRACTS,
        contract_legs=[(*leg, EARLY) for leg in LEGS],
        loans=LOANS,
        loan_updates=UPDATES,
        pd_scores=SCORES,
        portfolios=[(1, "first", "cards", 1), (2, "second", None, None)],
        rating_bands=[(1, 500, 805, 2), (1, 800, 810, 1)],
    )


def plain(value):
    if isinstance(value, float | Decimal):
        return pytest.approx(float(value), rel=1e-9, abs=1e-9, nan_ok=True)
    return str(value) if isinstance(value, datetime.date) else value


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, small_dir, name):
    result_df = named_queries()[name](spark, small_dir).filter(
        RESULT_FILTERS.get(name, "true")
    )
    assert [
        tuple(map(plain, row)) for row in to_sorted_tuples(result_df)
    ] == EXPECTED_ROWS[name]
