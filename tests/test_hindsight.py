"""Tests for price lookups as of booking time, on a skewed series too large for one task."""

import datetime
import functools
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from carryrisk.operators import hindsight, valuation
from carryrisk.plans import storage, storage_sql
from tests.support import assert_matches_sql, write_tables


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write synthetic feeds with a skewed series, timestamp ties and a heavily duplicated quote."""
    rng = random.Random(7)
    days = [
        f"{year}-{month:02d}-28" for year in (2022, 2023) for month in (1, 4, 7, 10)
    ]

    def make_timestamp():
        return datetime.datetime(2022, 1, 1) + datetime.timedelta(
            hours=rng.randrange(400)
        )

    def make_quote(n):
        day = rng.choices(days, weights=[200, 200, 200, 200, 50, 5, 1, 1])[0]
        price = rng.randrange(-100, 2_000) / 100 if n % 50 else None
        return n, 1 if n % 100 else 2, day, price, make_timestamp(), make_timestamp()

    def make_leg(n):
        day = rng.choice([*days, *days, "2024-01-31", "2024-02-29", None])
        booked_at = datetime.datetime(2022, 1, 9) if n % 2 else make_timestamp()
        return n, n % 900, rng.choice(["inject", "withdraw"]), day, booked_at

    quotes = [make_quote(n) for n in range(3_000)]
    series_ids = rng.choices([1, 2, 3, None], weights=[40, 1, 1, 10], k=900)
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        price_quotes=quotes + [quotes[1]] * 1_000,
        storage_contracts=[
            (n, s, 1, 2, 3, 100, 10, 7, 5, None) for n, s in enumerate(series_ids)
        ],
        contract_legs=[make_leg(n) for n in range(1_800)],
    )


def test_skewed_series_is_split_into_small_periods_without_changing_results(
    spark, busy_dir
):
    price_by_period = functools.partial(hindsight.price_as_booked, period_rows=200)
    with (
        mock.patch.object(valuation, "price_as_booked", price_by_period),
        mock.patch.object(
            hindsight, "_with_day_prices", wraps=hindsight._with_day_prices
        ) as spy,
    ):
        values = storage.contract_value_backtest(spark, busy_dir)
    assert_matches_sql(values, busy_dir, storage_sql.CONTRACT_VALUE_BACKTEST)
    period_counts = spy.call_args.args[0].groupBy("series_id", "period").count()
    max_rows, total_rows = period_counts.select(F.max("count"), F.sum("count")).first()
    assert max_rows < 400 and total_rows < 3_000 + 1_800


def test_small_periods_do_not_change_results_on_dirty_data(spark, awkward_dir):
    price_by_period = functools.partial(hindsight.price_as_booked, period_rows=5)
    with mock.patch.object(valuation, "price_as_booked", price_by_period):
        values = storage.contract_value_backtest(spark, awkward_dir)
    assert_matches_sql(values, awkward_dir, storage_sql.CONTRACT_VALUE_BACKTEST)
