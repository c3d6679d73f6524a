"""Edge case tests for the row-level column functions."""

import datetime
import hashlib
import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, lit, transform

from carryrisk.functions import credit, dates, numbers, text
from tests.support import make_df


def apply(spark, column_fn, data_type, values):
    df = make_df(spark, f"place int, x {data_type}", list(enumerate(values)))
    return [row[0] for row in df.orderBy("place").select(column_fn(col("x"))).collect()]


def test_assign_rating_only_rates_integer_scores_in_range(spark):
    scores = [299, 300, 599, 600, 799, 800, 850, 851, 700.5, None, math.nan]
    assert apply(spark, credit.assign_rating, "double", scores) == [
        0,
        6,
        6,
        5,
        2,
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_round_pd_matches_numpy(spark):
    midpoints = [(2 * percent + 1) / 200 for percent in range(100)]
    assert (
        apply(spark, credit.round_pd, "double", midpoints)
        == np.round(midpoints, 2).tolist()
    )


def test_classify_predicts_default_strictly_above_threshold(spark):
    assert apply(spark, credit.classify, "double", [0.6, 0.604, math.nan, None]) == [
        0,
        1,
        0,
        None,
    ]


def test_ratio_is_null_unless_finite(spark):
    divisors = [0.0, -2.0, math.inf, math.nan, 1e-320, None]
    ratios = apply(spark, lambda x: numbers.ratio(lit(8.0), x), "double", divisors)
    assert ratios == [None, -4.0, None, None, None, None]


def test_assign_fold_uses_md5_hash_of_key(spark):
    keys = [-5, 0, 1, 3_000_000_010]
    digests = [
        int(hashlib.md5(f"123:{key}".encode()).hexdigest()[:8], 16) for key in keys
    ]
    assert apply(spark, lambda x: credit.assign_fold(5, x), "bigint", keys) == [
        d % 5 for d in digests
    ]


def test_month_ends_match_pandas(spark):
    rng = random.Random(1)
    days = pd.date_range("1968-11-01", "1972-04-01")
    weighted_days = [
        *days.date,
        *days[days.is_month_end | days.is_month_start].date.tolist() * 15,
    ]
    date_ranges = [
        (rng.choice(weighted_days), rng.choice(weighted_days)) for _ in range(300)
    ]
    actual = make_df(spark, "start date, stop date", date_ranges).select(
        "*",
        dates.count_month_ends("start", "stop"),
        dates.month_end_calendar("start", "stop"),
    )
    for start, stop, count, calendar in actual.collect():
        expected = list(pd.date_range(start, stop, freq="ME").date)
        assert (count, calendar or []) == (len(expected), expected)


def test_parse_date_only_accepts_valid_short_dates(spark):
    cases = {
        "3/31/19": datetime.date(2019, 3, 31),
        "01/05/95": datetime.date(1995, 1, 5),
        "12/31/68": datetime.date(2068, 12, 31),
        "1/1/69": datetime.date(1969, 1, 1),
        "2/29/00": datetime.date(2000, 2, 29),
        **dict.fromkeys(
            ["2/29/21", "0/1/21", "1/31/2021", "1/31/21\n", "2021-01-31", ""]
        ),
    }
    assert apply(spark, text.parse_date, "string", cases) == list(cases.values())


def test_parse_price_rounds_half_away_from_zero_and_rejects_overflow(spark):
    cases = {
        "1.01E+01": Decimal("10.1"),
        "-0.00005": Decimal("-0.0001"),
        "+2.00025": Decimal("2.0003"),
        "99999999999999.99994": Decimal("99999999999999.9999"),
        "0." + "3" * 500: Decimal("0.3333"),
        **dict.fromkeys(["0E+50", "1e-999999999999"], Decimal(0)),
        **dict.fromkeys(
            ["99999999999999.99995", "1e999999999999", "NaN", "1d", "1_0", ".", "٣"]
        ),
    }
    assert apply(spark, text.parse_price, "string", cases) == list(cases.values())


def test_csv_parsing_handles_quotes_and_whitespace(spark):
    cases = {
        "a, b ,,": ["a", "b", "", ""],
        '"a,b","say ""hi""",""," 7 "': ["a,b", 'say "hi"', "", "7"],
        '1,"' + '"",' * 50_000 + '"': ["1", '",' * 50_000],
        **dict.fromkeys(['a,"b', 'a"b,c', '"a"b,c']),
    }

    def parse_fields(line):
        return transform(text.split_csv_line(line), text.field_value)

    assert apply(spark, parse_fields, "string", cases) == list(cases.values())
