"""Small tables that satisfy the schema guarantees while covering as many edge cases as possible.

All data is synthetic, including the deliberately malformed file lines. Values are drawn from short
lists, so ties are common, and every feed is skewed by one hot key and one heavily duplicated row.
"""

import calendar
import datetime
import math
import random

NAN, INF = math.nan, math.inf

BAD_PRICE_LINES = [
    *[
        "",
        "   ",
        "Dates,Prices",
        "# " + "note, " * 4000,
        "2/30/21,1",
        "13/31/21,1",
        "1/31/2021,1",
    ],
    *[
        "1/31/21",
        "1/31/21,",
        "1/31/21,NaN",
        "1/31/21,1d",
        "1/31/21,7,92",
        "1/31/21,1e14",
    ],
    *[
        "1/31/21,٣",
        "1/31/21,\t5",
        "1/31/21,Infinity",
        ",5",
        "1/31/21,99999999999999.99995",
    ],
]
EDGE_CASE_LOAN_VALUES = [
    *[
        "",
        " ",
        "NaN",
        "inf",
        "n/a",
        "1e400",
        "7.0",
        "1e2",
        "+1",
        "-0",
        " 1 ",
        '"1"',
        '" 0 "',
    ],
    *[
        '"7,250.00"',
        '"5',
        '5"',
        '"5"5',
        '""',
        "2147483648",
        "99999999999999999999",
        ".5",
        "٣",
    ],
]
LOAN_COLUMNS = [
    *[
        "customer_id",
        "credit_lines_outstanding",
        "loan_amt_outstanding",
        "total_debt_outstanding",
    ],
    *["income", "years_employed", "fico_score", "default"],
]


def _month_end(month_offset):
    year = 2019 + month_offset // 12
    month = 1 + month_offset % 12
    return datetime.date(year, month, calendar.monthrange(year, month)[1])


def _random_date(rng, month_offset):
    return _month_end(month_offset) - datetime.timedelta(rng.choice([0] * 8 + [1, 15]))


def _random_timestamp(rng):
    day_offset = rng.choice([0, 30, 31, 67, 150, 364])
    hour = rng.choice([0, 2, 23])
    return datetime.datetime(2025, 1, 1, hour, 30) + datetime.timedelta(day_offset)


def _random_skewed_key(rng, keys):
    return keys[0] if rng.random() < 1 / 3 else rng.choice(keys)


def _to_feed_with_duplicates(rng, rows):
    """Assign IDs in random order and add duplicate rows to simulate redelivery."""
    rng.shuffle(rows)
    rows = [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    feed = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(feed)
    return feed


def _generate_quotes(rng):
    def random_price():
        return rng.choice(
            [None, "-0.5", "0", *[f"{rng.uniform(1, 30):.4f}" for _ in range(30)]]
        )

    points = [
        (series_id, _month_end(month), random_price())
        for series_id in range(1, 7)
        for month in range(36)
    ]
    points += [
        (
            _random_skewed_key(rng, range(1, 10)),
            _random_date(rng, rng.randrange(36)),
            random_price(),
        )
        for _ in range(300)
    ]
    points += [
        (series_id, _month_end(month), "3.3")
        for series_id in (10, 11)
        for month in range(36)
    ]
    points += [
        (12, "2020-05-04", "2"),
        (12, "2020-05-31", "3"),
        (13, "2020-05-31", None),
    ]
    points += [
        (14, "2019-03-10", "2"),
        (14, "2019-09-10", "4"),
        (15, "1969-11-30", "1"),
    ]
    points += [(15, "1970-02-28", "2")]
    return _to_feed_with_duplicates(
        rng,
        [(*point, _random_timestamp(rng), _random_timestamp(rng)) for point in points],
    )


def _generate_price_lines(rng):
    rows = []
    for series_id in range(1, 12):
        lines = ["Dates,Prices", *rng.sample(BAD_PRICE_LINES, 8)]
        for month in [*range(36 if series_id < 11 else 1), 0]:
            date = _month_end(month)
            price = rng.choice([4, 4.00005, -1.23445, rng.uniform(1, 9)])
            template = rng.choice(
                ["{m}/{d}/{y},{p:.5E}", " {m:02}/{d}/{y} , {p:+.5f} "]
            )
            lines += [
                template.format(m=date.month, d=date.day, y=date.year % 100, p=price)
            ] * (rng.choice([1, 1, 2]))
        if series_id == 3:
            lines += ["12/31/68,5.", "1/31/69,.5", "2/29/00,1e-30"]
        rows += [
            (series_id, line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ]
    return rows


def _generate_contracts(rng):
    def random_cost():
        return rng.choice(["0", "1.25", "10", "-2"])

    def random_rate():
        return rng.choice([100, 100, 100, 200, 300, 0, -100])

    def random_series_id():
        return _random_skewed_key(rng, [*range(1, 15), None, 99])

    capacities = [None, 0, 100, 250, 300, 1000, -100]
    return [
        (
            contract_id,
            random_series_id(),
            random_cost(),
            random_cost(),
            random_cost(),
            rng.choice(capacities),
            random_rate(),
            random_rate(),
        )
        + (random_cost(), None)
        for contract_id in range(1, 121)
    ]


def _generate_legs(rng):
    def random_leg():
        side = rng.choice(
            ["inject", "withdraw"] * 12 + [None, "", "INJECT", "withdraw "]
        )
        leg_date = (
            None if rng.random() < 0.03 else _random_date(rng, rng.randrange(24, 40))
        )
        return (
            _random_skewed_key(rng, [*range(1, 111), 999]),
            side,
            leg_date,
            _random_timestamp(rng),
        )

    return _to_feed_with_duplicates(rng, [random_leg() for _ in range(600)])


def _generate_loan(rng):
    def random_amount(max_amount):
        edge_cases = [None, NAN, INF, -INF, 0.0, -0.0, -250.0]
        typical_values = [max_amount, round(rng.uniform(1, max_amount), 2)]
        return rng.choice(edge_cases if rng.random() < 0.1 else typical_values)

    fico_edge_cases = [None, 0, 299, 300, 599, 600, 799, 800, 850, 851, 999]
    fico_score = (
        rng.choice(fico_edge_cases)
        if rng.random() < 0.3
        else rng.randrange(500, 800, 20)
    )
    label = int(rng.random() < (900 - min(fico_score or 600, 850)) / 900)
    return (
        _random_skewed_key(rng, [1, 2, 3, 4, 5, 77, None]),
        rng.choice([0, 1, 2, 3, 5] * 4 + [None]),
        *(random_amount(max_amount) for max_amount in (5000.0, 20000.0, 60000.0)),
        rng.choice([*range(12), None]),
        fico_score,
        rng.choice([label] * 18 + [None, 2]),
    )


def _generate_updates(rng):
    customer_ids = [*range(1, 60), *range(900, 920)]
    return _to_feed_with_duplicates(
        rng,
        [
            (
                _random_skewed_key(rng, customer_ids),
                *_generate_loan(rng),
                rng.random() < 0.3,
                _random_timestamp(rng),
                _random_timestamp(rng),
            )
            for _ in range(300)
        ],
    )


def _generate_loan_lines(rng):
    def random_value(column):
        if column == "note":
            return rng.choice(["plain", '"a, ""b"""', '"' + 'x"",' * 5000 + '"'])
        if rng.random() < 0.06:
            return rng.choice(EDGE_CASE_LOAN_VALUES)
        return str(rng.randrange({"customer_id": 150, "default": 2}.get(column, 800)))

    rows = []
    for file_id in range(1, 10):
        columns = rng.sample([*LOAN_COLUMNS, "note", "income"], rng.choice([9, 10, 10]))
        header = rng.choice([",".join(columns), "\ufeff" + ", ".join(columns).upper()])
        records = [
            ",".join(map(random_value, columns))
            for _ in range(200 if file_id == 1 else 40)
        ]
        lines = list(enumerate([header, *records, "", records[0][:9], header], start=1))
        rows += [(file_id, *line) for line in (lines[1:] if file_id == 9 else lines)]
    return rows


def _generate_scores(rng):
    def random_pd():
        boundary_values = [
            0.0,
            0.005,
            0.125,
            0.5,
            0.545,
            0.575,
            0.6,
            0.604,
            0.07,
            0.29,
            1.0,
        ]
        return rng.choice(
            [
                *boundary_values,
                None,
                NAN,
                -1.0,
                55.0,
                *[rng.random() for _ in range(15)],
            ]
        )

    rows = [
        (
            _random_skewed_key(rng, [1, 2, 3]),
            _random_skewed_key(rng, range(1, 420)),
            random_pd(),
            _random_timestamp(rng),
        )
        for _ in range(1500)
    ]
    rows += [
        (4, customer_id, 0.25, _random_timestamp(rng)) for customer_id in range(1, 200)
    ]
    return _to_feed_with_duplicates(
        rng,
        rows
        + [(5, 7, 0.9, _random_timestamp(rng)), (6, 7, NAN, _random_timestamp(rng))],
    )


def generate_edge_case_tables(seed=7):
    """Return all input tables as lists of tuples, keyed by table name."""
    rng = random.Random(seed)
    return {
        "price_quotes": _generate_quotes(rng),
        "price_lines": _generate_price_lines(rng),
        "storage_contracts": _generate_contracts(rng),
        "contract_legs": _generate_legs(rng),
        "loans": [
            (customer_id, *_generate_loan(rng)) for customer_id in range(-3, 400)
        ],
        "loan_updates": _generate_updates(rng),
        "loan_lines": _generate_loan_lines(rng),
        "pd_scores": _generate_scores(rng),
        "portfolios": [
            *[(1, "A", "card", 1), (2, "A", "card", 2), (3, "B", None, 1)],
            *[(4, "C", "Card", None), (5, "D", "home", 9), (6, "E", "boat", 1)],
        ],
        "rating_bands": [
            *[(1, 300, 600, 3), (1, 580, 720, 2), (1, 590, 851, 1), (1, 500, 500, 4)],
            *[(2, 520, 600, 2), (2, 700, 850, 1), (2, 800, 700, 5)],
        ],
    }
