"""Investment rules against their SQL and against plain versions on made-up histories."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import mean

import pytest

from marketpanel.operators import strategies
from marketpanel.plans import strategies as jobs
from tests.compare import assert_same


def test_portfolio_equals_its_sql(spark, sf001):
    found = jobs.monthly_income_portfolio(spark, sf001).cache()
    assert found.count() > 20
    assert_same(found, sf001, jobs.MONTHLY_INCOME_PORTFOLIO_SQL, places=7)


PANEL = "papel string, dt date, cotacao double, dividend_yield double, liquidez double"


def test_portfolio_of_a_small_market(spark):
    # Made-up funds: A yields most but hardly trades, B leaves the market in February, D's yield is high on one day only.
    def rows(papel, month, days, price, dividend, traded=1e6):
        return [(papel, dt.date(2024, month, d), price, dividend, traded) for d in days]

    january, february, march = range(20, 32), range(1, 29), range(1, 11)
    table = [*rows("A", 1, january, 10.0, 20.0, 1e3), *rows("B", 1, january, 10.0, 9.0)]
    table += [*rows("C", 1, january, 10.0, 8.0), *rows("C", 2, february, 12.0, 8.0), *rows("C", 3, march, 6.0, 8.0)]
    table += [*rows("D", 1, january[:-1], 5.0, 7.0), *rows("D", 1, [31], 5.0, 70.0), *rows("D", 2, february, 5.5, 7.0), *rows("D", 3, march, None, 7.0)]
    found = strategies.income_portfolio(spark.createDataFrame(table, PANEL), funds=2).orderBy("bought", "position").collect()
    first, second, third = dt.date(2024, 1, 31), dt.date(2024, 2, 28), dt.date(2024, 3, 10)
    assert [tuple(r)[:5] for r in found] == [(first, second, 1, "B", 9.0), (first, second, 2, "C", 8.0), (second, third, 1, "C", 8.0), (second, third, 2, "D", 7.0)]
    assert [r.gain for r in found] == pytest.approx([0.0, 0.2, -0.5, 0.0])
    assert [r.portfolio for r in found] == pytest.approx([110.0, 110.0, 82.5, 82.5])


def test_portfolio_without_rows(spark):
    assert strategies.income_portfolio(spark.createDataFrame([], PANEL)).count() == 0


def test_gains_by_value_equal_plain_version(spark):
    rng = random.Random(3)
    rows = []
    for k in range(23):
        for month in range(1, 7):
            if rng.random() < 0.1:
                continue
            for day in sorted(rng.sample(range(1, 29), 3)):
                close = rng.choice([None, 0.0, *(rng.uniform(5, 50) for _ in range(8))])
                rows.append((f"T{k:02}", dt.date(2024, month, day), close, rng.choice([None, 0.0, -3.0, 4.0, rng.uniform(1, 30)]), rng.choice([None, 0.0, rng.random()])))
    table = spark.createDataFrame(rows, "ticker string, date date, close double, pl double, dy double")
    found = {(r.month.month, r.figure, r.part): (r.stocks, r.gain) for r in strategies.gains_by_value(table, ("pl",), ("dy",)).collect()}

    last = {(ticker, date.month): (close, pl, dy) for ticker, date, close, pl, dy in rows if close}
    expected = {}
    for month in range(1, 7):
        for figure in ("pl", "dy"):
            known = []
            for (ticker, m), (close, pl, dy) in last.items():
                value = (1 / pl if pl else None) if figure == "pl" else dy
                if m == month and value is not None:
                    known.append((value, ticker, close))
            known.sort()
            size, rest = divmod(len(known), 5)
            gains = defaultdict(list)
            for part in range(5):
                for _ in range(size + (part < rest)):
                    _, ticker, close = known.pop(0)
                    if (ticker, month + 1) in last:
                        gains[part + 1].append(last[ticker, month + 1][0] / close - 1)
            expected |= {(month, figure, part): (len(g), mean(g)) for part, g in gains.items()}
    assert found.keys() == expected.keys() and len(found) > 30
    for key, (stocks, gain) in expected.items():
        assert found[key] == (stocks, pytest.approx(gain))


def test_stock_gains_run_over_the_stored_pages(spark, data_root):
    found = jobs.stock_gains_by_value(spark, f"{data_root}/sf0.1").collect()
    assert {r.figure for r in found} == {*strategies.PRICE_MULTIPLES, *strategies.RETURNS}
    assert all(1 <= r.part <= 5 and r.stocks > 0 and -1 < r.gain < 10 for r in found)
