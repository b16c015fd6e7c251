"""Studies over the fund panel and the price bars, against their SQL and on small made-up histories."""

from __future__ import annotations

import bisect
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.operators import bars as bar_ops
from marketpanel.operators import distributions, misreads, renames, sectors
from marketpanel.plans import bars, fund_studies, pages
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (fund_studies.repair_misread_values, fund_studies.MISREAD_VALUES_SQL),
    (fund_studies.fund_sector_periods, fund_studies.FUND_SECTOR_PERIODS_SQL),
    (fund_studies.sector_price_index, fund_studies.SECTOR_PRICE_INDEX_SQL),
    (fund_studies.renamed_tickers, fund_studies.RENAMED_TICKERS_SQL),
    (fund_studies.funds_moving_alike, fund_studies.FUNDS_MOVING_ALIKE_SQL),
    (bars.adjusted_price_bars, bars.ADJUSTED_PRICE_BARS_SQL),
])
def test_studies_equal_their_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, places=7)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


PANEL = "papel string, dt date, segmento string, cotacao double, dividend_yield double, pvp double, valor_de_mercado double"


def panel(spark, rows):
    return spark.createDataFrame([(p, day(n), s, c, 0.5, None, v) for p, n, s, c, v in rows], PANEL)


def test_misread_values_are_corrected(spark):
    # A price read ten times too high, one a hundred times too low, an ordinary fall by half and a wild outlier.
    prices = [100.0 + k for k in range(30)]
    prices[5], prices[12], prices[20], prices[25] = 1050.0, 1.12, 60.0, 400.0
    rows = panel(spark, [("A", k, "S", p, 1e6) for k, p in enumerate(prices)] + [("B", k, "S", 10.0 ** k, 1e6) for k in range(5)])
    fixed = misreads.correct_misreads(misreads.find_misreads(rows)).cache()
    found = {(r.papel, r.dt): (r.measure, r.value, r.shift, r.corrected) for r in misreads.misread_values(fixed).collect()}
    assert found == {("A", day(5)): ("cotacao", 1050.0, 1, 105.0), ("A", day(12)): ("cotacao", 1.12, -2, pytest.approx(112.0))}
    after = [r.cotacao for r in fixed.where("papel = 'A'").orderBy("dt").collect()]
    assert after == pytest.approx([105.0 if k == 5 else 112.0 if k == 12 else p for k, p in enumerate(prices)])


def test_sector_periods_and_index(spark):
    # A moves from S to T, with one stray row; day 3 is missing and day 4 has no sector.
    sector = {0: "S", 1: "S", 2: "T", 5: "S", 6: "S", 7: "T", 8: "T"}
    rows = [("A", k, s, 10.0 + k, 2.0) for k, s in sector.items()] + [("A", 4, None, 14.0, 2.0)]
    rows += [("B", k, "T", 5.0 if k < 8 else 10.0, 1.0) for k in range(9)]
    table = panel(spark, rows)
    periods = sectors.sector_periods(table)
    assert sorted(map(tuple, periods.collect())) == [
        ("A", "S", day(0), day(6), 5), ("A", "T", day(7), None, 2), ("B", "T", day(0), None, 9),
    ]
    index = {(r.segmento, r.dt): r for r in sectors.sector_price_index(table, periods).collect()}
    entered, later = index["T", day(7)], index["T", day(8)]
    assert (entered.fundos, entered.indice) == (1, 100.0)
    assert later.fundos == 2 and later.retorno == pytest.approx((2 * (18 / 17 - 1) + 1) / 3)
    assert index["S", day(4)].retorno == pytest.approx(14 / 12 - 1)


def test_renames_form_chains(spark):
    spans = {  # first and last day, sector, price
        "A1": (0, 9, "S", 100.0), "A2": (12, 20, "S", 105.0), "A3": (21, 30, "S", 110.0), "A4": (35, 40, "S", 115.0),
        "B1": (0, 9, "T", 50.0), "B2": (11, 20, "T", 50.0), "B3": (12, 30, "T", 51.0),  # two candidates
        "C1": (0, 9, "U", 10.0), "C2": (20, 30, "U", 10.0),  # eleven days apart
        "D1": (0, 9, "V", 10.0), "D2": (10, 30, "V", 12.0),  # another price
    }
    rows = panel(spark, [(p, n, s, c, c) for p, (a, b, s, c) in spans.items() for n in (a, b)])
    found = {r.old_papel: (r.new_papel, r.current_papel) for r in renames.renamed_tickers(rows).collect()}
    assert found == {"A1": ("A2", "A4"), "A2": ("A3", "A4"), "A3": ("A4", "A4")}


def test_returns_across_splits_are_ordinary(spark):
    # Made-up bars: a 4-for-1 split on day 2 seen past a bar without prices, and ten shares made one on day 4.
    closes = [100.0, None, 25.5, 26.0, 258.0]
    rows = [("T", day(k), c, c, c, c, 100) for k, c in enumerate(closes)]
    bars_ = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume long")
    found = bar_ops.adjusted_bars(bars_).orderBy("date").collect()
    assert [r.split for r in found] == [1, 1, 4, 1, 0.1]
    assert [r.close for r in found] == [pytest.approx(250.0), None, pytest.approx(255.0), pytest.approx(260.0), 258.0]
    assert found[0].volume == pytest.approx(40.0)


def test_usual_headers_give_the_usual_rows(spark, sf001):
    by_header, by_place = pages.fund_rows_by_header(spark, sf001), pages.fund_listing_rows(spark, sf001)
    assert by_header.columns == by_place.columns
    assert by_header.exceptAll(by_place).count() == 0 and by_header.count() > 0


def test_drift_and_quantiles_within_their_error(spark):
    rng = np.random.default_rng(6)
    months = {1: rng.normal(0, 1, 30_000), 2: np.round(rng.normal(0.5, 1, 20_000)), 4: np.full(9_000, 0.25)}
    rows = [(dt.date(2024, m, 1 + k % 28), float(x)) for m, values in months.items() for k, x in enumerate(values)]
    table = spark.createDataFrame([*rows, (dt.date(2024, 3, 1), None)], "dt date, size double").repartition(5)
    summaries = distributions.day_summaries(table, ["size"]).cache()
    found = {r.month.month: r for r in distributions.monthly_drift(summaries).collect()}
    assert sorted(found) == [1, 2, 4] and found[1].drift is None

    def check(values, estimate, p):
        assert np.mean(values < estimate) <= p + 0.01 and np.mean(values <= estimate) >= p - 0.01

    before = None
    for month, values in months.items():
        r = found[month]
        assert r.non_null == len(values)
        for estimate, p in ((r.p05, 0.05), (r["median"], 0.5), (r.p95, 0.95)):
            check(values, estimate, p)
        if before is not None:
            points = np.concatenate([values, before])
            points = np.concatenate([points, np.nextafter(points, -np.inf)])
            exact = max(abs(np.searchsorted(np.sort(values), points, "right") / len(values) - np.searchsorted(np.sort(before), points, "right") / len(before)))
            assert abs(r.drift - exact) <= 0.02
        before = values
    two = distributions.merged_summaries(summaries.where(F.col("dt") < dt.date(2024, 3, 1))).select("non_null", distributions.quantile(0.9).alias("q")).first()
    both = np.concatenate([months[1], months[2]])
    assert two.non_null == len(both)
    check(both, two.q, 0.9)
