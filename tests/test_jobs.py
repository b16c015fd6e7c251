"""Jobs without a SQL statement of their result, against their parts."""

from __future__ import annotations

import pytest

from marketpanel.operators import conform, timeseries
from marketpanel.plans import bars, fund_tables, pages
from tests.compare import assert_same, normalize, spark_rows


def test_refined_bars_equal_the_average_with_one_instant(spark, sf001):
    refined = bars.refine_price_bars(spark, sf001)
    assert refined.select("data_processamento").distinct().count() == 1
    avg = bars.price_bar_moving_average(spark, sf001)
    cols = ["ticker", "date", "close", "media_movel_3_dias"]
    assert normalize(spark_rows(refined.select(*cols))) == normalize(spark_rows(avg.select(*cols)))


def test_pages_to_indicators_composes(spark, sf001):
    direct = pages.pages_to_indicators(spark, sf001)
    rows = pages.snapshot_rows(pages.read_pages(spark, sf001))
    composed = timeseries.ticker_indicators(conform.kept_snapshots(rows))
    assert normalize(spark_rows(direct)) == normalize(spark_rows(composed))
    assert direct.count() > 0


@pytest.mark.parametrize("job,sql", [
    (fund_tables.fund_vs_sector, fund_tables.FUND_VS_SECTOR_SQL),
    (fund_tables.fund_performance, fund_tables.FUND_PERFORMANCE_SQL),
    (bars.monthly_price_bars, bars.MONTHLY_PRICE_BARS_SQL),
])
def test_comparisons_equal_their_sql(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sf0001, sql, places=9)
