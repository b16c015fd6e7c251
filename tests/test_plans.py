"""Plan shape: native expressions only, few shuffles, pushed-down filters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketpanel.plans import fund_tables, pages, strategies
from marketpanel.plans import bars as bar_jobs
from marketpanel.schemas import PAGES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_native_and_two_exchanges(spark, sf001):
    plan = _plan(fund_tables.ticker_indicators(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2


def test_single_fund_filter_reaches_scan(spark, sf001):
    plan = _plan(fund_tables.fund_history(spark, sf001))
    assert "EqualTo(papel,ZQVK11)" in plan.split("PushedFilters")[1].split("]")[0]


def test_date_range_reaches_scan(spark, sf001):
    plan = _plan(fund_tables.summary_for_date_range(spark, sf001))
    assert "GreaterThanOrEqual(dt,2020-02-01)" in plan


def test_bar_average_two_exchanges(spark, sf001):
    from marketpanel.plans import bars

    plan = _plan(bars.price_bar_moving_average(spark, sf001))
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "Python" not in plan


def test_page_extraction_needs_no_shuffle(spark, sf001):
    from marketpanel.plans import pages

    plan = _plan(pages.fund_listing_rows(spark, sf001))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1 or plan.count("ArrowEvalPython [") == 1


def test_coverage_scans_once(spark, sf001):
    plan = _plan(fund_tables.daily_coverage(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def _store_pages(spark, folder):
    # Made-up pages with one fund each, all in one file a table.
    html = "<table id='tabelaResultado'><tr><th>Papel</th></tr><tr><td>ABCD11</td></tr></table>"
    for first, table in ((0, "listing_pages"), (100, "broken_pages")):
        rows = [(first + k, "u", None, html) for k in range(60)]
        spark.createDataFrame(rows, PAGES).coalesce(1).write.parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("job,found", [(pages.broken_markup_rows, 120), (pages.drop_address_cells, 60), (pages.read_pages, 60)])
def test_pages_of_one_file_are_parsed_by_many_tasks(spark, scratch, job, found):
    _store_pages(spark, scratch)
    tasks = job(spark, scratch).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == found
    assert len(tasks) > 4 and max(t["count"] for t in tasks) < found / 2


@pytest.mark.parametrize("job", [strategies.stock_gains_by_value, bar_jobs.stock_valuation_history])
def test_stock_figures_come_from_pages_spread_over_tasks(spark, sf001, job):
    assert "REPARTITION_BY_NUM" in _plan(job(spark, sf001))
