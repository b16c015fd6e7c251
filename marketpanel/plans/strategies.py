"""Investment rules tried on the stored history of funds and stocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import bars, clean, extract, misreads, strategies
from marketpanel.operators.panel import fund_panel
from marketpanel.plans.bars import read_price_bars
from marketpanel.plans.fund_studies import MISREAD_VALUES_SQL
from marketpanel.plans.pages import read_pages
from marketpanel.plans.refine import CLEAN_FUND_PANEL_SQL
from marketpanel.session import stored, table_path

_BACK = "(PARTITION BY papel ORDER BY dt ROWS 19 PRECEDING)"
MONTHLY_INCOME_PORTFOLIO_SQL = f"""
WITH panel AS MATERIALIZED (
  SELECT p.papel, p.dt, CAST(date_trunc('month', p.dt) AS DATE) AS month, coalesce(m.corrected, p.cotacao) AS price,
         CASE WHEN dividend_yield > 0 THEN dividend_yield END AS dy, CASE WHEN liquidez > 0 THEN liquidez END AS traded
  FROM ({CLEAN_FUND_PANEL_SQL}) p
  LEFT JOIN ({MISREAD_VALUES_SQL}) m ON m.papel = p.papel AND m.dt = p.dt AND m.measure = 'cotacao'),
usual AS (
  SELECT *, median(dy) OVER {_BACK} AS usual_yield, count(dy) OVER {_BACK} AS yields,
         median(traded) OVER {_BACK} AS usual_trade, count(traded) OVER {_BACK} AS trades
  FROM panel),
months AS (
  SELECT max(dt) AS bought, lead(max(dt)) OVER (ORDER BY month) AS sold, lead(month) OVER (ORDER BY month) AS sold_month
  FROM panel GROUP BY month),
held AS (
  SELECT bought, sold, sold_month, row_number() OVER (PARTITION BY bought ORDER BY usual_yield DESC, papel) AS position, papel, usual_yield, price
  FROM usual JOIN months ON dt = bought
  WHERE sold IS NOT NULL AND price > 0 AND yields >= 5 AND trades >= 5 AND usual_trade >= 100000
  QUALIFY position <= 10),
last_prices AS (SELECT papel, month, arg_max(price, dt) AS last_price FROM panel WHERE price > 0 GROUP BY ALL),
gains AS (
  SELECT h.*, coalesce(last_price, price) AS sold_at, coalesce(last_price, price) / price - 1 AS gain
  FROM held h LEFT JOIN last_prices l ON l.papel = h.papel AND l.month = h.sold_month),
periods AS (
  SELECT bought, 100 * product(1 + avg(gain)) OVER (ORDER BY bought) AS portfolio FROM gains GROUP BY bought)
SELECT bought, sold, CAST(position AS INT) AS position, papel, usual_yield, price, sold_at, gain, portfolio FROM gains JOIN periods USING (bought)
"""


def monthly_income_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-yielding funds of each month, bought and held for a month.

    Misread prices are corrected first, in hindsight; funds are chosen only by what was known on the day.
    """
    panel = fund_panel(spark.read.parquet(table_path(data_dir, "fund_snapshots")))
    prices = ("cotacao",)
    priced = misreads.correct_misreads(misreads.find_misreads(panel, prices), prices)
    return strategies.income_portfolio(stored(priced.select("papel", "dt", "cotacao", "dividend_yield", "liquidez"), "priced-panel"))


def stock_gains_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains of cheap and dear stocks in the month after, by figures from listing pages stored before each day."""
    listings = clean.clean_stocks(extract.stock_listing(read_pages(spark, data_dir), keep=("page_id", "fetched_at")), fail=False)
    adjusted = bars.adjusted_bars(bars.pick_current(read_price_bars(spark, data_dir)))
    figures = (*strategies.PRICE_MULTIPLES, *strategies.RETURNS)
    return strategies.gains_by_value(bars.figures_at_bars(adjusted, listings, figures))
