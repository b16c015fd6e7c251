"""Jobs over downloaded daily price bars: current bars, the 3-bar moving
average and the refined bar table declared in the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import bars, clean, extract
from marketpanel.plans.pages import read_pages
from marketpanel.schemas import STOCK_LISTING_COLUMNS
from marketpanel.session import run_dir, shared_dir, table_path
from marketpanel.sources import catalog

SOURCE = "price_bars"


def read_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, SOURCE))


_PICK = """
  FROM (SELECT DISTINCT ticker, date, open, high, low, close, volume, fetched_at FROM price_bars) d
"""

CURRENT_PRICE_BARS_SQL = f"""
SELECT ticker, date, open, high, low, close, volume, fetched_at, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY ticker, date) AS versions,
         row_number() OVER (PARTITION BY ticker, date
                            ORDER BY fetched_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  {_PICK}) r
WHERE rn = 1
"""


def current_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current bar per ticker and day, with its number of versions."""
    return bars.current_bars(read_price_bars(spark, data_dir))


PRICE_BAR_MOVING_AVERAGE_SQL = f"""
SELECT ticker, date, close,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS media_movel_3_dias
FROM ({CURRENT_PRICE_BARS_SQL}) c
"""


def price_bar_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-bar moving average of each ticker's close over its current bars."""
    cur = bars.pick_current(read_price_bars(spark, data_dir))
    return bars.moving_average_bars(cur).select("ticker", "date", "close", "media_movel_3_dias")


# Columns of the refined bar table as declared in the catalog.
REFINED_BARS_DDL = (
    "ticker STRING, date DATE, close DOUBLE, high DOUBLE, low DOUBLE, open DOUBLE, "
    "volume BIGINT, media_movel_3_dias DOUBLE, data_processamento TIMESTAMP"
)


def refine_bars(
    raw: DataFrame, path: str, table: str, processed_at: dt.datetime | None = None
) -> DataFrame:
    """Write the refined bars as Parquet at ``path`` (a rerun replaces the
    files), declare ``table`` over them if it is missing, and read it back
    through the catalog."""
    spark = raw.sparkSession
    at = processed_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    refined = bars.refined_bars(raw, at)
    refined.write.mode("overwrite").parquet(path)
    catalog.register_external(spark, table, REFINED_BARS_DDL, path)
    return catalog.read_table(spark, table)


def _run_table(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    database = "marketpanel_" + base.rsplit("-", 1)[-1]
    catalog.ensure_database(spark, database, f"{shared_dir(spark)}/warehouse/{database}.db")
    return base, database


def refine_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refined daily bar table: current bars, 3-bar moving average and the
    run's processing instant, declared in the catalog."""
    base, database = _run_table(spark, "refined-bars")
    return refine_bars(read_price_bars(spark, data_dir), f"{base}/files", f"{database}.refined_price_bars")


def register_price_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refined bars read through an external table declared over their
    files; declaring it a second time changes nothing."""
    base, database = _run_table(spark, "bar-table")
    table = f"{database}.refined_price_bars"
    first = refine_bars(read_price_bars(spark, data_dir), f"{base}/files", table)
    catalog.register_external(spark, table, REFINED_BARS_DDL, f"{base}/files")
    return first


PRICE_BAR_RETURNS_SQL = f"""
SELECT ticker, date, close, previous_close,
       CASE WHEN previous_close <> 0 THEN close / previous_close - 1 END AS close_return
FROM (SELECT ticker, date, close,
             lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous_close
      FROM ({CURRENT_PRICE_BARS_SQL}) c) r
"""


def price_bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close returns over each ticker's current daily bars."""
    cur = bars.pick_current(read_price_bars(spark, data_dir))
    return bars.close_returns(cur)


MONTHLY_PRICE_BARS_SQL = f"""
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month,
       arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM ({CURRENT_PRICE_BARS_SQL}) c
GROUP BY ALL
"""


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per ticker and month over the current daily bars."""
    return bars.monthly_bars(bars.pick_current(read_price_bars(spark, data_dir)))


_SPLIT = " ".join(
    f"WHEN previous / start BETWEEN {n} * 0.9 AND {n} * 1.1 THEN {n} WHEN start / previous BETWEEN {n} * 0.9 AND {n} * 1.1 THEN 1.0 / {n}"
    for n in (2, 3, 4, 5, 10, 20, 50, 100)
)
ADJUSTED_PRICE_BARS_SQL = f"""
WITH priced AS (
  SELECT *, coalesce(CASE WHEN open > 0 THEN open END, CASE WHEN close > 0 THEN close END) AS start,
         coalesce(CASE WHEN close > 0 THEN close END, CASE WHEN open > 0 THEN open END) AS finish
  FROM ({CURRENT_PRICE_BARS_SQL}) c),
compared AS (
  SELECT *, last_value(finish IGNORE NULLS) OVER (
    PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM priced),
split AS (SELECT *, CAST(CASE {_SPLIT} ELSE 1 END AS DOUBLE) AS split FROM compared),
factors AS (
  SELECT *, 1 / coalesce(product(split) OVER (
    PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
  FROM split)
SELECT ticker, date, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
       volume / factor AS volume, split, factor
FROM factors
"""


def adjusted_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily bars adjusted for the share splits and groupings after them."""
    return bars.adjusted_bars(bars.pick_current(read_price_bars(spark, data_dir)))


def stock_valuation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current daily bar with the stock figures of the latest listing page stored before its day."""
    listings = clean.clean_stocks(extract.stock_listing(read_pages(spark, data_dir), keep=("page_id", "fetched_at")), fail=False)
    return bars.figures_at_bars(bars.pick_current(read_price_bars(spark, data_dir)), listings, STOCK_LISTING_COLUMNS[1:])
