"""Refined fund tables and reports over the landed snapshot history.

Every job here reads ``fund_snapshots`` whole. The kept rows are those with a
ticker, a sector and a valid ``YYYY-MM-DD`` day; nothing is trimmed,
case-folded or de-duplicated. Constants ending in ``_SQL`` state the same
results in plain SQL over the source table and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketpanel.operators import conform, profile, quality, summarize, timeseries
from marketpanel.schemas import DETAIL_RENAMES, SNAPSHOT_COLUMNS
from marketpanel.session import run_dir, table_path

SOURCE = "fund_snapshots"


def read_fund_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, SOURCE))


def kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.kept_snapshots(read_fund_snapshots(spark, data_dir))


# --- typing and key filter -----------------------------------------------------

TYPED_ROWS_SQL = """
SELECT papel, segmento, cotacao, ffo_yield, dividend_yield, pvp, valor_de_mercado,
       liquidez, qtd_de_imoveis, preco_m2, aluguel_m2, cap_rate, vacancia_media,
       CASE WHEN regexp_full_match(data_ingestao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(data_ingestao AS DATE) END AS data_ingestao,
       CASE WHEN regexp_full_match(timestamp_ingestao,
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(timestamp_ingestao AS TIMESTAMP) END AS timestamp_ingestao,
       fonte,
       CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(dt AS DATE) END AS dt
FROM fund_snapshots
"""

KEPT_ROWS_SQL = f"""
SELECT * FROM ({TYPED_ROWS_SQL}) typed
WHERE papel IS NOT NULL AND segmento IS NOT NULL AND dt IS NOT NULL
"""


def conform_snapshot_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its final types; unparseable text becomes NULL."""
    return conform.conform_types(read_fund_snapshots(spark, data_dir))


def require_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with a ticker, a sector and a valid day."""
    return kept_rows(spark, data_dir)


REJECTED_ROWS_SQL = """
SELECT papel, segmento, cotacao, ffo_yield, dividend_yield, pvp, valor_de_mercado,
       liquidez, qtd_de_imoveis, preco_m2, aluguel_m2, cap_rate, vacancia_media,
       data_ingestao, timestamp_ingestao, fonte, dt,
       concat_ws(',',
         CASE WHEN papel IS NULL THEN 'papel' END,
         CASE WHEN segmento IS NULL THEN 'segmento' END,
         CASE WHEN NOT coalesce(regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND TRY_CAST(dt AS DATE) IS NOT NULL, false)
              THEN 'dt' END) AS missing_keys
FROM fund_snapshots
WHERE papel IS NULL OR segmento IS NULL
   OR NOT coalesce(regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND TRY_CAST(dt AS DATE) IS NOT NULL, false)
"""


def quarantine_rejected(raw: DataFrame, path: str) -> DataFrame:
    """Write the rows the key filter drops, with the keys they lack, as Parquet
    at ``path``, and return them read back from there."""
    conform.missing_keys(raw).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def rejected_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the key filter drops, quarantined under the shared folder."""
    return quarantine_rejected(read_fund_snapshots(spark, data_dir), run_dir(spark, "quarantine"))


# --- daily tables --------------------------------------------------------------

DAILY_SUMMARY_SQL = f"""
SELECT dt, papel, segmento,
       count(*) AS qtd_registros,
       avg(cotacao) AS cotacao_media,
       sum(valor_de_mercado) AS valor_mercado_total,
       avg(ffo_yield) AS ffo_yield_medio,
       avg(dividend_yield) AS dividend_yield_medio,
       avg(pvp) AS pvp_medio,
       sum(liquidez) AS liquidez_total,
       avg(cap_rate) AS cap_rate_medio,
       max(vacancia_media) AS vacancia_media_max,
       avg(preco_m2) AS preco_m2_medio,
       avg(aluguel_m2) AS aluguel_m2_medio
FROM ({KEPT_ROWS_SQL}) kept
GROUP BY dt, papel, segmento
"""


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, means, sums and maximum per day, fund and sector."""
    return summarize.daily_summary(kept_rows(spark, data_dir))


DAILY_BASE_SQL = f"""
SELECT dt, papel, segmento,
       avg(cotacao) AS cotacao_media_dia,
       sum(valor_de_mercado) AS valor_mercado_total_dia,
       avg(dividend_yield) AS dividend_yield_medio_dia
FROM ({KEPT_ROWS_SQL}) kept
GROUP BY dt, papel, segmento
"""


def daily_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, total market value and mean yield per day, fund and sector."""
    return summarize.daily_base(kept_rows(spark, data_dir))


RENAMED_DETAIL_SQL = f"""
SELECT papel, segmento, cotacao AS preco_cota, ffo_yield, dividend_yield, pvp,
       valor_de_mercado, liquidez AS liquidez_diaria, qtd_de_imoveis, preco_m2,
       aluguel_m2, cap_rate, vacancia_media, data_ingestao, timestamp_ingestao, fonte, dt
FROM ({KEPT_ROWS_SQL}) kept
"""


def renamed_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept typed rows with cotacao as preco_cota and liquidez as liquidez_diaria."""
    return conform.rename_columns(kept_rows(spark, data_dir), DETAIL_RENAMES)


# --- indicators ----------------------------------------------------------------

_ORDERED = "PARTITION BY papel ORDER BY dt, segmento"

TICKER_INDICATORS_SQL = f"""
SELECT dt, papel, segmento, cotacao_media_dia, valor_mercado_total_dia,
       dividend_yield_medio_dia,
       avg(cotacao_media_dia) OVER ({_ORDERED} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS media_movel_7d_cotacao,
       cotacao_media_dia - lag(cotacao_media_dia) OVER ({_ORDERED})
         AS diferenca_vs_dia_anterior,
       max(cotacao_media_dia) OVER (PARTITION BY papel) AS cotacao_max_periodo,
       min(cotacao_media_dia) OVER (PARTITION BY papel) AS cotacao_min_periodo,
       CAST(dt - min(dt) OVER (PARTITION BY papel) AS INTEGER) AS dias_desde_primeiro_registro
FROM ({DAILY_BASE_SQL}) base
"""


def _base(spark, data_dir):
    return summarize.daily_base(kept_rows(spark, data_dir))


def ticker_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund and day: daily means, 7-row moving average, change from the
    previous row, all-time extremes and days since first seen."""
    return timeseries.ticker_indicators(kept_rows(spark, data_dir))


def _one_window(spark, data_dir, name, column):
    return _base(spark, data_dir).select(
        "dt", "papel", "segmento", "cotacao_media_dia", column.alias(name)
    )


def _indicator_sql(column: str) -> str:
    return f"""
SELECT dt, papel, segmento, cotacao_media_dia, {column}
FROM ({TICKER_INDICATORS_SQL}) indicators
"""


MOVING_AVERAGE_7_SQL = _indicator_sql("media_movel_7d_cotacao")
CHANGE_FROM_PREVIOUS_SQL = _indicator_sql("diferenca_vs_dia_anterior")
PERIOD_MAX_SQL = _indicator_sql("cotacao_max_periodo")
PERIOD_MIN_SQL = _indicator_sql("cotacao_min_periodo")
DAYS_SINCE_FIRST_SQL = _indicator_sql("dias_desde_primeiro_registro")


def moving_average_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving average of each fund's daily mean price."""
    return _one_window(spark, data_dir, "media_movel_7d_cotacao", timeseries.moving_average_col())


def change_from_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the daily mean price from the previous observation."""
    return _one_window(
        spark, data_dir, "diferenca_vs_dia_anterior", timeseries.change_from_previous_col()
    )


def period_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time highest daily mean price on every row of the fund."""
    return _one_window(spark, data_dir, "cotacao_max_periodo", timeseries.period_max_col())


def period_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time lowest daily mean price on every row of the fund."""
    return _one_window(spark, data_dir, "cotacao_min_periodo", timeseries.period_min_col())


def days_since_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days since the fund's first kept day."""
    return _one_window(
        spark, data_dir, "dias_desde_primeiro_registro", timeseries.days_since_first_col()
    )


# --- reading the refined tables ------------------------------------------------

LATEST_ROWS = 20

LATEST_SUMMARY_SQL = f"""
SELECT * FROM ({DAILY_SUMMARY_SQL}) s ORDER BY dt DESC, papel, segmento LIMIT {LATEST_ROWS}
"""
LATEST_INDICATORS_SQL = f"""
SELECT * FROM ({TICKER_INDICATORS_SQL}) i ORDER BY dt DESC, papel, segmento LIMIT {LATEST_ROWS}
"""


def latest(df: DataFrame, n: int = LATEST_ROWS) -> DataFrame:
    """The ``n`` newest rows, ties on ``dt`` broken by ticker then sector; a
    top-k that each task computes locally before one small merge."""
    return df.orderBy(F.col("dt").desc(), F.col("papel").asc(), F.col("segmento").asc()).limit(n)


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest daily summary rows."""
    return latest(daily_summary(spark, data_dir))


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 newest indicator rows (indicators over the whole history)."""
    return latest(ticker_indicators(spark, data_dir))


def preview(df: DataFrame, n: int = LATEST_ROWS, order=None) -> DataFrame:
    """Any ``n`` rows, unchanged; the first ``n`` by ``order`` when the
    preview must be repeatable."""
    return (df.orderBy(*order) if order else df).limit(n)


def detail_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 20 rows of the renamed detail table."""
    return preview(renamed_detail(spark, data_dir))


TICKER_LATEST_STATE_SQL = f"""
SELECT papel, dt, segmento, cotacao_media_dia, media_movel_7d_cotacao, diferenca_vs_dia_anterior
FROM ({TICKER_INDICATORS_SQL}) i
QUALIFY row_number() OVER (PARTITION BY papel ORDER BY dt DESC, segmento DESC) = 1
"""


def ticker_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's last indicator row (greatest day, then greatest sector).

    The indicator rows are already hash-partitioned by ticker after the
    windows, so this ``max`` of an ordering struct adds no shuffle.
    """
    ind = ticker_indicators(spark, data_dir)
    last = ind.groupBy("papel").agg(
        F.max(
            F.struct(
                "dt",
                "segmento",
                "cotacao_media_dia",
                "media_movel_7d_cotacao",
                "diferenca_vs_dia_anterior",
            )
        ).alias("last")
    )
    return last.select(
        "papel",
        "last.dt",
        "last.segmento",
        "last.cotacao_media_dia",
        "last.media_movel_7d_cotacao",
        "last.diferenca_vs_dia_anterior",
    )


RANGE_FROM = "2020-02-01"
RANGE_TO = "2020-02-15"


def summary_between(kept: DataFrame, start: str, end: str) -> DataFrame:
    """Daily summary rows of the days ``start..end`` (both included).

    Days outside the range cannot change these rows, so the range is applied
    before the aggregation; it is also stated on the raw text day, which the
    Parquet scan can use to skip row groups (a valid ``YYYY-MM-DD`` text sorts
    like its date).
    """
    rows = kept.filter(F.col("dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return summarize.daily_summary(rows)


SUMMARY_FOR_DATE_RANGE_SQL = f"""
SELECT * FROM ({DAILY_SUMMARY_SQL}) s WHERE dt BETWEEN DATE '{RANGE_FROM}' AND DATE '{RANGE_TO}'
"""


def summary_for_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary rows for 2020-02-01..2020-02-15."""
    raw = read_fund_snapshots(spark, data_dir).filter(
        F.col("dt").between(RANGE_FROM, RANGE_TO)
    )
    return summary_between(conform.kept_snapshots(raw), RANGE_FROM, RANGE_TO)


INDICATORS_FOR_DATE_RANGE_SQL = f"""
SELECT * FROM ({TICKER_INDICATORS_SQL}) i WHERE dt BETWEEN DATE '{RANGE_FROM}' AND DATE '{RANGE_TO}'
"""


def indicators_for_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows for 2020-02-01..2020-02-15, windows over the whole
    history (the range is applied after the windows)."""
    ind = ticker_indicators(spark, data_dir)
    return ind.filter(F.col("dt").between(F.lit(RANGE_FROM).cast("date"), F.lit(RANGE_TO).cast("date")))


BUSIEST_FUND = "ZQVK11"

FUND_HISTORY_SQL = f"""
SELECT * FROM ({TICKER_INDICATORS_SQL}) i WHERE papel = '{BUSIEST_FUND}' ORDER BY dt, segmento
"""


def history_of(kept: DataFrame, papel: str) -> DataFrame:
    """The indicator history of one fund. The ticker filter is on the window's
    partition key, so Catalyst moves it below the windows and the aggregation,
    down to the Parquet scan."""
    ind = timeseries.ticker_indicators(kept)
    return ind.filter(F.col("papel") == papel).orderBy("dt", "segmento")


def fund_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete indicator history of the busiest fund."""
    return history_of(kept_rows(spark, data_dir), BUSIEST_FUND)


# --- quality reports -----------------------------------------------------------

DUPLICATE_SNAPSHOT_ROWS_SQL = f"""
SELECT {", ".join(SNAPSHOT_COLUMNS)}, count(*) AS copies
FROM fund_snapshots
GROUP BY ALL
HAVING count(*) > 1
"""


def duplicate_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole raw rows landed more than once, with their number of copies."""
    return quality.duplicate_rows(read_fund_snapshots(spark, data_dir))


LATE_LANDINGS_SQL = """
WITH t AS (
  SELECT papel,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(dt AS DATE) END AS dt,
         CASE WHEN regexp_full_match(data_ingestao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(data_ingestao AS DATE) END AS ingested
  FROM fund_snapshots)
SELECT dt, count(*) AS late_rows, count(DISTINCT papel) AS funds,
       CAST(max(ingested - dt) AS INTEGER) AS max_lag_days
FROM t WHERE ingested > dt
GROUP BY dt
"""


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, rows ingested on a later day than the day they belong to."""
    return quality.late_landings(read_fund_snapshots(spark, data_dir))


DAILY_COVERAGE_SQL = f"""
SELECT CAST(dt AS DATE) AS dt, count(*) AS rows, count(DISTINCT papel) AS funds,
       count(DISTINCT segmento) AS sectors,
       count(*) - count(DISTINCT ({", ".join(SNAPSHOT_COLUMNS)})) AS repeated_rows
FROM fund_snapshots
WHERE papel IS NOT NULL AND segmento IS NOT NULL
  AND regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(dt AS DATE) IS NOT NULL
GROUP BY 1
"""


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept day: rows, distinct funds and sectors, repeated rows."""
    return quality.daily_coverage(read_fund_snapshots(spark, data_dir))


MULTI_SECTOR_DAYS_SQL = f"""
SELECT dt, papel, count(DISTINCT segmento) AS sectors,
       list_sort(list(DISTINCT segmento)) AS segmentos
FROM ({KEPT_ROWS_SQL}) kept
GROUP BY dt, papel
HAVING count(DISTINCT segmento) > 1
"""


def multi_sector_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund-days filed under more than one sector."""
    return quality.multi_sector_days(kept_rows(spark, data_dir))


OBSERVATION_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT papel, dt FROM ({KEPT_ROWS_SQL}) kept),
nxt AS (SELECT papel, dt AS gap_start, lead(dt) OVER (PARTITION BY papel ORDER BY dt) AS gap_end
        FROM days)
SELECT papel, gap_start, gap_end, CAST(gap_end - gap_start - 1 AS INTEGER) AS missing_days
FROM nxt WHERE gap_end - gap_start > 1
"""


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's gaps between consecutive observed days."""
    return timeseries.observation_gaps(kept_rows(spark, data_dir))


def approx_distinct_funds_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept day: exact rows and a sketch estimate of distinct funds."""
    return profile.approx_distinct_per_day(kept_rows(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: exact non-null count and estimated distinct values."""
    return profile.approx_column_profile(read_fund_snapshots(spark, data_dir))


SECTOR_DAILY_SUMMARY_SQL = f"""
SELECT dt, segmento, count(*) AS rows, count(DISTINCT papel) AS funds,
       avg(cotacao) AS cotacao_media, sum(valor_de_mercado) AS valor_mercado_total,
       avg(dividend_yield) AS dividend_yield_medio
FROM ({KEPT_ROWS_SQL}) kept
GROUP BY dt, segmento
"""


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and sector (as spelled): rows, funds, mean price, total market
    value and mean dividend yield."""
    return summarize.sector_summary(kept_rows(spark, data_dir))


FUND_VS_SECTOR_SQL = f"""
SELECT dt, papel, segmento, cotacao_media_dia, mean AS cotacao_media_segmento,
       CASE WHEN mean <> 0 THEN cotacao_media_dia / mean END AS relacao_vs_segmento,
       CASE WHEN cotacao_media_dia IS NOT NULL THEN CAST(place AS INT) END AS posicao_no_segmento
FROM (SELECT *, avg(cotacao_media_dia) OVER (PARTITION BY dt, segmento) AS mean,
             rank() OVER (PARTITION BY dt, segmento ORDER BY cotacao_media_dia DESC NULLS LAST) AS place
      FROM ({DAILY_BASE_SQL}) base) ranked
"""


def fund_vs_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's daily mean price against its sector's."""
    return timeseries.against_sector(daily_base(spark, data_dir))


FUND_PERFORMANCE_SQL = f"""
WITH days AS (SELECT papel, dt, avg(cotacao) AS price FROM ({KEPT_ROWS_SQL}) kept GROUP BY papel, dt HAVING avg(cotacao) > 0),
     falls AS (SELECT *, price / max(price) OVER (PARTITION BY papel ORDER BY dt) - 1 AS fall FROM days)
SELECT papel, min(dt) AS first_day, max(dt) AS last_day, count(*) AS days,
       arg_min(price, dt) AS first_price, arg_max(price, dt) AS last_price,
       arg_max(price, dt) / arg_min(price, dt) - 1 AS total_return, min(fall) AS max_drawdown,
       CASE WHEN min(fall) < 0 THEN min({{'fall': fall, 'dt': dt}}).dt END AS low_day
FROM falls GROUP BY papel
"""


def fund_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fund, its return over the whole history and its deepest fall."""
    return timeseries.price_performance(kept_rows(spark, data_dir))
