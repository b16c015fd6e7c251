"""Studies over the fund panel: misread values, sectors over time, renamed
tickers, funds that move alike and the drift of measures.

Each job reads the raw snapshots of a data folder; the SQL beside it states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import alike, conform, distributions, misreads, renames, sectors
from marketpanel.operators.panel import fund_panel
from marketpanel.plans.refine import CLEAN_FUND_PANEL_SQL
from marketpanel.schemas import DETAIL_RENAMES, FUND_MEASURES
from marketpanel.session import run_dir, shared_dir, stored, table_path
from marketpanel.sources import catalog


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "fund_snapshots"))


def _stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fund panel, written once for jobs that read it several times."""
    return stored(fund_panel(_snapshots(spark, data_dir)), "fund-panel")


_AROUND = "(PARTITION BY papel, measure ORDER BY dt ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW)"
MISREAD_VALUES_SQL = f"""
WITH long AS (
  FROM ({CLEAN_FUND_PANEL_SQL}) p
  UNPIVOT INCLUDE NULLS (value FOR measure IN (cotacao, dividend_yield, pvp, valor_de_mercado))),
judged AS (
  SELECT papel, dt, measure, value,
         median(CASE WHEN value > 0 THEN value END) OVER {_AROUND} AS reference,
         count(CASE WHEN value > 0 THEN value END) OVER {_AROUND} AS n
  FROM long)
SELECT papel, dt, measure, value, reference, shift, value / pow(10, shift) AS corrected
FROM judged, (SELECT unnest([-3, -2, -1, 1, 2, 3]) AS shift) s
WHERE n >= 5 AND value > 0 AND value / pow(10, shift) BETWEEN reference / 2 AND reference * 2
"""


def repair_misread_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the fund panel misread by a power of ten, from the corrected panel, which is published by day."""
    base = run_dir(spark, "repaired-panel")
    database = "marketpanel_" + base.rsplit("-", 1)[-1]
    catalog.ensure_database(spark, database, f"{shared_dir(spark)}/warehouse/{database}.db")
    repaired = misreads.correct_misreads(misreads.find_misreads(fund_panel(_snapshots(spark, data_dir))))
    name = catalog.publish_table(repaired, database, "fund_panel", f"{base}/fund_panel", ("dt",), replace="table")
    return misreads.misread_values(catalog.read_table(spark, name))


FUND_SECTOR_PERIODS_SQL = f"""
WITH near AS (
  SELECT papel, dt, segmento, [lag(segmento, 2) OVER w, lag(segmento) OVER w, lead(segmento) OVER w, lead(segmento, 2) OVER w] AS around
  FROM ({CLEAN_FUND_PANEL_SQL}) p WHERE segmento IS NOT NULL
  WINDOW w AS (PARTITION BY papel ORDER BY dt)),
smooth AS (
  SELECT papel, dt, CASE WHEN len(list_distinct(around)) = 1 AND list_count(around) = 4 THEN around[1] ELSE segmento END AS segmento
  FROM near),
marked AS (
  SELECT *, segmento IS DISTINCT FROM lag(segmento) OVER (PARTITION BY papel ORDER BY dt) AS begins FROM smooth),
runs AS (SELECT *, sum(begins::INT) OVER (PARTITION BY papel ORDER BY dt) AS run FROM marked)
SELECT papel, any_value(segmento) AS segmento, min(dt) AS valid_from,
       CAST(lead(min(dt)) OVER (PARTITION BY papel ORDER BY run) - 1 AS DATE) AS valid_to, count(*) AS observed_days
FROM runs GROUP BY papel, run
"""


def fund_sector_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's sectors as periods without gaps or overlaps."""
    return sectors.sector_periods(fund_panel(_snapshots(spark, data_dir)))


SECTOR_PRICE_INDEX_SQL = f"""
WITH periods AS ({FUND_SECTOR_PERIODS_SQL}),
priced AS (
  SELECT p.papel, p.dt, s.segmento, p.cotacao, p.valor_de_mercado
  FROM ({CLEAN_FUND_PANEL_SQL}) p
  JOIN periods s ON s.papel = p.papel AND p.dt >= s.valid_from AND (s.valid_to IS NULL OR p.dt <= s.valid_to)
  WHERE p.cotacao > 0 AND p.valor_de_mercado > 0),
moved AS (
  SELECT *, lag(segmento) OVER w = segmento AS stayed, lag(valor_de_mercado) OVER w AS weight, cotacao / lag(cotacao) OVER w - 1 AS change
  FROM priced WINDOW w AS (PARTITION BY papel ORDER BY dt)),
days AS (
  SELECT dt, segmento, count(*) FILTER (WHERE stayed) AS fundos,
         coalesce(sum(weight * change) FILTER (WHERE stayed) / sum(weight) FILTER (WHERE stayed), 0) AS retorno
  FROM moved GROUP BY dt, segmento)
SELECT *, 100 * product(1 + retorno) OVER (PARTITION BY segmento ORDER BY dt) AS indice FROM days
"""


def sector_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's price index, unmoved by funds that enter or leave."""
    panel = _stored_panel(spark, data_dir)
    return sectors.sector_price_index(panel, sectors.sector_periods(panel))


RENAMED_TICKERS_SQL = f"""
WITH RECURSIVE spans AS MATERIALIZED (
  SELECT papel, min(dt) AS first_day, max(dt) AS last_day,
         arg_min(segmento, dt) FILTER (WHERE segmento IS NOT NULL) AS s0, arg_max(segmento, dt) FILTER (WHERE segmento IS NOT NULL) AS s1,
         arg_min(cotacao, dt) FILTER (WHERE cotacao IS NOT NULL) AS c0, arg_max(cotacao, dt) FILTER (WHERE cotacao IS NOT NULL) AS c1,
         arg_min(valor_de_mercado, dt) FILTER (WHERE valor_de_mercado IS NOT NULL) AS v0,
         arg_max(valor_de_mercado, dt) FILTER (WHERE valor_de_mercado IS NOT NULL) AS v1
  FROM ({CLEAN_FUND_PANEL_SQL}) p GROUP BY papel),
near AS MATERIALIZED (
  SELECT a.papel AS old_papel, b.papel AS new_papel, a.last_day, b.first_day
  FROM spans a JOIN spans b ON a.s1 = b.s0 AND b.first_day - a.last_day BETWEEN 1 AND 10
  WHERE abs(b.c0 - a.c1) <= 0.1 * abs(a.c1) AND abs(b.v0 - a.v1) <= 0.1 * abs(a.v1)),
pairs AS MATERIALIZED (
  SELECT * FROM near
  QUALIFY count(*) OVER (PARTITION BY old_papel) = 1 AND count(*) OVER (PARTITION BY new_papel) = 1),
chain AS (
  SELECT old_papel, new_papel, last_day, first_day, new_papel AS reached FROM pairs
  UNION ALL
  SELECT c.old_papel, c.new_papel, c.last_day, c.first_day, p.new_papel FROM chain c JOIN pairs p ON p.old_papel = c.reached)
SELECT old_papel, new_papel, last_day, first_day, reached AS current_papel
FROM chain WHERE reached NOT IN (SELECT old_papel FROM pairs)
"""


def renamed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tickers under which one fund was listed before and after a rename."""
    return renames.renamed_tickers(fund_panel(_snapshots(spark, data_dir)))


FUNDS_MOVING_ALIKE_SQL = f"""
WITH panel AS MATERIALIZED ({CLEAN_FUND_PANEL_SQL}),
days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS day FROM (SELECT DISTINCT dt FROM panel) d),
priced AS (SELECT papel, day, cotacao FROM panel JOIN days USING (dt) WHERE cotacao > 0),
returns AS MATERIALIZED (
  SELECT b.papel, b.day, b.cotacao / a.cotacao - 1 AS r FROM priced a JOIN priced b ON a.papel = b.papel AND b.day = a.day + 1),
pairs AS (
  SELECT a.papel, b.papel AS other_papel, corr(a.r, b.r) AS correlation, count(*) AS days
  FROM returns a JOIN returns b ON a.day = b.day AND a.papel <> b.papel
  GROUP BY a.papel, b.papel
  HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT papel, CAST(row_number() OVER (PARTITION BY papel ORDER BY round(correlation, 9) DESC, other_papel) AS INT) AS position,
       other_papel, correlation, days
FROM pairs QUALIFY position <= 10
"""


def funds_moving_alike(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fund the ten others whose daily returns are most correlated with its own."""
    return alike.funds_moving_alike(fund_panel(_snapshots(spark, data_dir)))


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each measure's distribution moved from month to month, from one stored summary per day and measure."""
    detail = conform.rename_columns(conform.kept_snapshots(_snapshots(spark, data_dir)), DETAIL_RENAMES)
    measures = [DETAIL_RENAMES.get(c, c) for c in FUND_MEASURES]
    return distributions.monthly_drift(stored(distributions.day_summaries(detail, measures), "day-summaries"))
