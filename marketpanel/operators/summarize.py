"""Per-day aggregates of kept snapshot rows.

Aggregations are declared with ``groupBy().agg()`` so Spark runs a partial
(map-side) aggregate before the shuffle: a fund polled all day collapses to one
partial row per task and day before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SUMMARY_KEYS = ("dt", "papel", "segmento")

# Output column -> (aggregate, input column) of the daily summary.
SUMMARY_AGGREGATES = (
    ("qtd_registros", "count", "*"),
    ("cotacao_media", "avg", "cotacao"),
    ("valor_mercado_total", "sum", "valor_de_mercado"),
    ("ffo_yield_medio", "avg", "ffo_yield"),
    ("dividend_yield_medio", "avg", "dividend_yield"),
    ("pvp_medio", "avg", "pvp"),
    ("liquidez_total", "sum", "liquidez"),
    ("cap_rate_medio", "avg", "cap_rate"),
    ("vacancia_media_max", "max", "vacancia_media"),
    ("preco_m2_medio", "avg", "preco_m2"),
    ("aluguel_m2_medio", "avg", "aluguel_m2"),
)

# The three daily values the indicator windows run over.
BASE_AGGREGATES = (
    ("cotacao_media_dia", "avg", "cotacao"),
    ("valor_mercado_total_dia", "sum", "valor_de_mercado"),
    ("dividend_yield_medio_dia", "avg", "dividend_yield"),
)

# How the base columns are read off an already built daily summary.
BASE_FROM_SUMMARY = {
    "cotacao_media_dia": "cotacao_media",
    "valor_mercado_total_dia": "valor_mercado_total",
    "dividend_yield_medio_dia": "dividend_yield_medio",
}


def _agg(fn: str, col: str):
    if fn == "count":
        return F.count(F.lit(1) if col == "*" else F.col(col))
    return getattr(F, fn)(F.col(col))


def aggregate(df: DataFrame, keys, aggregates) -> DataFrame:
    """Group by ``keys`` and compute ``(name, fn, column)`` aggregates.

    ``count`` of ``*`` counts rows with null measures; the others skip nulls and
    give NULL for an all-null group. Means are unweighted, and repeated rows
    count each time.
    """
    exprs = [_agg(fn, col).alias(name) for name, fn, col in aggregates]
    out = df.groupBy(*keys).agg(*exprs)
    return out.select(*keys, *[name for name, _, _ in aggregates])


def daily_summary(kept: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """Row count, means, sums and maximum of the fund measures per day, fund
    and sector."""
    out = aggregate(kept, keys, SUMMARY_AGGREGATES)
    return out.withColumn("qtd_registros", F.col("qtd_registros").cast("bigint"))


def daily_base(kept: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """Mean price, total market value and mean dividend yield per day, fund and
    sector: the series the indicator windows run over."""
    return aggregate(kept, keys, BASE_AGGREGATES)


def base_from_summary(summary: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """The daily base read off a daily summary, so the raw rows are aggregated
    once when both tables are built."""
    return summary.select(
        *keys, *[F.col(src).alias(dst) for dst, src in BASE_FROM_SUMMARY.items()]
    )


def sector_summary(kept: DataFrame) -> DataFrame:
    """Per day and sector: rows, distinct funds, mean price, total market
    value and mean dividend yield across the sector's kept rows."""
    return kept.groupBy("dt", "segmento").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("papel").alias("funds"),
        F.avg("cotacao").alias("cotacao_media"),
        F.sum("valor_de_mercado").alias("valor_mercado_total"),
        F.avg("dividend_yield").alias("dividend_yield_medio"),
    )
