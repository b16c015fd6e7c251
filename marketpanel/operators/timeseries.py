"""Per-ticker time-series indicators over the daily base.

All windows share one partitioning key (the ticker) and one order, so Spark
plans a single shuffle and a single sort for all of them. Windows run after the
daily aggregation, when a ticker has about one row per day: a ticker polled
all day by a second feed has no more window rows than any other.

The order is ``(dt, segmento)``: a ticker filed under two sectors on one day
has two rows, and the sector breaks the tie deterministically. Frames count
rows, not days, because the history is not filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketpanel.operators.summarize import daily_base

KEY = "papel"
ORDER = ("dt", "segmento")
VALUE = "cotacao_media_dia"


def _ordered(key, order):
    return Window.partitionBy(key).orderBy(*order)


def _whole(key):
    return Window.partitionBy(key)


def moving_average_col(
    value: str = VALUE, key: str = KEY, order=ORDER, n: int = 7
) -> Column:
    """Mean of the non-null values over this row and up to ``n - 1`` rows
    before it; a null takes a slot, and the first rows use a shorter frame."""
    return F.avg(value).over(_ordered(key, order).rowsBetween(-(n - 1), 0))


def change_from_previous_col(value: str = VALUE, key: str = KEY, order=ORDER) -> Column:
    """This row's value minus the previous row's, however old; NULL on the first
    row or when either value is NULL."""
    return F.col(value) - F.lag(value, 1).over(_ordered(key, order))


def period_max_col(value: str = VALUE, key: str = KEY) -> Column:
    """All-time highest value of the key, later rows included."""
    return F.max(value).over(_whole(key))


def period_min_col(value: str = VALUE, key: str = KEY) -> Column:
    """All-time lowest value of the key, later rows included."""
    return F.min(value).over(_whole(key))


def days_since_first_col(date: str = "dt", key: str = KEY) -> Column:
    """Calendar days from the key's earliest date; 0 on the first day."""
    return F.datediff(F.col(date), F.min(date).over(_whole(key))).cast("int")


def moving_average(df, key=KEY, order=ORDER, value=VALUE, n=7, name="media_movel_7d_cotacao"):
    return df.withColumn(name, moving_average_col(value, key, order, n))


def change_from_previous(df, key=KEY, order=ORDER, value=VALUE, name="diferenca_vs_dia_anterior"):
    return df.withColumn(name, change_from_previous_col(value, key, order))


def period_max(df, key=KEY, value=VALUE, name="cotacao_max_periodo"):
    return df.withColumn(name, period_max_col(value, key))


def period_min(df, key=KEY, value=VALUE, name="cotacao_min_periodo"):
    return df.withColumn(name, period_min_col(value, key))


def days_since_first(df, key=KEY, date="dt", name="dias_desde_primeiro_registro"):
    return df.withColumn(name, days_since_first_col(date, key))


INDICATOR_COLUMNS = (
    "dt",
    "papel",
    "segmento",
    "cotacao_media_dia",
    "valor_mercado_total_dia",
    "dividend_yield_medio_dia",
    "media_movel_7d_cotacao",
    "diferenca_vs_dia_anterior",
    "cotacao_max_periodo",
    "cotacao_min_periodo",
    "dias_desde_primeiro_registro",
)


def indicators_from_base(base: DataFrame) -> DataFrame:
    """The five window columns over a daily base, in one projection."""
    return base.select(
        "dt",
        "papel",
        "segmento",
        "cotacao_media_dia",
        "valor_mercado_total_dia",
        "dividend_yield_medio_dia",
        moving_average_col().alias("media_movel_7d_cotacao"),
        change_from_previous_col().alias("diferenca_vs_dia_anterior"),
        period_max_col().alias("cotacao_max_periodo"),
        period_min_col().alias("cotacao_min_periodo"),
        days_since_first_col().alias("dias_desde_primeiro_registro"),
    )


def ticker_indicators(kept: DataFrame) -> DataFrame:
    """Kept snapshot rows -> the indicator table: daily base plus moving
    average, change, all-time extremes and days since first seen."""
    return indicators_from_base(daily_base(kept))


def observation_gaps(kept: DataFrame, key: str = KEY, date: str = "dt") -> DataFrame:
    """Per key, each pair of consecutive observed days more than one day apart.

    Days are deduplicated first (a partial aggregate, so a ticker polled all day
    ships one row per day), then one window per key finds the next day.
    """
    days = kept.select(key, date).distinct()
    w = Window.partitionBy(key).orderBy(date)
    nxt = days.select(
        key, F.col(date).alias("gap_start"), F.lead(date).over(w).alias("gap_end")
    )
    return (
        nxt.withColumn("missing_days", (F.datediff("gap_end", "gap_start") - 1).cast("int"))
        .filter(F.col("missing_days") > 0)
        .select(key, "gap_start", "gap_end", "missing_days")
    )


def against_sector(base: DataFrame) -> DataFrame:
    """Daily base rows with their sector's mean price that day, the price relative
    to it, and the position by price within the sector (equal prices share one)."""
    sector = Window.partitionBy("dt", "segmento")
    price, mean = F.col("cotacao_media_dia"), F.col("cotacao_media_segmento")
    place = F.rank().over(sector.orderBy(price.desc_nulls_last())).cast("int")
    return (
        base.select("dt", "papel", "segmento", "cotacao_media_dia")
        .withColumn("cotacao_media_segmento", F.avg("cotacao_media_dia").over(sector))
        .withColumn("relacao_vs_segmento", F.when(mean != 0, price / mean))
        .withColumn("posicao_no_segmento", F.when(price.isNotNull(), place))
    )


def price_performance(kept: DataFrame, key: str = KEY) -> DataFrame:
    """Per key, the return from its first to its last day and its deepest fall
    below an earlier high. Days without a positive mean price are left out."""
    days = kept.groupBy(key, "dt").agg(F.avg("cotacao").alias("price")).filter("price > 0")
    so_far = Window.partitionBy(key).orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    fallen = days.withColumn("fall", F.col("price") / F.max("price").over(so_far) - 1)
    per_key = fallen.groupBy(key).agg(
        F.min("dt").alias("first_day"),
        F.max("dt").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.min_by("price", "dt").alias("first_price"),
        F.max_by("price", "dt").alias("last_price"),
        F.min(F.struct("fall", "dt")).alias("low"),
    )
    return per_key.select(
        key, "first_day", "last_day", "days", "first_price", "last_price",
        (F.col("last_price") / F.col("first_price") - 1).alias("total_return"),
        F.col("low.fall").alias("max_drawdown"),
        F.when(F.col("low.fall") < 0, F.col("low.dt")).alias("low_day"),
    )
