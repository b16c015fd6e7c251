"""The sectors that funds belonged to over time, and sector price indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def sector_periods(panel: DataFrame) -> DataFrame:
    """Each fund's sectors as periods: ``papel``, ``segmento``, ``valid_from``, ``valid_to`` and ``observed_days``.

    A period is a longest run of the fund's rows with one sector, in order of days; rows without a sector don't
    count. A single row whose two neighbours on either side all have one other sector is taken for
    that sector. A period ends on the day before the next begins; the last one has no end.
    """
    by_day = Window.partitionBy("papel").orderBy("dt")
    around = F.array(*(F.lag("segmento", k).over(by_day) for k in (-2, -1, 1, 2)))
    # An array with a null (too few neighbours) equals no single repeated sector.
    stray = F.size(F.array_distinct("around")) == 1
    rows = panel.where("segmento is not null").select("papel", "dt", "segmento", around.alias("around"))
    rows = rows.withColumn("segmento", F.when(stray & F.get("around", 0).isNotNull(), F.get("around", 0)).otherwise(F.col("segmento")))
    begins = ~F.col("segmento").eqNullSafe(F.lag("segmento").over(by_day))
    runs = rows.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(by_day))
    periods = runs.groupBy("papel", "run").agg(
        F.first("segmento").alias("segmento"), F.min("dt").alias("valid_from"), F.count("*").alias("observed_days")
    )
    ends = F.date_sub(F.lead("valid_from").over(Window.partitionBy("papel").orderBy("run")), 1)
    return periods.select("papel", "segmento", "valid_from", ends.alias("valid_to"), "observed_days")


def in_periods(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows with the sector of the period that their day lies in; rows in none are left out."""
    spans = periods.select("papel", F.col("segmento").alias("sector"), "valid_from", "valid_to")
    lies_in = (F.col("dt") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("dt") <= F.col("valid_to")))
    found = rows.join(spans, "papel").where(lies_in)
    return found.withColumn("segmento", F.col("sector")).select(*rows.columns)


def sector_price_index(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Each sector's price index per day: ``dt``, ``segmento``, ``fundos``, ``retorno`` and ``indice``.

    The day's return is the mean of the funds' price changes since their previous rows, weighted by their market values
    then. Only funds that were in the sector in their previous row count, so one that enters changes nothing that day.
    The index chains the returns from 100. Rows need a price and a market value above 0.
    """
    rows = in_periods(panel.where("cotacao > 0 and valor_de_mercado > 0").select("papel", "dt", "segmento", "cotacao", "valor_de_mercado"), periods)
    by_day = Window.partitionBy("papel").orderBy("dt")
    before = rows.withColumns({f"old_{c}": F.lag(c).over(by_day) for c in ("segmento", "cotacao", "valor_de_mercado")})
    stayed = F.col("segmento") == F.col("old_segmento")
    weight = F.when(stayed, F.col("old_valor_de_mercado"))
    change = F.sum(weight * (F.col("cotacao") / F.col("old_cotacao") - 1)) / F.sum(weight)
    days = before.groupBy("dt", "segmento").agg(F.count_if(stayed).alias("fundos"), F.coalesce(change, F.lit(0.0)).alias("retorno"))
    so_far = Window.partitionBy("segmento").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("indice", 100 * F.product(1 + F.col("retorno")).over(so_far))
