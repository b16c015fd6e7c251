"""Investment rules tried on the past: what they would have bought with what was known, and what that became."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketpanel.operators.misreads import median

# Figures that a study ranks stocks by. Prices relative to something are turned over, so that more is always better value.
PRICE_MULTIPLES = ("pl", "pvp", "evebit")
RETURNS = ("dy", "roic")


def _usual(recent: str, least_values: int) -> Column:
    """The median of an array's values above 0, or null if there are too few."""
    values = F.filter(recent, lambda x: x > 0)
    return F.when(F.size(values) >= least_values, median(values))


def income_portfolio(
    panel: DataFrame, funds: int = 10, least_traded: float = 100_000.0, rows_back: int = 20, least_values: int = 5
) -> DataFrame:
    """What a portfolio of the ``funds`` highest-yielding funds, chosen anew each month, would have held and gained.

    Funds are bought on the last snapshot day of a month and sold on that of the next month with snapshots. A fund can be
    bought if it has a price above 0 that day and usually trades ``least_traded`` or more a day. Its usual yield and
    trade are medians of the values above 0 among its last ``rows_back`` rows up to that day, at least ``least_values``; the
    greatest yields win, ties go to the first ticker. A fund is sold at its last price above 0 in the month of the sale;
    one that is no longer listed then counts as sold at the price it was bought at.

    One row per fund held: ``bought``, ``sold``, ``position`` by yield, ``papel``, ``usual_yield``, ``price``, ``sold_at``,
    ``gain`` and ``portfolio``, the value after the sale of 100 put in at the start, in equal parts each month.
    """
    rows = panel.select("papel", "dt", F.trunc("dt", "month").alias("month"), F.col("cotacao").alias("price"), "dividend_yield", "liquidez")
    # One row per month, so its window is small.
    following = Window.orderBy("month")
    months = rows.groupBy("month").agg(F.max("dt").alias("dt"))
    months = months.select("dt", F.lead("dt").over(following).alias("sold"), F.lead("month").over(following).alias("sold_month"))
    back = Window.partitionBy("papel").orderBy("dt").rowsBetween(1 - rows_back, 0)
    recent = {f"recent_{c}": F.collect_list(c).over(back) for c in ("dividend_yield", "liquidez")}
    # Medians are taken on the days of purchase only.
    offered = rows.join(months, "dt", "left").withColumns(recent).where("sold is not null and price > 0").withColumnRenamed("dt", "bought")
    usual = {"usual_yield": _usual("recent_dividend_yield", least_values), "usual_trade": _usual("recent_liquidez", least_values)}
    offered = offered.withColumns(usual).where("usual_yield is not null").where(F.col("usual_trade") >= least_traded)
    best = Window.partitionBy("bought").orderBy(F.desc("usual_yield"), "papel")
    held = offered.withColumn("position", F.row_number().over(best)).where(F.col("position") <= funds)

    last_prices = rows.where("price > 0").groupBy("papel", F.col("month").alias("sold_month")).agg(F.max_by("price", "dt").alias("last_price"))
    held = held.join(last_prices, ["papel", "sold_month"], "left").withColumn("sold_at", F.coalesce("last_price", "price"))
    held = held.withColumn("gain", F.col("sold_at") / F.col("price") - 1)
    parts = F.struct("position", "papel", "usual_yield", "price", "sold_at", "gain")
    periods = held.groupBy("bought", "sold").agg(F.avg("gain").alias("change"), F.array_sort(F.collect_list(parts)).alias("held"))
    so_far = Window.orderBy("bought").rowsBetween(Window.unboundedPreceding, 0)
    periods = periods.withColumn("portfolio", 100 * F.product(1 + F.col("change")).over(so_far))
    return periods.select("bought", "sold", F.inline("held"), "portfolio")


def gains_by_value(valued: DataFrame, multiples=PRICE_MULTIPLES, returns=RETURNS, parts: int = 5) -> DataFrame:
    """Whether stocks that looked cheap did better: the mean gain of each fifth of the stocks in the month after.

    ``valued`` has ``ticker``, ``date``, ``close`` (adjusted for splits) and the figures known on that day. Each month, every
    stock stands at its last bar with a price above 0, and the stocks are dealt into ``parts`` equal parts by each figure, from the
    worst value (1) to the best; ``multiples`` count turned over, so that a loss is worse than any profit, and a multiple of 0 as unknown.
    Ties are dealt by ticker. A stock's gain runs to its last price of the next month; stocks without one are dealt but have no gain.

    One row per ``month``, ``figure`` and ``part`` with any gain: ``stocks`` (with a gain) and their mean ``gain``.
    """
    figures = (*multiples, *returns)
    last = F.max_by(F.struct("close", *figures), "date").alias("last")
    monthly = valued.where("close > 0").groupBy("ticker", F.trunc("date", "month").alias("month")).agg(last)
    by_month = Window.partitionBy("ticker").orderBy("month")
    adjoins = F.lead("month").over(by_month) == F.add_months("month", 1)
    monthly = monthly.withColumn("gain", F.when(adjoins, F.lead("last.close").over(by_month) / F.col("last.close") - 1))

    def value(figure: str) -> Column:
        known = F.col(f"last.{figure}")
        return F.when(known != 0, 1 / known) if figure in multiples else known

    entries = F.array(*(F.struct(F.lit(c).alias("figure"), value(c).alias("value")) for c in figures))
    ranked = monthly.select("ticker", "month", "gain", F.inline(entries)).where("value is not null")
    part = F.ntile(parts).over(Window.partitionBy("month", "figure").orderBy("value", "ticker"))
    groups = ranked.withColumn("part", part).where("gain is not null").groupBy("month", "figure", "part")
    return groups.agg(F.count("*").alias("stocks"), F.avg("gain").alias("gain"))
