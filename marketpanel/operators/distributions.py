"""How measures are distributed over time, from mergeable summaries of single days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Of 2000 entries each, sketches are exact for that many values and give ranks within about 0.2 % beyond.
SKETCH_SIZE = 2_000
GRID = 500


def day_summaries(rows: DataFrame, measures, day_col: str = "dt") -> DataFrame:
    """One summary per day and measure: ``dt``, ``measure``, ``non_null`` and a quantile ``sketch`` (null without values).

    All sketches of a day grow side by side in one aggregation, so rows aren't repeated per measure.
    """
    totals = [F.struct(F.count(c).alias("non_null"), F.kll_sketch_agg_double(c, SKETCH_SIZE).alias("sketch")).alias(c) for c in measures]
    days = rows.groupBy(F.col(day_col).alias("dt")).agg(*totals)
    entries = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c)["non_null"].alias("non_null"), F.col(c)["sketch"].alias("sketch")) for c in measures))
    return days.select("dt", F.inline(entries))


def merged_summaries(summaries: DataFrame, *period) -> DataFrame:
    """One summary per measure for all the days given, or per measure and ``period`` (columns or expressions of ``dt``)."""
    with_values = summaries.where("non_null > 0")
    return with_values.groupBy(*period, "measure").agg(F.sum("non_null").alias("non_null"), F.kll_merge_agg_double("sketch").alias("sketch"))


def quantile(p: float) -> Column:
    """The ``p``-quantile of a summary's values."""
    return F.kll_sketch_get_quantile_double("sketch", F.lit(float(p)))


def monthly_drift(summaries: DataFrame) -> DataFrame:
    """Per month and measure with values: their number, quantiles, and the ``drift`` since the latest earlier month with values.

    The drift is the largest difference between the two months' shares of values up to any number: 0 if the values are
    distributed alike, 1 if they don't overlap. Quantiles and drift are estimated from the summaries: each month stands
    for ``GRID`` values at even ranks, and a running total over both months' values finds the largest difference.
    """
    ranks = F.array(*(F.lit((k + 0.5) / GRID) for k in range(GRID)))
    by_month = Window.partitionBy("measure").orderBy("month")
    months = merged_summaries(summaries, F.trunc("dt", "month").alias("month")).select(
        "month",
        "measure",
        "non_null",
        quantile(0.05).alias("p05"),
        quantile(0.5).alias("median"),
        quantile(0.95).alias("p95"),
        F.kll_sketch_get_quantile_double("sketch", ranks).alias("now"),
    )
    months = months.withColumn("before", F.lag("now").over(by_month))
    keys = ["month", "measure"]
    values = months.where("before is not null").select(*keys, F.explode("now").alias("value"), F.lit(1).alias("share"))
    values = values.union(months.select(*keys, F.explode("before"), F.lit(-1)))
    steps = values.groupBy(*keys, "value").agg(F.sum("share").alias("share"))
    apart = steps.withColumn("apart", F.abs(F.sum("share").over(Window.partitionBy(*keys).orderBy("value"))))
    drift = apart.groupBy(*keys).agg((F.max("apart") / GRID).alias("drift"))
    return months.drop("now", "before").join(drift, keys, "left")
