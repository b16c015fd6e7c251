"""Funds whose daily returns move alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from marketpanel.session import stored


def daily_returns(panel: DataFrame) -> DataFrame:
    """Each fund's returns: ``papel``, and arrays of ``days`` and of the ``changes`` on them.

    Days are numbered over all funds. A return needs prices above 0 on a day and on the one just before.
    """
    days = panel.select("dt").distinct().withColumn("day", F.row_number().over(Window.orderBy("dt")))
    rows = panel.join(days, "dt").select("papel", "day", "cotacao").where("cotacao > 0")
    by_day = Window.partitionBy("papel").orderBy("day")
    successive = F.lag("day").over(by_day) == F.col("day") - 1
    rows = rows.withColumn("change", F.when(successive, F.col("cotacao") / F.lag("cotacao").over(by_day) - 1))
    funds = rows.where("change is not null").groupBy("papel").agg(F.collect_list(F.struct("day", "change")).alias("returns"))
    return funds.select("papel", F.col("returns.day").alias("days"), F.col("returns.change").alias("changes"))


def correlations(left: np.ndarray, right: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of each row on the left with each on the right, and their common days.

    Each pair is compared over the entries that both have (are not NaN). Pairs with fewer than ``least_days``, or
    with one side constant on them, have NaN.
    """
    has = [~np.isnan(side) for side in (left, right)]
    # Returns less their mean keep the sums small, whose differences would lose digits.
    x, y = (np.where(h, side - np.nanmean(side, axis=1, keepdims=True), 0) for h, side in zip(has, (left, right), strict=True))
    a, b = (h.astype(float) for h in has)
    n, sx, sy = a @ b.T, x @ b.T, a @ y.T
    xx, yy = (x * x) @ b.T, a @ (y * y).T
    vx, vy = n * xx - sx**2, n * yy - sy**2
    varies = (vx > 1e-12 * n * xx) & (vy > 1e-12 * n * yy) & (n >= least_days)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(varies, (n * (x @ y.T) - sx * sy) / np.sqrt(vx * vy), np.nan), n.astype(np.int64)


def best_partners(funds: pd.DataFrame, most: int, least_days: int) -> pd.DataFrame:
    """Each fund's best partners in the other one of two blocks, or in its own if there is only one."""
    width = max(days.max() for days in funds["days"]) + 1
    returns = np.full((len(funds), width), np.nan)
    for row, days, changes in zip(returns, funds["days"], funds["changes"], strict=True):
        row[days] = changes
    names, block = funds["papel"].to_numpy(), funds["block"].to_numpy()
    low = block == block.min()
    sides = [low, ~low] if not low.all() else [low, low]
    correlation, days = correlations(returns[sides[0]], returns[sides[1]], least_days)
    tables = [(names[sides[0]], names[sides[1]], correlation, days)]
    if low.all():
        np.fill_diagonal(correlation, np.nan)
    else:
        tables.append((names[sides[1]], names[sides[0]], correlation.T, days.T))
    found = []
    for own, others, correlation, days in tables:
        by_name = np.broadcast_to(np.argsort(np.argsort(others)), correlation.shape)
        best = np.lexsort((by_name, -np.round(correlation, 9)), axis=1)[:, :most]
        row = np.repeat(np.arange(len(own)), best.shape[1])
        best = best.ravel()
        found.append(pd.DataFrame({"papel": own[row], "other_papel": others[best], "correlation": correlation[row, best], "days": days[row, best]}))
    return pd.concat(found).dropna()


def funds_moving_alike(panel: DataFrame, most: int = 10, least_days: int = 30, block_funds: int = 500) -> DataFrame:
    """For each fund the ``most`` others with the greatest correlation of daily returns.

    Returns ``papel``, ``position`` (by falling correlation rounded to 9 decimals, then by ticker), ``other_papel``,
    ``correlation`` and ``days`` (on which both have a return, at least ``least_days``). Funds without any correlation are absent.

    Funds are dealt into blocks, and each task multiplies the return matrices of two blocks, which covers all
    pairs. Only each fund's best partners in a block come out, so pairs are never written.
    """
    returns = stored(daily_returns(panel), "daily-returns")
    blocks = -(-returns.count() // block_funds)
    own = F.pmod(F.xxhash64("papel"), F.lit(max(blocks, 1))).cast("int")
    dealt = returns.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
    pairs = dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = pairs.applyInPandas(lambda funds: best_partners(funds, most, least_days), "papel string, other_papel string, correlation double, days long")
    order = Window.partitionBy("papel").orderBy(F.desc(F.round("correlation", 9)), "other_papel")
    ranked = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    return ranked.select("papel", "position", "other_papel", "correlation", "days")
