"""Daily price bars: resolve repeated downloads and corrections, then the
3-bar moving average of close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BAR_KEYS = ("ticker", "date")
BAR_VALUES = ("open", "high", "low", "close", "volume", "fetched_at")


def bar_rank(prefix: str = "") -> Column:
    """The order that picks a day's current bar: latest ``fetched_at``, then the
    greatest close, volume, open, high and low, a NULL ranking below any value.

    Spark orders a NULL struct field below any value, so ``max`` of this struct
    gives exactly that choice.
    """
    p = prefix
    return F.struct(
        F.col(f"{p}fetched_at").alias("fetched_at"),
        F.col(f"{p}close").alias("close"),
        F.col(f"{p}volume").alias("volume"),
        F.col(f"{p}open").alias("open"),
        F.col(f"{p}high").alias("high"),
        F.col(f"{p}low").alias("low"),
    )


def pick_current(bars: DataFrame) -> DataFrame:
    """One row per (ticker, date): the current bar's values.

    A ``max`` of the ranking struct aggregates partially, so however many
    downloads a ticker-day has, each task ships one candidate per ticker-day;
    the per-ticker windows that follow see one row per trading day.
    """
    picked = bars.groupBy(*BAR_KEYS).agg(F.max(bar_rank()).alias("bar"))
    return picked.select(
        *BAR_KEYS, *[F.col(f"bar.{c}").alias(c) for c in ("open", "high", "low", "close", "volume", "fetched_at")]
    )


def current_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, date): the current bar and ``versions``, the number
    of distinct rows the pair has.

    Identical repeated downloads are removed first by a whole-row distinct whose
    partial aggregate collapses them map-side, so a much-repeated bar never
    lands in one task. The pick is then a ``max`` of the ranking struct, which
    also aggregates partially.
    """
    cols = list(BAR_KEYS) + list(BAR_VALUES)
    distinct_rows = bars.select(*cols).distinct()
    picked = distinct_rows.groupBy(*BAR_KEYS).agg(
        F.max(bar_rank()).alias("bar"), F.count(F.lit(1)).alias("versions")
    )
    return picked.select(
        *BAR_KEYS,
        F.col("bar.open").alias("open"),
        F.col("bar.high").alias("high"),
        F.col("bar.low").alias("low"),
        F.col("bar.close").alias("close"),
        F.col("bar.volume").alias("volume"),
        F.col("bar.fetched_at").alias("fetched_at"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def moving_average_bars(bars: DataFrame, n: int = 3, key: str = "ticker",
                        order: str = "date", value: str = "close",
                        name: str = "media_movel_3_dias") -> DataFrame:
    """Mean of the non-null ``value`` over this bar and the ``n - 1`` bars
    before it of the same key (bars, not calendar days).

    Pass ``key=None`` only for a single instrument: an unkeyed window runs in
    one task.
    """
    w = (Window.partitionBy(key) if key else Window.partitionBy()).orderBy(order)
    return bars.withColumn(name, F.avg(value).over(w.rowsBetween(-(n - 1), 0)))


def refined_bars(bars: DataFrame, processed_at) -> DataFrame:
    """Current bars with the 3-bar moving average and the processing instant,
    in the refined table's column order."""
    out = price_bar_indicators(pick_current(bars), processed_at)
    return out.select(
        "ticker",
        "date",
        "close",
        "high",
        "low",
        "open",
        "volume",
        "media_movel_3_dias",
        "data_processamento",
    )


def close_returns(current: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """Close-to-close return of each bar against the previous bar of the same
    key (however many days earlier): ``close / previous close - 1``; NULL on
    the first bar, when either close is NULL or the previous close is 0."""
    w = Window.partitionBy(key).orderBy(order)
    prev = F.lag("close").over(w)
    return current.select(
        key,
        order,
        "close",
        prev.alias("previous_close"),
        F.when(prev != 0, F.col("close") / prev - 1).alias("close_return"),
    )


def price_bar_indicators(bars: DataFrame, at, key: str | None = "ticker") -> DataFrame:
    """Daily bars with ``media_movel_3_dias`` (mean of the non-null close over
    this bar and the two before it) and ``data_processamento`` (the instant
    ``at``). Pass ``key=None`` only for the bars of a single instrument."""
    out = moving_average_bars(bars, n=3, key=key)
    return out.withColumn("data_processamento", F.lit(at).cast("timestamp"))


def monthly_bars(current: DataFrame) -> DataFrame:
    """One bar per ticker and month from current daily bars: the first open, the
    last close, the extremes and the total volume, nulls skipped."""
    first_open = F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date")))
    last_close = F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date")))
    return current.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        first_open.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_close.alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


# A split gives this many shares for one; a grouping makes one of so many.
SPLIT_RATIOS = (2, 3, 4, 5, 10, 20, 50, 100)


def adjusted_bars(current: DataFrame, ratios=SPLIT_RATIOS, tolerance: float = 0.1) -> DataFrame:
    """Current daily bars in terms of today's shares, with the ``split`` that starts at each bar and its ``factor``.

    A bar's start (its open, or else its close) is compared with the end (close, or else open) of the latest earlier bar that has
    one; prices must be above 0. If the price fell to about one n-th, the bar starts an n-for-1 split and ``split``
    is n; if it rose n-fold, n shares became one and ``split`` is 1/n; otherwise it is 1. Prices are
    multiplied by ``factor``, 1 over the product of all later splits, and volumes are divided by it.
    """
    by_day = Window.partitionBy("ticker").orderBy("date")
    price = {c: F.when(F.col(c) > 0, F.col(c)) for c in ("open", "close")}
    start, end = F.coalesce(price["open"], price["close"]), F.coalesce(price["close"], price["open"])
    previous = F.last(end, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    rows = current.select("ticker", "date", "open", "high", "low", "close", "volume", start.alias("start"), previous.alias("previous"))
    split = F.lit(1.0)
    for n in ratios:
        low, high = n * (1 - tolerance), n * (1 + tolerance)
        split = (
            F.when((F.col("previous") / F.col("start")).between(low, high), float(n))
            .when((F.col("start") / F.col("previous")).between(low, high), 1.0 / n)
            .otherwise(split)
        )
    later = F.product("split").over(by_day.rowsBetween(1, Window.unboundedFollowing))
    rows = rows.withColumn("split", split).withColumn("factor", 1 / F.coalesce(later, F.lit(1.0)))
    prices = [(F.col(c) * F.col("factor")).alias(c) for c in ("open", "high", "low", "close")]
    return rows.select("ticker", "date", *prices, (F.col("volume") / F.col("factor")).alias("volume"), "split", "factor")


def figures_at_bars(current: DataFrame, listings: DataFrame, figures) -> DataFrame:
    """Each bar with the listing figures known when its day began (00:00 UTC).

    ``listings`` has ``papel``, ``page_id``, ``row_pos``, ``fetched_at`` and the columns ``figures``. A bar gets the row of its ticker that was
    fetched last before its day, with ``page_id``, ``listed_at`` and ``age_days``; all are null if there is none.

    Bars and listings are sorted together once per ticker, and each bar takes the last listing above it.
    """
    day_begins = F.timestamp_seconds(F.unix_date("date").cast("long") * 86_400)
    bars = current.select("ticker", "date", "close", day_begins.alias("at"), F.lit(0).alias("kind"))
    known = F.struct("fetched_at", "page_id", "row_pos", *figures)
    rows = listings.select(F.col("papel").alias("ticker"), F.col("fetched_at").alias("at"), F.lit(1).alias("kind"), known.alias("known"))
    both = bars.unionByName(rows, allowMissingColumns=True)
    order = Window.partitionBy("ticker").orderBy("at", "kind", "known.page_id", "known.row_pos")
    found = both.withColumn("known", F.last("known", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    listed_day = F.floor(F.unix_micros("known.fetched_at") / 86_400_000_000)
    return found.where("kind = 0").select(
        "ticker",
        "date",
        "close",
        "known.page_id",
        F.col("known.fetched_at").alias("listed_at"),
        (F.unix_date("date") - listed_day).cast("int").alias("age_days"),
        *(f"known.{c}" for c in figures),
    )
