"""Data-quality reports over landed snapshots: repeated rows, late landings,
day coverage, funds filed under two sectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketpanel.functions import strict_date
from marketpanel.schemas import SNAPSHOT_COLUMNS


def duplicate_rows(raw: DataFrame, columns=SNAPSHOT_COLUMNS) -> DataFrame:
    """Each distinct whole row that occurs more than once, with ``copies``.

    Grouping compares nulls as equal and text exactly. The partial aggregate
    collapses copies inside each task before the shuffle, so a heavily repeated
    row moves once per task.
    """
    return (
        raw.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def late_landings(raw: DataFrame) -> DataFrame:
    """Per partition day, the rows ingested on a later day than they belong to:
    count, distinct funds and the largest lag in days."""
    typed = raw.select(
        "papel",
        strict_date(F.col("dt")).alias("dt"),
        strict_date(F.col("data_ingestao")).alias("ingested"),
    )
    late = typed.filter(F.col("ingested") > F.col("dt"))
    return late.groupBy("dt").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.countDistinct("papel").alias("funds"),
        F.max(F.datediff("ingested", "dt")).cast("int").alias("max_lag_days"),
    )


def daily_coverage(raw: DataFrame, columns=SNAPSHOT_COLUMNS) -> DataFrame:
    """Per day, over the raw rows with all keys: rows, distinct funds and sectors,
    and rows beyond the distinct whole rows (repeats), compared as they landed.

    One scan: the rows are first grouped by their whole value (a partial
    aggregate collapses repeats map-side), then the distinct rows of each day
    give every count exactly: rows as the sum of multiplicities, distinct
    rows as their number, funds and sectors as distinct counts over them.
    """
    day = strict_date(F.col("dt").cast("string"))
    keyed = raw.filter(F.col("papel").isNotNull() & F.col("segmento").isNotNull() & day.isNotNull())
    whole = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n")).withColumn("dt", day)
    per_day = whole.groupBy("dt").agg(
        F.sum("__n").alias("rows"),
        F.countDistinct("papel").alias("funds"),
        F.countDistinct("segmento").alias("sectors"),
        F.count(F.lit(1)).alias("__distinct_rows"),
    )
    return per_day.select(
        "dt",
        F.col("rows").cast("bigint").alias("rows"),
        "funds",
        "sectors",
        (F.col("rows") - F.col("__distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def multi_sector_days(kept: DataFrame) -> DataFrame:
    """Fund-days filed under more than one distinct sector, with the sectors
    sorted in binary order.

    The (day, fund, sector) triples are de-duplicated first, so the list per
    fund-day holds each sector once and is bounded by the number of sectors.
    """
    triples = kept.select("dt", "papel", "segmento").distinct()
    return (
        triples.groupBy("dt", "papel")
        .agg(
            F.count(F.lit(1)).alias("sectors"),
            F.array_sort(F.collect_list("segmento")).alias("segmentos"),
        )
        .filter(F.col("sectors") > 1)
    )
