"""Funds that went on under a new ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketpanel.session import stored

COMPARED = ("cotacao", "valor_de_mercado")


def life_spans(panel: DataFrame) -> DataFrame:
    """One row per fund: its first and last day, and its earliest and latest known sector, price and market value."""
    known = [
        by(c, F.when(F.col(c).isNotNull(), F.col("dt"))).alias(f"{side}_{c}")
        for side, by in (("first", F.min_by), ("last", F.max_by))
        for c in ("segmento", *COMPARED)
    ]
    return panel.groupBy("papel").agg(F.min("dt").alias("first_day"), F.max("dt").alias("last_day"), *known)


def renamed_tickers(panel: DataFrame, most_days: int = 10, tolerance: float = 0.1) -> DataFrame:
    """Pairs of tickers that are one fund: ``old_papel``, ``new_papel``, ``last_day``, ``first_day`` and ``current_papel``.

    A fund can continue another if it begins 1 to ``most_days`` days after the other's end, in the same sector, and at a price
    and market value within ``tolerance`` of the other's last. Pairs count only if neither fund has another
    candidate. ``current_papel`` is the ticker at the end of the chain of renames.

    Ends and beginnings meet by sector and day, each end being tried at ``most_days`` days, so no fund is compared with all
    others. Chains are followed by doubling: the number of joins grows with the logarithm of their length.
    """
    spans = life_spans(panel)
    old = spans.select(
        F.col("papel").alias("old_papel"),
        "last_day",
        F.col("last_segmento").alias("segmento"),
        *(F.col(f"last_{c}") for c in COMPARED),
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", most_days))).alias("first_day"),
    )
    new = spans.select(F.col("papel").alias("new_papel"), "first_day", F.col("first_segmento").alias("segmento"), *(f"first_{c}" for c in COMPARED))
    near = F.lit(True)
    for c in COMPARED:
        near &= F.abs(F.col(f"first_{c}") - F.col(f"last_{c}")) <= tolerance * F.abs(f"last_{c}")
    pairs = stored(old.join(new, ["segmento", "first_day"]).where(near).select("old_papel", "new_papel", "last_day", "first_day"), "rename-candidates")
    only = [pairs.groupBy(c).count().where("count = 1").select(c) for c in ("old_papel", "new_papel")]
    links = pairs.join(only[0], "old_papel", "left_semi").join(only[1], "new_papel", "left_semi")
    links = stored(links.withColumn("current_papel", F.col("new_papel")), "renames")
    while True:
        further = links.select(F.col("old_papel").alias("current_papel"), F.col("current_papel").alias("later"))
        joined = links.join(further, "current_papel", "left")
        if joined.where("later is not null").isEmpty():
            return links.select("old_papel", "new_papel", "last_day", "first_day", "current_papel")
        links = stored(joined.select("old_papel", "new_papel", "last_day", "first_day", F.coalesce("later", "current_papel").alias("current_papel")), "renames")
