"""Keeping the refined price-bar table current as downloaded bars arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.operators import bars
from marketpanel.schemas import PRICE_BARS
from marketpanel.session import path_exists
from marketpanel.streaming.staging import replace_partitions

REFINED_ORDER = (
    "ticker", "date", "close", "high", "low", "open", "volume",
    "media_movel_3_dias", "data_processamento",
)

# The ticker can be the partition column, so its type must be given, not guessed from folder names.
REFINED_SCHEMA = (
    "date DATE, close DOUBLE, high DOUBLE, low DOUBLE, open DOUBLE, volume BIGINT, "
    "media_movel_3_dias DOUBLE, data_processamento TIMESTAMP, fetched_at TIMESTAMP, ticker STRING"
)


def bar_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
               recursive: bool = False) -> DataFrame:
    reader = spark.readStream.schema(PRICE_BARS).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


class BarRefresher:
    """``foreachBatch`` function: fold a batch of downloads into the current
    bars and rewrite the affected tickers.

    The current bar of a (ticker, day) is the maximum of a ranking (latest
    download, then the tie-breakers), so the new current bar is the maximum
    of the stored one and the batch's rows: earlier downloads need not be
    kept. The 3-bar moving average of an affected ticker is recomputed over
    all its bars, since a correction also changes the next two averages.

    Only the partitions of affected tickers are replaced (see ``replace_partitions``). These hold one ticker
    each, or with ``groups``, the tickers of one of so many groups. A batch often touches every ticker, and
    then a folder for each takes far longer than its few bars. A table keeps the ``groups`` that it began with.
    """

    def __init__(self, path: str, staging_root: str, groups: int | None = None):
        self.path = path
        self.staging_root = staging_root
        self.groups = groups
        self.partition = "ticker_group" if groups else "ticker"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.sparkSession, lambda: self.merged(batch), self.path, self.partition, f"{self.staging_root}/merged", batch_id)

    def merged(self, batch: DataFrame) -> DataFrame | None:
        spark = batch.sparkSession
        at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        cols = ["ticker", "date", "open", "high", "low", "close", "volume", "fetched_at"]
        incoming = batch.select(*cols)
        # The partitions of one batch: a list bounded by the instruments, so the
        # stored bars are read from those partitions only.
        touched = [r[0] for r in self.placed(incoming).select(self.partition).distinct().collect()]
        if not touched:
            return None
        candidates, others = incoming, None
        if path_exists(spark, self.path):
            stored = spark.read.schema(REFINED_SCHEMA).parquet(self.path).filter(F.col(self.partition).isin(touched))
            if self.groups:
                # Tickers that only share a group with the batch's stay as they are.
                arrived = incoming.select(F.col("ticker").alias("arrived")).distinct()
                same = F.col("ticker").eqNullSafe(F.col("arrived"))
                others = stored.join(arrived, same, "left_anti")
                stored = stored.join(arrived, same, "left_semi")
            candidates = stored.select(*cols).unionByName(incoming)
        refreshed = bars.moving_average_bars(bars.pick_current(candidates))
        rows = refreshed.withColumn("data_processamento", F.lit(at).cast("timestamp")).select(*REFINED_ORDER, "fetched_at")
        return self.placed(rows.unionByName(others.select(*rows.columns)) if others else rows)

    def placed(self, rows: DataFrame) -> DataFrame:
        """The rows with their partition column."""
        if not self.groups:
            return rows
        return rows.withColumn(self.partition, F.pmod(F.xxhash64("ticker"), F.lit(self.groups)).cast("int"))


def refresh_bars(stream: DataFrame, path: str, checkpoint: str, groups: int | None = None) -> StreamingQuery:
    """Start the bar refresh over a download stream; processes what has
    arrived and stops. ``groups`` is that of ``BarRefresher``."""
    return (
        stream.writeStream.foreachBatch(BarRefresher(path, f"{checkpoint}/staging", groups))
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(availableNow=True)
        .start()
    )


def read_refined_bars(spark: SparkSession, path: str) -> DataFrame:
    """The refined bars kept by ``refresh_bars``, in table column order."""
    return spark.read.schema(REFINED_SCHEMA).parquet(path).select(*REFINED_ORDER)
