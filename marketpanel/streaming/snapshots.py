"""Streams over landed snapshot files."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.operators import conform, summarize, timeseries
from marketpanel.schemas import DETAIL_RENAMES, RAW_SNAPSHOT
from marketpanel.session import path_exists
from marketpanel.sources import catalog
from marketpanel.streaming.staging import replace_partitions


def snapshot_stream(spark: SparkSession, path: str, schema=RAW_SNAPSHOT,
                    max_files_per_trigger: int | None = None,
                    recursive: bool = False) -> DataFrame:
    """New ``.parquet`` files under ``path`` as a stream with ``schema``.

    Other files (``_SUCCESS``, ``.txt``, ``.PARQUET``) are ignored; a
    ``dt=`` folder level fills ``dt``; files removed before they are read are
    skipped; an arrival without files runs no batch. ``recursive`` reads
    files in nested folders without taking folder names as columns.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", "*.parquet")
        .option("ignoreMissingFiles", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def land_stream(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append every streamed row to Parquet files at ``path``, once: the file
    sink commits each batch in its log, so a replayed batch is not doubled.
    Runs what is available now and stops."""
    return (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# --- refreshing the refined tables as files land --------------------------------

_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def is_day(text) -> bool:
    """True for text written ``YYYY-MM-DD`` that names a real day."""
    if text is None or not _DAY.fullmatch(str(text)):
        return False
    try:
        dt.date.fromisoformat(str(text))
    except ValueError:
        return False
    return True


class ArrivalRefresher:
    """``foreachBatch`` function that brings the three refined tables up to
    date after a batch of new snapshot files.

    Per batch: the days the new files belong to are re-read whole from the
    landing folder (all their ``.parquet`` files now present, so a replaced
    file's old rows are gone), their summary and detail rows replace those
    days in the published tables (a ticker that left a day leaves with it),
    and the indicator table is rebuilt from the summary table, since one new
    day can change every earlier row of a ticker (all-time extremes, days
    since first seen). Every step rewrites state from the files, so replaying
    a batch after a failure gives the same tables.

    The tables are partitioned by day by default: a day is the unit that is
    replaced, and one folder per day keeps the file count low.
    """

    def __init__(self, landing: str, database: str, base_path: str,
                 partition_by=("dt",)):
        self.landing = landing
        self.database = database
        self.base_path = base_path
        self.partition_by = tuple(partition_by)

    def tables(self):
        return (
            f"{self.database}.daily_summary",
            f"{self.database}.renamed_detail",
            f"{self.database}.ticker_indicators",
        )

    def _read_days(self, spark: SparkSession, days) -> DataFrame:
        """All ``.parquet`` rows now present under the given day folders.

        Only those folders are listed, so a batch costs what its days hold,
        not what the whole history holds. A day whose folder is gone reads
        as no rows."""
        folders = [f"{self.landing.rstrip('/')}/dt={d}" for d in days]
        paths = [folder for folder in folders if path_exists(spark, folder)]
        if not paths:
            return spark.createDataFrame([], RAW_SNAPSHOT)
        return (
            spark.read.schema(RAW_SNAPSHOT)
            .option("basePath", self.landing)
            .option("pathGlobFilter", "*.parquet")
            .parquet(*paths)
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed_days = sorted(r["dt"] for r in batch.select("dt").distinct().collect() if is_day(r["dt"]))
        if not typed_days:
            return
        kept = conform.kept_snapshots(self._read_days(spark, typed_days))
        # The touched days are aggregated once, then read back for each use.
        staging = f"{self.base_path}/staging/daily_summary"
        summarize.daily_summary(kept).write.mode("overwrite").parquet(staging)
        summary = spark.read.parquet(staging)
        present = {str(r["dt"]) for r in summary.select("dt").distinct().collect()}
        detail = catalog.split_large_folders(
            conform.rename_columns(kept, DETAIL_RENAMES), summary, self.partition_by, "qtd_registros"
        )
        summary_t, detail_t, _ = self.tables()
        for name, rows, table in ((summary_t, summary, "daily_summary"),
                                  (detail_t, detail, "renamed_detail")):
            if catalog.table_exists(spark, name):
                catalog.replace_days(spark, rows, name, typed_days, present)
            else:
                catalog.publish_table(rows, self.database, table, f"{self.base_path}/{table}",
                                      self.partition_by, replace="table", arranged=rows is detail)
        published = catalog.read_published(spark, summary_t)
        indicators = timeseries.indicators_from_base(summarize.base_from_summary(published))
        catalog.publish_table(indicators, self.database, "ticker_indicators",
                              f"{self.base_path}/ticker_indicators", self.partition_by,
                              replace="table")


def arrived_days(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream with the ``dt`` of each new ``.parquet`` file's folder, also of files without rows."""
    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    files = files.option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)
    return files.load(landing).select(F.regexp_extract("path", "/dt=([^/]+)/[^/]*$", 1).alias("dt"))


def refresh_on_arrival(spark: SparkSession, landing: str, database: str, base_path: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       partition_by=("dt",), database_location: str | None = None) -> StreamingQuery:
    """Start the refresh stream over ``landing`` (``dt=`` folders of raw
    snapshot files); processes what has arrived and stops. The database is
    created (at ``database_location`` if given) when missing."""
    catalog.ensure_database(spark, database, database_location)
    return (
        arrived_days(spark, landing, max_files_per_trigger).writeStream.foreachBatch(
            ArrivalRefresher(landing, database, base_path, partition_by))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# --- the daily summary as a stateful stream -------------------------------------


class SummaryUpserter:
    """``foreachBatch`` function merging the groups a stateful aggregation updated into the summary folder.

    Rows with the same keys are replaced, others added. Only the days that the
    batch touches are read and written.
    """

    def __init__(self, path: str, staging_root: str):
        self.path = path
        self.staging_root = staging_root

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        replace_partitions(updates.sparkSession, lambda: self.merged(updates), self.path, "dt", f"{self.staging_root}/merged", batch_id)

    def merged(self, updates: DataFrame) -> DataFrame | None:
        spark = updates.sparkSession
        # The batch's updated groups are written once, so the stateful
        # aggregation behind them runs once, then read back for the merge.
        updates.write.mode("overwrite").parquet(f"{self.staging_root}/updates")
        new = spark.read.parquet(f"{self.staging_root}/updates")
        # The days of one batch: a short list, so the read of the existing
        # folder is pruned to those day partitions at planning time.
        touched = [r[0] for r in new.select("dt").distinct().collect()]
        if not touched:
            return None
        if not path_exists(spark, self.path):
            return new
        old = spark.read.schema(new.schema).parquet(self.path).filter(F.col("dt").isin(touched)).select(*new.columns)
        keys = list(summarize.SUMMARY_KEYS)
        return old.join(new.select(*keys), keys, "left_anti").unionByName(new)


def streaming_daily_summary(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Maintain the daily summary of a raw snapshot stream at ``path``.

    The aggregation is Spark's stateful streaming aggregate: per (day, fund,
    sector) the state holds the running count, sums and maximum, so a late
    row for an old day updates that day's row, and each micro-batch emits
    only the groups it changed ("update" mode). Those rows are merged into
    the day-partitioned folder. The state and the source offsets live in the
    checkpoint, so no row counts twice across restarts. Processes what has
    arrived and stops.
    """
    summary = summarize.daily_summary(conform.kept_snapshots(stream))
    return (
        summary.writeStream.outputMode("update")
        .foreachBatch(SummaryUpserter(path, f"{checkpoint}/staging"))
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(availableNow=True)
        .start()
    )
