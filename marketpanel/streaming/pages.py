"""Ingesting stored listing pages as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql.streaming import StreamingQuery

from marketpanel.operators import extract
from marketpanel.plans.pages import INGESTED_SCHEMA, skipped_tables, table_snapshot_rows
from marketpanel.schemas import PAGES
from marketpanel.sources.snapshots import with_double_measures


def page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                recursive: bool = False) -> DataFrame:
    """New ``.parquet`` files of stored pages under ``path`` as a stream."""
    reader = spark.readStream.schema(PAGES).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def ingest_page_stream(stream: DataFrame, landing: str, report: str,
                       checkpoint: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Land the raw snapshot rows of arriving pages under ``dt=`` folders and
    report skipped pages, each through a file sink with its own checkpoint.

    Parsing takes far longer than moving a page, so arriving pages are first spread
    over all tasks and each is parsed once, into a table of cell texts beside the
    checkpoints. Rows and report are streamed from there. The file sinks commit each
    batch once, so a page is ingested once even across restarts. Processes what has
    arrived and stops.
    """
    tables = extract.page_tables(stream.repartition("page_id"), keep=("page_id", "fetched_at"))
    parsed = (
        tables.writeStream.format("parquet")
        .option("path", f"{checkpoint}/tables")
        .option("checkpointLocation", f"{checkpoint}/parsed")
        .trigger(availableNow=True)
        .start()
    )
    parsed.awaitTermination()
    cells = stream.sparkSession.readStream.schema(T.StructType(tables.schema.fields)).parquet(f"{checkpoint}/tables")
    rows = with_double_measures(table_snapshot_rows(cells)).repartition("dt")
    landed = (
        rows.writeStream.format("parquet")
        .partitionBy("dt")
        .option("path", landing)
        .option("checkpointLocation", f"{checkpoint}/rows")
        .trigger(availableNow=True)
        .start()
    )
    skipped = (
        skipped_tables(cells).writeStream.format("parquet")
        .option("path", report)
        .option("checkpointLocation", f"{checkpoint}/skipped")
        .trigger(availableNow=True)
        .start()
    )
    return landed, skipped


def read_landed_rows(spark: SparkSession, landing: str) -> DataFrame:
    """The rows a page stream landed, ``dt`` as text from the folders."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(landing)
