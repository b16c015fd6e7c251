"""Storage notifications -> the snapshot days that need a refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.functions import strict_date
from marketpanel.schemas import FILE_EVENTS


def decoded_key(key: str) -> Column:
    """An object key as notifications send it, decoded as a URL form value.

    A percent sign that begins no escape stands for itself.
    """
    return F.try_url_decode(F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))


def landing_day(key: str) -> Column:
    """The day of the key's first ``dt=YYYY-MM-DD`` path segment, or NULL."""
    return strict_date(F.regexp_extract(key, r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})(?:/|$)", 1))


def counted_arrivals(events: DataFrame, prefix: str = "raw/", suffix: str = ".parquet") -> DataFrame:
    """Creation events of ``.parquet`` objects under ``prefix``, with the key
    decoded as a URL form value (``+`` is a space, ``%XX`` escapes) and the
    day of its first ``dt=YYYY-MM-DD`` path segment (NULL when none is
    valid). Removals, other objects and other prefixes are dropped; the test
    is case-sensitive. Row-local, so it runs on a stream."""
    key = decoded_key("object_key")
    return (
        events.withColumn("key", key)
        .filter(
            F.col("event_name").startswith("ObjectCreated:")
            & F.col("key").startswith(prefix)
            & F.col("key").endswith(suffix)
        )
        .select(
            landing_day("key").alias("dt"),
            "key",
            "event_time",
            "event_id",
        )
    )


def refresh_days(arrivals: DataFrame) -> DataFrame:
    """Per day: distinct new files (a repeated delivery counts once), counted
    events, first and last event time."""
    return arrivals.groupBy("dt").agg(
        F.countDistinct("key").alias("new_files"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 recursive: bool = False) -> DataFrame:
    reader = spark.readStream.schema(FILE_EVENTS).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def record_arrivals(stream: DataFrame, ledger: str, checkpoint: str) -> StreamingQuery:
    """Append the counted arrivals of a notification stream to a ledger
    folder through the exactly-once file sink. The ledger holds one small row
    per notification; ``refresh_days`` over it gives the days to refresh.
    Processes what has arrived and stops."""
    return (
        counted_arrivals(stream).writeStream.format("parquet")
        .option("path", ledger)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


ARRIVAL_SCHEMA = "dt date, key string, event_time timestamp, event_id bigint"


def days_to_refresh(spark: SparkSession, ledger: str) -> DataFrame:
    return refresh_days(spark.read.schema(ARRIVAL_SCHEMA).parquet(ledger))
