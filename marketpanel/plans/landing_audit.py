"""The landing area audited: files that notifications report against rows loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketpanel.functions import strict_date
from marketpanel.session import table_path
from marketpanel.streaming.notifications import decoded_key, landing_day


def present_files(events: DataFrame, prefix: str = "raw/", suffix: str = ".parquet") -> DataFrame:
    """Landed files that still exist: ``dt`` and ``size``.

    An object's last notification, by sequencer, decides whether it is there.
    """
    objects = events.withColumn("key", decoded_key("object_key"))
    objects = objects.filter(F.col("key").startswith(prefix) & F.col("key").endswith(suffix))
    last = F.max(F.struct("sequencer", "event_time", "event_id", "event_name", "object_size")).alias("last")
    present = objects.groupBy("bucket", "key").agg(last).filter(F.col("last.event_name").startswith("ObjectCreated:"))
    return present.select(landing_day("key").alias("dt"), F.col("last.object_size").alias("size")).filter("dt IS NOT NULL")


def reconcile(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per day with files or rows: both counts, the files' bytes, and ``status``.

    The status is ``ok``, ``not_loaded`` (files without rows) or ``no_file`` (rows without files).
    """
    files = present_files(events).groupBy("dt").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    rows = snapshots.select(strict_date("dt").alias("dt")).filter("dt IS NOT NULL").groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    status = F.when(F.col("rows").isNull(), "not_loaded").when(F.col("files").isNull(), "no_file").otherwise("ok")
    return files.join(rows, "dt", "full").select(
        "dt", F.coalesce("files", F.lit(0)).alias("files"), "bytes", F.coalesce("rows", F.lit(0)).alias("rows"), status.alias("status")
    )


RECONCILE_LANDINGS_SQL = """
WITH objects AS (
  SELECT *, url_decode(replace(object_key, '+', ' ')) AS key FROM file_events),
present AS (
  SELECT * FROM objects WHERE starts_with(key, 'raw/') AND ends_with(key, '.parquet')
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY sequencer DESC, event_time DESC, event_id DESC) = 1),
files AS (
  SELECT TRY_CAST(regexp_extract(key, '(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS dt,
         count(*) AS files, sum(object_size)::BIGINT AS bytes
  FROM present WHERE starts_with(event_name, 'ObjectCreated:') GROUP BY 1),
landed AS (
  SELECT TRY_CAST(dt AS DATE) AS dt, count(*) AS n FROM fund_snapshots
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY 1)
SELECT dt, coalesce(files, 0) AS files, bytes, coalesce(n, 0) AS rows,
       CASE WHEN n IS NULL THEN 'not_loaded' WHEN files IS NULL THEN 'no_file' ELSE 'ok' END AS status
FROM (SELECT * FROM files WHERE dt IS NOT NULL) f FULL JOIN (SELECT * FROM landed WHERE dt IS NOT NULL) l USING (dt)
"""


def reconcile_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, landed snapshot files against the rows of the history."""
    read = (spark.read.parquet(table_path(data_dir, name)) for name in ("file_events", "fund_snapshots"))
    return reconcile(*read)
