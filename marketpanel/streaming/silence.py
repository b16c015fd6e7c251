"""Alerts for funds that stop arriving in the snapshot feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.functions import strict_timestamp
from marketpanel.operators.panel import ticker_key

SILENT_HOURS = 168
ALERT_SCHEMA = "papel string, last_seen timestamp, alert_at timestamp"


def arrivals(snapshots: DataFrame) -> DataFrame:
    """``papel`` and ``seen`` of the raw snapshot rows that have a ticker and a valid ingestion time."""
    rows = snapshots.select(ticker_key("papel").alias("papel"), strict_timestamp("timestamp_ingestao").alias("seen"))
    return rows.where("papel <> '' and seen is not null")


def silent_funds(seen: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """One row for each time a fund of the stream ``seen`` (see ``arrivals``) was silent for more than ``hours``.

    Arrivals come in order of time, to the second. A fund's arrivals form a session as long as each follows the one before
    within ``hours``. The alert is raised once any fund arrives after ``alert_at``, which closes the session. The state
    holds the open sessions.
    """
    # Half a second more than the hours: an arrival right at ``alert_at`` still belongs to the session, one a second later doesn't.
    session = F.session_window("seen", f"{hours * 3_600_000 + 500} milliseconds")
    last = seen.withWatermark("seen", "0 seconds").groupBy("papel", session).agg(F.max("seen").alias("last_seen"))
    return last.select("papel", "last_seen", F.timestamp_seconds(F.unix_seconds("last_seen") + hours * 3_600).alias("alert_at"))


def raise_alerts(stream: DataFrame, path: str, checkpoint: str, hours: int = SILENT_HOURS) -> StreamingQuery:
    """Append the alerts of a raw snapshot stream to Parquet files at ``path``, each once, also across restarts.

    Processes what has arrived and stops.
    """
    alerts = silent_funds(arrivals(stream), hours).writeStream.format("parquet").outputMode("append")
    return alerts.option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
