"""Typing, key filtering and quarantine of raw snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketpanel.functions import strict_date, strict_timestamp
from marketpanel.schemas import FUND_KEYS, FUND_MEASURES, SNAPSHOT_COLUMNS

# The keys a snapshot row must have to be kept.
REQUIRED_KEYS = ("papel", "segmento", "dt")


def conform_types(df: DataFrame) -> DataFrame:
    """Give raw snapshot rows their final types in one projection.

    Keys and ``fonte`` stay text, measures become doubles (``try_cast``, so a
    drifting integer or text column is read the same way), ``data_ingestao`` and
    ``dt`` become dates only when written ``YYYY-MM-DD``, ``timestamp_ingestao``
    becomes a UTC instant only when written ``YYYY-MM-DD HH:MM:SS``. Nothing is
    dropped and no bad value raises.
    """
    cols = []
    for c in FUND_KEYS:
        cols.append(F.col(c).cast("string").alias(c))
    for c in FUND_MEASURES:
        cols.append(F.col(c).try_cast("double").alias(c))
    cols += [
        strict_date(F.col("data_ingestao").cast("string")).alias("data_ingestao"),
        strict_timestamp(F.col("timestamp_ingestao").cast("string")).alias(
            "timestamp_ingestao"
        ),
        F.col("fonte").cast("string").alias("fonte"),
        strict_date(F.col("dt").cast("string")).alias("dt"),
    ]
    return df.select(*cols)


def require_keys(df: DataFrame, keys=REQUIRED_KEYS) -> DataFrame:
    """Keep rows whose key columns are all non-null.

    Empty text passes, null measures stay and nothing is deduplicated.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def kept_snapshots(raw: DataFrame) -> DataFrame:
    """The rows every refined table is built from: typed, with all keys."""
    return require_keys(conform_types(raw))


def missing_keys(raw: DataFrame) -> DataFrame:
    """Raw rows that the key filter drops, as given, with ``missing_keys``.

    ``missing_keys`` lists the failing keys among papel, segmento, dt in that
    order, joined by ``,``. Together with ``kept_snapshots`` this covers every
    input row exactly once.
    """
    reasons = F.concat_ws(
        ",",
        F.when(F.col("papel").isNull(), F.lit("papel")),
        F.when(F.col("segmento").isNull(), F.lit("segmento")),
        F.when(strict_date(F.col("dt").cast("string")).isNull(), F.lit("dt")),
    )
    return (
        raw.select(*SNAPSHOT_COLUMNS)
        .withColumn("missing_keys", reasons)
        .filter(F.col("missing_keys") != "")
    )


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, keeping their positions."""
    return df.withColumnsRenamed(mapping)
