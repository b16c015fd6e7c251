"""Column lists and schemas of the market tables.

Names are lower case and assigned by position; every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Key columns of a fund snapshot row.
FUND_KEYS = ("papel", "segmento")

# The eleven fund measures, in listing order.
FUND_MEASURES = (
    "cotacao",
    "ffo_yield",
    "dividend_yield",
    "pvp",
    "valor_de_mercado",
    "liquidez",
    "qtd_de_imoveis",
    "preco_m2",
    "aluguel_m2",
    "cap_rate",
    "vacancia_media",
)

# The thirteen columns of a fund listing row, in page order.
FUND_LISTING_COLUMNS = FUND_KEYS + FUND_MEASURES

# Lineage columns added at ingestion; ``dt`` is the landing partition.
LINEAGE_COLUMNS = ("data_ingestao", "timestamp_ingestao", "fonte")
PARTITION_COLUMN = "dt"

# The seventeen columns of a raw fund snapshot row.
SNAPSHOT_COLUMNS = FUND_LISTING_COLUMNS + LINEAGE_COLUMNS + (PARTITION_COLUMN,)

# Stock listing columns, in page order. The six percentage columns are marked.
STOCK_LISTING_COLUMNS = (
    "papel",
    "cotacao",
    "pl",
    "pvp",
    "psr",
    "dy",
    "pativo",
    "pcapgiro",
    "pebit",
    "pativcircliq",
    "evebit",
    "evebitda",
    "margebit",
    "margliq",
    "liqcorr",
    "roic",
    "roe",
    "liq2meses",
    "patrimliquido",
    "divbrutapatrim",
    "crescrec5a",
)
STOCK_PERCENT_COLUMNS = ("dy", "margebit", "margliq", "roic", "roe", "crescrec5a")
STOCK_PLAIN_COLUMNS = tuple(
    c for c in STOCK_LISTING_COLUMNS[1:] if c not in STOCK_PERCENT_COLUMNS
)

# Fund listing columns under the strict (spreadsheet) cleaning rules.
FUND_PERCENT_COLUMNS = ("ffo_yield", "dividend_yield", "cap_rate", "vacancia_media")
FUND_PLAIN_COLUMNS = (
    "cotacao",
    "pvp",
    "valor_de_mercado",
    "liquidez",
    "preco_m2",
    "aluguel_m2",
)
FUND_COUNT_COLUMNS = ("qtd_de_imoveis",)

# Renames applied to the published row-level detail table.
DETAIL_RENAMES = {"cotacao": "preco_cota", "liquidez": "liquidez_diaria"}

# Table ids of the result tables on the listing pages.
FUND_TABLE_ID = "tabelaResultado"
STOCK_TABLE_ID = "resultado"
# Class token that marks the address cells of the fund table.
ADDRESS_CLASS = "endereco"


def all_text(columns) -> T.StructType:
    """A schema of nullable strings, one per name."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


FUND_LISTING_TEXT = all_text(FUND_LISTING_COLUMNS)
STOCK_LISTING_TEXT = all_text(STOCK_LISTING_COLUMNS)

# A raw snapshot as landed: text keys, double measures, text lineage and dt.
RAW_SNAPSHOT = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FUND_KEYS]
    + [T.StructField(c, T.DoubleType(), True) for c in FUND_MEASURES]
    + [T.StructField(c, T.StringType(), True) for c in LINEAGE_COLUMNS]
    + [T.StructField(PARTITION_COLUMN, T.StringType(), True)]
)

# The landed files hold every column but the partition value.
RAW_SNAPSHOT_FILE = T.StructType(RAW_SNAPSHOT.fields[:-1])

# A snapshot row after typing.
TYPED_SNAPSHOT = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FUND_KEYS]
    + [T.StructField(c, T.DoubleType(), True) for c in FUND_MEASURES]
    + [
        T.StructField("data_ingestao", T.DateType(), True),
        T.StructField("timestamp_ingestao", T.TimestampType(), True),
        T.StructField("fonte", T.StringType(), True),
        T.StructField("dt", T.DateType(), True),
    ]
)

# Stored listing pages.
PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("html", T.StringType(), True),
    ]
)

# Downloaded daily price bars.
PRICE_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

# Storage notifications for the landing bucket.
FILE_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_name", T.StringType(), True),
        T.StructField("bucket", T.StringType(), True),
        T.StructField("object_key", T.StringType(), True),
        T.StructField("object_size", T.LongType(), True),
        T.StructField("sequencer", T.StringType(), True),
    ]
)

# The refined price-bar table, as declared in the catalog (plus ticker).
REFINED_BAR_COLUMNS = (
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
