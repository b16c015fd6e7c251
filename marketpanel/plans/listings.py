"""Jobs over the listing text exports: number cleaning, lineage stamps,
profiles, CSV round trips and spreadsheet exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import clean, profile
from marketpanel.schemas import FUND_LISTING_TEXT, FUND_MEASURES, STOCK_LISTING_COLUMNS
from marketpanel.session import run_dir, table_path
from marketpanel.sources import files

FUND_TEXT = "fund_listing_text"
STOCK_TEXT = "stock_listing_text"


def read_fund_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, FUND_TEXT))


def read_stock_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, STOCK_TEXT))


# Unicode white space for the SQL checks (RE2's \s is ASCII only).
_SQL_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _sql_trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def _sql_lenient(c: str) -> str:
    t = f"replace(replace(replace({_sql_trim(c)}, '.', ''), ',', '.'), '%', '')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE) END AS {c}"
    )


CLEAN_SNAPSHOT_NUMBERS_SQL = (
    "SELECT papel, segmento, "
    + ", ".join(_sql_lenient(c) for c in FUND_MEASURES)
    + " FROM fund_listing_text"
)


def clean_snapshot_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient snapshot rule on the 11 fund measures of the listing text."""
    return clean.clean_numbers(read_fund_text(spark, data_dir))


def _sql_strict(c: str, thousands: bool, percent: bool, cast: str = "DOUBLE") -> str:
    t = _sql_trim(c)
    if percent:
        t = f"replace({t}, '%', '')"
    if thousands:
        t = f"replace({t}, '.', '')"
    t = f"replace({t}, ',', '.')"
    value = f"CAST({t} AS DOUBLE)"
    if percent:
        value = f"{value} / 100"
    if cast != "DOUBLE":
        value = f"CAST({value} AS {cast})"
    return f"CASE WHEN {_sql_trim(c)} = '' THEN NULL ELSE {value} END AS {c}"


CLEAN_FUND_NUMBERS_SQL = "SELECT papel, segmento, " + ", ".join(
    [
        _sql_strict("cotacao", True, False),
        _sql_strict("ffo_yield", False, True),
        _sql_strict("dividend_yield", False, True),
        _sql_strict("pvp", True, False),
        _sql_strict("valor_de_mercado", True, False),
        _sql_strict("liquidez", True, False),
        _sql_strict("qtd_de_imoveis", True, False, "BIGINT"),
        _sql_strict("preco_m2", True, False),
        _sql_strict("aluguel_m2", True, False),
        _sql_strict("cap_rate", False, True),
        _sql_strict("vacancia_media", False, True),
    ]
) + " FROM fund_listing_text"

_STOCK_PERCENT = ("dy", "margebit", "margliq", "roic", "roe", "crescrec5a")
CLEAN_STOCK_NUMBERS_SQL = "SELECT papel, " + ", ".join(
    _sql_strict(c, True, c in _STOCK_PERCENT) for c in STOCK_LISTING_COLUMNS[1:]
) + " FROM stock_listing_text"


def clean_fund_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict notebook rules on the fund listing text."""
    return clean.clean_funds(read_fund_text(spark, data_dir))


def clean_stock_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict notebook rules on the stock listing text."""
    return clean.clean_stocks(read_stock_text(spark, data_dir))


# The instant and source label the stamp job uses.
STAMP_AT = dt.datetime(2025, 6, 30, 21, 7, 45, 250000, tzinfo=dt.timezone.utc)
STAMP_SOURCE = "listing_page"

STAMP_INGESTION_SQL = """
SELECT *, '2025-06-30' AS data_ingestao, '2025-06-30 21:07:45' AS timestamp_ingestao,
       'listing_page' AS fonte, '2025-06-30' AS dt
FROM fund_listing_text
"""


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage columns from one UTC instant added to the fund listing rows."""
    return clean.stamp_ingestion(read_fund_text(spark, data_dir), STAMP_AT, STAMP_SOURCE)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund listing profile before and after strict cleaning."""
    raw = read_fund_text(spark, data_dir)
    return profile.profile_before_after(raw, clean.clean_funds(raw))


def profile_stock_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock listing profile before and after strict cleaning."""
    raw = read_stock_text(spark, data_dir)
    return profile.profile_before_after(raw, clean.clean_stocks(raw))


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write listing text as a comma CSV folder and read it back as text."""
    files.write_listing_csv(df, path)
    return files.read_listing_csv(df.sparkSession, path, FUND_LISTING_TEXT)


def listing_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fund listing text through a comma CSV and back, nothing lost."""
    df = read_fund_text(spark, data_dir).select(*FUND_LISTING_TEXT.fieldNames())
    return csv_roundtrip(df, run_dir(spark, "listing-csv"))


def clean_and_export(raw: DataFrame, cleaner, path: str) -> tuple[DataFrame, DataFrame]:
    """Clean listing text strictly and export it as a spreadsheet CSV.

    The after-cleaning profile aggregates every cleaned column, so any
    unreadable value fails the job there, before anything is written. Returns
    the profile and the export read back.
    """
    cleaned = cleaner(raw)
    report = profile.profile_before_after(raw, cleaned)
    report = report.sparkSession.createDataFrame(report.collect(), report.schema)
    files.export_spreadsheet_csv(cleaned, path)
    back = files.read_spreadsheet_csv(raw.sparkSession, path, cleaned.schema)
    return report, back


def clean_export_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cleaned fund listing, exported for spreadsheets."""
    _, back = clean_and_export(read_fund_text(spark, data_dir), clean.clean_funds,
                               run_dir(spark, "clean-funds"))
    return back


def clean_export_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cleaned stock listing, exported for spreadsheets."""
    _, back = clean_and_export(read_stock_text(spark, data_dir), clean.clean_stocks,
                               run_dir(spark, "clean-stocks"))
    return back
