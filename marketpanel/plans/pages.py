"""Jobs over stored listing pages: table extraction, page checks, scraping
to CSV and ingestion into day-partitioned raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from marketpanel.functions import strict_date, utc_text
from marketpanel.operators import clean, conform, extract, timeseries
from marketpanel.operators.panel import ticker_key
from marketpanel.schemas import (
    ADDRESS_CLASS,
    FUND_LISTING_COLUMNS,
    FUND_MEASURES,
    FUND_TABLE_ID,
    RAW_SNAPSHOT,
    SNAPSHOT_COLUMNS,
    STOCK_LISTING_COLUMNS,
)
from marketpanel.session import run_dir, session_time_zone, table_path
from marketpanel.sources import files

PAGES = "listing_pages"
# Source label of rows ingested from stored listing pages.
PAGE_SOURCE = "listing_page"


def stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, PAGES))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pages, spread over the tasks that will parse them."""
    return extract.spread_pages(stored_pages(spark, data_dir))


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell texts of every data row of each page's fund table."""
    return extract.html_table_rows(read_pages(spark, data_dir), FUND_TABLE_ID)


def drop_address_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund table rows without their address cells."""
    return extract.drop_cells(read_pages(spark, data_dir), ADDRESS_CLASS, FUND_TABLE_ID)


def fund_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named text rows of the 13 fund listing columns.

    Rows with more cells are left out. Jobs that save or land listings trust no
    page that has such a row.
    """
    return extract.fitting_rows(stored_pages(spark, data_dir))


# What each fund listing column is called in the header of a page.
FUND_HEADERS = {
    "papel": "Papel",
    "segmento": "Segmento",
    "cotacao": "Cotação",
    "ffo_yield": "FFO Yield",
    "dividend_yield": "Dividend Yield",
    "pvp": "P/VP",
    "valor_de_mercado": "Valor de Mercado",
    "liquidez": "Liquidez",
    "qtd_de_imoveis": "Qtd de imóveis",
    "preco_m2": "Preço do m2",
    "aluguel_m2": "Aluguel por m2",
    "cap_rate": "Cap Rate",
    "vacancia_media": "Vacância Média",
}


def fund_rows_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named text rows of the fund listing, whatever the order of a page's columns."""
    return extract.rows_by_header(read_pages(spark, data_dir), FUND_TABLE_ID, FUND_HEADERS, ADDRESS_CLASS)


def stock_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named text rows of the 21 stock listing columns."""
    return extract.stock_listing(read_pages(spark, data_dir))


def page_extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: listing kind, status, data rows and widest row."""
    return extract.check_pages(read_pages(spark, data_dir))


def broken_markup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund table rows, without address cells, of well-formed and broken pages alike."""
    broken = spark.read.parquet(table_path(data_dir, "broken_pages"))
    pages = extract.spread_pages(stored_pages(spark, data_dir).unionByName(broken))
    return extract.drop_cells(pages, ADDRESS_CLASS, FUND_TABLE_ID)


_SCRAPE_SCHEMA_FUND = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("row_pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in FUND_LISTING_COLUMNS]
)
_SCRAPE_SCHEMA_STOCK = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("row_pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in STOCK_LISTING_COLUMNS]
)


def scrape_to_csv(rows: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Save extracted text rows as a comma CSV with a header (empty cells kept
    as empty text) and return them read back."""
    files.write_listing_csv(rows, path, keep_empty=True)
    return files.read_listing_csv(rows.sparkSession, path, schema, keep_empty=True)


def scrape_fund_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fund listing of the stored pages, saved as a comma CSV."""
    rows = extract.fund_listing(read_pages(spark, data_dir))
    return scrape_to_csv(rows, run_dir(spark, "fund-listing-csv"), _SCRAPE_SCHEMA_FUND)


def scrape_stock_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock listing of the stored pages, saved as a comma CSV."""
    rows = extract.stock_listing(read_pages(spark, data_dir))
    return scrape_to_csv(rows, run_dir(spark, "stock-listing-csv"), _SCRAPE_SCHEMA_STOCK)


def snapshot_rows(pages: DataFrame, source: str = PAGE_SOURCE) -> DataFrame:
    """Pages -> raw fund snapshot rows: fund table rows, lenient numbers and
    lineage from each page's UTC fetch time. Row-local, so it serves batch
    and streaming reads alike."""
    rows = extract.fund_listing(pages, keep=("page_id", "fetched_at"))
    return _stamp_rows(rows, source)


def table_snapshot_rows(tables: DataFrame, source: str = PAGE_SOURCE) -> DataFrame:
    """``snapshot_rows`` over the output of ``extract.page_tables``."""
    rows = extract.listing_from_rows(tables, "fund_rows", FUND_LISTING_COLUMNS, keep=("page_id", "fetched_at"))
    return _stamp_rows(rows, source)


def _stamp_rows(rows: DataFrame, source: str, keep=()) -> DataFrame:
    tz = session_time_zone(rows.sparkSession)
    cleaned = clean.clean_numbers(rows, FUND_MEASURES)
    day = utc_text(F.col("fetched_at"), "yyyy-MM-dd", tz)
    return cleaned.select(
        "page_id",
        "row_pos",
        *keep,
        *FUND_LISTING_COLUMNS,
        day.alias("data_ingestao"),
        utc_text(F.col("fetched_at"), "yyyy-MM-dd HH:mm:ss", tz).alias("timestamp_ingestao"),
        F.lit(source).alias("fonte"),
        day.alias("dt"),
    )


def skipped_tables(tables: DataFrame) -> DataFrame:
    """Pages that give no fund rows, with the reason, from the output of ``extract.page_tables``."""
    checked = extract.check_tables(tables)
    return checked.filter(
        (F.col("listing").isNull()) | (F.col("listing") != "fund") | (F.col("status") != "ok")
    ).select(
        "page_id",
        F.when(F.col("listing").isNull(), F.lit("no_table"))
        .when(F.col("listing") != "fund", F.lit("not_fund_listing"))
        .otherwise(F.col("status"))
        .alias("reason"),
    )


# Rows landed by page ingestion, as read back (``dt`` from the folder names).
INGESTED_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("row_pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in FUND_LISTING_COLUMNS[:2]]
    + [T.StructField(c, T.DoubleType()) for c in FUND_MEASURES]
    + [T.StructField(c, T.StringType()) for c in ("data_ingestao", "timestamp_ingestao", "fonte", "dt")]
)


def ingest_pages(pages: DataFrame, landing: str, report: str, strict: bool = False,
                 work: str | None = None) -> DataFrame:
    """Land the pages' snapshot rows as Snappy Parquet under ``dt=`` folders
    (a rerun replaces the days it writes) and write the skipped-page report.
    Returns the landed rows read back.

    Each page's tables are extracted once into a work table of cell texts
    (under ``work``, by default a fresh folder in the shared work folder);
    the report and the rows are both derived from it, so each page is
    parsed once and the lineage is cut there.

    One bad page must not stop the rest, so by default it is reported and
    skipped; ``strict=True`` fails the job, before anything is landed, when
    any page is skipped.
    """
    from marketpanel.sources.snapshots import write_snapshot

    spark = pages.sparkSession
    work = work or run_dir(spark, "page-tables")
    extract.page_tables(pages, keep=("page_id", "fetched_at")).write.mode("overwrite").parquet(work)
    tables = spark.read.parquet(work)
    skipped_tables(tables).write.mode("overwrite").parquet(report)
    if strict:
        bad = spark.read.parquet(report).limit(1).collect()
        if bad:
            raise ValueError(f"page {bad[0]['page_id']} skipped: {bad[0]['reason']}")
    write_snapshot(table_snapshot_rows(tables), landing)
    return spark.read.schema(INGESTED_SCHEMA).parquet(landing)


def ingest_fund_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fund pages -> raw snapshot rows landed by day."""
    base = run_dir(spark, "ingest-pages")
    return ingest_pages(read_pages(spark, data_dir), f"{base}/landing", f"{base}/skipped")


def pages_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages straight to the per-fund indicator table, nothing landed."""
    rows = snapshot_rows(read_pages(spark, data_dir))
    return timeseries.ticker_indicators(conform.kept_snapshots(rows))


_BACKFILLED_SCHEMA = T.StructType([*RAW_SNAPSHOT.fields, T.StructField("backfilled", T.BooleanType())])


def landed_history(spark: SparkSession, landing: str) -> DataFrame:
    """Rows of a landing folder, with ``backfilled`` true for those added from pages."""
    rows = spark.read.schema(_BACKFILLED_SCHEMA).parquet(landing)
    return rows.select(*SNAPSHOT_COLUMNS, F.coalesce("backfilled", F.lit(False)).alias("backfilled"))


def backfill_from_pages(pages: DataFrame, landing: str) -> None:
    """Add to the landed history the funds and days that only the stored pages have.

    A fund's day is added if no landed row has that day and ticker, whatever the
    ticker's case and surrounding white space; of several pages, the one fetched last
    counts. New files join those under the ``dt`` folders, which stay as they are,
    so a second run finds nothing to add.
    """
    landed = landed_history(pages.sparkSession, landing)
    have = landed.select(strict_date("dt").alias("day"), ticker_key("papel").alias("ticker")).distinct()
    rows = _stamp_rows(extract.fund_listing(pages, keep=("page_id", "fetched_at")), PAGE_SOURCE, keep=("fetched_at",))
    found = rows.withColumns({"day": strict_date("dt"), "ticker": ticker_key("papel")}).filter("ticker <> ''")
    last = F.max(F.struct("fetched_at", "page_id", "row_pos", *SNAPSHOT_COLUMNS)).alias("last")
    missing = found.join(have, ["day", "ticker"], "left_anti").groupBy("day", "ticker").agg(last)
    added = missing.select(*(f"last.{c}" for c in SNAPSHOT_COLUMNS), F.lit(True).alias("backfilled"))
    added.hint("rebalance", "dt").write.mode("append").partitionBy("dt").parquet(landing)
