"""Command line for the scheduled jobs.

    python -m marketpanel refine   --source raw.fund_snapshots --database refined --path /lake/refined
    python -m marketpanel ingest   --pages /lake/pages --landing /lake/raw/fund_snapshots --report /lake/reports/skipped
    python -m marketpanel refresh  --landing /lake/raw/fund_snapshots --database refined --path /lake/refined --checkpoint /lake/checkpoints/refresh
    python -m marketpanel bars     --bars /lake/raw/price_bars --path /lake/refined/bars --table refined.price_bars
    python -m marketpanel export   --listing /lake/text/fund_listing --kind fund --path /lake/exports/funds

Each command builds (or joins) a Spark session with the recommended
settings; cluster options come from ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="marketpanel", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refine", help="rebuild the three refined fund tables")
    r.add_argument("--source", required=True, help="raw snapshot table name or Parquet path")
    r.add_argument("--database", required=True)
    r.add_argument("--path", required=True, help="base folder of the published tables")
    r.add_argument("--partition-by", default="dt,papel")

    i = sub.add_parser("ingest", help="stored listing pages -> dated raw snapshots")
    i.add_argument("--pages", required=True, help="Parquet folder of stored pages")
    i.add_argument("--landing", required=True)
    i.add_argument("--report", required=True, help="where skipped pages are reported")
    i.add_argument("--strict", action="store_true", help="fail when any page is skipped")

    f = sub.add_parser("refresh", help="bring the refined tables up to date with new files")
    f.add_argument("--landing", required=True)
    f.add_argument("--database", required=True)
    f.add_argument("--path", required=True)
    f.add_argument("--checkpoint", required=True)

    b = sub.add_parser("bars", help="refine downloaded price bars and declare their table")
    b.add_argument("--bars", required=True, help="Parquet folder of downloaded bars")
    b.add_argument("--path", required=True)
    b.add_argument("--table", required=True)

    e = sub.add_parser("export", help="strictly clean a listing and export it for spreadsheets")
    e.add_argument("--listing", required=True, help="folder of listing text")
    e.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    e.add_argument("--row-per-line", action="store_true", help="no CSV field holds a line break, so large files can be split")
    e.add_argument("--kind", choices=("fund", "stock"), required=True)
    e.add_argument("--path", required=True)
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    from marketpanel.session import build_session

    spark = build_session(f"marketpanel-{args.command}")
    if args.command == "refine":
        from marketpanel.plans.refine import refine

        parts = tuple(c for c in args.partition_by.split(",") if c)
        refine(spark, args.source, args.database, args.path, partition_by=parts).show()
    elif args.command == "ingest":
        from marketpanel.plans.pages import ingest_pages

        pages = spark.read.parquet(args.pages)
        ingest_pages(pages, args.landing, args.report, strict=args.strict)
    elif args.command == "refresh":
        from marketpanel.streaming.snapshots import refresh_on_arrival

        refresh_on_arrival(spark, args.landing, args.database, args.path, args.checkpoint) \
            .awaitTermination()
    elif args.command == "bars":
        from marketpanel.plans.bars import refine_bars

        refine_bars(spark.read.parquet(args.bars), args.path, args.table)
    elif args.command == "export":
        from marketpanel.operators import clean
        from marketpanel.plans.listings import clean_and_export
        from marketpanel.schemas import FUND_LISTING_TEXT, STOCK_LISTING_TEXT
        from marketpanel.sources.files import read_listing_csv

        schema = FUND_LISTING_TEXT if args.kind == "fund" else STOCK_LISTING_TEXT
        if args.format == "csv":
            raw = read_listing_csv(spark, args.listing, schema, row_per_line=args.row_per_line)
        else:
            raw = spark.read.schema(schema).parquet(args.listing)
        cleaner = clean.clean_funds if args.kind == "fund" else clean.clean_stocks
        report, _ = clean_and_export(raw, cleaner, args.path)
        report.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
