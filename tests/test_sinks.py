"""Round trips through every sink: written, read back, written again."""

from __future__ import annotations

import os

import pytest

from marketpanel.operators import conform, summarize
from marketpanel.schemas import FUND_LISTING_TEXT
from marketpanel.sources import files
from tests.test_indicators import golden_raw


def test_listing_csv_roundtrip(spark, scratch):
    # Made-up listing text with commas, quotes, line breaks, spaces and accents.
    rows = [
        ("AAAA11", "Logística, \"A\"", "1.234,56", " 8,50% ", "", None, "a\nb",
         "x", "1", "2", "3", "4", "5"),
        ("BBBB11", "Híbrido", None, "", "1", "2", "3", "4", "5", "6", "7", "8", "9"),
    ]
    df = spark.createDataFrame(rows, FUND_LISTING_TEXT)
    path = os.path.join(scratch, "csv")
    files.write_listing_csv(df, path)
    back = sorted(files.read_listing_csv(spark, path, FUND_LISTING_TEXT).collect())
    expected = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert [tuple(r) for r in back] == expected
    files.write_listing_csv(df, path, keep_empty=True)
    kept = sorted(tuple(r) for r in files.read_listing_csv(spark, path, FUND_LISTING_TEXT,
                                                           keep_empty=True).collect())
    assert kept == sorted(rows)


def test_large_csv_files_are_split(spark, scratch):
    rows = [tuple(f"{k} {c}, \"é\" " for c in range(13)) for k in range(3_000)]
    path = os.path.join(scratch, "large")
    files.write_listing_csv(spark.createDataFrame(rows, FUND_LISTING_TEXT).coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = files.read_listing_csv(spark, path, FUND_LISTING_TEXT, row_per_line=True)
        assert back.rdd.getNumPartitions() > 4
        assert sorted(map(tuple, back.collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("place", [0, 5, 12])
def test_line_breaks_do_not_pass_for_rows(spark, scratch, place):
    # Made-up text: one field goes on in a second line.
    row = ["x"] * 13
    row[place] = "a\nb"
    path = os.path.join(scratch, "broken")
    files.write_listing_csv(spark.createDataFrame([tuple(row)], FUND_LISTING_TEXT), path)
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        files.read_listing_csv(spark, path, FUND_LISTING_TEXT, row_per_line=True).collect()


def test_spreadsheet_export_has_mark_and_values(spark, scratch):
    summary = summarize.daily_summary(conform.kept_snapshots(golden_raw(spark)))
    path = os.path.join(scratch, "export")
    files.export_spreadsheet_csv(summary.coalesce(1), path)
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    with open(os.path.join(path, part), "rb") as fh:
        head = fh.read(40)
    assert head.startswith("﻿dt;papel;segmento".encode("utf-8"))
    back = files.read_spreadsheet_csv(spark, path, summary.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, summary.collect()))


def test_command_line_refine(spark, scratch):
    from marketpanel.__main__ import main

    src = os.path.join(scratch, "raw")
    golden_raw(spark).write.parquet(src)
    assert main(["refine", "--source", src, "--database", "marketpanel_test_cli",
                 "--path", os.path.join(scratch, "t"), "--partition-by", "dt"]) == 0
    assert spark.table("marketpanel_test_cli.ticker_indicators").count() == 11


def test_refined_bars_can_be_rebuilt_in_one_session(spark, scratch):
    import datetime as dt

    from marketpanel.plans.bars import refine_bars
    from marketpanel.schemas import PRICE_BARS

    at = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    for close in (10.0, 11.0):
        bars = spark.createDataFrame([("T1", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, close, 5, at)], PRICE_BARS)
        table = refine_bars(bars, os.path.join(scratch, "bars"), "default.rebuilt_bars", at)
        assert [r.close for r in table.collect()] == [close]
