"""Sketch estimates and profiles against exact, brute-force counts."""

from __future__ import annotations

import os

import duckdb

from marketpanel.plans import fund_tables, listings


def test_funds_per_day_estimate(spark, sf001):
    got = {r.dt: (r.rows, r.funds_estimate)
           for r in fund_tables.approx_distinct_funds_per_day(spark, sf001).collect()}
    kept = duckdb.sql(
        f"SELECT dt, count(*), count(DISTINCT papel) FROM ({fund_tables.KEPT_ROWS_SQL.replace('fund_snapshots', repr(os.path.join(sf001, 'fund_snapshots.parquet')))}) k GROUP BY dt"
    ).fetchall()
    assert len(kept) == len(got)
    for day, rows, funds in kept:
        est_rows, est = got[day]
        assert est_rows == rows
        if funds < 10:
            assert est == funds
        assert abs(est - funds) <= 0.05 * funds


def test_column_profile_estimate(spark, sf001):
    path = os.path.join(sf001, "fund_snapshots.parquet")
    got = {r.column_name: r for r in fund_tables.approx_column_profile(spark, sf001).collect()}
    assert len(got) == 17
    for name, r in got.items():
        nn, distinct, rows = duckdb.sql(
            f"SELECT count({name}), count(DISTINCT {name}), count(*) FROM '{path}'"
        ).fetchall()[0]
        assert (r.non_null, r.row_count) == (nn, rows)
        assert abs(r.distinct_estimate - distinct) <= 0.05 * distinct


def test_profile_before_and_after_cleaning(spark, sf001):
    prof = {(r.stage, r.column_name): r for r in listings.profile_columns(spark, sf001).collect()}
    raw = spark.read.parquet(os.path.join(sf001, "fund_listing_text.parquet"))
    rows = raw.count()
    for i, c in enumerate(raw.columns):
        r = prof[("raw", c)]
        assert (r.position, r.data_type, r.row_count) == (i + 1, "string", rows)
        assert r.non_null == raw.filter(raw[c].isNotNull()).count()
    assert prof[("clean", "qtd_de_imoveis")].data_type == "bigint"
    assert prof[("clean", "cotacao")].data_type == "double"
    assert prof[("clean", "papel")].data_type == "string"


def test_profile_merges_sketches_across_many_tasks(spark, sf001):
    from marketpanel.operators import profile

    raw = spark.read.parquet(os.path.join(sf001, "fund_snapshots.parquet"))
    spread = raw.repartition(40)
    got = {r.column_name: r for r in profile.approx_column_profile(spread).collect()}
    for name in ("papel", "segmento", "cotacao", "dt"):
        exact = raw.select(name).dropna().distinct().count()
        # below the sketch's nominal size the merged estimate is exact
        assert got[name].distinct_estimate == exact
        assert got[name].row_count == raw.count()


def test_coverage_compares_rows_as_they_landed(spark):
    from pyspark.sql import functions as F

    from marketpanel.operators import quality
    from tests.test_indicators import golden_raw

    one = golden_raw(spark).filter(F.col("dt") == "2024-01-02").limit(1)
    times = [one.withColumn("timestamp_ingestao", F.lit(t)) for t in ("unreadable", "also unreadable", "unreadable")]
    row = quality.daily_coverage(times[0].union(times[1]).union(times[2])).first()
    assert (row.rows, row.repeated_rows) == (3, 1)


def test_preview_rows_are_rows_of_the_detail(spark, sf0001):
    from collections import Counter

    preview = Counter(map(tuple, fund_tables.detail_preview(spark, sf0001).collect()))
    assert sum(preview.values()) == 20
    assert not preview - Counter(map(tuple, fund_tables.renamed_detail(spark, sf0001).collect()))


def test_stock_profile_counts(spark, sf0001):
    path = os.path.join(sf0001, "stock_listing_text.parquet")
    rows, filled = duckdb.sql(f"SELECT count(*), count(dy) FROM '{path}'").fetchall()[0]
    found = {r.stage: r for r in listings.profile_stock_columns(spark, sf0001).collect() if r.column_name == "dy"}
    assert len(found) == 2
    assert {(r.row_count, r.non_null) for r in found.values()} == {(rows, filled)}


def test_bar_table_holds_the_current_bars(spark, sf0001):
    from marketpanel.plans import bars

    columns = ["ticker", "date", "close", "volume"]
    got = bars.register_price_bar_table(spark, sf0001).select(columns)
    expected = bars.current_price_bars(spark, sf0001).select(columns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
