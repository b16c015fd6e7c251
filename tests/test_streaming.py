"""Streams equal the batch jobs on the same files."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from marketpanel.operators import conform, summarize
from marketpanel.schemas import PRICE_BARS, RAW_SNAPSHOT, SNAPSHOT_COLUMNS
from marketpanel.operators import bars
from marketpanel.streaming import bars as bar_streams
from marketpanel.streaming import notifications, silence
from marketpanel.streaming import snapshots as snap_streams
from tests.test_indicators import golden_raw


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_streaming_summary_matches_batch(spark, scratch):
    raw = golden_raw(spark).select(*SNAPSHOT_COLUMNS)
    landing = os.path.join(scratch, "in")
    for k in range(3):
        raw.filter(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == k).coalesce(1) \
            .write.parquet(os.path.join(landing, f"a{k}"))
    out, ck = os.path.join(scratch, "summary"), os.path.join(scratch, "ck")
    for _ in range(2):
        stream = snap_streams.snapshot_stream(spark, landing, RAW_SNAPSHOT, 1, recursive=True)
        snap_streams.streaming_daily_summary(stream, out, ck).awaitTermination()
    expected = summarize.daily_summary(conform.kept_snapshots(raw))
    got = spark.read.parquet(out).withColumn("dt", F.col("dt").cast("date"))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_bar_refresh_matches_batch(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 2, 1, 0, tzinfo=dt.timezone.utc)
    d = [dt.date(2024, 1, i) for i in range(1, 6)]
    rows = [("T1", d[i], 1.0, 2.0, 0.5, 10.0 + i, 100, t0 + dt.timedelta(days=i)) for i in range(5)]
    rows += [("T1", d[1], 1.0, 2.0, 0.5, 99.0, 100, t0 + dt.timedelta(days=9))]  # late correction
    rows += [("T2", d[0], 1.0, 2.0, 0.5, None, 5, t0)]
    df = spark.createDataFrame(rows, PRICE_BARS)
    landing = os.path.join(scratch, "downloads")
    for i, r in enumerate(sorted(rows, key=lambda r: r[-1])):
        spark.createDataFrame([r], PRICE_BARS).coalesce(1).write.parquet(os.path.join(landing, f"f{i:03d}"))
    out, ck = os.path.join(scratch, "refined"), os.path.join(scratch, "ck")
    stream = bar_streams.bar_stream(spark, landing, max_files_per_trigger=2, recursive=True)
    bar_streams.refresh_bars(stream, out, ck).awaitTermination()
    cols = ["ticker", "date", "close", "media_movel_3_dias"]
    expected = bars.refined_bars(df, t0)
    assert _rows(bar_streams.read_refined_bars(spark, out), cols) == _rows(expected, cols)


def test_notification_filter(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    # Made-up storage notifications.
    events = spark.createDataFrame([
        (1, t, "ObjectCreated:Put", "b", "raw/x/dt%3D2024-01-05/a+b.parquet", 1, "s1"),
        (2, t, "ObjectCreated:Put", "b", "raw/x/dt%3D2024-01-05/a+b.parquet", 1, "s1"),
        (3, t, "ObjectRemoved:Delete", "b", "raw/x/dt=2024-01-05/c.parquet", None, "s2"),
        (4, t, "ObjectCreated:Put", "b", "raw/x/dt=2024-01-05/_SUCCESS", 0, "s3"),
        (5, t, "ObjectCreated:Put", "b", "raw/x/dt=2024-01-06/d.PARQUET", 1, "s4"),
        (6, t, "ObjectCreated:Put", "b", "inputs/dt=2024-01-06/e.parquet", 1, "s5"),
        (7, t, "ObjectCreated:Put", "b", "raw/x/f.parquet", 1, "s6"),
        (8, t, "ObjectCreated:Put", "b", "raw/dt=2024-01-07/100%_a.parquet", 1, "s7"),
    ], "event_id long, event_time timestamp, event_name string, bucket string, "
       "object_key string, object_size long, sequencer string")
    days = {r.dt: (r.new_files, r.events) for r in
            notifications.refresh_days(notifications.counted_arrivals(events)).collect()}
    assert days == {dt.date(2024, 1, 5): (1, 2), dt.date(2024, 1, 7): (1, 1), None: (1, 1)}


def test_unreadable_history_stops_the_refresh(spark, scratch):
    import datetime as dt

    import pytest

    at = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)
    out = os.path.join(scratch, "refined")
    refresh = bar_streams.BarRefresher(out, os.path.join(scratch, "staging"))

    def bar(day):
        return spark.createDataFrame([("0071", dt.date(2024, 1, day), 1.0, 2.0, 0.5, 10.0, 5, at)], PRICE_BARS)

    refresh(bar(2), 0)
    assert [r.ticker for r in bar_streams.read_refined_bars(spark, out).collect()] == ["0071"]
    stored = os.path.join(out, "ticker=0071")
    before = sorted(os.listdir(stored))
    with open(os.path.join(stored, "part-broken.parquet"), "w") as f:
        f.write("deliberately not a Parquet file")
    with pytest.raises(Exception):
        refresh(bar(3), 1)
    assert sorted(os.listdir(stored)) == sorted([*before, "part-broken.parquet"])


def crash_while_publishing(folder):
    """What is left when a job dies after Spark deleted an old partition and before it moved the new one in place."""
    os.rename(folder, os.path.join(os.path.dirname(os.path.dirname(folder)), "lost-" + os.path.basename(folder)))


def test_replay_after_a_crash_keeps_the_bars(spark, scratch):
    import datetime as dt

    at = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
    out = os.path.join(scratch, "refined")
    refresh = bar_streams.BarRefresher(out, os.path.join(scratch, "staging"))
    batches = [spark.createDataFrame([("T1", dt.date(2024, 1, day), 1.0, 2.0, 0.5, float(day), 5, at) for day in days], PRICE_BARS)
               for days in ((1, 2, 3), (4,))]
    for k, batch in enumerate(batches):
        refresh(batch, k)
    before = _rows(bar_streams.read_refined_bars(spark, out), bar_streams.REFINED_ORDER)
    assert len(before) == 4
    crash_while_publishing(os.path.join(out, "ticker=T1"))
    refresh(batches[1], 1)
    assert _rows(bar_streams.read_refined_bars(spark, out), bar_streams.REFINED_ORDER) == before


def test_grouped_tickers_share_folders_and_keep_their_own_history(spark, scratch):
    import datetime as dt

    at = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
    out = os.path.join(scratch, "refined")
    refresh = bar_streams.BarRefresher(out, os.path.join(scratch, "staging"), groups=2)

    def bars_of(tickers, days, close):
        return spark.createDataFrame([(t, dt.date(2024, 1, d), 1.0, 2.0, 0.5, close, 5, at) for t in tickers for d in days], PRICE_BARS)

    names = [f"{k:04d}" for k in range(20)]
    refresh(bars_of(names, (1, 2), 3.0), 0)
    assert len([d for d in os.listdir(out) if "=" in d]) == 2
    before = {(r.ticker, r.date): r for r in bar_streams.read_refined_bars(spark, out).collect()}
    time.sleep(1.1)
    refresh(bars_of(names[:1], (2, 3), 6.0), 1)
    after = {(r.ticker, r.date): r for r in bar_streams.read_refined_bars(spark, out).collect()}
    assert {k: r for k, r in after.items() if k[0] != "0000"} == {k: r for k, r in before.items() if k[0] != "0000"}
    changed = [after["0000", dt.date(2024, 1, d)] for d in (1, 2, 3)]
    assert [r.media_movel_3_dias for r in changed] == [3.0, 4.5, 5.0]
    assert all(r.data_processamento > before["0000", dt.date(2024, 1, 1)].data_processamento for r in changed)
    crash_while_publishing(max((os.path.join(out, d) for d in os.listdir(out) if "=" in d), key=os.path.getmtime))
    refresh(bars_of(names[:1], (2, 3), 6.0), 1)
    assert {(r.ticker, r.date): r for r in bar_streams.read_refined_bars(spark, out).collect()} == after


def test_replay_after_a_crash_keeps_the_summary(spark, scratch):
    out = os.path.join(scratch, "summary")
    upsert = snap_streams.SummaryUpserter(out, os.path.join(scratch, "staging"))
    summary = summarize.daily_summary(conform.kept_snapshots(golden_raw(spark)))
    batches = [summary.filter("papel <> 'AAAA11'"), summary.filter("papel = 'AAAA11'"), summary.limit(0)]
    for k, batch in enumerate(batches):
        upsert(batch, k)
    before = _rows(spark.read.parquet(out), summary.columns)
    assert len(before) == summary.count()
    crash_while_publishing(os.path.join(out, "dt=2024-01-02"))
    upsert(batches[1], 1)
    assert _rows(spark.read.parquet(out), summary.columns) == before


def test_one_alert_per_silence(spark, scratch):
    import datetime as dt

    # Made-up arrivals; the stream stops after each file and goes on from its checkpoint.
    files = [
        [("A", "2024-01-01 00:00:00"), ("B", "2024-01-01 00:00:00"), ("C", "2024-01-01 00:00:00"), (" ", "2024-01-01 00:00:00")],
        [("b", "2024-01-01 00:00:00"), ("B", "2024-01-08 00:00:00"), ("C", "2024-01-08 00:00:00"), ("C", "not a time")],
        [(" C ", "2024-01-08 00:00:01")],
        [("A", "2024-01-20 00:00:00"), ("A", "2024-01-30 00:00:00"), (None, "2024-03-01 00:00:00")],
    ]
    expected = [[], [], ["A 2024-01-01 00:00:00"],
                ["A 2024-01-01 00:00:00", "A 2024-01-20 00:00:00", "B 2024-01-08 00:00:00", "C 2024-01-08 00:00:01"]]
    landing, out, ck = (os.path.join(scratch, name) for name in ("in", "out", "ck"))
    for k, rows in enumerate(files):
        named = [{"papel": papel, "timestamp_ingestao": at} for papel, at in rows]
        full = [tuple(r.get(f.name) for f in RAW_SNAPSHOT.fields) for r in named]
        spark.createDataFrame(full, RAW_SNAPSHOT).coalesce(1).write.parquet(os.path.join(landing, f"f{k}"))
        for _ in range(2 if k == 2 else 1):
            stream = snap_streams.snapshot_stream(spark, landing, RAW_SNAPSHOT, recursive=True)
            silence.raise_alerts(stream, out, ck).awaitTermination()
        found = spark.read.schema(silence.ALERT_SCHEMA).parquet(out).collect()
        assert sorted(f"{r.papel} {r.last_seen}" for r in found) == expected[k]
        assert all(r.alert_at - r.last_seen == dt.timedelta(hours=168) for r in found)


def test_alerts_are_found_without_python_workers(spark, scratch):
    # A worker call for each fund and batch would take most of the time of a feed with many funds.
    spark.createDataFrame([], RAW_SNAPSHOT).write.parquet(scratch, mode="overwrite")
    alerts = silence.silent_funds(silence.arrivals(snap_streams.snapshot_stream(spark, scratch)))
    assert "Pandas" not in alerts._jdf.queryExecution().analyzed().toString()


def test_a_merged_day_is_one_file(spark, scratch):
    out = os.path.join(scratch, "summary")
    upsert = snap_streams.SummaryUpserter(out, os.path.join(scratch, "staging"))
    summary = summarize.daily_summary(conform.kept_snapshots(golden_raw(spark)))
    upsert(summary.repartition(5, "papel"), 0)
    upsert(summary.repartition(5, "papel"), 1)
    for day in (d for d in os.listdir(out) if d.startswith("dt=")):
        assert len([f for f in os.listdir(os.path.join(out, day)) if f.endswith(".parquet")]) == 1
    assert _rows(spark.read.parquet(out), summary.columns) == _rows(summary, summary.columns)


def test_arriving_pages_are_parsed_once_and_land_as_one_file_a_day(spark, scratch):
    import datetime as dt

    from marketpanel.schemas import PAGES
    from marketpanel.streaming import pages as page_streams

    # Made-up pages of one day, in several files; the last has no table.
    html = '<table id="tabelaResultado"><tr><th>Papel</th></tr><tr><td>AAAA11</td><td>S</td><td>1,5</td></tr></table>'
    given = {"fetched_at": dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), "url": "u"}
    rows = [{**given, "page_id": k, "html": html if k < 5 else "<p>"} for k in range(6)]
    landing, out, report, ck = (os.path.join(scratch, name) for name in ("in", "out", "report", "ck"))
    pages = spark.createDataFrame([tuple(r.get(f.name) for f in PAGES.fields) for r in rows], PAGES)
    pages.repartition(3).write.parquet(landing)
    for _ in range(2):
        for query in page_streams.ingest_page_stream(page_streams.page_stream(spark, landing), out, report, ck):
            query.awaitTermination()
    assert sorted((r.page_id, r.papel, r.cotacao) for r in page_streams.read_landed_rows(spark, out).collect()) == [
        (k, "AAAA11", 1.5) for k in range(5)]
    assert [tuple(r) for r in spark.read.parquet(report).collect()] == [(5, "no_table")]
    assert len([f for f in os.listdir(os.path.join(out, "dt=2024-01-02")) if f.endswith(".parquet")]) == 1
    assert spark.read.parquet(os.path.join(ck, "tables")).count() == 6
