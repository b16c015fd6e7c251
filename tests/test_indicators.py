"""Golden series for typing, key filter, daily tables and indicator windows."""

from __future__ import annotations

import datetime as dt

import pytest

from marketpanel.operators import conform, summarize, timeseries
from marketpanel.schemas import RAW_SNAPSHOT

# A made-up fund history: (papel, segmento, dt, cotacao, valor_de_mercado);
# other measures NULL.
SERIES = [
    ("AAAA11", "Log", "2024-01-01", 10.0, 100.0),
    ("AAAA11", "Log", "2024-01-02", 11.0, 100.0),
    ("AAAA11", "Log", "2024-01-02", 13.0, 100.0),
    ("AAAA11", "Log", "2024-01-03", 14.0, 100.0),
    ("AAAA11", "Log", "2024-01-05", None, None),
    ("AAAA11", "Log", "2024-01-08", 16.0, 100.0),
    ("AAAA11", "Log", "2024-01-09", 8.0, 100.0),
    ("AAAA11", "Log", "2024-01-10", 18.0, 100.0),
    ("AAAA11", "Log", "2024-01-11", 22.0, 100.0),
    ("BBBB11", None, "2024-01-01", 99.0, 500.0),
    ("BBBB11", "Hotel", "2024-01-02", 50.0, 500.0),
    ("BBBB11", "Lajes", "2024-01-02", 60.0, 500.0),
    ("CCCC11", "", "2024-01-03", 5.0, 50.0),
    ("CCCC11", "Log", "not-a-date", 6.0, 50.0),
    (None, "Log", "2024-01-01", 1.0, 1.0),
]

# papel, segmento, dt, rows, price, market value, moving avg, change, max, min, days
EXPECTED = [
    ("AAAA11", "Log", "2024-01-01", 1, 10, 100, 10, None, 22, 8, 0),
    ("AAAA11", "Log", "2024-01-02", 2, 12, 200, 11, 2, 22, 8, 1),
    ("AAAA11", "Log", "2024-01-03", 1, 14, 100, 12, 2, 22, 8, 2),
    ("AAAA11", "Log", "2024-01-05", 1, None, None, 12, None, 22, 8, 4),
    ("AAAA11", "Log", "2024-01-08", 1, 16, 100, 13, None, 22, 8, 7),
    ("AAAA11", "Log", "2024-01-09", 1, 8, 100, 12, -8, 22, 8, 8),
    ("AAAA11", "Log", "2024-01-10", 1, 18, 100, 13, 10, 22, 8, 9),
    ("AAAA11", "Log", "2024-01-11", 1, 22, 100, 15, 4, 22, 8, 10),
    ("BBBB11", "Hotel", "2024-01-02", 1, 50, 500, 50, None, 60, 50, 0),
    ("BBBB11", "Lajes", "2024-01-02", 1, 60, 500, 55, 10, 60, 50, 0),
    ("CCCC11", "", "2024-01-03", 1, 5, 50, 5, None, 5, 5, 0),
]


def golden_raw(spark):
    rows = []
    for papel, seg, day, price, mv in SERIES:
        rows.append((papel, seg, price, None, None, None, mv, None, None, None, None, None, None,
                     "2024-01-12", "2024-01-12 10:00:00", "listing_page", day))
    return spark.createDataFrame(rows, RAW_SNAPSHOT)


def _approx(v):
    return None if v is None else pytest.approx(float(v))


def test_golden_series(spark):
    kept = conform.kept_snapshots(golden_raw(spark))
    summary = {(r.papel, r.segmento, r.dt): r for r in summarize.daily_summary(kept).collect()}
    ind = {(r.papel, r.segmento, r.dt): r for r in timeseries.ticker_indicators(kept).collect()}
    assert len(ind) == len(EXPECTED) == len(summary)
    for papel, seg, day, rows, price, mv, ma, change, hi, lo, days in EXPECTED:
        key = (papel, seg, dt.date.fromisoformat(day))
        assert summary[key].qtd_registros == rows
        r = ind[key]
        assert r.cotacao_media_dia == _approx(price)
        assert r.valor_mercado_total_dia == _approx(mv)
        assert r.media_movel_7d_cotacao == _approx(ma)
        assert r.diferenca_vs_dia_anterior == _approx(change)
        assert r.cotacao_max_periodo == _approx(hi)
        assert r.cotacao_min_periodo == _approx(lo)
        assert r.dias_desde_primeiro_registro == days


def test_kept_and_rejected_cover_every_row(spark):
    raw = golden_raw(spark)
    kept = conform.kept_snapshots(raw).count()
    rejected = conform.missing_keys(raw).collect()
    assert kept + len(rejected) == raw.count()
    reasons = sorted(r.missing_keys for r in rejected)
    assert reasons == ["dt", "papel", "segmento"]


def test_strict_typing(spark):
    rows = [("X", "S") + (None,) * 11 + (d, ts, "f", d) for d, ts in [
        ("2023-02-30", "2024-01-01 25:00:00"),
        ("20230105", "2024-01-01T10:00:00"),
        ("", "2024-01-01 10:00:00"),
        ("2024-01-05", "2024-01-05 23:59:59"),
    ]]
    typed = conform.conform_types(spark.createDataFrame(rows, RAW_SNAPSHOT)).collect()
    assert [r.dt for r in typed] == [None, None, None, dt.date(2024, 1, 5)]
    assert [r.timestamp_ingestao for r in typed][:2] == [None, None]
    assert typed[3].timestamp_ingestao is not None


def test_gaps(spark):
    kept = conform.kept_snapshots(golden_raw(spark))
    gaps = sorted((r.gap_start.isoformat(), r.gap_end.isoformat(), r.missing_days)
                  for r in timeseries.observation_gaps(kept).collect())
    assert gaps == [("2024-01-03", "2024-01-05", 1), ("2024-01-05", "2024-01-08", 2)]
