"""The fund panel, the landing audit and the backfill from stored pages."""

from __future__ import annotations
from marketpanel.plans import landing_audit, pages
from marketpanel.schemas import RAW_SNAPSHOT
from tests.compare import assert_same


def snapshot(papel, segmento, cotacao, time, dt="2024-01-02"):
    values = dict(papel=papel, segmento=segmento, cotacao=cotacao, timestamp_ingestao=f"2024-01-02 {time}", dt=dt)
    return tuple(values.get(f.name) for f in RAW_SNAPSHOT.fields)


def test_audit_matches_sql(spark, sf001):
    assert_same(landing_audit.reconcile_landings(spark, sf001), sf001, landing_audit.RECONCILE_LANDINGS_SQL)
