"""Properties: number round trips, order independence, window bounds."""

from __future__ import annotations

import os

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from marketpanel.operators import conform, timeseries
from tests.test_indicators import golden_raw


def pt_br(cents: int, percent: bool = False) -> str:
    """Print a number of cents the pt-BR way: 1234567 -> '12.345,67'."""
    text = f"{cents / 100:,.2f}".replace(",", "_").replace(".", ",").replace("_", ".")
    return text + ("%" if percent else "")


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=7), st.integers(min_value=0, max_value=10**6))
def test_indicators_ignore_row_order_and_partitioning(spark, parts, seed):
    raw = golden_raw(spark)
    base = sorted(map(tuple, timeseries.ticker_indicators(conform.kept_snapshots(raw)).collect()),
                  key=str)
    shuffled = raw.orderBy(F.rand(seed)).repartition(parts)
    again = sorted(map(tuple, timeseries.ticker_indicators(conform.kept_snapshots(shuffled))
                       .collect()), key=str)
    assert base == again


def test_moving_average_within_extremes(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "fund_snapshots.parquet"))
    ind = timeseries.ticker_indicators(conform.kept_snapshots(raw))
    eps = 1e-9
    bad = ind.filter(
        (F.col("media_movel_7d_cotacao") < F.col("cotacao_min_periodo") - eps)
        | (F.col("media_movel_7d_cotacao") > F.col("cotacao_max_periodo") + eps)
        | (F.col("dias_desde_primeiro_registro") < 0)
    )
    assert bad.count() == 0
    assert ind.count() > 0


_CELL = st.text(alphabet=st.sampled_from(list("aZ9 ,.%-&<>\"'í\xa0ç")), max_size=12)
