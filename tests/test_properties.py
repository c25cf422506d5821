"""Laws of windows and enrichment, checked on generated dates."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.joins import enrich_with_date
from starloom.operators.windows import window_filter
from starloom.sources.calendar import dim_date

D = dt.date
days = st.dates(min_value=D(1993, 1, 1), max_value=D(1997, 12, 31))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), days), max_size=40), days, days, days)
def test_adjacent_windows_equal_their_union(spark, values, a, b, c):
    lo, mid, hi = sorted((a, b, c))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d date")
    left = window_filter(df, "d", lo, mid)
    right = window_filter(df, "d", mid, hi)
    whole = window_filter(df, "d", lo, hi)
    assert sorted(left.union(right).collect()) == sorted(whole.collect())
    assert whole.count() == sum(1 for v in values if v is not None and lo <= v < hi)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), days, st.dates(min_value=D(2050, 1, 1), max_value=D(2060, 1, 1))), max_size=30))
def test_enrichment_keeps_every_row(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d date")
    cal = dim_date(spark, D(1993, 1, 1), D(1997, 12, 31))
    out = enrich_with_date(df, cal, "d", calendar_rows=1826)
    rows = {r.i: r for r in out.collect()}
    assert len(rows) == len(values)
    for i, v in enumerate(values):
        known = v is not None and v.year < 2000
        assert (rows[i].date_key is not None) == known
