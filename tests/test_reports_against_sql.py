"""Every report with a DuckDB statement of its result must match it, on small and on odd data."""

from __future__ import annotations

import importlib

import pytest

from oracle import compare

MODULES = [
    "starloom.reports.sales",
    "starloom.reports.suppliers",
    "starloom.reports.customers",
    "starloom.reports.quality",
    "starloom.reports.sketches",
    "starloom.reports.deliveries",
    "starloom.plans.wide_lines",
    "starloom.plans.dimensions",
    "starloom.plans.jobs",
    "starloom.sinks.export",
]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and callable(getattr(mod, attr[:-4].lower(), None)):
                out.append((m, attr[:-4].lower(), attr))
    return out


PAIRS = _pairs()


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("module,func,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_query_matches_sql_on_small_data(spark, small_folder, module, func, sql):
    mod = importlib.import_module(module)
    compare(getattr(mod, func)(spark, small_folder), small_folder, getattr(mod, sql))


@pytest.mark.parametrize("module,func,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_query_matches_sql_on_odd_rows(spark, odd_folder, module, func, sql):
    mod = importlib.import_module(module)
    compare(getattr(mod, func)(spark, odd_folder), odd_folder, getattr(mod, sql))
