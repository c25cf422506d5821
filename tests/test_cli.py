"""Command-line argument handling (no Spark session is started here)."""

from __future__ import annotations

import pytest

from starloom.cli import _parser


def test_fact_load_arguments():
    a = _parser().parse_args(["fct_orders_load", "--folder", "/data/src", "--start", "1995-01-01", "--end", "1996-01-01"])
    assert (a.job, a.folder, a.start, a.end, a.namespace) == ("fct_orders_load", "/data/src", "1995-01-01", "1996-01-01", None)


def test_backfill_arguments_and_unknown_jobs():
    a = _parser().parse_args(["backfill_orders", "--folder", "x", "--namespace", "facts", "--max-months", "3"])
    assert a.max_months == 3 and a.namespace == "facts"
    with pytest.raises(SystemExit):
        _parser().parse_args(["drop_everything", "--folder", "x"])
