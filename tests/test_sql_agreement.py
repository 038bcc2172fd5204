"""Tests that every report with reference SQL matches its result exactly, whichever plans the size limits select."""

import importlib

import pytest

from tabknn.catalog import discover_reports

# Maps each setup name to its (session fixture, tables fixture) pair.
SETUPS = {
    "supplied": ("spark", "small_tables"),
    "odd": ("tight", "odd_tables"),
    "lone": ("spark", "lone_tables"),
    "empty": ("spark", "empty_tables"),
}

CASES = [
    pytest.param(f"{setup}-{name}", marks=pytest.mark.compares(report, sql, *fixtures))
    for setup, fixtures in SETUPS.items()
    for name, report in discover_reports().items()
    if (
        sql := getattr(
            importlib.import_module(f"{report.__module__}_sql"), name.upper(), None
        )
    )
]


@pytest.mark.parametrize("case", CASES)
def test_report_matches_sql(request, sql_comparisons, case):
    sql_comparisons[request.node.nodeid].result()
