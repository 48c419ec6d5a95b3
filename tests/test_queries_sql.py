"""Every query that has a DuckDB statement beside its code returns exactly what the statement returns.

Both engines read the same Parquet tables; rows are compared as multisets.
The queries run over the small tables and over the odd tables (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import rollbook.plans
from oracle import SQL_DIR, compare


def query_functions() -> dict:
    found = {}
    for m in pkgutil.iter_modules(rollbook.plans.__path__):
        mod = importlib.import_module(f"rollbook.plans.{m.name}")
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", None) == mod.__name__:
                found.setdefault(name, fn)
    return found


FUNCTIONS = query_functions()
CHECKED = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem in FUNCTIONS)


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_statement(spark, small_dir, name):
    df = FUNCTIONS[name](spark, small_dir)
    assert compare(df, small_dir, (SQL_DIR / f"{name}.sql").read_text()) == []


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_statement_on_odd_tables(spark, odd_dir, name):
    df = FUNCTIONS[name](spark, odd_dir)
    assert compare(df, odd_dir, (SQL_DIR / f"{name}.sql").read_text()) == []
