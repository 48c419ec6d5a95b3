"""Compare a Spark query with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "rollbook" / "plans" / "sql"

TABLES = (
    "visit_register sheet_cells send_offsets response_log program_config district_codes "
    "village_codes village_aliases facility_codes lookup_responses"
).split()


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(spark_df, root: str, sql: str, approx: dict[str, float] | None = None) -> list[str]:
    """Return a list of differences (empty when the results agree as multisets)."""
    cols, drows = duckdb_rows(root, sql)
    scols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        problems.append(f"columns differ: spark={scols} duckdb={cols}")
        return problems
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if approx:
        idx = {i: approx[c] for i, c in enumerate(cols) if c in approx}

        def strip_approx(rows):
            return sorted(((tuple(None if i in idx else v for i, v in enumerate(r)), r) for r in rows), key=lambda x: _key(x[0]))

        a, b = strip_approx(srows), strip_approx(drows)
        if len(a) != len(b):
            return [f"row counts differ: spark={len(a)} duckdb={len(b)}"]
        for (ka, ra), (kb, rb) in zip(a, b):
            if ka != kb:
                problems.append(f"row differs: spark={ra} duckdb={rb}")
            else:
                for i, tol in idx.items():
                    x, y = ra[i], rb[i]
                    if (x is None) != (y is None) or (x is not None and abs(x - y) > tol * max(1.0, abs(y))):
                        problems.append(f"value {cols[i]} out of tolerance: spark={ra} duckdb={rb}")
            if len(problems) > 10:
                break
        return problems
    sa, sb = sorted(srows, key=_key), sorted(drows, key=_key)
    if len(sa) != len(sb):
        problems.append(f"row counts differ: spark={len(sa)} duckdb={len(sb)}")
    from collections import Counter

    ca, cb = Counter(sa), Counter(sb)
    only_s = list((ca - cb).elements())[:5]
    only_d = list((cb - ca).elements())[:5]
    if only_s or only_d:
        problems.append(f"only in spark: {only_s}")
        problems.append(f"only in duckdb: {only_d}")
    return problems


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
