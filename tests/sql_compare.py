"""DuckDB views over a data folder and an order-free row comparison."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ("form_responses", "form_uploads", "checkin_entries", "journal_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("", None)
    if isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return ("nan", None) if math.isnan(f) else ("n", round(f, 6))
    if isinstance(v, datetime):
        return ("t", v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def same_rows(got, got_cols, want, want_cols, tol=1e-6) -> str:
    """'' when the two row multisets are equal (numbers to a tolerance), else why not."""
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return f"columns differ: {got_cols} vs {want_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, w) in enumerate(zip(x, y)):
            if u == w:
                continue
            if u[0] == w[0] == "n" and abs(u[1] - w[1]) <= tol * max(1.0, abs(w[1])):
                continue
            return f"row {i} column {got_cols[j]}: {x} vs {y}"
    return ""
