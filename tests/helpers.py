"""Shared test helpers: DuckDB views over the tables and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["products", "order_snapshots", "promotions", "daily_pay_counts", "training_csv_lines",
          "models"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR, no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


def tables_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _coarse(v, digits: int):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, tuple):
        return tuple(_coarse(x, digits) for x in v)
    return v


def _key(row, digits: int):
    return tuple((0, "") if v is None else (1, repr(_coarse(v, digits))) for v in row)


def _close(x, y, rel: float, abs_tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, int):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel, abs_tol) for a, b in zip(x, y))
    return x == y


def same_rows(left: list[tuple], right: list[tuple], digits: int = 3, rel: float = 1e-9,
              abs_tol: float = 1e-9) -> tuple[bool, str]:
    """Compare two row multisets; floats must agree within a relative tolerance.

    Rows are ordered by their values with floats rounded to ``digits`` places, then
    compared pairwise.
    """
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=lambda r: _key(r, digits))
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=lambda r: _key(r, digits))
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_tol):
            return False, f"first difference: {x} vs {y}"
    return True, ""


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
