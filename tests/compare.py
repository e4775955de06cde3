"""Compare a Spark DataFrame with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table of `folder`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("n", Decimal(v))
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("d", v)
    if v is None:
        return ("z", None)
    return ("s", str(v))


def _sort_key(row):
    # Floats sort by their value to 6 significant digits; they are compared
    # with a tolerance.
    return tuple((k, "" if v is None else (str(v) if k != "f" else f"{v:.6e}")) for k, v in row)


def _same(a, b, rel: float) -> bool:
    if a[0] == "f" or b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is None and b[1] is None
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    if a[0] == "n" and b[0] == "n":
        return a[1] == b[1]
    return a == b


def diff(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when both row lists hold the same rows, else a short report."""
    s = [tuple(_canon(v) for v in r) for r in spark_rows]
    d = [tuple(_canon(v) for v in r) for r in duck_rows]
    if len(s) != len(d):
        return f"row count {len(s)} != {len(d)}"
    if not ordered:
        s, d = sorted(s, key=_sort_key), sorted(d, key=_sort_key)
    for i, (a, b) in enumerate(zip(s, d)):
        if len(a) != len(b):
            return f"width {len(a)} != {len(b)}"
        if not all(_same(x, y, rel) for x, y in zip(a, b)):
            return f"row {i}: spark {a} != reference {b}"
    return None


def compare(df, sql: str, folder: str, ordered: bool = False, rel: float = 1e-9) -> str | None:
    rows = [tuple(r) for r in df.collect()]
    ref = duck(folder).execute(sql).fetchall()
    return diff(rows, ref, ordered, rel)
