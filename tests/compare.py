"""Find the test tables, and compare a Spark result with an expected result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from encore.sources.schemas import STORE_TABLES
from encore.sources.store import table_path


def data_dir(name: str) -> str:
    """A folder of test tables under ``TEST_DATA_DIR``.

    It holds ``sf0.001``, ``sf0.01`` and ``sf0.1``, and ``odd``, a small copy with
    nulls, repeated rows and repeated keys.
    """
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in STORE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(got_cols, got_rows, want_cols, want_rows, *, tol: float = 1e-6) -> None:
    assert list(got_cols) == list(want_cols), f"columns differ: {got_cols} != {want_cols}"
    got, want = normalized(got_rows), normalized(want_rows)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"
