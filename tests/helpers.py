"""Helpers shared by the tests: job registry, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from ledgerline.sources.tables import INPUT_TABLES
from ledgerline.streaming.latest import latest_state_stream


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``base_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()  # a DATE read back as a midnight timestamp compares equal
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, float):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return str(v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]

    def key(r):
        return tuple(("~" if x is None else (f"{x:.6g}" if isinstance(x, float) else str(x))) for x in r)

    return sorted(rows, key=key)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, show: int = 5) -> list[str]:
    """Differences between two results compared as multisets of rows (empty list when equal)."""
    problems = []
    a_cols = [c.lower() for c in actual.columns]
    e_cols = [c.lower() for c in expected.columns]
    if sorted(a_cols) != sorted(e_cols):
        return [f"columns differ: {sorted(set(a_cols) ^ set(e_cols))}"]
    actual = actual.set_axis(a_cols, axis=1)
    expected = expected.set_axis(e_cols, axis=1)
    cols = sorted(a_cols)
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    ra, re_ = rows_of(actual, cols), rows_of(expected, cols)
    for i, (x, y) in enumerate(zip(ra, re_)):
        bad = [c for c, p, q in zip(cols, x, y) if not _same(p, q, rel)]
        if bad:
            problems.append(f"row {i}: " + ", ".join(f"{c}: {p!r} != {q!r}" for c, p, q in zip(cols, x, y)
                                                     if c in bad))
            if len(problems) >= show:
                break
    return problems


def spark_rows(df) -> pd.DataFrame:
    """Collect a small Spark result as pandas with Python objects (nulls as None)."""
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
