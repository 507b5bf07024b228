"""Compare a query's result with expected rows, as multisets, tolerant of float noise."""

from __future__ import annotations

import math

import pandas as pd


def _norm(x):
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return "NaN"
        return x
    if hasattr(x, "tzinfo") and hasattr(x, "replace") and getattr(x, "tzinfo", None) is not None:
        return x.replace(tzinfo=None)
    if hasattr(x, "tolist") and not isinstance(x, (str, bytes)):
        x = x.tolist()
    if isinstance(x, dict):
        return tuple(sorted((k, _norm(v)) for k, v in x.items()))
    if isinstance(x, (list, tuple)):
        if x and all(isinstance(e, tuple) and len(e) == 2 for e in x):
            return tuple(sorted((k, _norm(v)) for k, v in x))
        return tuple(_norm(e) for e in x)
    if isinstance(x, pd.Timestamp):
        return x.tz_localize(None) if x.tzinfo is not None else x
    return x


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return a == b


def rows_of(df) -> list[tuple]:
    """Rows of a pandas frame or an Arrow table (Arrow keeps null apart from NaN)."""
    if hasattr(df, "to_pylist"):
        return [tuple(_norm(v) for v in r.values()) for r in df.to_pylist()]
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _sort_key(row: tuple) -> str:
    """Order rows by their exact columns first and by rounded floats last, so
    last-digit noise in a float does not misalign otherwise equal rows."""
    exact = tuple(v for v in row if not isinstance(v, float))
    approx = tuple(f"{v:.6g}" for v in row if isinstance(v, float))
    return repr((exact, approx))


def _columns(df) -> list[str]:
    return list(df.column_names) if hasattr(df, "column_names") else list(df.columns)


def compare_frames(got, want, rel: float = 1e-9) -> list[str]:
    """Differences between two results as multisets of rows (empty when equal).

    Accepts pandas frames or Arrow tables with the same column names."""
    problems = []
    if _columns(got) != _columns(want):
        problems.append(f"columns {_columns(got)} != {_columns(want)}")
        return problems
    g = sorted(rows_of(got), key=_sort_key)
    w = sorted(rows_of(want), key=_sort_key)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    bad = 0
    for a, b in zip(g, w):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {a} vs {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
