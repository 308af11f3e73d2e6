"""Helpers for comparing a Spark result with an independently computed one."""

from __future__ import annotations

import datetime
import math
from typing import Any

import pandas as pd


def _norm(v: Any) -> Any:
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a: Any, b: Any, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def frames_match(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    key: list[str] | None = None,
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
) -> tuple[bool, str]:
    """Compare two result frames as multisets of rows, floats within tolerance.

    Columns are matched by name (case-insensitive).  Returns (ok, message).
    """
    a_cols = {c.lower(): c for c in actual.columns}
    e_cols = {c.lower(): c for c in expected.columns}
    if set(a_cols) != set(e_cols):
        return False, f"columns differ: {sorted(a_cols)} vs {sorted(e_cols)}"
    order = [c.lower() for c in (key or list(actual.columns))] + [c.lower() for c in actual.columns]
    seen = []
    for c in order:
        if c not in seen:
            seen.append(c)
    rows_a = [tuple(_norm(v) for v in r) for r in actual[[a_cols[c] for c in seen]].itertuples(index=False)]
    rows_e = [tuple(_norm(v) for v in r) for r in expected[[e_cols[c] for c in seen]].itertuples(index=False)]
    if len(rows_a) != len(rows_e):
        return False, f"row counts differ: {len(rows_a)} vs {len(rows_e)}"
    rows_a.sort(key=_sort_key)
    rows_e.sort(key=_sort_key)
    for ra, re_ in zip(rows_a, rows_e):
        for c, x, y in zip(seen, ra, re_):
            if not _close(x, y, rel, abs_tol):
                return False, f"first difference in column {c}: {x!r} vs {y!r}\n  row {ra}\n  vs  {re_}"
    return True, f"{len(rows_a)} rows match"
