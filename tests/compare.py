"""Order-insensitive comparison of two result sets with a float tolerance."""

import datetime as dt
import math

import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.floating):
        return None if np.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]").astype(dt.datetime)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, 0))
        elif isinstance(v, tuple):
            out.append((2, str([round(x, 6) if isinstance(x, float) else x for x in v])))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=rel, abs_tol=abs_) or (math.isinf(a) and a == b)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, rel=1e-9, abs_=1e-9):
    """``got`` and ``want`` are lists of tuples (same column order)."""
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    w = sorted([tuple(_norm(v) for v in r) for r in want], key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"{a} != {b}"
