"""Compare a DataFrame with rows from another engine, as multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, f"{v:.4f}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (2, v.isoformat())
    return (3, str(v))


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(
    got: Iterable[Sequence], want: Iterable[Sequence], rel: float = 1e-9, abs_tol: float = 1e-9, limit: int = 5
) -> list[str]:
    """Differences between two row multisets; empty when they match."""
    g = sorted((tuple(r) for r in got), key=lambda r: [_key(v) for v in r])
    w = sorted((tuple(r) for r in want), key=lambda r: [_key(v) for v in r])
    problems: list[str] = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_same(x, y, rel, abs_tol) for x, y in zip(a, b)):
            problems.append(f"got {a} want {b}")
            if len(problems) >= limit:
                break
    return problems
