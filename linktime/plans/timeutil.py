"""Small helpers for job parameters given as text."""

from __future__ import annotations

import datetime as dt

from ..functions.timeslice import ts_lit


def day_bounds(day: str):
    """[midnight, next midnight) of a 'YYYY-MM-DD' day as timestamp literals."""
    d = dt.date.fromisoformat(str(day))
    return ts_lit(f"{d.isoformat()} 00:00:00"), ts_lit(f"{(d + dt.timedelta(days=1)).isoformat()} 00:00:00")
