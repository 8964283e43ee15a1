"""Distribution of a route travel time Y = sum_i w_i X_i, X_i ~ Gamma(k_i, theta_i).

Each term w_i X_i is Gamma(k_i, b_i) with scale b_i = w_i theta_i, so the
Laplace transform of Y's density is prod_i (1 + b_i z)^-k_i; divided by z it is
that of the distribution function.  Both are inverted numerically.  All
singularities lie on the real axis, at -1 / b_i and 0.  The path of integration
is a parabola around them that crosses the axis at the saddle point of the
integrand, where it falls off fastest.  So far tails keep their relative
accuracy, and the number of points depends on the shapes k_i only, never on how
far the scales lie apart or how large a time is.

These numpy kernels run inside Arrow-batched Spark tasks, on many rows at once:
shapes and scales are one list for all times, or a row of links for each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Rows evaluated together, which bounds the size of the arrays.
_CHUNK = 128
# Widest step of the trapezoidal rule, and the exponent below which the
# integrand is left out (e^-42 of its peak).
_STEP, _REACH = 0.12, 42.0


def chunks(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers, a chunk at a time, rows that need about as many points together."""
    order = np.argsort(sizes, kind="stable")
    return (order[at:at + _CHUNK] for at in range(0, len(order), _CHUNK))


def by_row(values, n_rows: int) -> np.ndarray:
    """``values`` as [row, link]; a single list of links serves all rows."""
    values = np.asarray(values, dtype=float)
    return np.broadcast_to(values, (n_rows, values.shape[-1]))


def _saddle(powers: np.ndarray, gaps: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Distance d from the rightmost singularity with about sum k_i / (d + gap_i) = y."""
    lo, hi = np.log(np.where(gaps == 0, powers, 0).sum(1) / ys), np.log(powers.sum(1) / ys)
    for _ in range(16):
        mid = (lo + hi) / 2
        high = (powers / (np.exp(mid)[:, None] + gaps)).sum(1) > ys
        lo, hi = np.where(high, mid, lo), np.where(high, hi, mid)
    return np.exp((lo + hi) / 2)


def _paths(powers: np.ndarray, gaps: np.ndarray, ys: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(rows, d, z, terms, scale) for a chunk of rows at a time: points z of the
    path, less the rightmost singularity, and terms whose real parts add up to the
    integral, divided by its peak and by ``scale``.

    The path is z = d + bend (2iu - u^2).  With bend = sum(powers) / y the
    integrand falls at least as fast as exp(-sum(powers) u^2 / 2).  Points are
    dense near u = 0, where the path may pass close to a singularity, and close
    enough elsewhere to follow the integrand's waves, exp(2iu sum(powers)).
    """
    totals = powers.sum(1)
    steps = np.minimum(_STEP, 0.15 / np.sqrt(totals))
    saddles, bends = _saddle(powers, gaps, ys), totals / ys
    nears = np.minimum(saddles / bends, 1.0)
    nears = nears / (1 + np.sqrt(1 - nears))
    last = (np.arcsinh(np.sqrt(2 * _REACH / totals) / nears) / steps).astype(int) + 1
    for rows in chunks(last):
        d, bend, near, step = (v[rows, None] for v in (saddles, bends, nears, steps))
        # A row that needs fewer points repeats its last one, where nothing is left.
        v = step * np.minimum(np.arange(last[rows].max() + 1), last[rows, None])
        u = near * np.sinh(v)
        moved = 2j * u - u ** 2
        exponent = totals[rows, None] * moved
        for power, gap in zip(powers[rows].T, gaps[rows].T):
            exponent -= power[:, None] * np.log(1 + bend / (d + gap[:, None]) * moved)
        terms = np.exp(exponent) * (1 + 1j * u) * np.cosh(v)
        terms[:, 0] /= 2
        yield rows, d, d + bend * moved, terms, (2 * bend / np.pi * step * near)[:, 0]


def _log_inverse(powers: np.ndarray, rates: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Log of the inverse Laplace transform of prod_i (z + rate_i)^-power_i."""
    least = rates.min(1, keepdims=True)
    gaps = rates - least
    out = np.empty(len(ys))
    for rows, d, _, terms, scale in _paths(powers, gaps, ys):
        peak = ys[rows] * (d - least[rows])[:, 0] - (powers[rows] * np.log(d + gaps[rows])).sum(1)
        out[rows] = peak + np.log(scale * np.maximum(terms.real.sum(1), 1e-300))
    return out


def _positive(ks, scales, ys) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(ys, which are positive and finite, and the shapes and rates of those)."""
    ys = np.asarray(ys, dtype=float)
    ok = np.isfinite(ys) & (ys > 0)
    return ys, ok, by_row(ks, len(ys))[ok], 1 / by_row(scales, len(ys))[ok]


def log_pdf(ks, scales, ys) -> np.ndarray:
    """log density of Y at each y (-inf for y <= 0)."""
    ys, ok, ks, rates = _positive(ks, scales, ys)
    out = np.full(ys.shape, -np.inf)
    out[ok] = _log_inverse(ks, rates, ys[ok]) + np.sum(ks * np.log(rates), axis=1)
    return out


def cdf(ks, scales, ys) -> np.ndarray:
    """P(Y <= y) at each y."""
    ys, ok, ks, rates = _positive(ks, scales, ys)
    out = np.where(np.isposinf(ys), 1.0, 0.0)
    one = np.ones((len(ks), 1))
    found = _log_inverse(np.hstack([ks, one]), np.hstack([rates, 0 * one]), ys[ok]) + np.sum(ks * np.log(rates), axis=1)
    out[ok] = np.exp(np.minimum(found, 0.0))
    return out


def given_total(ks, scales, ys, factor) -> np.ndarray:
    """[time, term] integrals of the transform times ``factor(1 + b_i z)``, over
    that of the transform: the way to expectations given that Y = y."""
    ys = np.asarray(ys, dtype=float)
    ks, rates = by_row(ks, len(ys)), 1 / by_row(scales, len(ys))
    gaps = rates - rates.min(1, keepdims=True)
    out = np.empty(ks.shape)
    for rows, _, z, terms, _ in _paths(ks, gaps, ys):
        whole = terms.real.sum(1)
        for i in range(ks.shape[1]):
            out[rows, i] = (terms * factor((z + gaps[rows, i, None]) / rates[rows, i, None])).real.sum(1) / whole
    return out
