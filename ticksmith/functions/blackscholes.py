"""Black-Scholes with zero rate and no dividends, vectorised with numpy.

Spark has no normal distribution function, so prices, Greeks and the
implied-volatility root are evaluated in Arrow-batched pandas UDFs: Spark
partitions and schedules the rows, each batch is a few numpy array
operations.
"""

from __future__ import annotations

import math

import numpy as np

# The distribution function at multiples of 1/64; series terms bridge the rest.
_STEPS, _LIMIT = 64, 38
_KNOWN = np.array([0.5 * math.erfc(-k / _STEPS / math.sqrt(2.0))
                   for k in range(-_LIMIT * _STEPS, _LIMIT * _STEPS + 1)])
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def norm_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal distribution function, accurate in both tails."""
    x = np.asarray(x, dtype="float64")
    inside = np.clip(np.nan_to_num(x), -_LIMIT, _LIMIT)
    place = np.rint(inside * _STEPS)
    near = place / _STEPS
    h = inside - near
    square = near * near
    # Taylor series of the density around the nearest known place, integrated.
    series = h * (1 + h * (-near / 2 + h * ((square - 1) / 6 + h * (
        near * (3 - square) / 24 + h * ((square * (square - 6) + 3) / 120 + h * (
            near * (square * (10 - square) - 15) / 720))))))
    found = _KNOWN[place.astype(np.int64) + _LIMIT * _STEPS] + norm_pdf(near) * series
    return np.where(np.isnan(x), np.nan, np.clip(found, 0.0, 1.0))


def norm_pdf(x: np.ndarray) -> np.ndarray:
    return _INV_SQRT_2PI * np.exp(-0.5 * np.asarray(x, dtype="float64") ** 2)


def d1(spot, strike, sigma, t):
    return (np.log(spot / strike) + 0.5 * sigma * sigma * t) / (sigma * np.sqrt(t))


def price(is_call: np.ndarray, spot, strike, sigma, t) -> np.ndarray:
    """Model price of a call (``is_call``) or put."""
    a = d1(spot, strike, sigma, t)
    b = a - sigma * np.sqrt(t)
    call = spot * norm_cdf(a) - strike * norm_cdf(b)
    put = strike * norm_cdf(-b) - spot * norm_cdf(-a)
    return np.where(is_call, call, put)


def vega(spot, strike, sigma, t) -> np.ndarray:
    return spot * norm_pdf(d1(spot, strike, sigma, t)) * np.sqrt(t)


def implied_vol(is_call, spot, strike, t, target, lo: float = 1e-4, hi: float = 5.0,
                tol: float = 1e-12, max_iter: int = 100) -> np.ndarray:
    """Volatility in ``[lo, hi]`` whose price equals ``target``; NaN where
    none exists. Safeguarded Newton: a Newton step that leaves the current
    bracket falls back to bisection, so every step shrinks the bracket."""
    n = len(target)
    out = np.full(n, np.nan)
    p_lo = price(is_call, spot, strike, np.full(n, lo), t)
    p_hi = price(is_call, spot, strike, np.full(n, hi), t)
    active = (p_lo <= target) & (target <= p_hi)
    a = np.full(n, lo)
    b = np.full(n, hi)
    # Brenner-Subrahmanyam start, clipped into the search range.
    sigma = np.clip(np.sqrt(2.0 * np.pi / np.maximum(t, 1e-12)) * target / spot, lo, hi)
    exact_lo = active & (p_lo == target)
    exact_hi = active & (p_hi == target)
    out[exact_lo] = lo
    out[exact_hi] = hi
    live = active & ~exact_lo & ~exact_hi
    for _ in range(max_iter):
        if not live.any():
            break
        idx = np.nonzero(live)[0]
        s, k, tt, tg, c = spot[idx], strike[idx], t[idx], target[idx], is_call[idx]
        sg = sigma[idx]
        diff = price(c, s, k, sg, tt) - tg
        done = np.abs(diff) <= tol * np.maximum(1.0, np.abs(tg))
        out[idx[done]] = sg[done]
        lower = diff < 0
        a[idx] = np.where(lower, sg, a[idx])
        b[idx] = np.where(lower, b[idx], sg)
        v = vega(s, k, sg, tt)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            step = sg - diff / v
        mid = 0.5 * (a[idx] + b[idx])
        inside = np.isfinite(step) & (step > a[idx]) & (step < b[idx])
        sigma[idx] = np.where(inside, step, mid)
        narrow = (b[idx] - a[idx]) <= 1e-15 * np.maximum(1.0, b[idx])
        finished = done | narrow
        out[idx[narrow & ~done]] = sigma[idx[narrow & ~done]]
        live[idx[finished]] = False
    still = live
    out[still] = sigma[still]
    return out
