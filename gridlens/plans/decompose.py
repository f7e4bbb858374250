"""Robust seasonal-trend decomposition (STL, period 12) of monthly grid totals.

The global monthly total of each sector is a short series (one value per
month), so the decomposition runs per sector in ``applyInPandas``: Spark
computes the totals with a partial aggregate and hands each sector's series
(a few hundred points) to one task. STL is Cleveland et al. (1990): inner
loops of cycle-subseries LOESS, low-pass filtering and trend LOESS, outer
loops of bisquare robustness weights.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans.grid import current_grid
from gridlens.sources import tables

STL_SCHEMA = "sector string, month_start date, value double, trend double, seasonal double, residual double, status string"
#: Months of values that a decomposition needs at least.
SHORTEST = 24


def _loess(x: np.ndarray, y: np.ndarray, w: np.ndarray, x_eval: np.ndarray, span: int) -> np.ndarray:
    """Local linear regression with tricube weights over the ``span`` nearest points."""
    n = len(x)
    out = np.empty(len(x_eval))
    q = min(span, n)
    for i, x0 in enumerate(x_eval):
        d = np.abs(x - x0)
        idx = np.argsort(d, kind="stable")[:q]
        h = d[idx].max()
        if span > n:
            h += (span - n) / 2.0
        h = max(h, 1e-12)
        u = np.clip(d[idx] / h, 0.0, 1.0)
        k = (1 - u ** 3) ** 3 * w[idx]
        if k.sum() <= 0:
            out[i] = np.nan
            continue
        xs, ys = x[idx], y[idx]
        sw = k.sum()
        mx = (k * xs).sum() / sw
        my = (k * ys).sum() / sw
        var = (k * (xs - mx) ** 2).sum()
        slope = (k * (xs - mx) * (ys - my)).sum() / var if var > 0 else 0.0
        out[i] = my + slope * (x0 - mx)
    return out


def _odd(v: float) -> int:
    v = int(np.ceil(v))
    return v if v % 2 == 1 else v + 1


def stl(y: np.ndarray, period: int = 12, seasonal: int = 7, robust: bool = True,
        inner: int = 2, outer: int = 15) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, seasonal and residual components of ``y``; NaN marks gaps, which the curves bridge."""
    n = len(y)
    known = ~np.isnan(y)
    ns = _odd(seasonal)
    nt = _odd(1.5 * period / (1 - 1.5 / ns))
    nl = _odd(period)
    t = np.arange(n, dtype=float)
    trend = np.zeros(n)
    season = np.zeros(n)
    rw = np.ones(n)
    for _ in range(outer if robust else 1):
        for _ in range(inner):
            detr = y - trend
            cycle = np.zeros(n + 2 * period)
            for s in range(period):
                pos = np.arange(s, n, period)
                if len(pos) == 0:
                    continue
                xs = np.arange(len(pos), dtype=float)
                ext = np.arange(-1, len(pos) + 1, dtype=float)
                has = known[pos]
                sm = _loess(xs[has], detr[pos][has], rw[pos][has], ext, ns)
                cycle[s + period * np.arange(len(pos) + 2)] = sm
            ma = np.convolve(cycle, np.ones(period) / period, mode="valid")
            ma = np.convolve(ma, np.ones(period) / period, mode="valid")
            ma = np.convolve(ma, np.ones(3) / 3, mode="valid")
            low = _loess(t, ma, np.ones(n), t, nl)
            season = cycle[period:period + n] - low
            trend = _loess(t[known], (y - season)[known], rw[known], t, nt)
        if robust:
            r = np.abs(y - trend - season)
            h = 6 * np.median(r[known])
            u = np.clip(r / h, 0, 1) if h > 0 else np.zeros(n)
            rw = (1 - u ** 2) ** 2
    return trend, season, y - trend - season


def _stl_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month_start")
    days = pd.to_datetime(pdf["month_start"])
    month = (days.dt.year * 12 + days.dt.month).to_numpy()
    at = month - month[0]
    series = np.full(at[-1] + 1, np.nan)
    series[at] = pdf["value"]
    if len(at) < SHORTEST:
        parts, status = [np.nan] * 3, "series too short"
    elif len(np.unique(at % 12)) < 12:
        parts, status = [np.nan] * 3, "calendar month missing"
    else:
        parts, status = [part[at] for part in stl(series)], "decomposed"
    return pdf[["sector", "month_start", "value"]].assign(**dict(zip(("trend", "seasonal", "residual"), parts)), status=status)


def monthly_totals(current: DataFrame) -> DataFrame:
    return (current.where(F.col("value").isNotNull())
            .groupBy("sector", "month_start").agg(F.sum("value").alias("value")))


def decomposed(totals: DataFrame) -> DataFrame:
    """STL components of each sector's monthly values (sector, month_start, value), one row per given month.

    Months without a row are gaps. A sector with fewer than 24 months, or
    without any value for one calendar month, gets null components; status
    says which.
    """
    # Ship this module's functions with the task so executors need no copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return totals.groupBy("sector").applyInPandas(_stl_group, STL_SCHEMA)


def stl_decompose(spark: SparkSession, base: str) -> DataFrame:
    """STL components of each sector's global monthly grid total."""
    return decomposed(monthly_totals(current_grid(tables.emission_grid(spark, base))))
