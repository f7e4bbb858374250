"""Seasonal-trend decomposition of series made up from known parts."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from gridlens.plans import decompose


def test_known_parts_are_found_across_gaps(spark):
    def part(t: int) -> tuple[float, float]:
        return 100 + 0.5 * t, 10 * math.sin(math.pi * t / 6)

    months = {"whole": range(96), "gaps": [t for t in range(96) if t not in (5, 30, 31, 32, 33, 70)],
              "short": range(23), "no May": [t for t in range(96) if t % 12 != 4]}
    rows = [(s, dt.date(2010 + t // 12, t % 12 + 1, 1), sum(part(t))) for s, ts in months.items() for t in ts]
    got = decompose.decomposed(spark.createDataFrame(rows, "sector string, month_start date, value double")).collect()
    assert len(got) == len(rows)
    status = {"whole": "decomposed", "gaps": "decomposed", "short": "series too short", "no May": "calendar month missing"}
    for r in got:
        assert r.status == status[r.sector]
        if r.status == "decomposed":
            trend, seasonal = part((r.month_start.year - 2010) * 12 + r.month_start.month - 1)
            assert (r.trend, r.seasonal) == (pytest.approx(trend, abs=0.2), pytest.approx(seasonal, abs=0.2))
            assert r.trend + r.seasonal + r.residual == pytest.approx(r.value)
        else:
            assert (r.trend, r.seasonal, r.residual) == (None, None, None)
