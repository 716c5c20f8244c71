"""Approximate quantiles stay within their rank bound of the exact order statistics."""

from __future__ import annotations

import bisect
import math

from retailsmith import jobs
from tests.conftest import data_dir


def test_order_total_quantiles_within_rank_bound(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        orders = jobs.silver_orders(spark, folder).filter("TotalAmount IS NOT NULL")
        totals = {}
        for r in orders.select("Channel", "TotalAmount").collect():
            totals.setdefault(r.Channel, []).append(float(r.TotalAmount))
        got = {r.Channel: r for r in jobs.approx_order_total_quantiles(spark, folder).collect()}
        assert set(got) == set(totals)
        for channel, values in totals.items():
            values.sort()
            n = len(values)
            assert got[channel].orders == n
            for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                v = got[channel][col]
                lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
                target = math.ceil(q * n)
                # Some rank the value occupies must be within 0.01 n of the target rank.
                assert lo - 0.01 * n <= target <= hi + 0.01 * n, (channel, col, v, target, lo, hi)
