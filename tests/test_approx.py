"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import math

from compare import duck
from keyflux.plans import keyed_jobs


def test_quantiles_rank_error_within_one_percent(spark, sf001):
    got = {r["rec_key"]: r for r in keyed_jobs.diff_quantiles_approx(spark, sf001).collect()}
    con = duck(sf001)
    exact = {}
    for key, v in con.sql(f"SELECT rec_key, dec_diff FROM ({keyed_jobs.KEYED_DIFF_SQL}) "
                          "WHERE dec_diff IS NOT NULL").fetchall():
        exact.setdefault(key, []).append(float(v))
    assert set(got) == set(exact)
    for key, vals in exact.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{col} of {key!r} is not one of its values"
            assert min(abs(r - q * n) for r in ranks) <= slack + 1
