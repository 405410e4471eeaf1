"""Trailing counts against a brute-force count on random small inputs.

Rows are random views of a few items over a few minutes, with null items, null
times, repeated rows and same-second peers; a small bucket size makes most
windows cross a bucket edge.
"""

import datetime as dt
import random

import pytest

from viewpulse.operators import trending
from viewpulse.schemas import VIEW_EVENT

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _random_rows(seed: int, n: int = 120):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        item = rng.choice(["a", "b", " a", None])
        sec = None if rng.random() < 0.05 else rng.randint(0, 400)
        frac = rng.choice([0, 0, 250_000, 999_999])
        ts = None if sec is None else T0 + dt.timedelta(seconds=sec, microseconds=frac)
        arrival = T0 + dt.timedelta(seconds=(sec or 0) + rng.randint(0, 3),
                                    microseconds=rng.randint(0, 999_999))
        row = ("d", "t", item, ts, "ip", arrival)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)
    return rows


def _sec(ts):
    return int((ts - T0).total_seconds() // 1)


def _brute(rows, arrival_order=False):
    out = []
    timed = [r for r in rows if r[3] is not None]
    for r in timed:
        if r[2] is None:
            out.append((r, 0))
            continue
        s = _sec(r[3])
        if arrival_order:
            n = sum(1 for o in timed if o[2] == r[2] and s - 60 <= _sec(o[3]) <= s - 1)
            n += sum(1 for o in timed if o[2] == r[2] and _sec(o[3]) == s and o[5] <= r[5])
        else:
            n = sum(1 for o in timed if o[2] == r[2] and s - 60 <= _sec(o[3]) <= s)
        out.append((r, n))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", range(6))
def test_trailing_counts_match_brute_force(spark, seed):
    rows = _random_rows(seed)
    views = spark.createDataFrame(rows, VIEW_EVENT)
    got = sorted(((tuple(r)[:6], r.items_count)
                  for r in trending.trailing_item_counts(views, bucket_seconds=90).collect()), key=str)
    assert got == _brute(rows)
    got = sorted(((tuple(r)[:6], r.items_count)
                  for r in trending.trailing_item_counts_arrival_order(
                      views, bucket_seconds=90).collect()), key=str)
    assert got == _brute(rows, arrival_order=True)
