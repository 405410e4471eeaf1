"""Approximate jobs within their stated error, and the sample within its binomial bounds."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from viewpulse.plans import views as V


def _rows(data_dir):
    return pq.read_table(f"{data_dir}/view_events.parquet").to_pylist()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_ips_per_item(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {}
    for r in _rows(data_dir):
        if r["item_id"] is not None:
            s = exact.setdefault(r["item_id"], set())
            if r["user_ip"] is not None:
                s.add(r["user_ip"])
    got = {r.item_id: r.ips_estimate for r in V.approx_distinct_ips_per_item(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for item, ips in exact.items():
        assert abs(got[item] - len(ips)) <= 0.05 * len(ips) + 1, item


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_ips_by_device_type(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = _rows(data_dir)
    exact = {("device", t): {r["user_ip"] for r in rows if r["device_type"] == t and r["user_ip"]}
             for t in {r["device_type"] for r in rows}}
    exact[("all", None)] = {r["user_ip"] for r in rows if r["user_ip"] is not None}
    got = {(r.scope, r.device_type): r.ips_estimate
           for r in V.approx_distinct_ips_by_device_type(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, ips in exact.items():
        assert abs(got[k] - len(ips)) <= 0.03 * len(ips) + 1, k


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_event_count_quantiles(spark, request, which):
    data_dir = request.getfixturevalue(which)
    per_ip = Counter()
    for r in _rows(data_dir):
        per_ip[r["user_ip"]] += 0
        if r["item_id"] is not None:
            per_ip[r["user_ip"]] += 1
    values = sorted(per_ip.values())
    m = len(values)
    got = {r.q: r.value for r in V.approx_ip_event_count_quantiles(spark, data_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for q, v in got.items():
        assert v in per_ip.values()
        assert sum(x <= v for x in values) >= (q - 0.01) * m
        assert sum(x >= v for x in values) >= (1 - q - 0.01) * m


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_items(spark, request, which):
    data_dir = request.getfixturevalue(which)
    counts = Counter(r["item_id"] for r in _rows(data_dir) if r["item_id"] is not None)
    n = sum(counts.values())
    got = {r.item_id: r.views_estimate for r in V.approx_top_items(spark, data_dir).collect()}
    assert {i for i, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[i] >= 0.005 * n for i in got)
    assert all(abs(got[i] - counts[i]) <= 0.001 * n for i in got)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_is_binomial_and_reproducible(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = _rows(data_dir)
    n, p = len(rows), 0.01
    first = V.sample_view_events(spark, data_dir).collect()
    second = V.sample_view_events(spark, data_dir).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    assert abs(len(first) - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    types = Counter(r["device_type"] for r in rows)
    got = Counter(r.device_type for r in first)
    for t, c in types.items():
        if c >= 0.1 * n:
            assert abs(got[t] - c * p) <= 4 * math.sqrt(c * p * (1 - p)), t
    source = Counter(map(tuple, spark.read.parquet(f"{data_dir}/view_events.parquet").collect()))
    picked = Counter(map(tuple, first))
    assert all(c <= source[row] for row, c in picked.items())
