"""Reports that SQL cannot state, against plain Python over the same tables."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from viewpulse.operators import returning, reviews, rings, shifts
from viewpulse.plans import views as V
from viewpulse.sources.tables import load_table, view_events


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(folder, columns, where="true"):
    return duckdb.connect().execute(f"SELECT {columns} FROM '{folder}/view_events.parquet' WHERE {where}").fetchall()


def groups(pairs):
    """Connected parts of a graph, as {node: its part}."""
    part = {}
    for a, b in pairs:
        joined = part.get(a, {a}) | part.get(b, {b})
        part.update(dict.fromkeys(joined, joined))
    return part


def test_review_queue_ranks_bots_first_and_ignores_later_verdicts(spark, sf001):
    views, all_reviews = view_events(spark, sf001), load_table(spark, sf001, "address_reviews")
    moment = F.lit(V.REVIEWS_AS_OF).cast("timestamp")
    queue = {r.user_ip: r.score for r in V.bot_review_queue(spark, sf001).collect()}
    assert all(0 <= s <= 1 for s in queue.values())
    before = {r.user_ip for r in reviews.latest_verdicts(all_reviews.where(F.col("reviewed_ts") < moment)).collect()}
    assert queue.keys() == {ip for ip, in rows(sf001, "DISTINCT user_ip", "user_ip IS NOT NULL")} - before
    turned = all_reviews.withColumn("verdict", F.when(F.col("reviewed_ts") >= moment, "human").otherwise(F.col("verdict")))
    assert queue == {r.user_ip: r.score for r in reviews.bot_review_queue(views, turned, V.REVIEWS_AS_OF).collect()}


def test_review_queue_quality(spark, sf01):
    queue = {r.user_ip: r.score for r in V.bot_review_queue(spark, sf01).collect()}
    later = reviews.latest_verdicts(load_table(spark, sf01, "address_reviews")
                                    .where(F.col("reviewed_ts") >= F.lit(V.REVIEWS_AS_OF).cast("timestamp"))).collect()
    bots, people = ([queue[r.user_ip] for r in later if r.verdict == v and r.user_ip in queue] for v in ("bot", "human"))
    assert len(bots) >= 10 and len(people) >= 10
    assert sum((b > h) + (b == h) / 2 for b in bots for h in people) >= 0.8 * len(bots) * len(people)


def test_review_queue_without_verdicts_follows_the_rate(spark, sf0001):
    views = view_events(spark, sf0001)
    none = load_table(spark, sf0001, "address_reviews").limit(0)
    scores = reviews.bot_review_queue(views, none, V.REVIEWS_AS_OF)
    assert scores.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert scores.count() == views.select("user_ip").where("user_ip IS NOT NULL").distinct().count()


def test_returning_clients_within_their_bound(spark, folder):
    hours = defaultdict(set)
    for ts, ip in rows(folder, "epoch_us(ts) // 3600000000, user_ip", "ts IS NOT NULL AND user_ip IS NOT NULL"):
        hours[dt.datetime.fromtimestamp(ts * 3600, dt.timezone.utc).replace(tzinfo=None)].add(ip)
    found = {(r.hour, r.later_hour): r.clients_estimate for r in V.returning_clients(spark, folder).collect()}
    assert found.keys() == {(a, b) for a in hours for b in hours if a < b}
    for (a, b), estimate in found.items():
        assert abs(estimate - len(hours[a] & hours[b])) <= 0.05 * len(hours[a] | hours[b]) + 1


def test_returning_clients_of_large_and_distant_hours(spark):
    views = spark.range(200_000).select(
        F.concat(F.lit("ip"), F.col("id") % 120_000).alias("user_ip"),
        F.when(F.col("id") < 100_000, F.lit("2026-01-01 05:10:00")).otherwise("2026-02-01 00:00:00").cast("timestamp").alias("ts"))
    (found,) = returning.returning_clients(returning.hourly_clients(views)).collect()
    assert abs(found.clients_estimate - 80_000) <= 0.05 * 120_000
    assert returning.returning_clients(returning.hourly_clients(views.limit(0))).collect() == []


def plain_shifts(counts):
    """The cumulative sums, one minute after the other; amounts times 240 are whole."""
    start, out = 0, []
    while start + 60 < len(counts):
        total = sum(counts[start:start + 60])
        level, up, down, up_from, down_from = max(4 * total, 240), 0, 0, start + 60, start + 60
        for m in range(start + 60, len(counts)):
            up = max(0, up + 240 * counts[m] - 4 * total - level // 4)
            down = max(0, down + 4 * total - 240 * counts[m] - level // 4)
            if up > 15 * level or down > 15 * level:
                out.append((m, "up" if up > 15 * level else "down", up_from if up > 15 * level else down_from, total / 60))
                break
            up_from, down_from = m + 1 if up == 0 else up_from, m + 1 if down == 0 else down_from
        else:
            return out
        start = m + 1
    return out


def test_traffic_shifts_equal_a_plain_loop(spark, folder):
    counts = defaultdict(lambda: defaultdict(int))
    for item, minute in rows(folder, "item_id, epoch_us(ts) // 60000000", "ts IS NOT NULL AND item_id IS NOT NULL"):
        counts[item][minute] += 1
    first, last = (f(m for c in counts.values() for m in c) for f in (min, max))
    time = lambda m: dt.datetime.fromtimestamp((first + m) * 60, dt.timezone.utc).replace(tzinfo=None)
    want = {(item, time(m), way, time(since), base) for item, c in counts.items()
            for m, way, since, base in plain_shifts([c[m] for m in range(first, last + 1)])}
    assert {tuple(r) for r in V.item_traffic_shifts(spark, folder).collect()} == want


def test_shifts_up_and_down_again():
    counts = [4] * 100 + [9] * 200 + [0] * 200 + [1]
    found = list(shifts.shifts_of(range(len(counts)), counts, len(counts)))
    assert found == [(m, way, since, round(60 * base)) for m, way, since, base in plain_shifts(counts)]
    assert [way for _, way, _, _ in found] == ["up", "down"]


def test_rings_hold_true_links_and_nearly_all_of_them(spark, folder):
    items = defaultdict(set)
    for ip, item in rows(folder, "user_ip, item_id", "user_ip IS NOT NULL AND item_id IS NOT NULL"):
        items[ip].add(item)
    check_rings({ip: s for ip, s in items.items() if len(s) >= 10}, V.bot_rings(spark, folder).collect())


def check_rings(items, found):
    links = [(a, b) for a in items for b in items if a < b and len(items[a] & items[b]) / len(items[a] | items[b]) >= 0.8]
    ring = {r.user_ip: r.ring for r in found}
    part = groups(links)
    assert sum(ring.get(a, a) == ring.get(b, b) for a, b in links) >= len(links) * 9 // 10
    for r in found:
        assert r.ring_size == sum(x.ring == r.ring for x in found) > 1 and r.ring == min(ip for ip in ring if ring[ip] == r.ring)
        assert r.ring in part[r.user_ip]


def test_rings_of_made_up_bots(spark):
    import random
    rng = random.Random(1)
    items = {}
    for ring in range(12):
        base = rng.sample(range(2000), 60)
        for member in range(25):
            items[f"10.{ring}.0.{member}"] = set(rng.sample(base, 56)) | set(rng.sample(range(2000), 2))
    items |= {f"11.0.0.{i}": set(range(3000, 3010)) for i in range(40)} | {"12.0.0.1": set(range(9)), "12.0.0.2": set(range(9))}
    table = spark.createDataFrame([(ip, str(i)) for ip, s in items.items() for i in s], "user_ip string, item_id string")
    check_rings({ip: s for ip, s in items.items() if len(s) >= 10}, rings.bot_rings(table).collect())


def test_visitors_equal_a_plain_search(spark, folder):
    check_visitors(rows(folder, "DISTINCT user_ip, device_id", "user_ip IS NOT NULL"), V.visitor_identities(spark, folder).collect())


def check_visitors(seen, found):
    part = groups([(("ip", ip), ("device", d)) if d not in (None, "NULL") else (("ip", ip), ("ip", ip)) for ip, d in seen])
    want = set()
    for (kind, name), p in part.items():
        if kind == "ip":
            ips = [x for k, x in p if k == "ip"]
            want.add((name, min(ips), len(ips), len(p) - len(ips)))
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_a_long_chain_of_shared_devices(spark):
    seen = [(f"ip{i}", f"d{i + k}") for i in range(300) for k in (0, 1)] + [("alone", None), ("none", "NULL"), ("none2", "NULL")]
    check_visitors(seen, rings.visitor_identities(spark.createDataFrame(seen, "user_ip string, device_id string")).collect())
