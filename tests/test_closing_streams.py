"""Event-time streams count every on-time view, also beside a client whose clock runs ahead."""

import datetime as dt
from collections import Counter

import pytest

from viewpulse.operators import trending
from viewpulse.operators.blocklist import BlocklistStore
from viewpulse.plans.archive import read_full_archive
from viewpulse.schemas import BLOCKLIST_PUT, VIEW_EVENT
from viewpulse.streaming import jobs, sources
from viewpulse.streaming.closing import on_time

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def view(item, arrival, delay=1.0, ip="10.0.0.1"):
    """A made-up view that arrives ``arrival`` seconds after noon, ``delay`` after its own time."""
    at = NOON + dt.timedelta(seconds=arrival)
    return ("000001", "other", item, at - dt.timedelta(seconds=delay), ip, at)


DELIVERIES = [
    [view("7", 1), view("7", 2), view("8", 3, delay=-3600), view(None, 3)],
    [view("7", 4, ip=None), view("7", 5, delay=5), view("7", 6, delay=5.001), view("8", 9)],
    [],
    [view("7", 62), view("7", 62), view("8", 70, delay=4), view("9", 71, delay=-0.5)],
    [view("end", 9e6, delay=86400)],  # late, so it counts nowhere, but it closes all before it
]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Runs a job over the deliveries, stopping and restarting it after each."""
    def run(job):
        root = tmp_path_factory.mktemp("closing")
        for rows in DELIVERIES:
            spark.createDataFrame(rows, VIEW_EVENT).coalesce(1).write.mode("append").parquet(f"{root}/in")
            jobs.run_to_end(job(sources.view_stream(spark, f"{root}/in"), f"{root}/out", f"{root}/checkpoint"))
        return spark.read.parquet(f"{root}/out").drop("epoch")
    return run


@pytest.fixture(scope="module")
def kept(spark):
    return spark.createDataFrame([r for rows in DELIVERIES for r in rows], VIEW_EVENT).where(on_time(5))


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_windows(landed, kept):
    assert bag(landed(jobs.tumbling_item_counts)) == bag(trending.tumbling_item_counts(kept))


def test_hours(landed):
    hours = {r["hour"].astimezone(dt.timezone.utc).hour: (r["ips_estimate"], r["views"])
             for r in landed(jobs.approx_distinct_ips_hourly).collect()}
    assert hours == {12: (1, 10), 13: (1, 1)}


def test_trailing_counts(landed, kept):
    assert bag(landed(jobs.trailing_item_counts)) == bag(trending.trailing_item_counts(kept))


def test_alerts(landed, kept):
    assert bag(landed(jobs.hot_item_alerts)) == bag(trending.hot_item_alerts(kept))


def test_alert_followup(landed, kept):
    rows = [(r.item_id, r.ts.replace(tzinfo=dt.timezone.utc).timestamp() // 60, r.user_ip) for r in kept.collect() if r.item_id]
    want = Counter()
    for item, minute in {(i, m) for i, m, _ in rows}:
        views = sum((i, m) == (item, minute) for i, m, _ in rows)
        after = [ip for i, m, ip in rows if i == item and 1 <= m - minute <= 5]
        if views > 1:
            want[item, dt.datetime.fromtimestamp(minute * 60, dt.timezone.utc).replace(tzinfo=None), views, len(after), len({ip for ip in after if ip})] += 1
    assert bag(landed(jobs.alert_followup)) == want and want
    assert bag(trending.alerts_with_followup(trending.minutes_by_client(kept))) == want


def test_an_address_blocked_between_two_micro_batches(spark, tmp_path):
    blocked = BlocklistStore(spark, f"{tmp_path}/blocklist")
    passed = []
    for n in range(2):
        spark.createDataFrame([view(str(n), n), view(str(n), n, ip="2.2.2.2")], VIEW_EVENT).write.mode("append").parquet(f"{tmp_path}/in")
        stream = sources.view_stream(spark, f"{tmp_path}/in")
        jobs.run_to_end(jobs.drop_blocklisted(stream, blocked.path, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        passed.append(sorted((r.item_id, r.user_ip) for r in read_full_archive(spark, f"{tmp_path}/out").collect()))
        blocked.put(spark.createDataFrame([("2.2.2.2", "desk", NOON - dt.timedelta(hours=1))], BLOCKLIST_PUT))
    assert passed == [[("0", "10.0.0.1"), ("0", "2.2.2.2")], [("0", "10.0.0.1"), ("0", "2.2.2.2"), ("1", "10.0.0.1")]]
