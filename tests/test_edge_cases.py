"""Hand-built rows for the rules the jobs must keep, odd rows included."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from viewpulse.functions.csvtext import decode_windows1252
from viewpulse.operators import activity, blocklist, trending
from viewpulse.schemas import VIEW_EVENT

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _views(spark, rows):
    """rows: (ip, item, seconds after T0 or None[, arrival offset])."""
    data = []
    for r in rows:
        ip, item, sec = r[0], r[1], r[2]
        ts = None if sec is None else T0 + dt.timedelta(seconds=sec)
        arrival = T0 + dt.timedelta(seconds=(r[3] if len(r) > 3 else (sec or 0) + 1))
        data.append(("1", "mobile:ios", item, ts, ip, arrival))
    return spark.createDataFrame(data, VIEW_EVENT)


@pytest.mark.parametrize("secs,items,flagged", [
    ([0, 1, 2], ["a", "b", "c"], True),            # 3 views in 2 s
    ([0, 2], ["a", "b"], False),                   # exactly 1 per second
    ([0, 0, 0, 0, 0], ["a"] * 5, False),           # burst inside one second: span 0
    ([0], ["a"], False),                           # single view
    ([0.9, 1.1], ["a", "b"], True),                # straddles a second: span 1
    ([0.1, 0.9], ["a", "b"], False),               # inside a second: span 0
    ([0, 1, 2], ["a", None, None], False),         # null items do not count
    ([0, 2, None], ["a", "b", "c"], True),         # null time ignored for the span
])
def test_rate_rule(spark, secs, items, flagged):
    views = _views(spark, [("10.0.0.1", i, s) for s, i in zip(secs, items)])
    got = [r.user_ip for r in activity.suspicious_ips(views).collect()]
    assert got == (["10.0.0.1"] if flagged else [])


def test_null_address_group_is_reported(spark):
    views = _views(spark, [(None, "a", 0), (None, "b", 1), (None, "c", 2)])
    assert [r.user_ip for r in activity.suspicious_ips(views).collect()] == [None]


def test_trailing_counts_and_arrival_order(spark):
    # times 0, 0, 60, 61, 121, 122 for one item; the second view at 0 arrives later
    rows = [("ip", "x", 0, 1), ("ip", "x", 0, 2), ("ip", "x", 60), ("ip", "x", 61),
            ("ip", "x", 121), ("ip", "x", 122), ("ip", None, 5), ("ip", "x", None)]
    views = _views(spark, rows)
    got = sorted((r.ts, r.arrival_ts, r.items_count)
                 for r in trending.trailing_item_counts(views).collect())
    assert [c for _, _, c in got] == [2, 2, 0, 3, 2, 2, 2]
    got = sorted((r.ts, r.arrival_ts, r.items_count)
                 for r in trending.trailing_item_counts_arrival_order(views).collect())
    assert [c for _, _, c in got] == [1, 2, 0, 3, 2, 2, 2]


def test_trailing_counts_across_bucket_edges(spark):
    # Views every 7 s over 3 hours: buckets of 1 h must give the same counts as one bucket.
    views = _views(spark, [("ip", "x", s) for s in range(0, 3 * 3600, 7)])
    a = sorted((r.ts, r.items_count) for r in trending.trailing_item_counts(views).collect())
    b = sorted((r.ts, r.items_count)
               for r in trending.trailing_item_counts(views, bucket_seconds=10 ** 9).collect())
    assert a == b
    assert {c for _, c in a[20:]} == {9}


@pytest.mark.parametrize("text,number", [
    ("1038", 1038), (" 1038 ", 1038), ("01038", 1038), ("x", None), ("", None), ("n/a", None),
    ("NaN", None), ("1.5", None), (None, None), ("99999999999", None)])
def test_item_number(spark, text, number):
    from viewpulse.functions import item_number
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(item_number("t").alias("n")).first().n == number


def test_alert_message_and_threshold(spark):
    views = _views(spark, [("ip", "1038", 0), ("ip", "1038", 1), ("ip", "x", 1), ("ip", "x", 2)])
    alerts = trending.hot_item_alerts(views).collect()
    assert [(a.item_id, a.items_count, a.subject, a.message) for a in alerts] == [
        (1038, 2, "Rate Alarm", "1038 has too many views")]


def test_blocklist_latest_put_wins_and_replays_change_nothing(spark, tmp_path):
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    puts = spark.createDataFrame(
        [("1.1.1.1", "a", t), ("1.1.1.1", None, t + dt.timedelta(hours=1)),
         ("2.2.2.2", "b", t), ("2.2.2.2", "c", t), ("2.2.2.2", None, t),
         (None, "z", t), (" 1.1.1.1", "y", t)],
        "suspicious_ip STRING, name STRING, put_ts TIMESTAMP")
    store = blocklist.BlocklistStore(spark, str(tmp_path / "bl"))
    assert store.current().count() == 0
    store.put(puts)
    first = sorted(tuple(r) for r in store.current().collect())
    store.put(puts)
    assert sorted(tuple(r) for r in store.current().collect()) == first
    assert store.versions().count() == 6
    assert [(r[0], r[1]) for r in first] == [(" 1.1.1.1", "y"), ("1.1.1.1", None), ("2.2.2.2", "c")]
    assert sorted(r[0] for r in store.as_of(t).collect()) == [" 1.1.1.1", "1.1.1.1", "2.2.2.2"]


def test_drop_blocklisted_keeps_null_and_unlisted(spark):
    views = _views(spark, [("1.1.1.1", "a", 0), ("1.1.1.1", "a", 0), (None, "a", 1), ("9.9.9.9", "a", 2)])
    puts = spark.createDataFrame([("1.1.1.1", "x", T0), ("9.9.9.9 ", "x", T0)],
                                 "suspicious_ip STRING, name STRING, put_ts TIMESTAMP")
    kept = sorted((r.user_ip or "") for r in blocklist.drop_blocklisted(views, puts).collect())
    assert kept == ["", "9.9.9.9"]


def _b64(obj) -> str:
    raw = obj if isinstance(obj, bytes) else json.dumps(obj).encode()
    return base64.b64encode(raw).decode()


def test_windows_1252_high_bytes(spark):
    # Bytes made up for the test: é, €, curly quotes and an en dash in windows-1252.
    df = spark.createDataFrame([(b"\xe9 \x80 \x93q\x94 \x96",)], "raw BINARY")
    assert df.select(decode_windows1252(F.col("raw")).alias("t")).first().t == "é € “q” –"
