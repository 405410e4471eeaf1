"""Jobs over all views write and shuffle no more than they need. All views are made up."""

import datetime as dt
import os
import re

import pytest

from viewpulse.operators import behaviour, reports, rings, trending
from viewpulse.plans import archive
from viewpulse.schemas import VIEW_EVENT
from viewpulse.sources.archive import parse_view_lines
from viewpulse.streaming import closing, jobs, sources
from viewpulse.workspace import new_folder

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture
def views(spark):
    at = lambda i: START + dt.timedelta(seconds=i)
    return spark.createDataFrame([(str(i), "other", str(i % 3), at(i), f"10.0.0.{i % 7}", at(i)) for i in range(100)], VIEW_EVENT)


def files(path):
    return [f for _, _, names in os.walk(path.removeprefix("file:")) for f in names if f.startswith("part-")]


@pytest.mark.parametrize("job", ["archive", "published", "stream", "filtered stream"])
def test_archived_views_are_compressed(spark, views, job):
    out, source, checkpoint = (new_folder(spark, x) for x in ("out", "in", "checkpoint"))
    views.write.parquet(source)
    stream = sources.view_stream(spark, source)
    if job == "archive":
        archive.write_view_archive(views, out)
    elif job == "published":
        archive.publish_records(archive.outbound_records(views), out)
    elif job == "stream":
        jobs.run_to_end(jobs.archive_views(stream, out, checkpoint))
    else:
        jobs.run_to_end(jobs.drop_blocklisted(stream, new_folder(spark, "blocklist"), out, checkpoint))
    assert files(out) and all(f.endswith(".gz") for f in files(out))
    assert spark.read.option("recursiveFileLookup", "true").text(out).count() == 100


def test_plain_and_unusual_lines_read_alike(spark):
    lines = ['{"user_ip":"1.1.1.1","item_id":"7"}', '{"user_ip": "1.1.1.1", "item_id": 7}', '{"user_ip":"1.1.1.1","item_id":"\\u0037"}',
             '{"user_ip":"1.1.1.1","item_id":"7"} {}', '{"user_ip":"1.1.1.1","item_id":["7"]}', '{"user_ip":"1.1.1.1",}']
    found = parse_view_lines(spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1)).collect()
    assert [(r.user_ip, r.item_id) for r in found] == [("1.1.1.1", "7")] * 3 + [(None, None), ("1.1.1.1", None), (None, None)]


def test_followups_are_not_shuffled_by_address(spark):
    by_client = spark.createDataFrame([("7", 1, "a", 2), ("7", 2, "a", 1), ("7", 3, "a", 1), ("7", 3, None, 1)], "item_id string, m long, user_ip string, n long")
    found = trending.alerts_with_followup(by_client)
    assert not re.search(r"Aggregate \[[^\]]*user_ip", found._jdf.queryExecution().optimizedPlan().toString())
    assert [(r.views, r.followup_views, r.followup_clients) for r in found.orderBy("minute").collect()] == [(2, 3, 1), (2, 0, 0)]


def test_only_waiting_views_are_carried_over(spark, views):
    root = new_folder(spark, "carried")
    settled = closing.closed_trailing_counts(views, 0, root, late_after=5, window=60).count()
    carried = spark.read.parquet(f"{root}/views/epoch=0").count()
    assert (settled, carried) == (94, 6)


def test_items_are_gathered_before_they_are_hashed(spark, views):
    plan = rings.items_by_address(views).groupBy("user_ip").count()._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\((.*?), ", plan).group(1).startswith("user_ip") and plan.count("Exchange") == 2


def test_rows_are_counted_after_the_shuffle(spark, views):
    plan = reports.duplicate_view_rows(views)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "HashAggregate" not in plan.split("Exchange", 1)[1]


def test_settled_views_are_counted_without_a_join(spark, views):
    settled = closing.closed_trailing_counts(views, 0, new_folder(spark, "carried"), late_after=5, window=60)
    assert "Join" not in settled._jdf.queryExecution().optimizedPlan().toString()
    assert {int(r.device_id): r.items_count for r in settled.collect()} == {i: min(i // 3, 20) + 1 for i in range(94)}


def test_counts_are_written_before_they_are_sorted(spark, views):
    source, out, checkpoint = (new_folder(spark, x) for x in ("in", "out", "checkpoint"))
    views.write.parquet(source)
    jobs.run_to_end(jobs.ordered_item_counts(sources.view_stream(spark, source), out, checkpoint))
    counted, ordered = (spark.read.parquet(x).collect() for x in (f"{checkpoint}/carried/counted/epoch=0", f"{out}/epoch=0"))
    assert sorted(counted) == sorted(ordered) and len(ordered) == 94


def test_sketches_are_made_after_the_shuffle(spark, views):
    features = behaviour.address_features(views)
    assert "partial_approx_count_distinct" not in features._jdf.queryExecution().executedPlan().toString()
    assert {(r.views, r.device_count, round(r.item_spread * r.views)) for r in features.collect()} == {(15, 15.0, 3), (14, 14.0, 3)}
