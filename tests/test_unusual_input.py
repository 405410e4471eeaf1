"""Input that real files hold now and then. All records here are made up for the tests."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import activity, blocklist, crashes, reports, runlog
from viewpulse.operators.blocklist import BlocklistStore
from viewpulse.plans import archive as archive_jobs
from viewpulse.plans import detect, views
from viewpulse.sources import archive, catalog
from viewpulse.workspace import new_folder

UTC = dt.timezone.utc


def test_crash_files_keep_their_own_header_and_all_fields(spark):
    lines = {1: ["Id,Year", "9,2001", "8,", '7,2002,"extra, é"'], 2: ["Year,Id,Note", "2001,9,", "2002,5,€", ""]}
    rows = [(f, i, bytearray(x.encode("cp1252"))) for f, ls in lines.items() for i, x in enumerate(ls)]
    records = spark.createDataFrame(rows, "file_id long, row_no int, raw binary")
    out = new_folder(spark, "crash")
    back = crashes.read_transcoded(spark, out, crashes.transcode(records, out))
    assert {(r.file_id, r.row_no): r.fields for r in back.collect()} == {
        (1, 1): ["9", "2001"], (1, 2): ["8", None], (1, 3): ["7", "2002", "extra, é"],
        (2, 1): ["2001", "9", None], (2, 2): ["2002", "5", "€"], (2, 3): [None, None, None]}
    assert dict(crashes.year_counts(back).collect()) == {2001: 2, 2002: 2}
    assert dict(crashes.year_rejects(records).collect()) == {None: 2}
    assert [r.fields for r in crashes.preview(records, 4).collect()][-1] == ["2001", "9", None]


def test_a_run_that_passed_before_is_refused_once_its_rows_are_bad(spark):
    out = new_folder(spark, "runs")
    table = "runs_" + out[-12:]
    runlog.ensure_table(spark, table, out + "/table")
    when = dt.datetime(2026, 1, 1)
    rows = lambda custom: spark.createDataFrame([(1, custom, when, "u"), (2, None, when, "u")], "run_id long, custom_id int, timestamp timestamp_ntz, user_id string")
    runlog.append_valid_runs(spark, rows(5), table, out + "/failed")
    runlog.append_valid_runs(spark, rows(None), table, out + "/failed")
    assert runlog.table_row_count(spark, table).first()[0] == 1
    assert sorted(r.run_id for r in spark.read.parquet(out + "/failed").collect()) == [1, 2, 2]


def test_archive_lines_with_two_objects_or_values_of_another_type(spark):
    lines = spark.createDataFrame([('{"user_ip":"a"}{"user_ip":"b"}',), ('{"user_ip":"a"} junk}',),
                                   ('{"user_ip": true, "item_id": [1], "device_id": 12, "device_type": "true"}',)], "line string")
    got = [tuple(r) for r in archive.parse_view_lines(lines).select("user_ip", "item_id", "device_id", "device_type").collect()]
    assert got == [(None,) * 4, (None,) * 4, (None, None, "12", "true")]


def test_catalog_keeps_empty_and_missing_descriptions_apart(spark):
    rows = [(1, ""), (2, None), (3, '"x"\t y'), (4, " ")]
    path = new_folder(spark, "catalog")
    catalog.export_catalog(spark.createDataFrame(rows, "item_id int, description string"), path)
    assert sorted(map(tuple, catalog.load_catalog(spark, path).collect())) == rows


def test_the_sample_does_not_depend_on_scan_splits(spark):
    path = new_folder(spark, "sample")
    spark.range(40_000).write.parquet(path)
    first = {r.id for r in reports.sample_view_events(spark.read.parquet(path)).collect()}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert {r.id for r in reports.sample_view_events(spark.read.parquet(path)).collect()} == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert 300 < len(first) < 500


def test_hours_are_utc_in_a_half_hour_zone(spark):
    at = dt.datetime(2026, 3, 2, 12, 10, tzinfo=UTC)
    views = spark.createDataFrame([("d", at, "ip", at, "x", "1")], (
        "device_type string, ts timestamp, user_ip string, arrival_ts timestamp, device_id string, item_id string"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        noon = int(dt.datetime(2026, 3, 2, 12, tzinfo=UTC).timestamp())
        hour = F.unix_seconds("hour").alias("hour")
        assert reports.hourly_views_by_device_type(views).select(hour).first()[0] == noon
        assert activity.hourly_block_replay(views).select(hour).first()[0] == noon
        assert reports.arrival_delay_profile(views).select(F.unix_seconds("minute")).first()[0] == noon + 600
        path = new_folder(spark, "hours")
        archive_jobs.write_view_archive(views, path)
        assert "2026-03-02-12" in archive.archive_lines(spark, path).first().path
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_detectors_in_turn_leave_the_blocklist_unchanged(spark):
    store = blocklist.BlocklistStore(spark, new_folder(spark, "store"))
    found = spark.createDataFrame([("a",), ("b",), (None,)], "user_ip string")
    for name in ("batch", "stream", "batch"):
        store.put_new_keys(found, name)
    assert sorted((r.suspicious_ip, r.name) for r in store.versions().collect()) == [("a", "batch"), ("b", "batch")]


def envelope(number, *payloads):
    record = lambda i, p: {"kinesis": {"kinesisSchemaVersion": "1", "partitionKey": "k", "sequenceNumber": f"{number}-{i}",
                                       "data": base64.b64encode(p.encode()).decode(), "approximateArrivalTimestamp": 1000.0 + number}, "eventSource": "s"}
    return number, [record(i, p) for i, p in enumerate(payloads)]


def test_a_quote_inside_a_plain_field_loses_no_field(spark):
    rows = spark.createDataFrame([(1, 0, b"a,b"), (1, 1, b'1" x,2" y,z'), (1, 2, b'"p, ""q""",r')],
                                 "file_id BIGINT, row_no INT, raw BINARY")
    assert [r.fields for r in crashes.preview(rows).collect()] == [['1" x', '2" y', "z"], ['p, "q"', "r"]]
    out = new_folder(spark, "crash")
    back = crashes.read_transcoded(spark, out, crashes.transcode(rows, out))
    assert [r.fields for r in back.orderBy("row_no").collect()] == [['1" x', '2" y', "z"], ['p, "q"', "r"]]


def test_an_empty_archive_is_scanned_to_zero(spark, tmp_path):
    spark.createDataFrame([], "line STRING").write.text(str(tmp_path / "none"))
    (report,) = detect.scan_report(spark, str(tmp_path / "none"), new_folder(spark, "blocklist")).collect()
    assert tuple(report) == (0, 0)


def test_a_scan_reports_rows_and_never_blocks_a_missing_address(spark, tmp_path):
    lines = [(f'{{"user_ip": {ip}, "item_id": "7", "ts": "2026-03-02T00:00:0{s}Z"}}',) for ip in ("null", '"1.1.1.1"') for s in (0, 0, 1)]
    spark.createDataFrame(lines + [("",), ("{",)], "line STRING").write.text(str(tmp_path / "views"))
    blocked = new_folder(spark, "blocklist")
    flagged, rows = detect.scan_archive(spark, str(tmp_path / "views"), blocked)
    assert rows == 7 and {r.user_ip for r in flagged.collect()} == {None, "1.1.1.1"}
    assert [r.suspicious_ip for r in BlocklistStore(spark, blocked).current().collect()] == ["1.1.1.1"]


def test_counts_come_out_in_order(spark, sf0001):
    rows = [(r.ts, -r.items_count) for r in views.item_counts_ordered(spark, sf0001).collect()]
    assert rows and rows == sorted(rows)
