"""Crash CSV, run-log and catalog jobs against plain-Python versions."""

import csv
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows
from viewpulse.plans import archive as A
from viewpulse.plans import crash as C
from viewpulse.plans import runlog as R


def _crash_truth(data_dir):
    rows = pq.read_table(f"{data_dir}/crash_csv.parquet").to_pylist()
    out = {}
    header = None
    for r in sorted(rows, key=lambda r: (r["file_id"], r["row_no"])):
        text = r["raw"].decode("cp1252", errors="replace")
        fields = next(csv.reader([text]))
        if r["row_no"] == 0:
            header = header or fields
            continue
        out[(r["file_id"], r["row_no"])] = tuple(f if f != "" else None for f in fields)
    return header, out


def _year(text):
    if text is None:
        return None
    t = text.strip()
    sign = t[1:] if t[:1] in "+-" else t
    return int(t) if sign.isdigit() and sign.isascii() else None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_transcode_keeps_every_field(spark, request, which):
    data_dir = request.getfixturevalue(which)
    header, want = _crash_truth(data_dir)
    got = {(r.file_id, r.row_no): tuple(r.fields) for r in C.transcode_crash_csv(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_year_counts_map_and_rejects(spark, request, which):
    data_dir = request.getfixturevalue(which)
    header, recs = _crash_truth(data_dir)
    yi = header.index("Year")
    years = Counter(_year(f[yi]) for f in recs.values())
    rejects = Counter(f[yi] for f in recs.values() if _year(f[yi]) is None)
    years.pop(None, None)
    got = {r.Year: r.rows for r in C.crash_year_counts(spark, data_dir).collect()}
    assert got == dict(years)
    m = C.crash_year_count_map(spark, data_dir).collect()
    assert len(m) == 1 and dict(m[0].years_count) == dict(years)
    got_rej = {r.year_text: r.records for r in C.crash_year_rejects(spark, data_dir).collect()}
    assert got_rej == dict(rejects)
    assert sum(got.values()) + sum(got_rej.values()) == len(recs)


def test_preview_first_ten(spark, sf001):
    _, recs = _crash_truth(sf001)
    want = [(k[0], k[1], v) for k, v in sorted(recs.items())[:10]]
    got = [(r.file_id, r.row_no, tuple(r.fields)) for r in C.crash_csv_preview(spark, sf001).collect()]
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_run_log_validate_and_append(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(R.run_log_validate(spark, data_dir), data_dir, R.RUN_LOG_VALIDATE_SQL)
    assert_same_rows(R.run_log_append(spark, data_dir), data_dir, R.RUN_LOG_APPEND_SQL)


def test_run_log_table_is_kept_and_bad_runs_write_nothing(spark, tmp_path):
    import datetime as dt
    rows = spark.createDataFrame(
        [(1, 5, dt.datetime(2026, 1, 1), "a" * 50), (1, 6, dt.datetime(2026, 1, 1), "b"),
         (2, 7, dt.datetime(2026, 1, 1), "c" * 51), (2, 8, dt.datetime(2026, 1, 1), "d"),
         (3, None, dt.datetime(2026, 1, 1), "e"), (4, 9, None, "é" * 50)],
        "run_id BIGINT, custom_id INT, timestamp TIMESTAMP_NTZ, user_id STRING")
    loc = str(tmp_path / "t")
    n1 = R.append_and_count(spark, rows, "run_log_keep", loc, str(tmp_path / "f")).first().row_count
    assert n1 == 2
    n2 = R.append_and_count(spark, rows, "run_log_keep", loc, str(tmp_path / "f")).first().row_count
    assert n2 == 4
    verdicts = {r.run_id: r.reason for r in R.runlog.validate_runs(rows).collect()}
    assert verdicts == {1: None, 2: "user_id_too_long", 3: "null_custom_id", 4: "null_timestamp"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalog_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = Counter((r["item_id"], r["description"])
                   for r in pq.read_table(f"{data_dir}/item_catalog.parquet").to_pylist())
    got = Counter((r.item_id, r.description) for r in A.load_item_catalog(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_archive_round_trip(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cols = ["device_id", "device_type", "item_id", "ts", "user_ip", "arrival_ts"]
    want = Counter(tuple(r[c] for c in cols)
                   for r in spark.read.parquet(f"{data_dir}/view_events.parquet").collect())
    got = Counter(tuple(r[c] for c in cols) for r in A.archive_views_jsonl(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_outbound_records_decode_back(spark, request, which):
    from pyspark.sql import functions as F
    from viewpulse.schemas import VIEW_TEXT
    from viewpulse.functions.columns import parse_instant
    data_dir = request.getfixturevalue(which)
    recs = A.encode_outbound_records(spark, data_dir)
    back = recs.select("PartitionKey", F.from_json("Data", VIEW_TEXT).alias("o")).select(
        "PartitionKey", "o.device_id", "o.device_type", "o.item_id",
        parse_instant(F.col("o.ts")).alias("ts"), "o.user_ip")
    cols = ["device_id", "device_type", "item_id", "ts", "user_ip"]
    want = Counter(tuple(r[c] for c in cols)
                   for r in spark.read.parquet(f"{data_dir}/view_events.parquet").collect())
    rows = back.collect()
    assert Counter(tuple(r[c] for c in cols) for r in rows) == want
    assert all(r.PartitionKey == r.user_ip for r in rows if r.user_ip is not None)
    unkeyed = [r.PartitionKey for r in rows if r.user_ip is None]
    assert None not in unkeyed and len(set(unkeyed)) > len(unkeyed) / 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_read_windows1252_files(spark, request, which, tmp_path):
    """Real windows-1252 files, written byte for byte from the records, read back by name."""
    from pyspark.sql import functions as F
    from viewpulse.sources.crash import read_windows1252_csv
    data_dir = request.getfixturevalue(which)
    header, want = _crash_truth(data_dir)
    records = spark.read.parquet(f"{data_dir}/crash_csv.parquet")
    out = str(tmp_path / "legacy")
    # Each record's bytes as ISO-8859-1 text, written unquoted in that charset (with a
    # separator that never occurs, so nothing is quoted): the same bytes.
    (records.select("file_id", "row_no", F.decode("raw", "ISO-8859-1").alias("line"))
     .repartition("file_id").sortWithinPartitions("file_id", "row_no").drop("row_no")
     .write.option("quote", "").option("sep", "\u0001").option("encoding", "ISO-8859-1")
     .partitionBy("file_id").csv(out))
    got = read_windows1252_csv(spark, out)
    assert got.columns[:len(header)] == header
    rows = Counter(tuple(r[c] for c in header) for r in got.collect())
    assert rows == Counter(want.values())
