"""Envelopes that are filtered again, and records that are delivered again. All records are made up."""

import base64
import json
import os

import pytest
from viewpulse.schemas import INGEST_BATCH
from viewpulse.streaming import jobs, sources
from viewpulse.workspace import remove_inside


def record(seq, ip=None, data=None, arrival=1.0):
    data = base64.b64encode(json.dumps({"user_ip": ip, "item_id": "7", "ts": "2026-03-02T00:00:00Z"}).encode()).decode() if data is None else data
    return (("1.0", ip, seq, data, arrival), "stream")


def folders(root, table):
    path = f"{root.removeprefix('file:')}/{table}"
    return {d for d in os.listdir(path) if d.startswith("batch_id=")} if os.path.exists(path) else set()


def test_only_folders_of_this_run_are_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        remove_inside(spark, str(tmp_path), ["x"])


def test_each_record_passes_once_across_restarts(spark, tmp_path):
    deliveries = [[(1, [record("a", "1.1.1.1"), record("b", data="?"), record("a", "9.9.9.9"), record(None, "5.5.5.5")])],
                  [(2, [record("b", "2.2.2.2"), record("a", "1.1.1.1"), record(None, "5.5.5.5")]), (3, [record("b", "8.8.8.8")])],
                  [(4, [record("a", "1.1.1.1"), record("c", "1.1.1.1")])]]
    for rows in deliveries:
        spark.createDataFrame(rows, INGEST_BATCH).write.mode("append").parquet(f"{tmp_path}/in")
        jobs.run_to_end(jobs.ingest_once(sources.ingest_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    passed = spark.read.parquet(f"{tmp_path}/out").orderBy("batch_id", "record_index").collect()
    assert [(r.batch_id, r.record_index, r.user_ip) for r in passed] == [
        (1, 0, "1.1.1.1"), (1, 3, "5.5.5.5"), (2, 0, "2.2.2.2"), (2, 2, "5.5.5.5"), (4, 1, "1.1.1.1")]
