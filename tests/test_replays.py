"""Writing the same batch again replaces its folder: replays never duplicate output."""

from pyspark.sql import functions as F

from viewpulse.sinks.archive import write_jsonl_folders
from viewpulse.sinks.tables import replace_partitions


def test_replayed_epoch_replaces_only_its_folder(spark, tmp_path):
    out = str(tmp_path / "t")
    first = spark.range(10).withColumn("epoch", F.lit(0))
    second = spark.range(5).withColumn("epoch", F.lit(1))
    replace_partitions(first, out, "epoch")
    replace_partitions(second, out, "epoch")
    replace_partitions(second, out, "epoch")
    counts = {r.epoch: r["count"] for r in spark.read.parquet(out).groupBy("epoch").count().collect()}
    assert counts == {0: 10, 1: 5}


def test_rewritten_batch_folders_hold_one_copy(spark, tmp_path):
    out = str(tmp_path / "archive")
    lines = spark.createDataFrame([('{"a": 1}', 7), ('{"a": 1}', 7), ('{"b": 2}', 8)],
                                  "line STRING, batch_id BIGINT")
    for _ in range(3):
        write_jsonl_folders(lines, "line", "batch_id", out, one_file_per_folder=True)
    got = sorted((r.value, r.batch_id) for r in spark.read.text(out).collect())
    assert got == [('{"a": 1}', 7), ('{"a": 1}', 7), ('{"b": 2}', 8)]
    assert len([p for p in (tmp_path / "archive" / "batch_id=7").iterdir()
                if p.name.startswith("part-")]) == 1


def test_empty_batch_writes_no_folder(spark, tmp_path):
    out = tmp_path / "archive"
    empty = spark.createDataFrame([], "line STRING, batch_id BIGINT")
    write_jsonl_folders(empty, "line", "batch_id", str(out))
    assert not any(p.name.startswith("batch_id=") for p in out.iterdir())
