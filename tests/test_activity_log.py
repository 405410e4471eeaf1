"""The running-activity update log: latest row per address, with and without a snapshot."""

from pyspark.sql import functions as F

from viewpulse.sinks.tables import replace_partitions
from viewpulse.streaming.jobs import compact_activity, latest_activity


def _write(spark, path, epoch, rows):
    df = spark.createDataFrame(rows, "user_ip STRING, number_of_events BIGINT, first_sec BIGINT, "
                                     "last_sec BIGINT").withColumn("epoch", F.lit(epoch).cast("long"))
    replace_partitions(df, path, "epoch")


def test_snapshot_gives_the_same_state(spark, tmp_path):
    log, snap = str(tmp_path / "log"), str(tmp_path / "snap")
    _write(spark, log, 0, [("a", 1, 10, 10), ("b", 2, 5, 9), (None, 1, 3, 3)])
    _write(spark, log, 1, [("a", 3, 10, 12)])
    before = sorted(map(tuple, latest_activity(log, spark).collect()), key=str)
    assert compact_activity(spark, log, snap) == 1
    _write(spark, log, 2, [("b", 4, 5, 20), ("c", 1, 7, 7)])
    with_snap = sorted(map(tuple, latest_activity(log, spark, snap).collect()), key=str)
    without = sorted(map(tuple, latest_activity(log, spark).collect()), key=str)
    assert with_snap == without
    assert ("a", 3, 2) in before and ("b", 4, 15) in with_snap and (None, 1, 0) in with_snap
    assert compact_activity(spark, log, snap) == 2
    assert sorted(map(tuple, latest_activity(log, spark, snap).collect()), key=str) == without
