"""Loading archive files into the hourly view table, each file once."""

import datetime as dt
import json
import os

from viewpulse.streaming import view_table as T
from viewpulse.streaming.jobs import run_to_end


def test_each_file_is_loaded_once_with_its_line_numbers(spark, tmp_path):
    source, out, bad, checkpoint = (str(tmp_path / n) for n in ("source", "out", "bad", "checkpoint"))
    view = lambda i, ts: json.dumps({"device_id": f"d{i}", "item_id": i, "ts": ts, "user_ip": None})

    def land(name, lines):
        os.makedirs(os.path.dirname(f"{source}/{name}"), exist_ok=True)
        with open(f"{source}/{name}", "w") as f:
            f.write("\n".join(lines) + "\n")

    def load():
        run_to_end(T.load_view_table(T.archive_line_stream(spark, source), out, bad, checkpoint))
        rows = T.loaded_views(spark, out).collect()
        return sorted((os.path.basename(r.path), r.line_no, r.device_id, r.item_id, r.hour) for r in rows)

    one, two = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 1, 11)
    land("a/1.json", [view(1, "2024-05-01T10:59:59Z"), "", '{"cut', view(1, "2024-05-01T10:59:59Z"), "[1]", "  "])
    first = [("1.json", 1, "d1", "1", one), ("1.json", 4, "d1", "1", one)]
    assert load() == first
    assert load() == first
    land("a/b/2.json", [view(2, "2024-05-01T11:00:00Z"), view(3, "soon")])
    os.utime(f"{source}/a/b/2.json", (10 ** 9, 10 ** 9))
    every = [*first, ("2.json", 1, "d2", "2", two), ("2.json", 2, "d3", "3", None)]
    assert sorted(load(), key=str) == sorted(every, key=str)
    assert sorted((r.line_no, r.line) for r in T.unreadable_lines(spark, bad).collect()) == [(3, '{"cut'), (5, "[1]")]
    hour = T.loaded_views(spark, out, two.replace(tzinfo=dt.timezone.utc))
    assert [r.device_id for r in hour.collect()] == ["d2"]


def test_lines_of_a_file_read_in_blocks(spark, tmp_path):
    source = tmp_path / "long.json"
    source.write_text("".join(f"{i} {'x' * (i % 50)}\n" for i in range(1, 3001)))
    (tmp_path / "short.json").write_text("1 a\n2 b")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = spark.read.text(str(tmp_path)).selectExpr("_metadata.file_path AS path", "_metadata.file_block_start AS block", "value AS line")
        assert lines.select("block").distinct().count() > 3
        rows = T.numbered(lines).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 3002 and all(r.line.startswith(f"{r.line_no} ") for r in rows)
