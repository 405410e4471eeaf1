"""Streaming jobs. Each takes a streaming DataFrame and output locations, starts a
query and returns it; :func:`run_to_end` drives a query over what has landed.

Outputs that are replaced per micro-batch are partitioned by ``epoch`` (the
micro-batch id): a replayed micro-batch rewrites its own folder and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewpulse.functions.columns import epoch_second, item_number
from viewpulse.operators.activity import DEFAULT_MAX_RATE, is_bot_rate
from viewpulse.operators.blocklist import KEY, BlocklistStore, first_block_times
from viewpulse.operators.ingest import CLEAN_COLUMNS, classify_records
from viewpulse.operators.trending import ALERT_THRESHOLD, WINDOW_SECONDS, alert_columns
from viewpulse.plans.ingest import count_alerts
from viewpulse.sinks.archive import COMPACT, view_json
from viewpulse.sinks.tables import replace_partitions
from viewpulse.sources.envelopes import DECODED_INGEST_COLUMNS, count_records, decode_ingest_envelopes, ingest_records
from viewpulse.sources.tables import written_table
from viewpulse.streaming.closing import Carried, closed_followups, closed_trailing_counts, closed_windows
from viewpulse.workspace import path_exists

LATE_AFTER_SECONDS = 5
FOLLOWUP_MINUTES = 5
#: Size of the distinct-address sketches, as a power of two; about 1 % standard error.
SKETCH_BITS = 14
STREAM_DETECTOR_NAME = "stream-rate-detector"
ALL_FIELDS = ("device_id", "device_type", "item_id", "ts", "user_ip", "arrival_ts")


def _start(df: DataFrame, checkpoint: str, *, mode: str = "append", batch_fn=None,
           path: str | None = None, fmt: str = "parquet", trigger: dict | None = None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format(fmt).start(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _with_epoch(df: DataFrame, epoch: int) -> DataFrame:
    return df.withColumn("epoch", F.lit(epoch).cast("long"))


# ---------------------------------------------------------------- running totals

def views_by_device_type(views: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Running views per device type; the whole (small) table is published each micro-batch.

    Each micro-batch writes a snapshot folder ``epoch=N``; :func:`current_snapshot`
    reads the newest one.
    """
    counts = views.groupBy("device_type").agg(F.count(F.lit(1)).alias("views"))

    def publish(batch: DataFrame, epoch: int) -> None:
        replace_partitions(_with_epoch(batch, epoch), out, "epoch")

    return _start(counts, checkpoint, mode="complete", batch_fn=publish, **kw)


def current_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest snapshot of the views per device type, written one ``epoch=N`` folder per micro-batch."""
    snapshots = written_table(spark, out, "device_type STRING, views BIGINT, epoch BIGINT")
    newest = snapshots.agg(F.max("epoch").alias("epoch"))
    return snapshots.join(newest, "epoch", "left_semi").drop("epoch")


def _activity_updates(views: DataFrame) -> DataFrame:
    sec = epoch_second("ts")
    return views.groupBy("user_ip").agg(
        F.count("item_id").alias("number_of_events"),
        F.min(sec).alias("first_sec"), F.max(sec).alias("last_sec"))


ACTIVITY_LOG = "user_ip STRING, number_of_events BIGINT, first_sec BIGINT, last_sec BIGINT, epoch BIGINT"


def _latest_rows(log: DataFrame) -> DataFrame:
    latest = log.groupBy("user_ip").agg(
        F.max(F.struct("epoch", "number_of_events", "first_sec", "last_sec")).alias("v"))
    return latest.select("user_ip", F.col("v.number_of_events").alias("number_of_events"),
                         F.col("v.first_sec").alias("first_sec"), F.col("v.last_sec").alias("last_sec"),
                         F.col("v.epoch").alias("epoch"))


def _activity_log(spark: SparkSession, updates_path: str, snapshot_path: str | None) -> DataFrame:
    """The newest snapshot (if any) plus the micro-batches written after it."""
    log = spark.read.schema(ACTIVITY_LOG).parquet(updates_path)
    if snapshot_path is None or not path_exists(spark, snapshot_path):
        return log
    snaps = spark.read.schema(f"{ACTIVITY_LOG}, upto BIGINT").parquet(snapshot_path)
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return log
    return (snaps.where(F.col("upto") == upto).drop("upto")
            .unionByName(log.where(F.col("epoch") > upto)))


def latest_activity(updates_path: str, spark: SparkSession,
                    snapshot_path: str | None = None) -> DataFrame:
    """Current per-address totals from the log of updated rows (latest micro-batch wins).

    With a snapshot written by :func:`compact_activity`, only the micro-batches
    after it are read from the log.
    """
    latest = _latest_rows(_activity_log(spark, updates_path, snapshot_path))
    return latest.select("user_ip", "number_of_events",
                         (F.col("last_sec") - F.col("first_sec")).alias("ts_diff"))


def compact_activity(spark: SparkSession, updates_path: str, snapshot_path: str) -> int:
    """Fold the update log into a snapshot of the latest row per address.

    The snapshot is written as ``upto=E`` for the newest micro-batch E it covers;
    readers then skip every log folder up to E. Nothing is deleted: old log
    folders can be dropped by retention once a snapshot covers them. Returns E,
    or -1 when the log is empty.
    """
    log = _activity_log(spark, updates_path, snapshot_path)
    upto = log.agg(F.max("epoch")).first()[0]
    if upto is None:
        return -1
    snapshot = _latest_rows(log.where(F.col("epoch") <= upto)).withColumn("upto", F.lit(upto))
    replace_partitions(snapshot, snapshot_path, "upto")
    return int(upto)


def ip_activity(views: DataFrame, updates: str, checkpoint: str, **kw) -> StreamingQuery:
    """Running per-address totals; each micro-batch appends the rows it changed.

    The state store holds one row per address; only changed addresses are
    written, so a micro-batch costs its own size, not the number of addresses.
    """
    def record(batch: DataFrame, epoch: int) -> None:
        replace_partitions(_with_epoch(batch, epoch), updates, "epoch")

    return _start(_activity_updates(views), checkpoint, mode="update", batch_fn=record, **kw)


def suspicious_ips(views: DataFrame, updates: str, blocklist_path: str, checkpoint: str,
                   max_rate: float = DEFAULT_MAX_RATE, **kw) -> StreamingQuery:
    """Running per-address totals; addresses that pass the rate rule are blocked at once."""
    store = BlocklistStore(views.sparkSession, blocklist_path)

    def record(batch: DataFrame, epoch: int) -> None:
        replace_partitions(_with_epoch(batch, epoch), updates, "epoch")
        written = (batch.sparkSession.read.schema(_with_epoch(batch, epoch).schema).parquet(updates)
                   .where(F.col("epoch") == epoch))
        hot = written.withColumn("ts_diff", F.col("last_sec") - F.col("first_sec")) \
            .where(is_bot_rate("number_of_events", "ts_diff", max_rate))
        store.put_new_keys(hot, STREAM_DETECTOR_NAME)

    return _start(_activity_updates(views), checkpoint, mode="update", batch_fn=record, **kw)


def flagged_from_updates(spark: SparkSession, updates: str,
                         max_rate: float = DEFAULT_MAX_RATE,
                         snapshot_path: str | None = None) -> DataFrame:
    return (latest_activity(updates, spark, snapshot_path)
            .where(is_bot_rate("number_of_events", "ts_diff", max_rate)).select("user_ip"))


# ---------------------------------------------------------------- per-batch filters

def archive_views(views: DataFrame, archive: str, checkpoint: str, **kw) -> StreamingQuery:
    """Archive every view as compressed JSON lines, one folder per micro-batch."""
    def write(batch: DataFrame, epoch: int) -> None:
        lines = _with_epoch(batch.select(view_json(ALL_FIELDS).alias("value")), epoch)
        replace_partitions(lines, archive, "epoch", fmt="text", **COMPACT)

    return _start(views, checkpoint, batch_fn=write, **kw)


def store_views(views: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append every view to a Parquet table."""
    return _start(views, checkpoint, path=out, **kw)


def drop_blocklisted(views: DataFrame, blocklist_path: str, archive: str, checkpoint: str,
                     **kw) -> StreamingQuery:
    """Drop views from addresses blocked at or before their arrival; archive the rest.

    The blocklist is read again in every micro-batch, so an address blocked
    between two micro-batches passes in the first and is dropped in the second.
    """
    store = BlocklistStore(views.sparkSession, blocklist_path)

    def write(batch: DataFrame, epoch: int) -> None:
        since = first_block_times(store.versions())
        joined = batch.join(since, batch["user_ip"] == since[KEY], "left")
        kept = joined.where(F.col("blocked_since").isNull()
                            | (F.col("blocked_since") > F.col("arrival_ts")))
        lines = _with_epoch(kept.select(view_json(ALL_FIELDS).alias("value")), epoch)
        replace_partitions(lines, archive, "epoch", fmt="text", **COMPACT)

    return _start(views, checkpoint, batch_fn=write, **kw)


def decode_ingest(batches: DataFrame, decoded: str, quarantine: str, checkpoint: str,
                  **kw) -> StreamingQuery:
    """Decode envelopes; decodable records and quarantined ones go to separate tables."""
    def write(batch: DataFrame, epoch: int) -> None:
        recs = _with_epoch(ingest_records(batch), epoch)
        replace_partitions(recs.where(F.col("reason").isNull())
                           .select(*DECODED_INGEST_COLUMNS, "epoch"), decoded, "epoch")
        replace_partitions(recs.where(F.col("reason").isNotNull())
                           .select("batch_id", "record_index", "sequence_number", "reason", "epoch"),
                           quarantine, "epoch")

    return _start(batches, checkpoint, batch_fn=write, **kw)


def ingest_once(batches: DataFrame, decoded: str, checkpoint: str, **kw) -> StreamingQuery:
    """Decode envelopes and let each stream record through once, however often it is delivered.

    The first delivery counts, by envelope and place in it; records without a
    sequence number all pass. The state store keeps one row per sequence number
    with its first delivery and when that was read, so a later delivery is
    recognised in any micro-batch and after a restart. A micro-batch costs its own
    size, not the number of records ever seen.
    """
    records = decode_ingest_envelopes(batches).withColumn("read", F.current_timestamp())
    alone = F.when(F.col("sequence_number").isNull(), F.struct("batch_id", "record_index"))
    first = records.groupBy(F.col("sequence_number").alias("number"), alone.alias("alone")).agg(
        F.min(F.struct("batch_id", "record_index", *[c for c in records.columns if c not in ("batch_id", "record_index")])).alias("r"),
        F.max("read").alias("now"))

    def write(batch: DataFrame, epoch: int) -> None:
        new = batch.where("r.read = now").select("r.*").select(*DECODED_INGEST_COLUMNS)
        replace_partitions(_with_epoch(new, epoch), decoded, "epoch")

    return _start(first, checkpoint, mode="update", batch_fn=write, **kw)


def clean_ingest(batches: DataFrame, blocklist_path: str, out_dir: str, checkpoint: str,
                 **kw) -> StreamingQuery:
    """The ingest filter per micro-batch, against the blocklist as it is at that moment.

    Writes ``records`` (every classified record), ``archive`` (surviving payloads
    as JSON lines) and ``quarantine`` (undecodable records), each with one folder
    per micro-batch.
    """
    store = BlocklistStore(batches.sparkSession, blocklist_path)

    def write(batch: DataFrame, epoch: int) -> None:
        classified = _with_epoch(classify_records(ingest_records(batch), store.versions()), epoch)
        replace_partitions(classified, f"{out_dir}/records", "epoch")
        if not path_exists(batch.sparkSession, f"{out_dir}/records"):
            return  # only empty envelopes so far
        written = (batch.sparkSession.read.schema(classified.schema).parquet(f"{out_dir}/records")
                   .where(F.col("epoch") == epoch))
        replace_partitions(written.where(F.col("status") == "archived")
                           .select(F.col("payload").alias("value"), "epoch"),
                           f"{out_dir}/archive", "epoch", fmt="text")
        replace_partitions(written.where(F.col("status") == "rejected")
                           .select("batch_id", "record_index", "sequence_number", "reason", "epoch"),
                           f"{out_dir}/quarantine", "epoch")

    return _start(batches, checkpoint, batch_fn=write, **kw)


def surviving_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records that :func:`clean_ingest` has archived so far."""
    types = {"batch_id": "BIGINT", "ts": "TIMESTAMP"}
    schema = ", ".join(f"{c} {types.get(c, 'STRING')}" for c in (*CLEAN_COLUMNS, "status"))
    return written_table(spark, f"{out_dir}/records", schema).where(F.col("status") == "archived").select(*CLEAN_COLUMNS)


def count_envelope_alerts(envelopes: DataFrame, out_dir: str, checkpoint: str,
                          threshold: int = ALERT_THRESHOLD, **kw) -> StreamingQuery:
    """Alerts and rejects from count envelopes, one folder per micro-batch in each table."""
    def write(batch: DataFrame, epoch: int) -> None:
        recs = count_records(batch)
        replace_partitions(_with_epoch(count_alerts(recs, threshold), epoch),
                           f"{out_dir}/alerts", "epoch")
        replace_partitions(_with_epoch(recs.where(F.col("error").isNotNull()), epoch),
                           f"{out_dir}/rejects", "epoch")

    return _start(envelopes, checkpoint, batch_fn=write, **kw)


# ---------------------------------------------------------------- event-time results

def _start_closing(views: DataFrame, out: str, checkpoint: str, closed, **kw) -> StreamingQuery:
    """Write ``closed(batch, epoch, root)`` to one folder of ``out`` per micro-batch."""
    def write(batch: DataFrame, epoch: int) -> None:
        closed(batch, epoch, f"{checkpoint}/carried").write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    return _start(views, checkpoint, batch_fn=write, **kw)


def tumbling_item_counts(views: DataFrame, out: str, checkpoint: str, seconds: int = 10,
                         late_after: int = LATE_AFTER_SECONDS, **kw) -> StreamingQuery:
    """Views per item per ten-second window, appended once the window has closed."""
    def closed(batch: DataFrame, epoch: int, root: str) -> DataFrame:
        return closed_windows(batch.where(F.col("item_id").isNotNull()), epoch, root, late_after,
                              f"{seconds} seconds", ["item_id"],
                              [F.count(F.lit(1)).alias("views")], [F.sum("views").alias("views")])

    return _start_closing(views, out, checkpoint, closed, **kw)


def approx_distinct_ips_hourly(views: DataFrame, out: str, checkpoint: str,
                               late_after: int = LATE_AFTER_SECONDS, **kw) -> StreamingQuery:
    """Estimated distinct addresses and exact views per event-time hour, once closed."""
    def closed(batch: DataFrame, epoch: int, root: str) -> DataFrame:
        hours = closed_windows(batch, epoch, root, late_after, "1 hour", [],
                               [F.hll_sketch_agg("user_ip", SKETCH_BITS).alias("ips"), F.count(F.lit(1)).alias("views")],
                               [F.hll_union_agg("ips").alias("ips"), F.sum("views").alias("views")])
        return hours.select(F.col("window_start").alias("hour"),
                            F.hll_sketch_estimate("ips").alias("ips_estimate"), "views")

    return _start_closing(views, out, checkpoint, closed, **kw)


def trailing_item_counts(views: DataFrame, out: str, checkpoint: str,
                         late_after: int = LATE_AFTER_SECONDS, **kw) -> StreamingQuery:
    """Continuous trailing counts appended to a Parquet table."""
    def closed(batch: DataFrame, epoch: int, root: str) -> DataFrame:
        return closed_trailing_counts(batch, epoch, root, late_after, WINDOW_SECONDS)

    return _start_closing(views, out, checkpoint, closed, **kw)


def _typed_counts(counted: DataFrame) -> DataFrame:
    return (counted.where(F.col("item_id").isNotNull())
            .select(item_number("item_id").alias("item_id"), "ts",
                    F.col("items_count").cast("int").alias("items_count")))


def hot_item_alerts(views: DataFrame, out: str, checkpoint: str,
                    late_after: int = LATE_AFTER_SECONDS, threshold: int = ALERT_THRESHOLD,
                    **kw) -> StreamingQuery:
    """Continuous hot-item alerts appended to an alerts table."""
    def closed(batch: DataFrame, epoch: int, root: str) -> DataFrame:
        counted = closed_trailing_counts(batch, epoch, root, late_after, WINDOW_SECONDS)
        return (_typed_counts(counted.where(F.col("items_count") > threshold)).where(F.col("item_id").isNotNull())
                .select("item_id", "ts", "items_count", *alert_columns("item_id", "items_count")))

    return _start_closing(views.select("item_id", "ts", "arrival_ts"), out, checkpoint, closed, **kw)


def alert_followup(views: DataFrame, out: str, checkpoint: str, late_after: int = LATE_AFTER_SECONDS,
                   threshold: int = ALERT_THRESHOLD, minutes: int = FOLLOWUP_MINUTES, **kw) -> StreamingQuery:
    """Each item's alerts with the views and clients that follow, to tell a passing spike from a lasting surge."""
    def closed(batch: DataFrame, epoch: int, root: str) -> DataFrame:
        return closed_followups(batch, epoch, root, late_after, threshold, minutes)

    return _start_closing(views.select("item_id", "ts", "user_ip", "arrival_ts"), out, checkpoint, closed, **kw)


def ordered_item_counts(views: DataFrame, out: str, checkpoint: str,
                        late_after: int = LATE_AFTER_SECONDS, **kw) -> StreamingQuery:
    """Typed trailing counts, each micro-batch written ordered by time, then count descending.

    A stream cannot be sorted as a whole, so the order holds within each
    micro-batch: its rows are range-sorted across files in name order. Sorting
    reads its rows twice, so the counts are written first and made only once.
    """
    def closed(batch: DataFrame, epoch: int, root: str) -> DataFrame:
        counted = _typed_counts(closed_trailing_counts(batch, epoch, root, late_after, WINDOW_SECONDS))
        return (Carried(batch, root, epoch).handed_on("counted", counted)
                .orderBy(F.col("ts").asc(), F.col("items_count").desc()))

    return _start_closing(views.select("item_id", "ts", "arrival_ts"), out, checkpoint, closed, **kw)
