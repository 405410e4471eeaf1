"""Jobs over the view events table (and the blocklist and catalog beside it)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import (activity, approx, behaviour, blocklist, reports, returning, reviews, rings, shifts, trending,
                                 visits)
from viewpulse.plans.sqlparts import item_no, naive_utc, sec, trunc_utc
from viewpulse.schemas import ALERT
from viewpulse.sinks.tables import append_table
from viewpulse.sources.tables import blocklist_puts, load_table, view_events
from viewpulse.workspace import new_folder, stored

REVIEWS_AS_OF = "2026-03-04 00:00:00+00:00"
BLOCKLIST_AS_OF = "2026-03-02 03:00:00+00:00"
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7


def _views(spark, data_dir):
    return view_events(spark, data_dir)


VIEWS_BY_DEVICE_TYPE_SQL = """
SELECT device_type, count(*) AS views FROM view_events GROUP BY device_type
"""


def views_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per device type, the ad-hoc report on the views table."""
    return reports.views_by_device_type(_views(spark, data_dir))


IP_ACTIVITY_SQL = f"""
SELECT user_ip, count(item_id) AS number_of_events,
       max({sec('ts')}) - min({sec('ts')}) AS ts_diff
FROM view_events GROUP BY user_ip
"""


def ip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: views with an item and seconds between first and last event."""
    return activity.ip_activity(_views(spark, data_dir))


SUSPICIOUS_IPS_SQL = f"""
SELECT user_ip FROM ({IP_ACTIVITY_SQL})
WHERE ts_diff > 0 AND number_of_events / ts_diff > 1.0
"""


def suspicious_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses sending more than one view per second over the whole table."""
    return activity.suspicious_ips(_views(spark, data_dir))


_SUSPICIOUS_IPS_BY_HOUR_BODY = f"""
SELECT * FROM (
  SELECT {trunc_utc('hour', 'ts')} AS hour, user_ip, count(item_id) AS number_of_events,
         max({sec('ts')}) - min({sec('ts')}) AS ts_diff
  FROM view_events WHERE ts IS NOT NULL GROUP BY 1, 2)
WHERE ts_diff > 0 AND number_of_events / ts_diff > 1.0
"""
SUSPICIOUS_IPS_BY_HOUR_SQL = naive_utc(_SUSPICIOUS_IPS_BY_HOUR_BODY, 'hour')


def suspicious_ips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot rule within each hour of event time."""
    return activity.suspicious_ips_by_hour(_views(spark, data_dir))


IP_RATE_DISTRIBUTION_SQL = f"""
WITH a AS ({IP_ACTIVITY_SQL}),
r AS (SELECT number_of_events AS n, ts_diff AS d,
             CAST(floor(log10(number_of_events / ts_diff)) AS INTEGER) AS g
      FROM a WHERE ts_diff > 0 AND number_of_events > 0),
b AS (SELECT n, CASE
        WHEN (CASE WHEN g + 1 >= 0 THEN n >= d * pow(10, g + 1) ELSE n * pow(10, -(g + 1)) >= d END) THEN g + 1
        WHEN (CASE WHEN g >= 0 THEN n >= d * pow(10, g) ELSE n * pow(10, -g) >= d END) THEN g
        ELSE g - 1 END AS bucket FROM r)
SELECT bucket, count(*) AS addresses, CAST(sum(n) AS BIGINT) AS views FROM b GROUP BY bucket
"""


def ip_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses per order of magnitude of event rate."""
    return activity.ip_rate_distribution(_views(spark, data_dir))


BOT_SHARE_BY_DEVICE_TYPE_SQL = f"""
WITH bots AS (SELECT user_ip FROM ({SUSPICIOUS_IPS_SQL}) WHERE user_ip IS NOT NULL)
SELECT device_type, count(*) AS views,
       count(*) FILTER (WHERE user_ip IN (SELECT user_ip FROM bots)) AS bot_views,
       count(*) FILTER (WHERE user_ip IN (SELECT user_ip FROM bots)) / count(*) AS bot_share
FROM view_events GROUP BY device_type
"""


def bot_share_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device type, views from flagged addresses and their share."""
    return activity.bot_share_by_device_type(_views(spark, data_dir))


_HOURLY_BLOCK_REPLAY_BODY = f"""
WITH v AS (SELECT *, {trunc_utc('hour', 'ts')} AS hour FROM view_events WHERE ts IS NOT NULL),
p AS (SELECT user_ip, hour, count(item_id) AS n, min({sec('ts')}) AS lo, max({sec('ts')}) AS hi
      FROM v WHERE user_ip IS NOT NULL GROUP BY 1, 2),
c AS (SELECT user_ip, hour,
             sum(n) OVER w AS cn, max(hi) OVER w - min(lo) OVER w AS span
      FROM p WINDOW w AS (PARTITION BY user_ip ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT user_ip, min(hour) AS first_flag FROM c WHERE span > 0 AND cn / span > 1.0 GROUP BY 1)
SELECT hour, count(*) AS views,
       count(*) FILTER (WHERE f.first_flag < v.hour) AS dropped,
       (SELECT count(*) FROM f WHERE f.first_flag = v.hour) AS newly_blocked
FROM v LEFT JOIN f USING (user_ip) GROUP BY hour
"""
HOURLY_BLOCK_REPLAY_SQL = naive_utc(_HOURLY_BLOCK_REPLAY_BODY, 'hour')


def hourly_block_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection and blocking replayed hour by hour."""
    return activity.hourly_block_replay(_views(spark, data_dir))


_DROP_BLOCKLISTED_BODY = """
SELECT device_id, device_type, item_id, ts, user_ip, arrival_ts FROM view_events v
WHERE NOT EXISTS (SELECT 1 FROM blocklist_puts b WHERE b.suspicious_ip = v.user_ip)
"""
DROP_BLOCKLISTED_SQL = naive_utc(_DROP_BLOCKLISTED_BODY, 'ts', 'arrival_ts')


def drop_blocklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views whose address is not on the blocklist."""
    return blocklist.drop_blocklisted(_views(spark, data_dir), blocklist_puts(spark, data_dir))


_BLOCKLIST_UPSERT_BODY = """
SELECT suspicious_ip, name, put_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY suspicious_ip
                               ORDER BY put_ts DESC, name DESC NULLS LAST) AS rn
  FROM blocklist_puts WHERE suspicious_ip IS NOT NULL) WHERE rn = 1
"""
BLOCKLIST_UPSERT_SQL = naive_utc(_BLOCKLIST_UPSERT_BODY, 'put_ts')

_BLOCKLIST_AS_OF_BODY = f"""
SELECT suspicious_ip, name, put_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY suspicious_ip
                               ORDER BY put_ts DESC, name DESC NULLS LAST) AS rn
  FROM blocklist_puts WHERE suspicious_ip IS NOT NULL
    AND put_ts <= TIMESTAMPTZ '{BLOCKLIST_AS_OF}') WHERE rn = 1
"""
BLOCKLIST_AS_OF_SQL = naive_utc(_BLOCKLIST_AS_OF_BODY, 'put_ts')


def blocklist_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocklist as it stood at 03:00 UTC on the data set's day."""
    return blocklist.blocklist_as_of(blocklist_puts(spark, data_dir), BLOCKLIST_AS_OF)


_BLOCKLIST_HISTORY_BODY = """
SELECT suspicious_ip, count(*) AS puts, min(put_ts) AS first_put_ts, max(put_ts) AS last_put_ts,
       count(DISTINCT name) AS names
FROM blocklist_puts WHERE suspicious_ip IS NOT NULL GROUP BY suspicious_ip
"""
BLOCKLIST_HISTORY_SQL = naive_utc(_BLOCKLIST_HISTORY_BODY, 'first_put_ts', 'last_put_ts')


def blocklist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blocked address: puts, first and last put time, distinct names."""
    return blocklist.blocklist_history(blocklist_puts(spark, data_dir))


BLOCKLIST_LOOKUP_SQL = f"""
WITH s AS ({_BLOCKLIST_UPSERT_BODY})
SELECT v.user_ip, s.suspicious_ip IS NOT NULL AS is_suspicious, s.name
FROM (SELECT DISTINCT user_ip FROM view_events WHERE user_ip IS NOT NULL) v
LEFT JOIN s ON s.suspicious_ip = v.user_ip
"""


def blocklist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every address in the views: blocked or not, and by whom."""
    return blocklist.blocklist_lookup(_views(spark, data_dir), blocklist_puts(spark, data_dir))


_BLOCKED_VIEWS_BY_IP_BODY = """
SELECT user_ip, count(*) AS views, min(ts) AS first_ts, max(ts) AS last_ts
FROM view_events
WHERE user_ip IN (SELECT suspicious_ip FROM blocklist_puts WHERE suspicious_ip IS NOT NULL)
GROUP BY user_ip
"""
BLOCKED_VIEWS_BY_IP_SQL = naive_utc(_BLOCKED_VIEWS_BY_IP_BODY, 'first_ts', 'last_ts')


def blocked_views_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blocked address, the views the blocklist removes."""
    return blocklist.blocked_views_by_ip(_views(spark, data_dir), blocklist_puts(spark, data_dir))


CLEAN_VIEWS_BY_DEVICE_TYPE_SQL = f"""
SELECT device_type, count(*) AS views FROM ({_DROP_BLOCKLISTED_BODY}) GROUP BY device_type
"""


def clean_views_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per device type after blocked traffic is removed."""
    return reports.clean_views_by_device_type(_views(spark, data_dir),
                                              blocklist_puts(spark, data_dir))


def _trailing_sql(source: str) -> str:
    return f"""
SELECT device_id, device_type, item_id, ts, user_ip, arrival_ts,
       CASE WHEN item_id IS NULL THEN 0 ELSE count(*) OVER (
         PARTITION BY item_id, item_id IS NULL ORDER BY {sec('ts')}
         RANGE BETWEEN 60 PRECEDING AND CURRENT ROW) END AS items_count
FROM ({source}) WHERE ts IS NOT NULL
"""


_TRAILING_ITEM_COUNTS_BODY = _trailing_sql("SELECT * FROM view_events")
TRAILING_ITEM_COUNTS_SQL = naive_utc(_TRAILING_ITEM_COUNTS_BODY, 'ts', 'arrival_ts')


def trailing_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view with the item's views in the trailing 60 seconds."""
    return trending.trailing_item_counts(_views(spark, data_dir))


_CLEAN_TRAILING_ITEM_COUNTS_BODY = _trailing_sql(_DROP_BLOCKLISTED_BODY)
CLEAN_TRAILING_ITEM_COUNTS_SQL = naive_utc(_CLEAN_TRAILING_ITEM_COUNTS_BODY, 'ts', 'arrival_ts')


def clean_trailing_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing item counts over the views left after blocklist filtering."""
    kept = blocklist.drop_blocklisted(_views(spark, data_dir), blocklist_puts(spark, data_dir))
    return trending.trailing_item_counts(kept)


_TRAILING_ITEM_COUNTS_ARRIVAL_ORDER_BODY = f"""
SELECT device_id, device_type, item_id, ts, user_ip, arrival_ts,
       CASE WHEN item_id IS NULL THEN 0 ELSE
         coalesce(count(*) OVER (PARTITION BY item_id ORDER BY {sec('ts')}
                                 RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING), 0)
       + count(*) OVER (PARTITION BY item_id, {sec('ts')} ORDER BY arrival_ts
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS items_count
FROM view_events WHERE ts IS NOT NULL
"""
TRAILING_ITEM_COUNTS_ARRIVAL_ORDER_SQL = naive_utc(_TRAILING_ITEM_COUNTS_ARRIVAL_ORDER_BODY, 'ts', 'arrival_ts')


def trailing_item_counts_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing counts where same-second views count up in arrival order."""
    return trending.trailing_item_counts_arrival_order(_views(spark, data_dir))


_HOT_ITEM_ALERTS_BODY = f"""
SELECT {item_no('item_id')} AS item_id, ts, CAST(items_count AS INTEGER) AS items_count,
       'Rate Alarm' AS subject, CAST({item_no('item_id')} AS VARCHAR) || ' has too many views' AS message
FROM ({_trailing_sql("SELECT * FROM view_events WHERE item_id IS NOT NULL")})
WHERE items_count > 1 AND {item_no('item_id')} IS NOT NULL
"""
HOT_ITEM_ALERTS_SQL = naive_utc(_HOT_ITEM_ALERTS_BODY, 'ts')

_ITEM_COUNTS_ORDERED_BODY = f"""
SELECT {item_no('item_id')} AS item_id, ts, CAST(items_count AS INTEGER) AS items_count
FROM ({_TRAILING_ITEM_COUNTS_BODY}) WHERE item_id IS NOT NULL
"""
ITEM_COUNTS_ORDERED_SQL = naive_utc(_ITEM_COUNTS_ORDERED_BODY, 'ts')


def item_counts_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trailing counts ordered by time, then count descending."""
    return trending.item_counts_ordered(_views(spark, data_dir))


_ITEM_PEAK_TRAILING_COUNT_BODY = f"""
WITH t AS ({_TRAILING_ITEM_COUNTS_BODY}),
m AS (SELECT item_id, max(items_count) AS peak_count FROM t WHERE item_id IS NOT NULL GROUP BY 1)
SELECT m.item_id, m.peak_count, to_timestamp(min({sec('t.ts')})) AS peak_second
FROM m JOIN t ON t.item_id = m.item_id AND t.items_count = m.peak_count
GROUP BY m.item_id, m.peak_count
"""
ITEM_PEAK_TRAILING_COUNT_SQL = naive_utc(_ITEM_PEAK_TRAILING_COUNT_BODY, 'peak_second')


def item_peak_trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the highest trailing count and the first second it was reached."""
    return trending.item_peak_trailing_count(_views(spark, data_dir))


_ITEM_ALERT_SUMMARY_BODY = f"""
SELECT item_id, count(*) AS alerts, min(ts) AS first_ts, max(ts) AS last_ts,
       max(items_count) AS max_count
FROM ({_HOT_ITEM_ALERTS_BODY}) GROUP BY item_id
"""
ITEM_ALERT_SUMMARY_SQL = naive_utc(_ITEM_ALERT_SUMMARY_BODY, 'first_ts', 'last_ts')


def item_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item number, how many alerts, when, and the highest count."""
    return trending.item_alert_summary(_views(spark, data_dir))


_ALERTS_WITH_DESCRIPTION_BODY = f"""
SELECT a.item_id, a.ts, a.items_count, a.message, c.description
FROM ({_HOT_ITEM_ALERTS_BODY}) a LEFT JOIN item_catalog c ON c.item_id = a.item_id
"""
ALERTS_WITH_DESCRIPTION_SQL = naive_utc(_ALERTS_WITH_DESCRIPTION_BODY, 'ts')


def alerts_with_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-item alerts with the item's catalog description."""
    alerts = trending.hot_item_alerts(_views(spark, data_dir))
    return trending.alerts_with_description(alerts, load_table(spark, data_dir, "item_catalog"))


_TUMBLING_ITEM_COUNTS_10S_BODY = """
SELECT to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 10000000) * 10 + 10) AS window_end,
       item_id, count(*) AS views
FROM view_events WHERE ts IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2, 3
"""
TUMBLING_ITEM_COUNTS_10S_SQL = naive_utc(_TUMBLING_ITEM_COUNTS_10S_BODY, 'window_start', 'window_end')


def tumbling_item_counts_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item in ten-second event-time windows."""
    return trending.tumbling_item_counts(_views(spark, data_dir), 10)


_HOURLY_VIEWS_BY_DEVICE_TYPE_BODY = f"""
SELECT {trunc_utc('hour', 'ts')} AS hour, device_type, count(*) AS views
FROM view_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""
HOURLY_VIEWS_BY_DEVICE_TYPE_SQL = naive_utc(_HOURLY_VIEWS_BY_DEVICE_TYPE_BODY, 'hour')


def hourly_views_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per hour of event time and device type."""
    return reports.hourly_views_by_device_type(_views(spark, data_dir))


_VIEWS_PER_SECOND_BODY = f"""
SELECT to_timestamp({sec('ts')}) AS second, count(*) AS views
FROM view_events WHERE ts IS NOT NULL GROUP BY 1
"""
VIEWS_PER_SECOND_SQL = naive_utc(_VIEWS_PER_SECOND_BODY, 'second')


def views_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views in each second of event time."""
    return reports.views_per_second(_views(spark, data_dir))


_ARRIVAL_DELAY_PROFILE_BODY = f"""
SELECT {trunc_utc('minute', 'arrival_ts')} AS minute, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(ts) > 5000000) AS late_rows,
       max((epoch_us(arrival_ts) - epoch_us(ts)) / 1000000.0) AS max_delay_s
FROM view_events GROUP BY 1
"""
ARRIVAL_DELAY_PROFILE_SQL = naive_utc(_ARRIVAL_DELAY_PROFILE_BODY, 'minute')


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute: rows, late rows and the largest delay."""
    return reports.arrival_delay_profile(_views(spark, data_dir))


_DUPLICATE_VIEW_ROWS_BODY = """
SELECT device_id, device_type, item_id, ts, user_ip, arrival_ts, count(*) AS copies
FROM view_events GROUP BY ALL HAVING count(*) > 1
"""
DUPLICATE_VIEW_ROWS_SQL = naive_utc(_DUPLICATE_VIEW_ROWS_BODY, 'ts', 'arrival_ts')


def duplicate_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, identical in every column."""
    return reports.duplicate_view_rows(_views(spark, data_dir))


IP_DEVICE_COUNTS_SQL = """
SELECT user_ip, count(DISTINCT CASE WHEN device_id <> 'NULL' THEN device_id END) AS devices,
       count(DISTINCT device_type) AS device_types, count(*) AS views
FROM view_events WHERE user_ip IS NOT NULL GROUP BY user_ip
HAVING count(DISTINCT CASE WHEN device_id <> 'NULL' THEN device_id END) > 1
"""


def ip_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with more than one device."""
    return reports.ip_device_counts(_views(spark, data_dir))


_ITEM_VIEW_TOTALS_BODY = """
SELECT item_id, count(*) AS views, count(DISTINCT user_ip) AS distinct_ips,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM view_events WHERE item_id IS NOT NULL GROUP BY item_id
"""
ITEM_VIEW_TOTALS_SQL = naive_utc(_ITEM_VIEW_TOTALS_BODY, 'first_ts', 'last_ts')


def item_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item text: views, distinct addresses, first and last view."""
    return reports.item_view_totals(_views(spark, data_dir))


TOP_ITEMS_BY_VIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY views DESC, item_id) AS INTEGER) AS rank, item_id, views
FROM (SELECT item_id, count(*) AS views FROM view_events WHERE item_id IS NOT NULL GROUP BY 1)
ORDER BY views DESC, item_id LIMIT 10
"""


def top_items_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed items."""
    return reports.top_items_by_views(_views(spark, data_dir), 10)


UNKNOWN_ITEM_VIEWS_SQL = f"""
SELECT item_id, count(*) AS views FROM view_events
WHERE {item_no('item_id')} IS NULL
   OR {item_no('item_id')} NOT IN (SELECT item_id FROM item_catalog)
GROUP BY item_id
"""


def unknown_item_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views whose item does not resolve to a catalog item, per raw text."""
    return reports.unknown_item_views(_views(spark, data_dir),
                                      load_table(spark, data_dir, "item_catalog"))


def sample_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of the views."""
    return reports.sample_view_events(_views(spark, data_dir), SAMPLE_FRACTION, SAMPLE_SEED)


def approx_distinct_ips_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per item."""
    return approx.approx_distinct_ips_per_item(_views(spark, data_dir))


def approx_distinct_ips_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per device type and overall."""
    return approx.approx_distinct_ips_by_device_type(_views(spark, data_dir))


def approx_ip_event_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of views per address."""
    return approx.approx_ip_event_count_quantiles(_views(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items holding at least one percent of the views."""
    return approx.approx_top_items(_views(spark, data_dir))


def blocklist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the put requests to a fresh blocklist store and return its state.

    The store is a versioned Parquet table in the shared folder; the puts are
    applied twice to show that a replay leaves the state unchanged.
    """
    store = blocklist.BlocklistStore(spark, new_folder(spark, "blocklist"))
    puts = blocklist_puts(spark, data_dir)
    store.put(puts)
    store.put(puts)
    return store.current()


def hot_item_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for views whose item had more than one view in the trailing minute.

    The alerts are appended to an alerts table in the shared folder, ready for
    notification, and read back from it.
    """
    alerts = trending.hot_item_alerts(_views(spark, data_dir))
    path = new_folder(spark, "alerts")
    append_table(alerts, path)
    return spark.read.schema(ALERT).parquet(path)


def bot_ip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot probability for every address, from a model learnt on blocklisted addresses.

    The model's held-out area under ROC is carried as a column, so the quality of
    a run's scores can be read from its output.
    """
    labelled = stored(behaviour.labelled_features(_views(spark, data_dir), blocklist_puts(spark, data_dir)), "address-features")
    if labelled.isEmpty():
        return labelled.selectExpr("user_ip", "label", "0D AS bot_probability", "0D AS heldout_auc")
    model, auc = behaviour.train_bot_classifier(labelled)
    return behaviour.score_addresses(model, labelled).withColumn("heldout_auc", F.lit(auc))


def ip_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses in behaviour clusters by rate, span, item spread and device mix."""
    return behaviour.behaviour_clusters(_views(spark, data_dir))


VIEWS_BY_NORMALIZED_DEVICE_TYPE_SQL = """
SELECT lower(regexp_replace(device_type, '^\\s+|\\s+$', '', 'g')) AS device_type, count(*) AS views,
       count(DISTINCT device_type) AS spellings
FROM view_events GROUP BY 1
"""


def views_by_normalized_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per device type with variant spellings (case, outer spaces) merged."""
    return reports.views_by_normalized_device_type(_views(spark, data_dir))


UNBLOCKED_BURST_SENDERS_SQL = f"""
WITH s AS (SELECT user_ip, {sec('ts')} AS sec, count(*) AS n FROM view_events
           WHERE user_ip IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT user_ip, max(n) AS peak_per_second, count(*) FILTER (WHERE n >= 3) AS burst_seconds
FROM s WHERE user_ip NOT IN (SELECT suspicious_ip FROM blocklist_puts WHERE suspicious_ip IS NOT NULL)
GROUP BY user_ip HAVING max(n) >= 3
"""


def unblocked_burst_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses sending three or more views in one second that are not on the blocklist."""
    return reports.unblocked_burst_senders(_views(spark, data_dir), blocklist_puts(spark, data_dir))


_BLOCKED_VIEWS_BY_ARRIVAL_HOUR_BODY = f"""
WITH s AS (SELECT suspicious_ip, min(put_ts) AS since FROM blocklist_puts
           WHERE suspicious_ip IS NOT NULL GROUP BY 1)
SELECT {trunc_utc('hour', 'arrival_ts')} AS hour, count(*) AS views,
       count(*) FILTER (WHERE s.since <= v.arrival_ts) AS blocked_views
FROM view_events v LEFT JOIN s ON s.suspicious_ip = v.user_ip GROUP BY 1
"""
BLOCKED_VIEWS_BY_ARRIVAL_HOUR_SQL = naive_utc(_BLOCKED_VIEWS_BY_ARRIVAL_HOUR_BODY, 'hour')


def blocked_views_by_arrival_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour, views and those from addresses already blocked on arrival."""
    return reports.blocked_views_by_arrival_hour(_views(spark, data_dir),
                                                 blocklist_puts(spark, data_dir))


CATALOG_REVISIONS_SQL = """
SELECT item_id, count(*) AS rows, count(DISTINCT description) AS descriptions
FROM item_catalog GROUP BY item_id HAVING count(*) > 1
"""


def catalog_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog items with more than one row; each such row doubles an alert's description rows."""
    return reports.catalog_revisions(load_table(spark, data_dir, "item_catalog"))


_CLIENT_VISITS_BODY = """
WITH v AS (SELECT user_ip, ts, item_id, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS pause
           FROM view_events WHERE ts IS NOT NULL AND user_ip IS NOT NULL
           WINDOW w AS (PARTITION BY user_ip ORDER BY ts)),
n AS (SELECT *, sum(CASE WHEN pause <= 300000000 THEN 0 ELSE 1 END)
                OVER (PARTITION BY user_ip ORDER BY ts) AS visit FROM v)
SELECT user_ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS views,
       count(DISTINCT item_id) AS items
FROM n GROUP BY user_ip, visit
"""
CLIENT_VISITS_SQL = naive_utc(_CLIENT_VISITS_BODY, 'visit_start', 'visit_end')


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's visits, parted by pauses of over five minutes: length, views and items."""
    return visits.client_visits(_views(spark, data_dir))


_ITEM_SPIKES_BODY = f"""
WITH c AS (SELECT item_id, {sec('ts')} // 60 AS m, count(*) AS views FROM view_events
           WHERE ts IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT a.item_id, a.m, a.views, coalesce(sum(p.views), 0) AS s, coalesce(sum(p.views * p.views), 0) AS q
      FROM c a LEFT JOIN c p ON p.item_id = a.item_id AND p.m BETWEEN a.m - 60 AND a.m - 1
      GROUP BY 1, 2, 3)
SELECT item_id, to_timestamp(m * 60) AS minute, views, s / 60 AS baseline FROM b
WHERE views >= 10 AND 60 * views > s AND (60 * views - s) * (60 * views - s) > 9 * (60 * q - s * s)
  AND m >= (SELECT min(m) FROM c) + 60
"""
ITEM_SPIKES_SQL = naive_utc(_ITEM_SPIKES_BODY, 'minute')


def item_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which an item is viewed far more than in its own past hour."""
    return trending.item_spikes(_views(spark, data_dir))


BOT_RULE_TUNING_SQL = f"""
WITH r AS (SELECT user_ip, verdict FROM address_reviews
           WHERE user_ip IS NOT NULL AND verdict IN ('bot', 'human')
           QUALIFY row_number() OVER (PARTITION BY user_ip ORDER BY reviewed_ts DESC NULLS LAST, review_id DESC) = 1),
j AS (SELECT verdict = 'bot' AS bot, CASE WHEN ts_diff > 0 THEN number_of_events / ts_diff END AS rate
      FROM ({IP_ACTIVITY_SQL}) JOIN r USING (user_ip)),
c AS (SELECT x.max_rate, count(*) FILTER (WHERE bot AND rate > x.max_rate) AS bots_flagged,
             count(*) FILTER (WHERE bot AND NOT coalesce(rate > x.max_rate, false)) AS bots_passed,
             count(*) FILTER (WHERE NOT bot AND rate > x.max_rate) AS humans_flagged,
             count(*) FILTER (WHERE NOT bot AND NOT coalesce(rate > x.max_rate, false)) AS humans_passed
      FROM (SELECT unnest([0.05, 0.1, 0.2, 0.5, 1, 2, 5])::DOUBLE AS max_rate) x LEFT JOIN j ON true GROUP BY 1)
SELECT *, bots_flagged / nullif(bots_flagged + humans_flagged, 0) AS precision,
       bots_flagged / nullif(bots_flagged + bots_passed, 0) AS recall FROM c
"""


def bot_rule_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bots and people the rate rule flags at several limits, by the abuse desk's verdicts."""
    return reviews.bot_rule_tuning(_views(spark, data_dir), load_table(spark, data_dir, "address_reviews"))


_VIEWS_WITH_BLOCK_ENTRY_BODY = """
SELECT v.device_id, v.device_type, v.item_id, v.ts, v.user_ip, v.arrival_ts, p.name, p.put_ts
FROM view_events v LEFT JOIN (
  SELECT suspicious_ip, put_ts, max(name) AS name,
         lead(put_ts) OVER (PARTITION BY suspicious_ip ORDER BY put_ts) AS next_ts
  FROM blocklist_puts WHERE suspicious_ip IS NOT NULL GROUP BY suspicious_ip, put_ts) p
ON p.suspicious_ip = v.user_ip AND p.put_ts <= v.arrival_ts AND (p.next_ts IS NULL OR p.next_ts > v.arrival_ts)
"""
VIEWS_WITH_BLOCK_ENTRY_SQL = naive_utc(_VIEWS_WITH_BLOCK_ENTRY_BODY, 'ts', 'arrival_ts', 'put_ts')


def views_with_block_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view with the blocklist entry in force when it arrived, to audit what was blocked and why."""
    return blocklist.with_entry_in_force(_views(spark, data_dir), blocklist_puts(spark, data_dir))


ALSO_VIEWED_ITEMS_SQL = """
WITH v AS (SELECT user_ip, item_id, epoch_us(ts) AS us FROM view_events WHERE ts IS NOT NULL AND user_ip IS NOT NULL),
o AS (SELECT *, us - lag(us) OVER (PARTITION BY user_ip ORDER BY us) > 300000000 AS opens FROM v),
n AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_ip ORDER BY us) AS visit FROM o),
s AS (SELECT DISTINCT user_ip, visit, item_id FROM n WHERE item_id IS NOT NULL),
p AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS visits
      FROM s a JOIN s b ON a.user_ip = b.user_ip AND a.visit = b.visit AND a.item_id <> b.item_id GROUP BY 1, 2)
SELECT * FROM (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY visits DESC, other_item_id) AS INTEGER) AS rank,
                      other_item_id, visits FROM p) WHERE rank <= 10
"""


def also_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the ten items that most visits hold beside it, to show next to a product."""
    return visits.also_viewed_items(_views(spark, data_dir))


def bot_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses the abuse desk has not judged yet, scored by what its verdicts so far say about bots."""
    return reviews.bot_review_queue(_views(spark, data_dir), load_table(spark, data_dir, "address_reviews"), REVIEWS_AS_OF)


def returning_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that two hours have in common, estimated from one stored summary per hour."""
    summaries = new_folder(spark, "hourly-clients")
    returning.hourly_clients(_views(spark, data_dir)).write.parquet(summaries)
    return returning.returning_clients(spark.read.parquet(summaries))


def item_traffic_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When items' traffic drifts lastingly up or down."""
    return shifts.item_traffic_shifts(_views(spark, data_dir))


def bot_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of addresses that view nearly the same items, a sign of one bot behind many addresses."""
    return rings.bot_rings(_views(spark, data_dir))


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses joined into visitors by the devices they share."""
    return rings.visitor_identities(_views(spark, data_dir))
