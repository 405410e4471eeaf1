"""Each view job against its reference SQL, on the small and the odd data sets."""

import pytest

from tests.conftest import assert_same_rows
from viewpulse.plans import views as V

CASES = [
    (V.views_by_device_type, V.VIEWS_BY_DEVICE_TYPE_SQL),
    (V.ip_activity, V.IP_ACTIVITY_SQL),
    (V.suspicious_ips, V.SUSPICIOUS_IPS_SQL),
    (V.suspicious_ips_by_hour, V.SUSPICIOUS_IPS_BY_HOUR_SQL),
    (V.ip_rate_distribution, V.IP_RATE_DISTRIBUTION_SQL),
    (V.bot_share_by_device_type, V.BOT_SHARE_BY_DEVICE_TYPE_SQL),
    (V.hourly_block_replay, V.HOURLY_BLOCK_REPLAY_SQL),
    (V.drop_blocklisted, V.DROP_BLOCKLISTED_SQL),
    (V.blocklist_upsert, V.BLOCKLIST_UPSERT_SQL),
    (V.blocklist_as_of, V.BLOCKLIST_AS_OF_SQL),
    (V.blocklist_history, V.BLOCKLIST_HISTORY_SQL),
    (V.blocklist_lookup, V.BLOCKLIST_LOOKUP_SQL),
    (V.blocked_views_by_ip, V.BLOCKED_VIEWS_BY_IP_SQL),
    (V.clean_views_by_device_type, V.CLEAN_VIEWS_BY_DEVICE_TYPE_SQL),
    (V.trailing_item_counts, V.TRAILING_ITEM_COUNTS_SQL),
    (V.clean_trailing_item_counts, V.CLEAN_TRAILING_ITEM_COUNTS_SQL),
    (V.trailing_item_counts_arrival_order, V.TRAILING_ITEM_COUNTS_ARRIVAL_ORDER_SQL),
    (V.item_counts_ordered, V.ITEM_COUNTS_ORDERED_SQL),
    (V.item_peak_trailing_count, V.ITEM_PEAK_TRAILING_COUNT_SQL),
    (V.item_alert_summary, V.ITEM_ALERT_SUMMARY_SQL),
    (V.alerts_with_description, V.ALERTS_WITH_DESCRIPTION_SQL),
    (V.tumbling_item_counts_10s, V.TUMBLING_ITEM_COUNTS_10S_SQL),
    (V.hourly_views_by_device_type, V.HOURLY_VIEWS_BY_DEVICE_TYPE_SQL),
    (V.views_per_second, V.VIEWS_PER_SECOND_SQL),
    (V.arrival_delay_profile, V.ARRIVAL_DELAY_PROFILE_SQL),
    (V.duplicate_view_rows, V.DUPLICATE_VIEW_ROWS_SQL),
    (V.ip_device_counts, V.IP_DEVICE_COUNTS_SQL),
    (V.item_view_totals, V.ITEM_VIEW_TOTALS_SQL),
    (V.top_items_by_views, V.TOP_ITEMS_BY_VIEWS_SQL),
    (V.unknown_item_views, V.UNKNOWN_ITEM_VIEWS_SQL),
    (V.views_by_normalized_device_type, V.VIEWS_BY_NORMALIZED_DEVICE_TYPE_SQL),
    (V.unblocked_burst_senders, V.UNBLOCKED_BURST_SENDERS_SQL),
    (V.blocked_views_by_arrival_hour, V.BLOCKED_VIEWS_BY_ARRIVAL_HOUR_SQL),
    (V.catalog_revisions, V.CATALOG_REVISIONS_SQL),
    (V.client_visits, V.CLIENT_VISITS_SQL),
    (V.item_spikes, V.ITEM_SPIKES_SQL),
    (V.bot_rule_tuning, V.BOT_RULE_TUNING_SQL),
    (V.views_with_block_entry, V.VIEWS_WITH_BLOCK_ENTRY_SQL),
    (V.also_viewed_items, V.ALSO_VIEWED_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hot_item_alerts_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(V.hot_item_alerts(spark, data_dir), data_dir, V.HOT_ITEM_ALERTS_SQL)
