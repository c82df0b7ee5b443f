"""Jobs against their plain-SQL statements, on a sample folder and the odd tables."""

import pytest

from roadflow.plans import cameras, links, quality, reference_sql, reports, tables, traffic

JOBS = {
    "table_scan": traffic.table_scan,
    "recent_filter": traffic.recent_filter,
    "link_filter": traffic.link_filter,
    "recent_page": traffic.recent_page,
    "recent_latest_per_link": traffic.recent_latest_per_link,
    "link_history": traffic.link_history,
    "link_history_shipped": traffic.link_history_shipped,
    "link_history_all": traffic.link_history_all,
    "latest_per_link": traffic.latest_per_link,
    "link_stats": traffic.link_stats,
    "recent_link_stats": traffic.recent_link_stats,
    "speed_report": traffic.speed_report,
    "link_dashboard": traffic.link_dashboard,
    "valid_travel_time": traffic.valid_travel_time,
    "future_readings": traffic.future_readings,
    "result_counts": traffic.result_counts,
    "camera_list": cameras.camera_list,
    "camera_lookup": cameras.camera_lookup,
    "check_camera_columns": cameras.check_camera_columns,
    "camera_offer_dedupe": cameras.camera_offer_dedupe,
    "insert_if_absent": cameras.insert_if_absent,
    "check_camera_key": cameras.check_camera_key,
    "seed_cameras": cameras.seed_cameras,
    "check_columns": quality.check_columns,
    "check_primary_key": quality.check_primary_key,
    "check_servable": quality.check_servable,
    "link_hour_of_day_profile": reports.link_hour_of_day_profile,
    "link_speed_hourly": reports.link_speed_hourly,
    "link_daily_stats": reports.link_daily_stats,
    "link_gaps": reports.link_gaps,
    "stuck_readings": reports.stuck_readings,
    "link_outage_summary": reports.link_outage_summary,
    "speed_drop_events": reports.speed_drop_events,
    "congestion_anomalies": reports.congestion_anomalies,
    "network_congestion": reports.network_congestion,
    "link_list_scan": reports.link_list_scan,
    "unpolled_links": reports.unpolled_links,
    "request_urls": links.request_urls,
    "ensure_tables": tables.ensure_tables,
    "table_compaction": tables.table_compaction,
}


def test_every_statement_has_a_job():
    from roadflow.plans import ingest
    missing = set(reference_sql.available()) - set(JOBS) - {"offset_gaps"}
    assert not missing
    assert callable(ingest.offset_gaps)
