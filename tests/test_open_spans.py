"""Visits and alerts that several micro-batches and a restart add to."""

import pytest

from starmart.streaming import jobs, listeners
from starmart.streaming.sources import DELIVERED_LOG, delivered_log_stream

MINUTE, DAY = 60_000, 86_400_000


def _land(spark, folder, *records):
    """One delivery of made-up records: listener, session and minute."""
    values = [{"userId": user, "sessionId": session, "ts": minute * MINUTE, "page": "NextSong"} for user, session, minute in records]
    rows = [tuple(value.get(name) for name in DELIVERED_LOG.names) for value in values]
    spark.createDataFrame(rows, DELIVERED_LOG).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("alerts", [False, True])
def test_late_records_join_what_is_open_and_copies_count_once(spark, scratch_dir, alerts):
    follow = listeners.stream_sharing_alerts if alerts else jobs.stream_session_windows
    landing = f"{scratch_dir}/landing"
    deliveries = [
        [("1", 7, 0), ("1", 8, 60), ("", 9, 5)],
        # Late, between both; and a copy.
        [("1", 7, 30), ("1", 8, 60), ("1", 7, 61)],
        [("1", 5, 40 * 1440), ("2", 6, 40 * 1440)],
        # Behind the watermark, and far ahead to close what is left.
        [("1", 7, 31), ("3", 1, 80 * 1440)],
    ]
    for delivery in deliveries:
        _land(spark, landing, *delivery)
        stream = delivered_log_stream(spark, landing, max_files_per_trigger=1)
        rows = follow(stream, f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")
    found = sorted((row.user_id, row.started.day, row.ended.hour, row[3]) for row in rows.collect())
    assert found == ([(1, 1, 1, 2)] if alerts else [(1, 1, 1, 4), (1, 10, 0, 1), (2, 10, 0, 1)])
