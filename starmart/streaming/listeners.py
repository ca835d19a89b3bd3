"""Streaming jobs that follow single listeners: upgrades after adverts, and shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.time import from_epoch_ms
from starmart.streaming.jobs import LATENESS, _run, follow_open, number_groups

ATTRIBUTION_MS = 3_600_000
# A session without a record for so long gets no more.
SESSION_PAUSE_MS = 86_400_000


def _events(stream: DataFrame, page: str, prefix: str) -> DataFrame:
    """Listener, time and watermark of the records of one page."""
    of_page = stream.where((F.col("userId") != "") & (F.col("page") == page))
    return of_page.select(
        F.col("userId").alias(f"{prefix}_user"), F.col("ts").alias(f"{prefix}_ts"), F.timestamp_millis("ts").alias(f"{prefix}_time")
    ).withWatermark(f"{prefix}_time", LATENESS)


def stream_upgrade_attribution(adverts: DataFrame, upgrades: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Credit every upgrade with the adverts its listener heard in the hour before.

    Two streams of log records are joined as both arrive, in any order. The
    watermarks on both and the bound between the times let Spark drop an event
    from state once nothing that may still arrive can pair with it; an upgrade
    without an advert is written then. The sink gets one row per pair.

    Returns one row per upgrade. An event delivered several times counts once.
    """
    heard, upgraded = _events(adverts, "Roll Advert", "advert"), _events(upgrades, "Submit Upgrade", "upgrade")
    in_time = F.expr(f"advert_time BETWEEN upgrade_time - INTERVAL {ATTRIBUTION_MS} MILLISECONDS AND upgrade_time")
    pairs = upgraded.join(heard, (F.col("upgrade_user") == F.col("advert_user")) & in_time, "left")
    pairs = pairs.select("upgrade_user", "upgrade_ts", "advert_ts")
    _run(pairs.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    written = adverts.sparkSession.read.schema("upgrade_user string, upgrade_ts long, advert_ts long").parquet(sink)
    per_upgrade = written.groupBy("upgrade_user", "upgrade_ts").agg(F.count_distinct("advert_ts").alias("adverts"), F.max("advert_ts").alias("last"))
    return per_upgrade.select(
        F.col("upgrade_user").cast("int").alias("user_id"),
        from_epoch_ms("upgrade_ts").alias("upgraded_at"),
        "adverts",
        from_epoch_ms("last").alias("last_advert_at"),
    )


def stream_sharing_alerts(stream: DataFrame, sink: str, checkpoint: str, pause_ms: int = SESSION_PAUSE_MS) -> DataFrame:
    """One alert for every group of a listener's sessions that overlap in time.

    Kept are a listener's open sessions. Late records may lengthen
    sessions and join groups, so a group is reported when the watermark has
    passed its end by ``pause_ms``, the longest pause within a session. Then
    its sessions are forgotten, and each alert is written once.
    """

    def spans_of(batch: DataFrame, _: DataFrame | None) -> DataFrame:
        return batch.groupBy("userId", "sessionId").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))

    def overlaps(spans: DataFrame, known: DataFrame | None, watermark: int) -> DataFrame:
        if known is not None:
            spans = spans.unionByName(known.select(*spans.columns))
            spans = spans.groupBy("userId", "sessionId").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        group = Window.partitionBy("userId", "group")
        started, ended = F.min("first").over(group).alias("started"), F.max("last").over(group).alias("ended")
        sessions = number_groups(spans).select(*spans.columns, "leads", started, ended, F.count(F.lit(1)).over(group).alias("sessions"))
        sessions = sessions.withColumn("open", F.col("ended") >= watermark - pause_ms)
        return sessions.where(F.col("open") | (F.col("leads") & (F.col("sessions") > 1))).drop("leads")

    log = stream.where(F.col("userId") != "").select("userId", "sessionId", "ts")
    alerts = follow_open(log, sink, checkpoint, spans_of, overlaps)
    return alerts.select(F.col("userId").cast("int").alias("user_id"), from_epoch_ms("started").alias("started"), from_epoch_ms("ended").alias("ended"), "sessions")
