"""Coercing delivered records to the declared staging types.

The delivered tables carry the raw log's types (``userId`` as quoted text,
``registration`` as a float of whole milliseconds). Staging converts them to
the warehouse types. A value that cannot be converted fails the job instead
of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import strict_cast
from starmart.schemas import STAGING_EVENTS, STAGING_SONGS


def stage_events(play_log: DataFrame, keep: dict | None = None) -> DataFrame:
    """Delivered log records to the staged-events types; ``log_file`` dropped.

    ``userId`` becomes int with '' as NULL, ``registration`` decimal(18,0) and
    ``sessionId`` int; everything else keeps its value. ``keep`` adds extra
    named columns (name to expression), such as the delivery day.
    """
    out = []
    for f in STAGING_EVENTS.fields:
        c = F.col(f.name)
        if f.name == "userId":
            c = strict_cast(c, f.dataType, "userId", empty_is_null=True)
        elif f.name in ("registration", "sessionId"):
            c = strict_cast(c, f.dataType, f.name)
        else:
            c = c.cast(f.dataType)
        out.append(c.alias(f.name))
    extra = [expr.alias(name) for name, expr in (keep or {}).items()]
    return play_log.select(*out, *extra)


def stage_songs(song_catalog: DataFrame) -> DataFrame:
    """Delivered song records to the staged-songs types.

    Coordinates become decimal(18,5); at most five decimals are delivered, so
    the conversion is exact. Empty locations stay empty.
    """
    out = []
    for f in STAGING_SONGS.fields:
        c = F.col(f.name)
        if f.name in ("artist_latitude", "artist_longitude"):
            c = strict_cast(c, f.dataType, f.name)
        else:
            c = c.cast(f.dataType)
        out.append(c.alias(f.name))
    return song_catalog.select(*out)
