"""Column expressions shared by the jobs; all are built-in Spark functions."""

from starmart.functions.time import (
    from_epoch_ms,
    iso_week_start,
    time_parts,
    utc_date,
    utc_hour_start,
)
from starmart.functions.numeric import round_whole, strict_cast
from starmart.functions.text import browser_family, platform_family, state_codes

__all__ = [
    "from_epoch_ms",
    "iso_week_start",
    "time_parts",
    "utc_date",
    "utc_hour_start",
    "round_whole",
    "strict_cast",
    "browser_family",
    "platform_family",
    "state_codes",
]
