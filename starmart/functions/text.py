"""Parsing of listener locations and client user agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform rules, tried in order: (substrings of the user agent, platform).
PLATFORM_RULES = [
    (("iPhone", "iPad"), "iOS"),
    (("Android",), "Android"),
    (("Windows",), "Windows"),
    (("Macintosh",), "macOS"),
    (("Linux",), "Linux"),
]

# Browser rules, tried in order: (substring of the user agent, browser family).
BROWSER_RULES = [
    ("Edg/", "Edge"),
    ("Firefox/", "Firefox"),
    ("Chrome/", "Chrome"),
    ("Safari/", "Safari"),
    ("Trident/", "Internet Explorer"),
]


def platform_family(ua: Column) -> Column:
    """Operating-system family of a user agent; 'Other' when none matches."""
    out = None
    for needles, name in PLATFORM_RULES:
        cond = None
        for n in needles:
            c = ua.contains(n)
            cond = c if cond is None else (cond | c)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return F.coalesce(out.otherwise("Other"), F.lit("Other"))


def browser_family(ua: Column) -> Column:
    """Browser family of a user agent; 'Other' when none matches."""
    out = None
    for needle, name in BROWSER_RULES:
        cond = ua.contains(needle)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return F.coalesce(out.otherwise("Other"), F.lit("Other"))


def state_codes(location: Column) -> Column:
    """Array of state codes from a 'City, ST' or 'A-B, ST-SU' location.

    The state part is the text after the last ', '; several codes are joined
    by '-' and each counts once. A location without ', ' gives an array holding one NULL.
    """
    tail = F.regexp_extract(location, r".*, (.*)$", 1)
    has_sep = location.contains(", ")
    return F.when(has_sep, F.array_distinct(F.split(tail, "-"))).otherwise(F.array(F.lit(None).cast("string")))
