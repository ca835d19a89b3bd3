"""Numeric expressions: rounding and checked casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_whole(c: Column) -> Column:
    """Round to a whole number, halves away from zero, as decimal(18,0)."""
    return F.round(c.cast(T.DecimalType(38, 10)), 0).cast(T.DecimalType(18, 0))


def strict_cast(c: Column, data_type, what: str, empty_is_null: bool = False) -> Column:
    """Cast that fails the job on a value it cannot convert.

    Unlike a plain cast, the result never silently becomes NULL, whatever the
    session's ANSI setting. With ``empty_is_null`` the empty string maps to
    NULL, as blank numeric fields do in the raw logs.
    """
    src = F.when(c != F.lit(""), c) if empty_is_null else c
    converted = src.try_cast(data_type)
    return F.when(
        src.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert {what}: "), src.cast("string"))).cast(
            data_type
        ),
    ).otherwise(converted)
