"""Strict parsing of zone-less text timestamps and weekday helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_valid_timestamp_text(text: Column) -> Column:
    """True when ``text`` is exactly ``yyyy-MM-dd HH:mm:ss`` and names a real calendar time."""
    return strict_timestamp(text).isNotNull()


def strict_timestamp(text: Column) -> Column:
    """Zone-less timestamp of ``text``, or null when it is null or not a valid timestamp.

    A cast is many times faster than parsing by a pattern, and the shape leaves it no other format."""
    return F.when(text.rlike(_SHAPE), text.try_cast("timestamp_ntz"))


def weekday(ts: Column) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    return F.weekday(ts)


def weekend_flag(ts: Column) -> Column:
    """1 for Saturday or Sunday, 0 otherwise, null for a null timestamp."""
    return (F.weekday(ts) >= 5).cast("int")
