"""Calendar helpers for zone-less timestamps.

``date_trunc`` on a ``timestamp_ntz`` returns a zoned timestamp, so month
buckets are taken from the date instead, which is independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of

MICROS_PER_DAY = 86_400_000_000


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date; NULL stays NULL."""
    return F.trunc(col_of(ts).cast("date"), "month")


def months_since(later: str | Column, earlier: str | Column) -> Column:
    """Calendar months from ``earlier`` to ``later``: 12 x year gap + month gap."""
    a, b = col_of(later), col_of(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def _elapsed(earlier: str | Column, later: str | Column) -> Column:
    """The interval between two zone-less timestamps, which no session time zone or clock change affects."""
    return col_of(later).cast("timestamp_ntz") - col_of(earlier).cast("timestamp_ntz")


def micros_between(earlier: str | Column, later: str | Column) -> Column:
    """Exact microseconds from ``earlier`` to ``later`` as a bigint."""
    part = lambda unit: F.extract(F.lit(unit), _elapsed(earlier, later))
    minutes = (part("DAY").cast("bigint") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("bigint")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds of a zone-less timestamp since 1970-01-01 00:00:00."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def whole_days_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, truncated toward zero."""
    return F.extract(F.lit("DAY"), _elapsed(earlier, later)).cast("bigint")
