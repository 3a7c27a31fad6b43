"""Column expressions for ticks, wall-clock times and calendar parts.

All times in the warehouse are wall-clock ``TIMESTAMP_NTZ`` values: the feeds
report local time with a ``+08:00`` suffix, and the offset is dropped rather
than converted, so no session time zone ever shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tick is a 10-minute logical time written as yyyyMMddTHHmmss.
TICK_PATTERN = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})$"
TICK_MINUTES = 10

# Text forms accepted for a time field of a landed file: "yyyy-MM-dd HH:mm:ss",
# or ISO-8601 with a T, optional fraction and optional offset.
_SPACE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_tick(c: Column | str) -> Column:
    """yyyyMMddTHHmmss text to TIMESTAMP_NTZ; NULL when it is not a valid tick.

    The text is rewritten to "yyyy-MM-dd HH:mm:ss" and cast, which rejects
    impossible dates without consulting any time zone.
    """
    c = _col(c)
    return F.when(c.rlike(TICK_PATTERN),
                  F.regexp_replace(c, TICK_PATTERN, "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz"))


def tick_text(c: Column | str) -> Column:
    """TIMESTAMP_NTZ to its yyyyMMddTHHmmss tick text (whole seconds).

    Built from the cast string rather than ``date_format`` so that no session
    time zone is consulted.
    """
    s = F.substring(_col(c).cast("string"), 1, 19)
    return F.concat(
        F.substring(s, 1, 4), F.substring(s, 6, 2), F.substring(s, 9, 2), F.lit("T"),
        F.substring(s, 12, 2), F.substring(s, 15, 2), F.substring(s, 18, 2),
    )


def csv_time_text(c: Column | str) -> Column:
    """TIMESTAMP_NTZ to "yyyy-MM-dd HH:mm:ss", the form landed files use."""
    return F.substring(_col(c).cast("string"), 1, 19)


def wall_clock(c: Column | str) -> Column:
    """ISO-8601 text to TIMESTAMP_NTZ keeping the wall clock and dropping any offset."""
    return _col(c).try_cast("timestamp_ntz")


def strict_landed_time(c: Column | str) -> Column:
    """Time field of a landed file; NULL unless it is one of the two accepted forms."""
    c = _col(c)
    return F.when(c.rlike(_SPACE_FORM) | c.rlike(_ISO_FORM), c.try_cast("timestamp_ntz"))


def calendar_parts(c: Column | str) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday (Sunday = 0)."""
    c = _col(c)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        (F.dayofweek(c) - 1).alias("weekday"),
    ]


def is_refresh_tick(c: Column | str) -> Column:
    """The monthly dimension refresh runs on day 25 at 03:00:00."""
    c = _col(c)
    return (
        (F.dayofmonth(c) == 25) & (F.hour(c) == 3) & (F.minute(c) == 0)
        & (F.second(c) == 0)
    )


def tick_sequence(start: Column | str, stop: Column | str) -> Column:
    """Array of every tick from ``start`` to ``stop`` inclusive."""
    return F.sequence(_col(start), _col(stop), F.expr(f"INTERVAL {TICK_MINUTES} MINUTES"))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later))
