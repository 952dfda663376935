"""Time-zone readings and epoch-millisecond interval arithmetic.

All expressions here give the same result whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"

# Export intervals: 120 s wide, aligned to this origin (2026-10-28 00:00 UTC).
INTERVAL_MS = 120_000
GRID_ORIGIN_MS = 1_793_145_600_000
MINUTE_MS = 60_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_reading(instant: Column | str, tz: str = NEW_YORK) -> Column:
    """Wall clock of an instant (``TIMESTAMP``) in ``tz``, as ``TIMESTAMP_NTZ``.

    Daylight saving is applied; in the repeated autumn hour two instants give
    the same reading, so aggregate after converting when the reading is what
    is compared.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_reading(_col(instant)))


def _utc_reading(instant: Column) -> Column:
    """UTC wall clock of an instant. Counted from the epoch: a cast would pass through the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def local_date(instant: Column | str, tz: str = NEW_YORK) -> Column:
    """Calendar date of an instant read in ``tz``."""
    return F.to_date(local_reading(instant, tz))


def utc_reading_of_ms(ms: Column | str) -> Column:
    """UTC wall clock of epoch milliseconds, as ``TIMESTAMP_NTZ``."""
    return _utc_reading(F.timestamp_millis(_col(ms)))


def epoch_ms_label(ms: Column | str, suffix: str = " " + NEW_YORK) -> Column:
    """ISO text of epoch milliseconds with a fixed label instead of ``Z``.

    The profile feed stores New York wall-clock readings as epoch ms, so the
    UTC calendar reading of the number *is* the New York wall clock: the text
    is relabelled, not shifted. Milliseconds always have three digits; null
    stays null. Pass ``suffix="Z"`` for plain UTC ISO text.
    """
    part = F.pmod(_col(ms), F.lit(1000))
    seconds = F.translate(utc_reading_of_ms(_col(ms) - part).cast("string"), " ", "T")
    return F.concat(seconds, F.lit("."), F.lpad(part.cast("string"), 3, "0"), F.lit(suffix))


def labelled_text_to_instant(text: Column | str) -> Column:
    """Reads ``yyyy-MM-dd'T'HH:mm:ss.SSS <zone id>`` text as an instant.

    The wall clock is read in the zone the text names; in the repeated autumn
    hour the earlier instant (daylight time) is taken.
    """
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS VV"))


def wall_ms_to_epoch_ms(ms: Column | str, tz: str = NEW_YORK) -> Column:
    """Epoch ms of the instant whose ``tz`` wall clock is the UTC reading of ``ms``.

    Event times in the analytics feed are New York wall-clock readings stored
    as epoch ms; this turns them into true epoch ms. In the repeated autumn
    hour the earlier instant is taken.
    """
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(_col(ms)), tz))


def minute_floor_ms(ms: Column | str) -> Column:
    """Epoch ms floored to the whole minute (the export interval start)."""
    c = _col(ms)
    return c - F.pmod(c, F.lit(MINUTE_MS))


def grid_start(ms: Column | str, width_ms: int = INTERVAL_MS, origin_ms: int = GRID_ORIGIN_MS) -> Column:
    """Start of the grid interval ``[origin + k*width, origin + (k+1)*width)`` holding ``ms``."""
    c = _col(ms)
    return c - F.pmod(c - F.lit(origin_ms), F.lit(width_ms))


def interval_key(day_ms: Column | str, start_ms: Column | str, feed: str) -> Column:
    """Staging key ``data/<UTC yyyyMMdd of day_ms>-<feed>_interval-<start_ms>``."""
    day = F.translate(F.to_date(utc_reading_of_ms(day_ms)).cast("string"), "-", "")
    return F.concat(F.lit("data/"), day, F.lit(f"-{feed}_interval-"), _col(start_ms).cast("string"))
