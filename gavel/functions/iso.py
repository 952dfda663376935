"""ISO-8601 date and datetime text, parsed with column expressions.

Accepted: the extended form (``2026-03-04``, ``2026-03-04T23:30:00.814-08:00``)
and the basic form (``20260304``, ``20260304T233000Z``), with or without time,
fraction and offset (``Z``, ``+hh``, ``+hh:mm`` or ``+hhmm``). Anything else,
the empty string included, is not ISO-8601 and parses to null; nothing raises,
whatever ANSI mode is, and nothing depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One pattern for both forms: the hyphens of the date decide whether the time has colons. An offset needs a time.
ISO = (
    r"^(?=\d{4}-(?!.{5}[T ]\d{2}(?::\d{2})?\d)|\d{8}(?![T ]\d{2}(?:\d{2})?:))(\d{4})-?(\d{2})(?:(?<=-\d{2})-|(?<!-\d{2}))(\d{2})"
    r"(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d{1,9}))?)?)?(?:Z|([+-])(0\d|1[0-8])(?::?([0-5]\d))?)?)?\z"
)
_PARTS = "$1,$2,$3,$4,$5,$6,$7,$8,$9,$10"


def _parsed(text: Column, build: Callable[[Column], Column]) -> Column:
    """``build`` over the text's parts, which are cut out once; null for text of another shape."""
    parts = F.when(text.rlike(ISO), F.split(F.regexp_replace(text, ISO, _PARTS), ",", -1))
    return F.get(F.transform(F.array(parts), build), 0)


def _int(part: Column) -> Column:
    return F.coalesce(part.try_cast("int"), F.lit(0))


def _wall_clock(p: Column) -> Column:
    """The date and time as written, as ``TIMESTAMP_NTZ`` (null if there is no such time)."""
    seconds = F.concat(_int(p[5]).cast("string"), F.lit("."), F.rpad(F.substr(p[6], F.lit(1), F.lit(6)), 6, "0"))
    return F.try_make_timestamp_ntz(_int(p[0]), _int(p[1]), _int(p[2]), _int(p[3]), _int(p[4]), seconds.try_cast("decimal(16,6)"))


def _offset_seconds(p: Column) -> Column:
    """Signed UTC offset written in the text, in seconds; 0 for ``Z`` or none."""
    return F.when(p[7] == "-", F.lit(-1)).otherwise(F.lit(1)) * (_int(p[8]) * 3600 + _int(p[9]) * 60)


def is_iso(text: Column) -> Column:
    """TRUE when the text is a valid ISO-8601 date or datetime; null for null."""
    return F.when(text.isNotNull(), _parsed(text, _wall_clock).isNotNull())


def iso_date(text: Column) -> Column:
    """The calendar date as written; any time or offset is ignored."""
    return F.to_date(_parsed(text, _wall_clock))


def iso_utc_datetime(text: Column, legacy_offset_sign: bool = False) -> Column:
    """The UTC wall clock of the written instant, as ``TIMESTAMP_NTZ``.

    The offset is subtracted (``23:30-08:00`` gives ``07:30`` the next day);
    ``Z`` or no offset means UTC as written; fractions are kept.
    ``legacy_offset_sign=True`` adds the offset instead, reproducing an older
    conversion (``23:30-08:00`` gives ``15:30``).
    """
    sign = 1 if legacy_offset_sign else -1
    return _parsed(text, lambda p: F.timestamp_add("SECOND", _offset_seconds(p) * sign, _wall_clock(p)))
