"""Free-text scrubbing to one-line ASCII."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of characters outside 7-bit ASCII.
NON_ASCII_RUN = r"[^\x00-\x7F]+"
# A line break: CRLF first, then a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"


def scrub_text(c: Column) -> Column:
    """Each non-ASCII run becomes one space, then each line break one space.

    Tabs and other control characters stay and nothing is trimmed, so
    ``'a\\r\\nb\\n\\nc'`` gives ``'a b  c'``. The result is ASCII without CR or
    LF, and scrubbing it again changes nothing. Null stays null.
    """
    return F.regexp_replace(F.regexp_replace(c, NON_ASCII_RUN, " "), LINE_BREAK, " ")
