"""Tables of which whole stretches are replaced, each time by a single commit.

Every row of such a table has a position: the interval that an event belongs
to, or the number of the part that holds a user. A load writes its rows to a
new folder. Then it publishes a new list of segments, which says for every
stretch of positions which folder serves it. Readers follow the newest complete
list, so they see a load as a whole or not at all, a load that was stopped has
changed nothing, and running it again gives the same table. Stretches outside
of a load keep their folders and are neither read nor written.

A folder can hold side tables with the same positions, such as row counts. They
change in the same commit as the rows.

Only one job may write to a table at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gavel.sources.files import delete_own_path, list_folder, path_exists, publish_table, read_published, superseded

log = logging.getLogger("gavel")

ROWS = "rows"
Span = tuple[int, int]
# Folders that this process wrote. No other folder is ever removed.
_made: set[str] = set()


@dataclass(frozen=True)
class Segment:
    """Positions ``lo`` to ``hi`` (exclusive), and the folder that serves them. ``cut`` if it holds others as well."""

    lo: int
    hi: int
    folder: str
    cut: bool = False


def segments(spark: SparkSession, path: str) -> list[Segment]:
    """The table's segments, lowest first; none if there is no table yet."""
    listed = read_published(spark, f"{path.rstrip('/')}/segments")
    return sorted((Segment(*row) for row in listed.collect()), key=lambda s: s.lo) if listed else []


def without(listed: list[Segment], spans: Iterable[Span]) -> list[Segment]:
    """What is left of the segments outside of the spans."""
    for lo, hi in spans:
        left = []
        for s in listed:
            if s.hi <= lo or hi <= s.lo:
                left.append(s)
                continue
            if s.lo < lo:
                left.append(replace(s, hi=lo))
            if hi < s.hi:
                left.append(replace(s, lo=hi))
        listed = left
    return listed


def gaps(listed: list[Segment], lo: int, hi: int) -> list[Span]:
    """The stretches between ``lo`` and ``hi`` that no segment covers."""
    found = []
    for s in sorted(listed, key=lambda s: s.lo):
        if s.lo > lo:
            found.append((lo, min(s.lo, hi)))
        lo = max(lo, s.hi)
        if lo >= hi:
            break
    return [*found, (lo, hi)] if lo < hi else found


def joined(spans: Iterable[Span], step: int = 1) -> list[Span]:
    """The spans in order; those between which no position lies, positions being ``step`` apart, as one."""
    found: list[Span] = []
    for lo, hi in sorted(spans):
        if found and lo < found[-1][1] + step:
            found[-1] = (found[-1][0], max(hi, found[-1][1]))
        else:
            found.append((lo, hi))
    return found


def within(position: str, spans: Iterable[Span]) -> Column:
    """Whether the position lies in one of the spans: a condition that reaches the scan."""
    c = F.col(position)
    found = joined(spans)
    single = [lo for lo, hi in found if hi == lo + 1]
    tests = [c.isin(single), *((c >= lo) & (c < hi) for lo, hi in found if hi > lo + 1)]
    while len(tests) > 1:  # in pairs, since Spark cannot take in a long chain
        tests = [a | b for a, b in zip(tests[::2], tests[1::2], strict=False)] + tests[len(tests) // 2 * 2 :]
    return tests[0]


def whole_folders(spark: SparkSession, path: str, spans: Iterable[Span]) -> list[Span]:
    """All that the folders of these positions serve, and those that hold rows they no longer serve.

    Once this is replaced, ``remove_unused`` leaves no former row of the spans behind.
    """
    listed, wanted = segments(spark, path), joined(spans)
    touched = {s.folder for s in listed if s.cut or any(s.lo < hi and lo < s.hi for lo, hi in wanted)}
    return joined((s.lo, s.hi) for s in listed if s.folder in touched)


def read_segments(
    spark: SparkSession,
    path: str,
    position: str,
    schema: StructType | str,
    spans: Iterable[Span] | None = None,
    table: str = ROWS,
) -> DataFrame:
    """The table's rows, or those of a side table; with ``spans``, only the rows at these positions.

    ``schema`` includes the position. Only folders that serve the wanted
    positions are listed. Folders that serve all they hold share one scan.
    """
    wanted = None if spans is None else joined(spans)
    served: dict[str, list[Segment]] = defaultdict(list)
    for s in segments(spark, path):
        if wanted is None or any(s.lo < hi and lo < s.hi for lo, hi in wanted):
            served[s.folder].append(s)
    reader = spark.read.schema(schema)

    def place(folder: str) -> str:
        return f"{path.rstrip('/')}/data/{folder}/{table}"

    whole = [place(folder) for folder, found in served.items() if not any(s.cut for s in found)]
    parts = [reader.parquet(*whole)] if whole else []
    for folder, found in served.items():
        if any(s.cut for s in found):
            parts.append(reader.parquet(place(folder)).where(within(position, [(s.lo, s.hi) for s in found])))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, parts)
    return rows if wanted is None else rows.where(within(position, wanted))


class Load:
    """A load under way: tables are written first, then ``commit`` puts them in place of the spans' rows."""

    def __init__(self, spark: SparkSession, path: str, spans: Iterable[Span]):
        self.spark, self.path, self.spans = spark, path.rstrip("/"), joined(spans)
        self.folder = uuid.uuid4().hex

    def write(self, rows: DataFrame, table: str = ROWS) -> DataFrame:
        """Writes the rows and returns them as read from the new files."""
        place = f"{self.path}/data/{self.folder}"
        _made.add(place)
        rows.write.mode("errorifexists").parquet(f"{place}/{table}")
        return self.spark.read.schema(rows.schema).parquet(f"{place}/{table}")

    def commit(self) -> None:
        before = segments(self.spark, self.path)
        left = without(before, self.spans)
        # A folder that serves less than before has to be filtered from now on.
        lost = {s.folder for s in set(before) - set(left)}
        kept = [replace(s, cut=s.cut or s.folder in lost) for s in left]
        listed = kept + [Segment(lo, hi, self.folder) for lo, hi in self.spans]
        rows = [(s.lo, s.hi, s.folder, s.cut) for s in listed]
        listing = self.spark.createDataFrame(rows, "lo bigint, hi bigint, folder string, cut boolean")
        _made.add(publish_table(listing.coalesce(1), f"{self.path}/segments", "commit")[1])


def replace_spans(rows: DataFrame, path: str, spans: Iterable[Span], side_tables: Mapping[str, DataFrame] | None = None) -> None:
    """Puts the rows, all of which must lie in the spans, in place of what the table holds there."""
    load = Load(rows.sparkSession, path, spans)
    load.write(rows)
    for name, table in (side_tables or {}).items():
        load.write(table, name)
    load.commit()


def merge_segments(spark: SparkSession, path: str, position: str, schemas: Mapping[str, StructType | str], lo: int, hi: int, step: int = 1) -> None:
    """Writes the segments between ``lo`` and ``hi`` as one, with the same rows.

    Tables that are loaded every few minutes need this now and then, so that
    they are read from few files. ``schemas`` names every table of the folders,
    ``step`` is the distance between two positions. Stretches never loaded stay so.
    """
    found = [(max(s.lo, lo), min(s.hi, hi)) for s in segments(spark, path) if s.lo < hi and lo < s.hi]
    spans = joined(found, step)
    if len(found) > 1:
        load = Load(spark, path, spans)
        for table, schema in schemas.items():
            rows = read_segments(spark, path, position, schema, spans, table)
            load.write(rows.hint("rebalance").sortWithinPartitions(position), table)
        load.commit()


def remove_unused(spark: SparkSession, path: str) -> list[str]:
    """Removes rows and lists of segments that no longer serve anything, if this process wrote them.

    Call it once nobody reads an older state any more. Returns the unused
    folders that other processes wrote. They stay for the table's owner to
    remove.
    """
    root = path.rstrip("/")
    used = {s.folder for s in segments(spark, root)}
    unused = [f"{root}/data/{name}" for name in list_folder(spark, f"{root}/data") if name not in used]
    unused += superseded(spark, f"{root}/segments")
    for place in set(unused) & _made:
        delete_own_path(spark, place)
        _made.discard(place)
        log.info("removed %s", place)
    return [place for place in unused if path_exists(spark, place)]
