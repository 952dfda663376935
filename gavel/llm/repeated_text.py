"""Removes every byte that lies in a 200-byte string found more than once in the corpus.

Suffixes are sorted as in a suffix array. Two of them are compared by a binary
search for the longest start that they share, with prefix polynomial hashes
telling in one step whether two substrings are alike. Sorting all suffixes of a
corpus in one order would move its size many times over, so they are first
divided into groups in which all equals meet:

1. In every 200-byte window the smallest hash of a short gram picks an anchor.
   Equal windows pick the same gram at the same place, and windows side by side
   mostly share one.
2. An anchor whose whole span (all bytes of its windows) occurs again has only
   repeated windows. Among spans with the same gram, equal ones are told by a
   64-bit cryptographic digest of all their bytes.
3. Where just the gram occurs again, as at the edges of a repeated passage, the
   suffixes that lie alike to the gram are merge-sorted. Neighbours that share
   200 bytes by their hashes are repeated once their bytes prove equal.
4. Every document's repeated windows come together, and their bytes go.

Counts are summed before each shuffle. A gram with very many different spans
would make too large a group for one task. Its windows are counted across tasks
instead, by their bytes, which gives the same result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.common import staged
from gavel.sources.tables import read_table

LENGTH = 200
# Grams per window from which the anchor is picked, and the bytes of a gram.
CHOICES = 160
GRAM = LENGTH - CHOICES + 1
CROWDED = 10_000
PIECE = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, PIECE + PIECE // 4)
        steps = (_BASE, pow(_BASE, -1, 1 << 64))
        _powers[:] = [np.cumprod(np.append(np.uint64(1), np.full(size - 1, s, np.uint64))) for s in steps]
    return _powers[0][:n], _powers[1][:n]


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which that of any substring follows by a difference.

    ``seed`` picks the values that stand for the 256 bytes.
    """

    def __init__(self, raw: np.ndarray, seed: int = 23):
        values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        power, self.inverse = _powers_up_to(len(raw) + 1)
        self.raw = raw
        self.prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[raw] * power[:-1], dtype=np.uint64)))

    def of_length(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position."""
        if len(self.raw) < length:
            return np.zeros(0, np.uint64)
        return (self.prefix[length:] - self.prefix[:-length]) * self.inverse[: len(self.raw) - length + 1]

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many bytes, LENGTH at most, the suffixes at ``left`` and ``right`` share: a binary search."""
        known, step = np.zeros(len(left), np.int64), 1 << (LENGTH.bit_length() - 1)
        from_left, from_right = self.prefix[left], self.prefix[right]
        by_left, by_right = self.inverse[left], self.inverse[right]
        while step:
            tried = np.minimum(known + step, LENGTH)
            alike = (self.prefix[left + tried] - from_left) * by_left == (self.prefix[right + tried] - from_right) * by_right
            known = np.where(alike, tried, known)
            step >>= 1
        return known

    def precedes(self, left: np.ndarray, right: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the suffix at ``left`` sorts before that at ``right`` by its first LENGTH bytes."""
        at = self.shared(left, right)
        differ = at < LENGTH
        at = np.where(differ, at, 0)
        return np.where(differ, self.raw[left + at] < self.raw[right + at], or_equal)


def sort_suffixes(hashes: PrefixHashes, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The order that sorts the suffixes of each group; ``groups`` is ascending.

    A merge sort from runs of one upwards, in all groups at once: a suffix
    moves on by the number of those in the neighbouring run that precede it.
    """
    n = len(suffixes)
    order = np.arange(n)
    first = np.searchsorted(groups, groups, "left")
    end = np.searchsorted(groups, groups, "right")
    rank, width = order - first, 1
    largest = int((end - first).max(initial=0))
    while width < largest:
        run = rank // width
        low = np.minimum(first + (run ^ 1) * width, end)
        start, high = low.copy(), np.minimum(low + width, end)
        later = run % 2 == 1
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            before = hashes.precedes(suffixes[order[middle]], suffixes[order[open_]], later[open_])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
            open_ = open_[low[open_] < high[open_]]
        place = first + run // 2 * 2 * width + rank % width + (low - start)
        merged = np.empty_like(order)
        merged[place] = order
        order, width = merged, 2 * width
    return order


def _windows(ends: np.ndarray, size: int) -> np.ndarray:
    """Positions from which LENGTH bytes stay within one text; ``ends`` are the texts' ends in the joined bytes."""
    sizes = np.diff(ends, prepend=0)
    return np.flatnonzero(np.repeat(ends, sizes) - np.arange(size) >= LENGTH)


def anchors(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and gram hash of every anchor in the joined texts."""
    windows = _windows(ends, len(raw))
    if not len(windows):
        return windows, windows, np.zeros(0, np.uint64)
    grams = PrefixHashes(raw).of_length(GRAM)
    # The upper half of the hash decides; the place settles ties in favour of the first.
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= CHOICES:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (CHOICES - reach)], least[CHOICES - reach :])
    anchor = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1))
    return windows[new], np.diff(np.append(new, len(windows))), grams[anchor[new]]


def _pieces(batch: pd.DataFrame) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Row keys, offsets and bytes, about PIECE bytes at a time; long texts are cut with all windows kept."""
    keys, offsets, parts, size = [], [], [], 0
    for key, text in zip(batch["row"], batch["text"], strict=True):
        data = text.encode("utf-8", "surrogatepass")
        for at in range(0, len(data), PIECE):
            keys.append(key)
            offsets.append(at)
            parts.append(data[at : at + PIECE + LENGTH - 1])
            size += len(parts[-1])
            if size >= PIECE:
                yield keys, offsets, parts
                keys, offsets, parts, size = [], [], [], 0
    if parts:
        yield keys, offsets, parts


def _anchor_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for keys, offsets, parts in _pieces(batch):
            joined = b"".join(parts)
            ends = np.cumsum([len(p) for p in parts])
            first, count, gram = anchors(np.frombuffer(joined, np.uint8), ends)
            part = np.searchsorted(ends, first, "right")
            spans = [blake2b(joined[a : a + n], digest_size=8).digest() for a, n in zip(first.tolist(), (count + LENGTH - 1).tolist(), strict=True)]
            start = first - (ends - [len(p) for p in parts])[part] + np.array(offsets)[part]
            yield pd.DataFrame(
                {
                    "row": np.array(keys)[part],
                    "start": start,
                    "windows": count,
                    "gram": gram.view(np.int64),
                    "span": np.frombuffer(b"".join(spans), np.int64),
                }
            )


def _cut_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of every span asked for."""
    for batch in batches:
        out = []
        for row, text, spans in zip(batch["row"], batch["text"], batch["spans"], strict=True):
            data = text.encode("utf-8", "surrogatepass")
            for s in spans:
                out.append((row, s["start"], s["windows"], s["gram"], s["kinds"], data[s["start"] : s["start"] + s["windows"] + LENGTH - 1]))
                if len(out) >= 20_000:
                    yield pd.DataFrame(out, columns=["row", "start", "windows", "gram", "kinds", "bytes"])
                    out = []
        yield pd.DataFrame(out, columns=["row", "start", "windows", "gram", "kinds", "bytes"])


def repeated_windows(parts: list[bytes], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Part and offset of every window that another part with the same gram holds too.

    Each part is the span of an anchor, whose gram hash is in ``grams``.
    """
    raw, ends = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    windows = _windows(ends, len(raw))
    part = np.searchsorted(ends, windows, "right")
    # The anchor is the first place in the span where the gram stands.
    found = PrefixHashes(raw).of_length(GRAM).view(np.int64)
    holder = np.searchsorted(ends, np.arange(len(found)), "right")
    held = np.flatnonzero(found == grams[holder])
    anchor = held[np.searchsorted(held, starts)]
    # Only windows that lie alike to the same gram can be equal.
    groups = np.unique(grams, return_inverse=True)[1][part] * CHOICES + anchor[part] - windows
    by_group = np.argsort(groups, kind="stable")
    suffixes, groups = windows[by_group], groups[by_group]
    views = np.lib.stride_tricks.sliding_window_view(raw, LENGTH)
    for seed in itertools.count(23):
        hashes = PrefixHashes(raw, seed)
        order = sort_suffixes(hashes, suffixes, groups)
        left, right = order[:-1], order[1:]
        near = np.flatnonzero(groups[left] == groups[right])
        same = near[hashes.shared(suffixes[left[near]], suffixes[right[near]]) == LENGTH]
        left, right = left[same], right[same]
        steps = range(0, len(same), 1 << 14)
        if all(np.array_equal(views[suffixes[left[i : i + (1 << 14)]]], views[suffixes[right[i : i + (1 << 14)]]]) for i in steps):
            break  # else two different windows have the same hash, and others are tried
    repeated = np.zeros(len(windows), bool)
    repeated[by_group[left]] = repeated[by_group[right]] = True
    return part[repeated], (windows - starts[part])[repeated]


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    part, offset = repeated_windows(rows["bytes"].to_list(), rows["gram"].to_numpy())
    # Windows side by side become one stretch.
    new = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(offset, prepend=-2) != 1))
    start = rows["start"].to_numpy()[part[new]] + offset[new]
    return pd.DataFrame({"row": rows["row"].to_numpy()[part[new]], "start": start, "windows": np.diff(np.append(new, len(part)))})


def _settle_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settles whole gram groups; the last group of a batch may go on in the next."""
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        if len(rows):
            last = rows["gram"] == rows["gram"].iloc[-1]
            kept = rows[last]
            if not last.all():
                yield _settle(rows[~last])
    if kept is not None:
        yield _settle(kept)


STRETCH = "row long, start long, windows long"


def repeated_stretches(rows: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Stretches of windows (row, start, windows) whose LENGTH bytes occur more than once; rows hold row and text.

    Grams with more than ``crowded`` different spans are divided among tasks.
    """
    marks = staged(rows.mapInPandas(_anchor_batches, f"{STRETCH}, gram long, span long"), "anchors")
    spans = marks.groupBy("gram", "span").agg(F.count("*").alias("times"), F.min(F.struct("row", "start", "windows")).alias("first"))
    grams = spans.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("times").alias("total")).where("total > 1")
    spans = staged(spans.join(grams, "gram").select("gram", "span", "times", "kinds", "first.*"), "repeated_grams")

    whole = marks.join(spans.where("times > 1").select("gram", "span"), ["gram", "span"]).select("row", "start", "windows")

    asked = spans.where("kinds > 1").groupBy("row").agg(F.collect_list(F.struct("start", "windows", "gram", "kinds")).alias("spans"))
    cut = rows.join(asked, "row").dropDuplicates(["row"]).select("row", "text", "spans")
    cut = staged(cut.mapInPandas(_cut_batches, f"{STRETCH}, gram long, kinds long, bytes binary"), "open_spans")
    few = cut.where(F.col("kinds") <= crowded).repartition("gram").sortWithinPartitions("gram")
    edges = few.mapInPandas(_settle_batches, STRETCH)

    each = cut.where(F.col("kinds") > crowded).select(
        "row", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("windows").cast("int") - 1)).alias("at")
    )
    each = each.select("row", (F.col("start") + F.col("at")).alias("start"), F.substring("bytes", F.col("at") + 1, F.lit(LENGTH)).alias("window"))
    each = each.withColumn("hash", F.xxhash64("window"))
    # Only windows whose hash occurs again are compared as they are.
    likely = each.join(each.groupBy("hash").count().where("count > 1").select("hash"), "hash")
    often = staged(likely.groupBy("window").count().where("count > 1").select("window"), "crowded_windows")
    single = likely.join(often, "window").select("row", "start", F.lit(1).cast("long").alias("windows"))
    return whole.union(edges).union(single)


def _remove(data: bytes, stretches) -> tuple[int, int, int, bytes]:
    gone = np.zeros(len(data) + 1, np.int32)
    if stretches is not None:
        for s in stretches:
            gone[s["start"]] += 1
            gone[s["start"] + s["windows"] + LENGTH - 1] -= 1
    gone = np.cumsum(gone[:-1]) > 0
    runs = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if runs else data
    return len(data), int(gone.sum()), runs, kept


def _remove_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = [_remove((t or "").encode("utf-8", "surrogatepass"), s) for t, s in zip(batch["text"], batch["stretches"], strict=True)]
        found = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
        found.insert(0, "doc_id", batch["doc_id"].array)
        yield found


def remove_repeated(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left, of every document.

    A null text counts as empty, and texts under 200 bytes never change.
    Repeated rows repeat each other, so texts of 200 bytes and more that occur
    in two rows go in both. Rows are told apart by a 64-bit hash of id and text.
    Since a cut can fall within a character, what is left is bytes, not text.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    long_enough = rows.where(F.octet_length("text") >= LENGTH).select("row", "text")
    found = repeated_stretches(long_enough, crowded).groupBy(F.col("row").alias("_row"))
    found = found.agg(F.collect_set(F.struct("start", "windows")).alias("stretches"))
    joined = rows.join(found, F.col("row") == F.col("_row"), "left").select("doc_id", "text", "stretches")
    return joined.mapInPandas(_remove_batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the removal of repeated text leaves of every document, as a digest."""
    left = remove_repeated(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
