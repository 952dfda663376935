"""Finds near-duplicate texts by SimHash with a hierarchical index in Gray order.

Equal fingerprints are one entry of the index. If two fingerprints differ in at
most three bits, at least one of four blocks of bits is equal in both. The
masked patterns of these blocks are the top nodes of the index, spread over the
cluster; a crowded node is split by the patterns of the bits that are left, so
no task gets an unbounded group. Below a top node the fingerprints are sorted
by their rank in Gray code, which puts similar ones side by side. Runs of them
form inner nodes, which hold the bits that all their members share. A search
adds up the differences on its way down and leaves out a whole node as soon as
they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gavel.llm.common import staged
from gavel.llm.components import components
from gavel.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Members of a top node beyond which it is split.
CROWDED = 10_000
# Levels of top nodes: 16, 28 and 37 equal bits. Fingerprints that still crowd a node then are one dense cluster,
# which further splitting would only copy; at 8 bytes each they fit a task.
TOP_LEVELS = 3
# Members under an inner node, level by level.
RUNS = (1024, 64, 8, 1)
CHUNK = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit fingerprint as a signed integer.

    A bit is set if it is set in more than half of the shingles' hashes. Texts
    with fewer words than a shingle are one shingle; texts without words give 0.
    """
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    last = max(len(blanks) + 2 - shingle_words, 1)
    starts = np.concatenate(([0], blanks + 1))[:last].tolist()
    ends = np.concatenate((blanks, [len(joined)]))[-last:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        part = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)], strict=True)
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > last, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of every row."""

    def batches(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "fingerprint": found})

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(batches, "doc_id long, fingerprint long")


def gray_rank(code: Column) -> Column:
    """Place of the code in the order of the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def finer_masks(mask: int, parts: int) -> list[int]:
    """Masks that add to ``mask`` one of ``parts`` runs of the bits it leaves open."""
    left = [i for i in range(64) if not mask >> i & 1]
    cuts = [len(left) * k // parts for k in range(parts + 1)]
    return [mask | sum(1 << i for i in left[a:b]) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]


def top_nodes(codes: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Every fingerprint under each of its top nodes (mask, pattern).

    Among max_bits + 1 disjoint blocks, one is free of differences. So any two
    fingerprints within reach meet under a node, and still do when a crowded
    node is split by the blocks of its open bits.
    """
    spark = codes.sparkSession
    masks, finished = [0], []
    rows = codes.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    for level in range(1, TOP_LEVELS + 1):
        finer = {m: finer_masks(m, max_bits + 1) for m in masks}
        masks = sorted({x for found in finer.values() for x in found})
        table = [(_signed(m), _signed(x)) for m, found in finer.items() for x in found]
        step = F.broadcast(spark.createDataFrame(table, "mask long, finer long"))
        rows = rows.join(step, "mask").select("fingerprint", F.col("finer").alias("mask"))
        rows = rows.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
        if level == TOP_LEVELS:
            finished.append(rows)
            break
        sizes = rows.groupBy("mask", "pattern").count()
        full = staged(sizes.where(F.col("count") > crowded).select("mask", "pattern"), "crowded")
        if full.isEmpty():
            finished.append(rows)
            break
        finished.append(rows.join(full, ["mask", "pattern"], "left_anti").select("fingerprint", "mask", "pattern"))
        rows = staged(rows.join(full, ["mask", "pattern"], "left_semi").select("fingerprint", "mask"), "crowded_rows")
    found = finished[0]
    for more in finished[1:]:
        found = found.union(more)
    return found


class GrayIndex:
    """Inner nodes over fingerprints that are sorted by top node and Gray rank."""

    def __init__(self, codes: np.ndarray, tops: np.ndarray):
        """tops: where each top node's fingerprints begin."""
        self.codes, n = codes, len(codes)
        place = np.arange(n) - np.repeat(tops, np.diff(np.append(tops, n)))
        self.levels = []
        above, above_mask = tops, None
        for run in (None, *RUNS):
            starts = tops if run is None else np.flatnonzero(place % run == 0)
            every, some = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
            mask = ~(every ^ some)
            parent = np.searchsorted(above, starts, "right") - 1
            own = mask if above_mask is None else mask & ~above_mask[parent]
            first = np.searchsorted(starts, above)
            self.levels.append((every, own, np.append(starts[1:], n), first, np.append(first[1:], len(starts))))
            above, above_mask = starts, mask

    def neighbours(self, queries: np.ndarray, tops: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, later member of the same top node) within ``max_bits``."""
        wanted, node, apart = queries, tops, np.zeros(len(queries), np.uint8)
        for depth, (value, own, end, first, last) in enumerate(self.levels):
            if depth:
                size = last[node] - first[node]
                shift = np.repeat(first[node] - (np.cumsum(size) - size), size)
                wanted, apart = np.repeat(wanted, size), np.repeat(apart, size)
                node = np.arange(len(wanted)) + shift
            apart = apart + np.bitwise_count((self.codes[wanted] ^ value[node]) & own[node])
            near = (apart <= max_bits) & (end[node] > wanted + 1)
            wanted, node, apart = wanted[near], node[near], apart[near]
        return wanted, node


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the groups of each pair; root[i] is the lowest member of i's group."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]


def _link_nodes(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links each fingerprint to the first of its group under the same top node."""
    codes = rows["fingerprint"].to_numpy().view(np.uint64)
    key = rows[["mask", "pattern"]].to_numpy()
    new = np.append(True, (key[1:] != key[:-1]).any(1))
    tops = np.flatnonzero(new)
    index, of, root = GrayIndex(codes, tops), np.cumsum(new) - 1, np.arange(len(codes))
    for at in range(0, len(codes), CHUNK):
        queries = np.arange(at, min(at + CHUNK, len(codes)))
        _join(root, *index.neighbours(queries, of[queries], max_bits))
    linked = root != np.arange(len(codes))
    values = rows["fingerprint"].to_numpy()
    return pd.DataFrame({"a": values[linked], "b": values[root[linked]]})


def links(codes: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``max_bits`` of each other."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            if not len(rows):
                continue
            # The last top node may go on in the next batch.
            last = (rows[["mask", "pattern"]].to_numpy() == rows[["mask", "pattern"]].to_numpy()[-1]).all(1)
            kept = rows[last].reset_index(drop=True)
            if not last.all():
                yield _link_nodes(rows[~last], max_bits)
        if kept is not None:
            yield _link_nodes(kept, max_bits)

    nodes = top_nodes(codes, max_bits, crowded).withColumn("rank", gray_rank(F.col("fingerprint")))
    sorted_nodes = nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "rank")
    return sorted_nodes.select("fingerprint", "mask", "pattern").mapInPandas(search, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id that links lead to, its own
    included. Texts without words have fingerprint 0 and are linked like any
    other. Repeated rows are in one component; a null id counts as no id, so a
    component of such rows alone has a null component_id.
    """
    rows = staged(fingerprints(documents, shingle_words), "fingerprints")
    groups = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint_groups")
    found = components(links(groups.select("fingerprint"), max_bits))
    members = groups.join(found, F.col("fingerprint") == F.col("node"), "left")
    members = members.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(names, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without those that a component holds beside the one with the smallest id.

    Rows that repeat an id count as one document and stay or go together; rows
    without an id stay.
    """
    found = near_duplicates(documents, shingle_words, max_bits)
    extra = found.where("doc_id <> component_id").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(documents.columns)


def near_duplicates_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its component."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    written = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", written.alias("fingerprint"), "component_id")
