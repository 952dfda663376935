"""Drops recurring lines by log templates: a fixed-depth tree of token count, leading tokens and leaf.

A line's path in the tree is its number of tokens, then its first tokens, then
the rest. Variable fields are generalised to a wildcard: tokens with a digit,
and in longer lines also all of the first or all of the second half of the
rest, so that lines which differ in names or titles share a template. This
holds only where enough words stay fixed. Other lines, such as table rows,
dates and prices, carry data and are compared as they are.

A template that recurs across many documents is boilerplate. Its lines are
dropped everywhere but in the document with the smallest id, which keeps one
copy of the wording. A line of 50 words or more is a passage that hardly
recurs by chance, so the same one goes from the second document on.

Only hashes of templates are counted, with partial counts before the shuffle,
so a line that a third of all documents share is no heavier than any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gavel.llm.common import staged
from gavel.sources.tables import read_table

MIN_DOCUMENTS = 10
# A line of so many tokens is dropped as soon as another document has the same one.
LONG_TOKENS = 50
MIN_LONG_DOCUMENTS = 2
LEADING_TOKENS = 2
# Tokens from which a line's halves are generalised: each half still fixes ten tokens or so.
HALVED_TOKENS = 20
# A template fixes so many words at least, and no fewer words than other tokens.
FIXED_WORDS = 3
WILDCARD = "<*>"
VARIABLE = re.compile(r"\S*\d\S*")
LETTER = re.compile(r"[^\W\d_]")


def _hash(text: str) -> int:
    """The hash that Spark's xxhash64 function gives the text."""
    value = xxh64_intdigest(text.encode("utf-8", "surrogatepass"), 42)
    return value - (1 << 64) if value >> 63 else value


def _worded(tokens: list[str]) -> bool:
    """Whether the tokens of a template fix enough words to tell a wording by."""
    least = max(FIXED_WORDS, len(tokens) / 2)
    # Tokens of letters alone mostly suffice, and are counted much faster.
    return sum(map(str.isalpha, tokens)) >= least or sum(1 for token in tokens if LETTER.search(token)) >= least


def templates(line: str) -> list[str]:
    """The templates the line belongs to, the most specific first; none for a blank line."""
    tokens = VARIABLE.sub(WILDCARD, line).split()
    if not tokens:
        return []
    if not _worded(tokens):
        return [f"{len(tokens)}\n{' '.join(line.split())}"]
    path = f"{len(tokens)}\n{' '.join(tokens[:LEADING_TOKENS])}\n"
    rest = tokens[LEADING_TOKENS:]
    found = [path + " ".join(rest)]
    if len(tokens) >= HALVED_TOKENS:
        half = len(rest) // 2
        if _worded(tokens[: LEADING_TOKENS + half]):
            found.append(f"{path}{' '.join(rest[:half])} {WILDCARD}")
        if _worded(tokens[:LEADING_TOKENS] + rest[half:]):
            found.append(f"{path}{WILDCARD} {' '.join(rest[half:])}")
    return found


def _keys(line: str) -> list[int]:
    """Hashes of the line's templates, which are even, and of a long line's whole wording, which is odd."""
    tokens = line.split()
    whole = [_hash(" ".join(tokens)) | 1] if len(tokens) >= LONG_TOKENS and _worded(tokens) else []
    return [_hash(t) & ~1 for t in templates(line)] + whole


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's templates, each once, with the hash of a line that has it."""
    for batch in batches:
        ids, keys, lines = [], [], []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            found = {(key, _hash(line)) for line in set((text or "").split("\n")) for key in _keys(line)}
            ids += [doc_id] * len(found)
            keys += [k for k, _ in found]
            lines += [x for _, x in found]
        yield pd.DataFrame({"doc_id": pd.Series(ids, dtype="int64"), "template": keys, "line": lines})


def recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """doc_id and hash of every line to drop."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    parsed = staged(rows.mapInPandas(_parse_batches, "doc_id long, template long, line long"), "line_templates")
    least = F.when(F.col("template").bitwiseAND(F.lit(1)) == 1, min(MIN_LONG_DOCUMENTS, min_documents)).otherwise(min_documents)
    counts = parsed.groupBy("template").agg(
        F.count("*").alias("lines"), F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")
    )
    # Several lines of one document can share a template, so the few that recur are counted by document.
    often = counts.where((F.col("lines") >= least) & (F.col("keeper") < F.col("last"))).select("template", "keeper")
    found = staged(parsed.join(often, "template"), "recurring_templates")
    by_document = found.select("template", "doc_id").distinct().groupBy("template").count()
    boilerplate = by_document.where(F.col("count") >= least).select("template")
    return found.join(boilerplate, "template").where("doc_id <> keeper").select("doc_id", "line").distinct()


def drop_recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with recurring lines taken out of their texts, and ``lines_dropped``.

    Every document stays, if need be with an empty text. Other columns are kept
    as they are. Null texts stay null; rows without an id neither count nor
    lose lines; rows that repeat an id count as one document.
    """
    kept = documents.drop("lines_dropped", "_id", "_drop", "_lines", "_left")
    drops = recurring_lines(kept, min_documents).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("line").alias("_drop"))
    lines = kept.join(drops, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "_lines", F.when(F.col("_drop").isNotNull(), F.split("text", "\n"))
    )
    left = lines.withColumn("_left", F.filter("_lines", lambda line: ~F.array_contains("_drop", F.xxhash64(line))))
    return left.withColumns(
        {
            "text": F.coalesce(F.array_join("_left", "\n"), "text"),
            "lines_dropped": F.coalesce(F.size("_lines") - F.size("_left"), F.lit(0)).cast("long"),
        }
    ).select(*kept.columns, "lines_dropped")


def drop_recurring_lines_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without recurring lines."""
    return drop_recurring_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
