"""Rearranges texts for training a model to fill in a missing middle.

A text is a row of units: a word with the white space before it, or white space
at the end. Two cuts between units part it into prefix, middle and suffix, and
markers put the middle last. Cuts are given in units, but texts are cut at code
points. To translate one into the other, the text is divided into blocks of
fixed length, and a Fenwick tree over the blocks holds how many units start and
how many code points lie in each. Descending the tree by halves finds the block
of a cut; only that block is then searched for the place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from gavel.sources.tables import read_table

BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def unit_starts(text: str, before: str) -> np.ndarray:
    """Where units start in a piece of text that follows the character ``before`` (none at the text's start)."""
    codes = np.frombuffer((before + text).encode("utf-32-le", "surrogatepass"), "<u4")
    white = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    # White space after a word starts a unit, and so does the beginning of the text.
    starts = np.flatnonzero(white[1:] & ~white[:-1])
    return starts if before else np.concatenate([[0], starts + 1]) if text else starts


class BlockTree:
    """A Fenwick tree over a text's blocks with two counts for each: units that start there and code points."""

    def __init__(self, text: str):
        self.text = text
        self.units = [0]
        self.points = [0]
        for at in range(0, len(text), BLOCK):
            block = text[at : at + BLOCK]
            self.units.append(len(unit_starts(block, text[at - 1 : at] if at else "")))
            self.points.append(len(block))
        self.n_units = sum(self.units)
        for node in range(1, len(self.units)):
            parent = node + (node & -node)
            if parent < len(self.units):
                self.units[parent] += self.units[node]
                self.points[parent] += self.points[node]

    def code_points(self, n_units: int) -> int:
        """Length in code points of the text's first ``n_units`` units."""
        if n_units >= self.n_units:
            return len(self.text)
        node, before, offset = 0, 0, 0
        step = 1 << (len(self.units).bit_length() - 1)
        while step:
            ahead = node + step
            if ahead < len(self.units) and before + self.units[ahead] <= n_units:
                node, before, offset = ahead, before + self.units[ahead], offset + self.points[ahead]
            step >>= 1
        block = self.text[offset : offset + BLOCK]
        return offset + int(unit_starts(block, self.text[offset - 1 : offset] if offset else "")[n_units - before])


def _cut(text: str | None, draw_a: int, draw_b: int) -> tuple[int, int, int]:
    tree = BlockTree(text or "")
    first, last = sorted((draw_a % (tree.n_units + 1), draw_b % (tree.n_units + 1)))
    return tree.n_units, tree.code_points(first), tree.code_points(last)


CUTS = StructType().add("n", LongType()).add("prefix_end", LongType()).add("middle_end", LongType())


@F.pandas_udf(CUTS)
def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [_cut(*row) for row in zip(*batch, strict=True)]
        yield pd.DataFrame(found, columns=CUTS.names, dtype="int64")


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32, always the same for a document."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80
) -> DataFrame:
    """Rearranges about ``percent`` of 100 texts and leaves the others as they are.

    New columns: ``n`` (units of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points, null for plain texts) and ``output``. The form
    is ``psm`` (markers, then prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle; ``suffix_first_percent`` of 100 rearranged texts) or ``plain``. Texts
    that are empty, null or hold a marker stay plain; a null text gives an empty
    output. Where to cut and the form follow from the seed and doc_id alone, so
    reruns agree; rows that share an id, or have none, share their draws. Texts
    of any length are cut anywhere. Other columns are kept unless they bear the
    name of a new one.
    """
    new = ["n", "form", "prefix_chars", "middle_chars", "output"]
    inner = ["_text", "_draw", "_at"]
    text = F.col("_text")
    at = F.col("_at")
    draw = [F.col("_draw")[i] for i in range(4)]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draw[2] % 100 >= percent), "plain")
        .when(draw[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cut = F.col("form") != "plain"
    start, end = at["prefix_end"].cast("int"), at["middle_end"].cast("int")
    prefix = F.substring(text, F.lit(1), start)
    middle = F.substring(text, start + 1, end - start)
    suffix = F.substring(text, end + 1, F.length(text))
    p, s, m = F.lit(PREFIX), F.lit(SUFFIX), F.lit(MIDDLE)
    output = (
        F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
        .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle))
        .otherwise(text)
    )
    return (
        documents.drop(*new, *inner)
        .withColumn("_text", F.coalesce("text", F.lit("")))
        .withColumn("_draw", F.array(*_draws(F.col("doc_id"), seed)))
        .withColumn("_at", _cuts("_text", draw[0], draw[1]))
        .withColumn("form", form)
        .withColumn("n", at["n"])
        .withColumn("prefix_chars", F.when(cut, at["prefix_end"]))
        .withColumn("middle_chars", F.when(cut, at["middle_end"] - at["prefix_end"]))
        .withColumn("output", output)
        .drop(*inner)
    )


def original_text(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made the output (empty for a null text)."""
    middle = F.substring_index(output, MIDDLE, -1)
    front = F.substring_index(output, MIDDLE, 1)
    psm = F.concat(F.substring_index(F.substring_index(front, SUFFIX, 1), PREFIX, -1), middle, F.substring_index(front, SUFFIX, -1))
    spm = F.concat(F.substring_index(front, PREFIX, -1), middle, F.substring_index(F.substring_index(front, PREFIX, 1), SUFFIX, -1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document was cut, with digests of its rearranged text and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    rebuilt = original_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"),
    )
