"""Cutting texts for fill-in-the-middle training, against a plain version that matches every unit."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from gavel.llm.fill_in_middle import BLOCK, BlockTree, fill_in_middle, original_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None, "", " ", "\n\n", "word", " word", "word ", "a b", "two  words\tand\r\n more \x0b",
    "no break here", "\U0001f600 astral \U0001d4d0\U0001d4d1 text", "ends in <P> marker", "a<S>b", "<M>",
    "<P and S> near < M >", "x" * (3 * BLOCK), " " * (2 * BLOCK + 1) + "end", ("ab " * BLOCK)[: 2 * BLOCK],
    "one of many words é中 " * 90_000,
]  # the last one has over two million characters
IDS = [*range(len(TEXTS)), None]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    first, last = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:first]), "".join(units[first:last]), "".join(units[last:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("text", TEXTS[1:-1])
def test_every_cut_lies_where_matching_all_units_puts_it(text):
    tree, units = BlockTree(text), UNIT.findall(text)
    assert tree.n_units == len(units)
    length = 0
    for i, unit in enumerate([*units, ""]):
        assert tree.code_points(i) == length
        length += len(unit)


def test_rearranged_texts_equal_the_plain_version_and_can_be_rebuilt(spark):
    # Several ids for each text, so that every form occurs; extra columns bear names that the operator uses.
    rows = [(100 * k + i if i is not None else None, t, 5, "kept") for k in range(12) for i, t in zip(IDS, [*TEXTS, "no id"], strict=True) if k < 2 or len(t or "") < 9000]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n int, _at string")
    made = fill_in_middle(documents).withColumn("rebuilt", original_text(F.col("output"), F.col("form")))
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.rebuilt) for r in made.collect()]
    want = [(i, *expected(i, t), t or "") for i, t, _, _ in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {g[2] for g in got} == {"plain", "psm", "spm"}


def test_no_documents_give_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
