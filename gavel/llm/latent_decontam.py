"""Finds documents that hold benchmark items, by latent semantic retrieval.

Words are hashed to features weighted by inverse document frequency, which is
counted over the whole corpus. A randomised singular value decomposition, whose
products Spark sums over all passages, together with the benchmark's own items
gives a small latent space in which words that occur together lie close. Every
passage of every document is then compared with every item by cosine. Items
whose words are frequent, be it because the item itself was copied often, weigh
little or nothing there, so passages that hold enough of an item's rarest words
are candidates too. For each
candidate two checks follow: the longest common subsequence of words must cover
most of the item, and so must the item's rarest words, which stand for its
answer. Both allow words to be put in, left out or changed in between.

The words of all texts are hashed once and written out; each step reads them from there.

The benchmark is a given set of queries. It is sent to the tasks in blocks of a
fixed greatest size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.common import staged
from gavel.sources.tables import read_table

FEATURES = 1 << 15
RANK = 64
# Passages are three runs of 16 words; the next passage begins one run later.
RUN_WORDS = 16
PASSAGE_RUNS = 3
COSINE = 0.5
COMMON_SUBSEQUENCE = 0.75
ANSWER_SHARE = 0.25
ANSWER_FOUND = 0.7
ITEM_BLOCK = 5000
PIECE_BYTES, PIECE_WORDS = 1 << 21, 1 << 18
# Occurrences of a feature that are added up as whole rows, and rows at a time, so that they stay in the processor's cache.
TOGETHER, ROWS_AT_ONCE = 16, 1024

# Rows in which the parts of a product are summed: few, so that one task can add up those of very many others.
PRODUCT_ROWS = 64
# An item of so many words must stand word for word in a text, and one of fewer must be the whole text.
EXACT_WORDS, TELLING_WORDS = 12, 5
# Chinese and Japanese write no blanks, so each of their characters counts as a word.
UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

# Lower-case letters, digits and the bytes of other characters stand for themselves; the rest parts words.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in turn, and where each text's words begin (one entry more at the end)."""
    texts = [t if t.isascii() else UNSPACED.sub(r" \g<0> ", t) for t in texts]
    words = [t.lower().encode("utf-8", "surrogatepass").translate(_WORDS).split() for t in texts]
    bounds = np.cumsum([0, *map(len, words)])
    return np.fromiter(map(crc32, chain.from_iterable(words)), np.uint64, bounds[-1]), bounds


def _features(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)


def _pieces(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The batch's ids and texts in pieces of about 2 MB; very long texts are cut into overlapping parts."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
        text = text or ""
        step = PIECE_BYTES // 2
        for at in range(0, max(len(text), 1), step):
            ids.append(doc_id)
            texts.append(text[at : at + step + 4000])
            size += len(texts[-1])
            if size >= PIECE_BYTES:
                yield np.array(ids), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids), texts


def _hashed(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The batch's ids, hashed words and bounds in pieces, from its texts or from a table of ``hashed_documents``."""
    if "words" not in batch:
        for ids, texts in _pieces(batch):
            yield ids, *hashed_words(texts)
        return
    ids, words = batch["doc_id"].to_numpy(), batch["words"].to_list()
    ends = np.cumsum([len(w) // 4 for w in words], dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // PIECE_WORDS, prepend=0))
    for a, b in pairwise(np.unique([0, *cuts, len(words)])):
        hashes = np.frombuffer(b"".join(words[a:b]), "<u4").astype(np.uint64)
        yield ids[a:b], hashes, np.append(0, ends[a:b] - (ends[a - 1] if a else 0))


def hashed_documents(documents: DataFrame) -> DataFrame:
    """doc_id and ``words``, the hashes of all words in turn, 4 bytes each; very long texts have several rows."""

    def hash_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, hashes, bounds in _hashed(batch):
                words = hashes.astype("<u4")
                yield pd.DataFrame({"doc_id": ids, "words": [words[a:b].tobytes() for a, b in pairwise(bounds)]})

    return documents.select("doc_id", "text").mapInPandas(hash_texts, "doc_id long, words binary")


def run_frequencies(documents: DataFrame) -> tuple[np.ndarray, int, int]:
    """Runs of words per feature over all documents or their hashed words, the number of runs, and that of rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, runs, size = np.zeros(FEATURES + 1, np.int64), 0, 0
        for batch in batches:
            size += len(batch)
            for _, hashes, bounds in _hashed(batch):
                table = np.sort(_runs(_features(hashes), bounds)[0], axis=1)
                seen += np.bincount(table[np.diff(table, axis=1, prepend=-1) != 0], minlength=FEATURES + 1)
                runs += len(table)
        found = np.flatnonzero(seen[:FEATURES])
        yield pd.DataFrame({"feature": np.append(found, [-1, -2]), "runs": np.append(seen[found], [runs, size])})

    content = "words" if "words" in documents.columns else "text"
    rows = documents.select("doc_id", content).mapInPandas(count, "feature long, runs long")
    found = rows.groupBy("feature").agg(F.sum("runs").alias("runs")).toPandas().set_index("feature")["runs"]
    return found.reindex(range(FEATURES), fill_value=0).to_numpy(), int(found.get(-1, 0)), int(found.get(-2, 0))


def _runs(features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The features of every run of words, one run a row, filled up with FEATURES.

    Also gives each run's first word and text, and the run of every word.
    """
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
    starts = np.flatnonzero(place % RUN_WORDS == 0)
    run_of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(features))))
    table = np.full((len(starts), RUN_WORDS), FEATURES)
    table[run_of, place % RUN_WORDS] = features
    return table, starts, np.searchsorted(bounds, starts, "right") - 1, run_of


def _once(table: np.ndarray) -> np.ndarray:
    """The runs with each feature once, so that a word said over and over does not outweigh all others."""
    table = np.sort(table, axis=1)
    table[:, 1:][table[:, 1:] == table[:, :-1]] = FEATURES
    return table


def _run_sums(vectors: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sums of the vectors of each run's features; ``vectors`` ends with a row of zeros for the filling."""
    total = vectors[table[:, 0]]
    for column in table.T[1:]:
        total += vectors[column]
    return total


def _with_zeros(vectors: np.ndarray) -> np.ndarray:
    return np.vstack([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])


def _passage_sums(values: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Sums of each run and those that follow it in the same text."""
    total = values.copy()
    for k in range(1, PASSAGE_RUNS):
        total[:-k] += values[k:] * (text_of[k:] == text_of[:-k])[:, None]
    return total


def _weighted(idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What each feature adds to a run's product with the basis and, in the last column, to its squared length."""
    return _with_zeros(np.hstack([basis * idf[:, None], idf[:, None] ** 2]).astype(np.float32))


def _products(hashes: np.ndarray, bounds: np.ndarray, weighted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' runs of words, their TF-IDF rows times the basis, and the rows' lengths."""
    table = _once(_runs(_features(hashes), bounds)[0])
    sums = _run_sums(weighted, table)
    return table, sums[:, :-1], np.sqrt(sums[:, -1:] + 1e-6)


def _gram_product(hashes: np.ndarray, bounds: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """A'(A basis) for the unit-length TF-IDF rows A of the texts' runs; its own rows are still to be weighted."""
    table, inner, lengths = _products(hashes, bounds, weighted)
    telling = (weighted[:, -1] > 0)[table]
    return _feature_sums(inner / lengths**2, table[telling], np.repeat(np.arange(len(table)), telling.sum(1)))


def _feature_sums(rows: np.ndarray, features: np.ndarray, row_of: np.ndarray) -> np.ndarray:
    """For each feature the sum of the rows it occurs in.

    Up to ``TOGETHER`` occurrences are added up as whole rows first, which
    leaves few numbers to be added column by column.
    """
    order = np.argsort(features.astype(np.uint16), kind="stable")
    features, row_of = features[order], row_of[order]
    first = np.flatnonzero(np.diff(features, prepend=-1))
    place = np.arange(len(features)) - np.repeat(first, np.diff(np.append(first, len(features))))
    starts = np.flatnonzero(place % TOGETHER == 0)
    sizes = np.diff(np.append(starts, len(features)))
    longest_first = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[longest_first], sizes[longest_first]
    sums = np.empty((len(starts), rows.shape[1]), rows.dtype)
    for at in range(0, len(starts), ROWS_AT_ONCE):
        part, own, size = (values[at : at + ROWS_AT_ONCE] for values in (sums, starts, sizes))
        part[:] = rows[row_of[own]]
        for k in range(1, size[0]):
            longer = np.count_nonzero(size > k)
            part[:longer] += rows[row_of[own[:longer] + k]]
    total, features = np.empty((FEATURES, rows.shape[1]), order="F"), features[starts]
    for k, column in enumerate(np.ascontiguousarray(sums.T)):
        total[:, k] = np.bincount(features, column, FEATURES)
    return total


def passage_product(rows: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'(A basis) for the passages A of all rows, each passage one run of words here.

    Every task sums its own product, Spark adds up those of all tasks, and the
    total, whose size is fixed, reaches the driver in slices.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_weighted(idf, basis))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, order="F")
        for batch in batches:
            for _, hashes, bounds in _hashed(batch):
                total += _gram_product(hashes, bounds, shared.value)
        total = total.astype(np.float32)
        starts = [at for at in range(0, len(total), PRODUCT_ROWS) if total[at : at + PRODUCT_ROWS].any()]
        yield pd.DataFrame({"start": starts, "total": [total[at : at + PRODUCT_ROWS].tobytes() for at in starts]})

    def add(slices: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PRODUCT_ROWS * shape[1])
        for part in slices["total"]:
            total += np.frombuffer(part, np.float32)
        return pd.DataFrame({"start": slices["start"].iloc[:1], "total": [total.astype(np.float32).tobytes()]})

    shape, schema = basis.shape, "start int, total binary"
    product = np.zeros(shape, np.float32)
    for row in rows.mapInPandas(multiply, schema).groupBy("start").applyInPandas(add, schema).toLocalIterator():
        product[row["start"] : row["start"] + PRODUCT_ROWS] = np.frombuffer(row["total"], np.float32).reshape(-1, shape[1])
    shared.destroy()
    return product * idf[:, None]


def passage_spread(rows: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """(A basis)'(A basis) for the passages A of all rows: how far they spread in each direction of the basis."""
    shared = rows.sparkSession.sparkContext.broadcast(_weighted(idf, basis))

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, hashes, bounds in _hashed(batch):
                _, inner, lengths = _products(hashes, bounds, shared.value)
                inner /= lengths
                total += inner.T @ inner
        yield pd.DataFrame({"place": range(size * size), "total": total.ravel()})

    size = basis.shape[1]
    sums = rows.mapInPandas(multiply, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    shared.destroy()
    return sums.set_index("place")["total"].reindex(range(size * size), fill_value=0.0).to_numpy().reshape(size, size)


def latent_space(rows: DataFrame, product: np.ndarray, start: np.ndarray, items: list[str], idf: np.ndarray) -> np.ndarray:
    """Features by latent dimensions, from the randomised decomposition of all passages and the items.

    ``product`` is A'A times the random basis ``start`` for the passages A. The
    items weigh as much in it as the passages, so that the space tells items
    apart. A second product gives the spread of the passages in that space;
    scaling it to be the same in every direction takes out what all texts of a
    language have in common.
    """
    own = _gram_product(*hashed_words(items), _weighted(idf, start)) * idf[:, None]
    basis = np.linalg.qr(product + own * (np.linalg.norm(product) / max(np.linalg.norm(own), 1e-9) or 1.0))[0].astype(np.float32)
    size, directions = np.linalg.eigh(passage_spread(rows, idf, basis))
    even = directions / np.sqrt(size.clip(0) + 1e-3 * max(size.max(), 1e-9))
    return (basis @ even.astype(np.float32)) * idf[:, None]


def common_subsequence(places: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``places`` has a bit for each place of a word in the item."""
    full = (1 << size) - 1
    open_ = full
    for word in words:
        if hit := places.get(word, 0) & open_:
            open_ = ((open_ + hit) | (open_ - hit)) & full
    return size - open_.bit_count()


@dataclass
class Items:
    """A block of benchmark items, prepared for retrieval and for the checks."""

    ids: list[int]
    words: list[np.ndarray]
    vectors: np.ndarray
    places: list[dict[int, int]]
    sizes: list[int]
    answers: list[set[int]]
    # The answers' words in order, the item of each, and the features that any of them has.
    answer_words: np.ndarray
    answer_items: np.ndarray
    answer_features: np.ndarray

    @classmethod
    def prepare(cls, ids: list[int], texts: list[str], idf: np.ndarray, space: np.ndarray) -> Items:
        hashes, bounds = hashed_words(texts)
        vectors, places, answers = [], [], []
        filled = _with_zeros(space)
        for a, b in zip(bounds, bounds[1:], strict=False):
            words = hashes[a:b]
            runs = _runs(_features(words), np.array([0, len(words)]))[0]
            vector = _run_sums(filled, _once(runs)).sum(0)
            vectors.append(vector / max(np.linalg.norm(vector), 1e-9))
            at: dict[int, int] = {}
            for i, w in enumerate(words.tolist()):
                at[w] = at.get(w, 0) | 1 << i
            places.append(at)
            distinct = np.unique(words)
            rarest = np.argsort(-idf[_features(distinct)], kind="stable")[: max(1, int(len(distinct) * ANSWER_SHARE))]
            answers.append(set(distinct[rarest].tolist()))
        answer_words = np.array([w for answer in answers for w in answer], np.uint64)
        answer_items = np.repeat(np.arange(len(answers)), [len(answer) for answer in answers])
        order = np.argsort(answer_words, kind="stable")
        answer_features = np.zeros(FEATURES, bool)
        answer_features[_features(answer_words)] = True
        sizes = np.diff(bounds).tolist()
        words = [hashes[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        return cls(ids, words, np.array(vectors, np.float32), places, sizes, answers, answer_words[order], answer_items[order], answer_features)

    def answered(self, hashes: np.ndarray, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the texts from which on enough words of an item's answer follow closely, and the items."""
        at = np.flatnonzero(self.answer_features[features])
        first = np.searchsorted(self.answer_words, hashes[at], "left")
        count = np.searchsorted(self.answer_words, hashes[at], "right") - first
        place = np.repeat(at, count)
        item = self.answer_items[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(place))]
        order = np.argsort(item, kind="stable")
        place, item = place[order], item[order]
        needed = np.ceil(ANSWER_FOUND * np.array([len(answer) for answer in self.answers])).astype(np.int64)
        last = np.arange(len(item)) + needed[item] - 1
        inside = last < len(item)
        place, item, last_place, last_item = place[inside], item[inside], place[last[inside]], item[last[inside]]
        text_end = bounds[np.searchsorted(bounds, place, "right")]
        reach = 2 * np.array(self.sizes)[item] + RUN_WORDS * PASSAGE_RUNS
        close = (last_item == item) & (last_place < text_end) & (last_place - place < reach)
        return place[close], item[close]

    def check(self, item: int, words: np.ndarray, at: int) -> float:
        """The share of the item found, in order, around the passage at ``at``; 0 if its answer is missing.

        Few words in order are found in many texts, so short items must be there word for word.
        """
        size = self.sizes[item]
        if size < TELLING_WORDS:
            return float(np.array_equal(words, self.words[item]))
        if size < EXACT_WORDS:
            near = words[max(0, at - size) : at + RUN_WORDS * PASSAGE_RUNS + size]
            windows = np.lib.stride_tricks.sliding_window_view(near, size) if len(near) >= size else near[:0, None]
            return float((windows == self.words[item]).all(1).any())
        around = words[max(0, at - size) : at + RUN_WORDS * PASSAGE_RUNS + size].tolist()
        answer = self.answers[item]
        if len(answer.intersection(around)) < ANSWER_FOUND * len(answer):
            return 0.0
        return common_subsequence(self.places[item], size, around) / size


def _search(batch: pd.DataFrame, space: np.ndarray, items: Items, cosine: float) -> Iterator[tuple[int, int, float, float]]:
    for ids, hashes, bounds in _hashed(batch):
        if not len(hashes):
            continue
        features = _features(hashes)
        table, starts, text_of, run_of = _runs(features, bounds)
        passages = _passage_sums(_run_sums(space, _once(table)), text_of)
        passages /= np.linalg.norm(passages, axis=1, keepdims=True) + 1e-9
        place, answered = items.answered(hashes, features, bounds)
        candidates = [run_of[place] * len(items.ids) + answered]
        for at in range(0, len(passages), 4096):
            run, item = np.nonzero(passages[at : at + 4096] @ items.vectors.T >= cosine)
            candidates.append((at + run) * len(items.ids) + item)
        for run, item in zip(*np.divmod(np.unique(np.concatenate(candidates)), len(items.ids)), strict=True):
            text = text_of[run]
            words = hashes[bounds[text] : bounds[text + 1]]
            share = items.check(item, words, starts[run] - bounds[text])
            if share >= COMMON_SUBSEQUENCE:
                yield ids[text], items.ids[item], float(passages[run] @ items.vectors[item]), share


def find_leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = COSINE) -> DataFrame:
    """doc_id, item_id, ``cosine`` and ``share_found`` of every benchmark item found in a document.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text. Null
    and empty texts match nothing, nor do rows without an id. Repeated rows
    give one result. Items of fewer than ``EXACT_WORDS`` words are found only
    word for word, those of fewer than ``TELLING_WORDS`` only as whole texts. The latent space is fitted on every passage
    of all documents, and the search covers every passage too.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    queries = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL")
    queries = staged(queries.where(r"text RLIKE '(?U)\\w'").distinct().withColumn("block", F.lit(0)), "benchmark")
    blocks = max(1, -(-queries.count() // ITEM_BLOCK))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))

    rows = staged(hashed_documents(rows), "hashed_words")
    seen, total, _ = run_frequencies(rows)
    idf = np.log((total + 1) / (seen + 0.5)).clip(0).astype(np.float32)
    idf[seen > 0.2 * total] = 0
    start = np.random.default_rng(2).normal(size=(FEATURES, RANK)).astype(np.float32)
    product = passage_product(rows, idf, start)

    found = spark.createDataFrame([], "doc_id long, item_id long, cosine double, share_found double")
    for block in range(blocks):
        own = queries.where(F.col("block") == block).orderBy("item_id", "text").toPandas()
        if not len(own):
            continue
        space = latent_space(rows, product, start, own["text"].to_list(), idf)
        items = Items.prepare(own["item_id"].to_list(), own["text"].to_list(), idf, space)
        shared = spark.sparkContext.broadcast((_with_zeros(space), items))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = list(_search(batch, *shared.value, cosine))
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "cosine", "share_found"])

        found = found.union(rows.mapInPandas(search, found.schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("share_found").alias("share_found"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without an id stay."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def find_leaks_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
