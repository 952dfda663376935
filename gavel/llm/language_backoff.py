"""Tells a text's language word by word, backing off to character n-grams for unseen words.

A known word adds its log frequency in every language. An unseen word is cut
into character n-grams, the longest first; the first length at which any n-gram
is known decides. Word and n-gram counts are gathered by Spark from a bounded
number of labelled documents per language, and only the commonest entries of
each language are kept, so the model has a fixed greatest size.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from gavel.llm.common import fold, staged
from gavel.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 4
UNDETERMINED = "und"
# Unseen words whose gains a task remembers, and words of a text that are summed at a time.
REMEMBERED = 1 << 17
CHUNK = 1 << 16


def ngrams(word: str, n: int) -> list[str]:
    """The n-grams of the word between two blanks, which mark its ends."""
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words (order 0) and of n-grams (order n) per language."""
    for batch in batches:
        rows = []
        for lang, texts in batch.groupby("lang")["text"]:
            words = Counter(w for text in texts for w in LETTERS.findall(text.lower()))
            rows += [(lang, 0, w, c) for w, c in words.items()]
            for n in range(1, LONGEST + 1):
                grams: Counter[str] = Counter()
                for w, c in words.items():
                    for g in ngrams(w, n):
                        grams[g] += c
                rows += [(lang, n, g, c) for g, c in grams.items()]
        yield pd.DataFrame(rows, columns=["lang", "n", "gram", "seen"])


class BackoffModel:
    """Per entry, the log frequency above the floor for every language that knows it."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        at = {lang: i for i, lang in enumerate(self.languages)}
        totals = counts.drop_duplicates(["lang", "n"]).set_index(["lang", "n"])["total"]
        largest = totals.groupby("n").max()
        self.known: list[dict[str, list[tuple[int, float]]]] = [defaultdict(list) for _ in range(LONGEST + 1)]
        for lang, n, gram, seen in counts[["lang", "n", "gram", "seen"]].itertuples(index=False):
            # An entry that a language lacks counts as seen half a time.
            self.known[n][gram].append((at[lang], math.log(seen / totals[lang, n]) - math.log(0.5 / largest[n])))
        self.known = [dict(x) for x in self.known]

    def lookup(self, word: str) -> list[tuple[int, float]]:
        """What the word adds to each language's score."""
        if found := self.known[0].get(word):
            return found
        for n in range(LONGEST, 0, -1):
            grams = ngrams(word, n)
            hits = [self.known[n][g] for g in grams if g in self.known[n]]
            if hits:
                sums: dict[int, float] = defaultdict(float)
                for hit in hits:
                    for lang, gain in hit:
                        sums[lang] += gain / len(grams)
                return list(sums.items())
        return []

    def predict(self, text: str | None, gains: Gains) -> tuple[str, float]:
        words = LETTERS.findall((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        scores = np.zeros(len(self.languages))
        for at in range(0, len(words), CHUNK):
            scores += gains.of(words[at : at + CHUNK])
        # The share of the best language, from mean gains per word sharpened by the square root of the length.
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp((scores - scores[best]) / math.sqrt(len(words))).sum())


class Gains(dict):
    """The known words and the unseen ones met lately, each with its row in a table of what it adds to every language."""

    def __init__(self, model: BackoffModel):
        super().__init__()
        self.model = model
        known = model.known[0]
        self.table = np.zeros((len(known) + REMEMBERED + CHUNK, len(model.languages)), np.float32)
        self.known = dict(zip(known, range(len(known)), strict=True))
        self.update(self.known)
        at = [(row, lang, gain) for row, found in enumerate(known.values()) for lang, gain in found]
        if at:
            rows, languages, gains = zip(*at, strict=True)
            self.table[rows, languages] = gains

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.table[row] = 0
        for lang, gain in self.model.lookup(word):
            self.table[row, lang] = gain
        return row

    def of(self, words: list[str]) -> np.ndarray:
        """The sum over at most ``CHUNK`` words."""
        if len(self) > len(self.known) + REMEMBERED:
            self.clear()
            self.update(self.known)
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.table[rows].sum(0, dtype=np.float64)


def fit(labelled: DataFrame, max_documents: int = 4000, max_entries: int = 20000) -> BackoffModel:
    """Counts words and n-grams of labelled texts (lang, doc_id, text).

    At most about ``max_documents`` per language are read, chosen by hash of
    the id, and ``max_entries`` of each language and length are kept, so that
    the model fits any task.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    # One number per language. As constants they filter the texts where they are read, so only the sample moves.
    shares = {r["lang"]: (max_documents << 20) // r["count"] for r in rows.groupBy("lang").count().collect()}
    below = F.create_map(*[F.lit(x) for share in shares.items() for x in share]) if shares else None
    sample = rows.where(place < below[F.col("lang")] if shares else F.lit(False)).select("lang", "text")
    counts = sample.mapInPandas(_count_batches, "lang string, n int, gram string, seen long")
    counts = counts.groupBy("lang", "n", "gram").agg(F.sum("seen").alias("seen"))
    common = W.partitionBy("lang", "n").orderBy(F.desc("seen"), "gram")
    counts = staged(counts, "language")
    totals = counts.groupBy("lang", "n").agg(F.sum("seen").alias("total"))
    kept = counts.withColumn("place", F.row_number().over(common)).where(F.col("place") <= max_entries).drop("place")
    return BackoffModel(kept.join(totals, ["lang", "n"]).toPandas())


def identify(documents: DataFrame, model: BackoffModel) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (0 to 1) of every document.

    Texts that are null or hold no letter are ``und`` with score 0. Repeated
    rows are each judged; columns other than doc_id and text play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        judge = shared.value
        gains = Gains(judge)
        for batch in batches:
            found = pd.DataFrame([judge.predict(t, gains) for t in batch["text"]], columns=["lang_pred", "score"])
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(predict_batches, "doc_id long, lang_pred string, score double")


def identify_documents(documents: DataFrame, training_folds: Iterable[int] = (1, 2, 3, 4)) -> DataFrame:
    """Learns from the documents' own ``lang`` in the training folds (of five, by id), then judges all of them."""
    training = documents.where(fold(F.col("doc_id"), 5).isin(*training_folds)).select("doc_id", "lang", "text")
    return identify(documents, fit(training))


def identify_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from four of five folds."""
    found = identify_documents(read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text"))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
