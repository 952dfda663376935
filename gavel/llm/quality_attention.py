"""Scores texts for quality by attention over their passages.

A document is a bag of passages, and only the document is labelled. Every
passage is encoded as a small vector: measures of its form, and its words,
hashed into buckets. A model learns, from the labels, weights for all of these
that give a hidden representation of passages, gated attention weights that say how much each
passage counts, and a classifier over the weighted sum, as in attention-based
multiple-instance learning. Spark encodes and scores all passages; the small
model itself is fitted on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.common import fold, staged
from gavel.sources.tables import read_table

PASSAGE_WORDS = 128
# What a passage's vector holds first, in this order. The share of its words in every bucket follows.
ENCODED = (
    "distinct words", "distinct word pairs", "commonest neighbour pair repeats", "mean word length", "words in capitals",
    "capitalised words", "digits", "symbols", "sentence ends", "commas", "exclamations", "line breaks", "share of a full passage",
)
WORD_BUCKETS = 64
WIDTH = len(ENCODED) + WORD_BUCKETS
SYMBOLS, DIGITS = b"#*$%&|<>_=~^@\\{}[]", b"0123456789"


@lru_cache(1 << 16)
def _bucket(word: str) -> int:
    """The word's bucket, whatever its capitals and the punctuation around it."""
    return crc32(word.lower().strip(".,;:!?\"'()").encode("utf-8", "replace")) % WORD_BUCKETS


def _encode(words: list[str]) -> list[float]:
    n = len(words)
    joined = " ".join(words)
    raw = joined.encode("utf-8", "replace")
    pairs = list(zip(words, words[1:], strict=False))
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return [
        len(set(words)) / n,
        len(set(pairs)) / max(len(pairs), 1),
        sum(a == b for a, b in pairs) / n,
        min((len(joined) + 1) / n - 1, 40.0) / 10,
        sum(map(str.isupper, words)) / n,
        sum(map(str.istitle, words)) / n,
        min(without(DIGITS) / n, 4.0),
        min(without(SYMBOLS) / n, 4.0),
        joined.count(".") / n,
        joined.count(",") / n,
        min(joined.count("!") / n, 4.0),
        0.0,
        n / PASSAGE_WORDS,
        *(np.bincount(list(map(_bucket, words)), minlength=WORD_BUCKETS) / n),
    ]


def encode_text(text: str | None) -> np.ndarray:
    """One row per passage of 128 words; a text without words is one passage of zeros."""
    words = (text or "").split()
    passages = [_encode(words[i : i + PASSAGE_WORDS]) for i in range(0, len(words), PASSAGE_WORDS)]
    if not passages:
        return np.zeros((1, WIDTH), np.float32)
    bag = np.array(passages, np.float32)
    bag[:, ENCODED.index("line breaks")] = min(text.count("\n") / len(words), 4.0)
    return bag


def _encode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"].array, "bag": [encode_text(t).ravel() for t in batch["text"]]})


def encode(documents: DataFrame) -> DataFrame:
    """doc_id and ``bag``, the vectors of all passages one after another."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(_encode_batches, "doc_id long, bag array<float>")


class AttentionModel:
    """h = tanh(x W); weight = softmax over passages of (tanh(h V) * sigmoid(h U)) w; score = sigmoid(sum(weight h) c)."""

    def __init__(self, hidden: int = 16, gate: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)
        shape = {"W": (WIDTH + 1, hidden), "V": (hidden, gate), "U": (hidden, gate), "w": (gate, 1), "c": (hidden + 1, 1)}
        self.p = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shape.items()}
        self.mean, self.spread = np.zeros(WIDTH), np.ones(WIDTH)

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """x: passages of all documents in turn; starts: the first passage of each document."""
        p, sizes = self.p, np.diff(np.append(starts, len(x)))
        x1 = np.hstack([(x - self.mean) / self.spread, np.ones((len(x), 1))])
        h = np.tanh(x1 @ p["W"])
        t, s = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = ((t * s) @ p["w"])[:, 0]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.hstack([np.add.reduceat(a[:, None] * h, starts), np.ones((len(starts), 1))])
        y = 1 / (1 + np.exp(-np.clip((z @ p["c"])[:, 0], -30, 30)))
        return {"x1": x1, "h": h, "t": t, "s": s, "a": a, "z": z, "y": y, "sizes": sizes}

    def score(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._forward(x, starts)["y"]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 60, rate: float = 0.01, batch: int = 64) -> None:
        """Adam on the log loss, over shuffled batches of documents."""
        everything = np.vstack(bags)
        self.mean, self.spread = everything.mean(0), everything.std(0) + 1e-3
        # Words are many, so each starts with less weight than a measure of form.
        self.spread[len(ENCODED) :] *= np.sqrt(WORD_BUCKETS / len(ENCODED)) * 2
        draw, step = np.random.default_rng(3), 0
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = {k: np.zeros_like(x) for k, x in self.p.items()}
        for _ in range(epochs):
            order = draw.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                sizes = np.array([len(bags[i]) for i in chosen])
                grads = self._gradients(np.vstack([bags[i] for i in chosen]), np.cumsum(sizes) - sizes, labels[chosen])
                step += 1
                for k, g in grads.items():
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v[k] = 0.999 * v[k] + 0.001 * g * g
                    self.p[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(x, starts)
        dy = ((f["y"] - labels) / len(labels))[:, None]
        dz = np.repeat(dy @ p["c"][:-1].T, f["sizes"], axis=0)
        da = (dz * f["h"]).sum(1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), f["sizes"]))
        gate = de[:, None] @ p["w"].T
        dt, ds = gate * f["s"] * (1 - f["t"] ** 2), gate * f["t"] * f["s"] * (1 - f["s"])
        dh = (dz * f["a"][:, None] + dt @ p["V"].T + ds @ p["U"].T) * (1 - f["h"] ** 2)
        grads = {"c": f["z"].T @ dy, "w": (f["t"] * f["s"]).T @ de[:, None], "V": f["h"].T @ dt, "U": f["h"].T @ ds}
        grads["W"] = f["x1"].T @ dh
        return {k: g + 1e-4 * p[k] for k, g in grads.items()}


def fit(encoded: DataFrame, labels: DataFrame, max_documents: int = 6000) -> AttentionModel | float:
    """Fits the model on at most about ``max_documents`` labelled documents, chosen by hash of the id.

    ``labels`` holds doc_id and label. With fewer than two classes there is
    nothing to learn, and the result is the share of positive labels instead.
    """
    marks = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, max_documents / max(marks.count(), 1))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = encoded.join(chosen, "doc_id").orderBy("doc_id").limit(2 * max_documents).toPandas()
    marked = sample["label"].to_numpy(float)
    if len(set(marked)) < 2:
        return float(marked.mean()) if len(marked) else 0.5
    model = AttentionModel()
    model.fit([np.asarray(b, float).reshape(-1, WIDTH) for b in sample["bag"]], marked)
    return model


def score(encoded: DataFrame, model: AttentionModel | float) -> DataFrame:
    """doc_id and score of every encoded document."""
    if isinstance(model, float):
        return encoded.select("doc_id", F.lit(model).alias("score"))

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                sizes = batch["bag"].map(len).to_numpy() // WIDTH
                x = np.concatenate(batch["bag"].to_list()).astype(float).reshape(-1, WIDTH)
                yield pd.DataFrame({"doc_id": batch["doc_id"].array, "score": model.score(x, np.cumsum(sizes) - sizes)})

    return encoded.mapInPandas(score_batches, "doc_id long, score double")


def score_documents(documents: DataFrame, labels: DataFrame, training_folds: Iterable[int] = (1, 2, 3, 4)) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better text) of every document.

    ``documents`` needs doc_id and text, ``labels`` doc_id and quality. Labels
    outside the training folds (of five, by id) are never read. Null and empty
    texts are scored as one passage of zeros; repeated rows are each scored, and
    other columns play no part.
    """
    encoded = staged(encode(documents), "quality")
    training = labels.where(fold(F.col("doc_id"), 5).isin(*training_folds))
    return score(encoded, fit(encoded, training.select("doc_id", F.col("quality").alias("label"))))


def score_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, learned from four of five folds of the labels."""
    scored = score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
