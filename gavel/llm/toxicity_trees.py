"""Scores texts for toxicity with gradient-boosted trees over a few dense measurements.

The lexicon is a list of common insults and threats plus word stems that the
labelled documents show to be far commoner in toxic texts, which covers other
languages and inflected forms. One pass over the texts measures how dense the
lexicon's words are, how close they stand to a second-person pronoun, how much
is in capitals or punctuation and how many words are obfuscated. Trees learn
from labelled documents; an isotonic fit on labelled documents that the trees
have not seen turns their output into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.common import fold, staged
from gavel.sources.tables import read_table

# Common insults, and words of threat, in English, German, French and Spanish.
INSULTS = frozenset("""
    airhead arrogant ass asshole bastard bitch blockhead bonehead bozo braindead buffoon bully clown clueless coward
    crap creep cretin crook degenerate delusional despicable dimwit dirtbag disgrace disgusting dolt dope dork dumb
    dumbass dunce failure fool foolish fraud freak garbage goon gross halfwit hypocrite idiot idiotic ignorant imbecile
    incompetent jackass jerk lame liar loathsome loser lowlife lunatic maggot miserable moron moronic nitwit nobody
    numbskull obnoxious parasite pathetic pig prick psycho repulsive ridiculous rotten scum scumbag shit shitty sicko
    simpleton slimeball snake stupid sucker swine thug tool traitor trash troll twit ugly useless vermin vile weakling
    weasel weirdo worthless wretch
    arschloch blödmann dummkopf idioten scheiße trottel vollidiot versager
    abruti connard crétin débile imbécile salaud
    cabrón estúpido gilipollas idiota imbécil inútil
""".split())
THREATS = frozenset("kill murder shoot stab strangle hurt beat destroy hang burn choke slap punch töten tuer matar".split())
SECOND_PERSON = frozenset("you your yours yourself youre ur u du dich dir dein deine ihr euch tu toi vous votre vos tú ti usted".split())
# Characters that stand in for letters in disguised words.
STAND_INS = str.maketrans("013457@$!|", "oieastasii")

LETTERS = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"(?<!\w)[^\W\d_]+(?:[0134578@$!|*.-]{1,2}[^\W\d_]+)+(?!\w)")
NEAR = 5
STEM_LENGTHS = range(4, 10)
FEATURES = [
    "stem_density", "stems", "distinct_stems", "insult_density", "insults", "distinct_insults", "threat_density", "second_person_density", "near_second_person",
    "capitals", "exclamations", "punctuation", "disguised", "disguised_insults",
]


class StemMatches(dict):
    """Remembers for each word met whether it begins with a learned stem."""

    def __init__(self, stems: frozenset[str], most: int = 1 << 18):
        super().__init__()
        self.stems, self.most = stems, most

    def __missing__(self, word: str) -> bool:
        found = any(word[:n] in self.stems for n in STEM_LENGTHS)
        if len(self) < self.most:
            self[word] = found
        return found


def measure(text: str | None, matches: StemMatches) -> tuple[float, ...]:
    """The measurements of one text, in the order of ``FEATURES``; all 0 for null or empty texts."""
    text = text or ""
    lower = text.lower()
    words = LETTERS.findall(lower)
    n = max(len(words), 1)
    known = set(words)
    second = threats = near = insults = 0
    rude = known & INSULTS
    if known & THREATS:
        threats = sum(w in THREATS for w in words)
    if known & SECOND_PERSON:
        second = sum(w in SECOND_PERSON for w in words)
    if rude:
        at = [i for i, w in enumerate(words) if w in rude]
        insults = len(at)
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in at) if second else 0
    disguised = DISGUISED.findall(lower)
    unmasked = sum(re.sub(r"[*.-]", "", w.translate(STAND_INS)) in INSULTS for w in disguised)
    stems = sum(map(matches.__getitem__, words))
    distinct_stems = sum(map(matches.__getitem__, known)) if stems else 0
    size = max(len(text), 1)
    exclamations = text.count("!")
    return (
        stems / n, math.log1p(stems), float(distinct_stems), insults / n, math.log1p(insults), float(len(rude)), threats / n, second / n, near / max(insults, 1),
        sum(map(str.isupper, text.split())) / n, exclamations / size,
        (exclamations + text.count("?") + text.count("*") + text.count("#")) / size, len(disguised) / n, float(unmasked),
    )


def word_starts(text: str | None) -> list[str]:
    """What a text's words begin with, up to the longest stem: each once, in order, and none that begins another."""
    starts = sorted({w[: STEM_LENGTHS[-1]] for w in LETTERS.findall((text or "").lower()) if len(w) >= STEM_LENGTHS[0]})
    return [start for start, after in pairwise([*starts, ""]) if not after.startswith(start)]


def _slot(slots: int) -> Column:
    """The document's place, from 1, among so many."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(slots)) + 1


def labelled_starts(documents: DataFrame, marks: DataFrame) -> DataFrame:
    """The word starts and the ``label`` of every document in ``marks``, which holds doc_id and label once per id.

    The texts stay where they are. Only word starts move to the labels, and
    only those of documents whose place in a bitmap of at most 8 MB is taken by
    a labelled one. Others that share such a place go in the join.
    """
    slots = min(max(1 << (16 * marks.count()).bit_length(), 1 << 15), 1 << 26)
    place = _slot(slots)
    bitmaps = marks.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    taken = np.zeros((slots >> 15, 1 << 12), "uint8")
    for row in bitmaps.collect():
        taken[row["bucket"] - 1] = np.frombuffer(row["bits"], "uint8")
    taken = taken.ravel()

    def find_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["slot"].to_numpy() - 1
            found = batch[(taken[at >> 3] >> (at & 7) & 1).astype(bool)]
            yield pd.DataFrame({"doc_id": found["doc_id"], "starts": [" ".join(word_starts(text)) for text in found["text"]]})

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text", place.alias("slot"))
    return rows.mapInPandas(find_starts, "doc_id long, starts string").join(marks, "doc_id").select("starts", "label")


def _count_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per word start, toxic and other, apart by how many letters it shares with the start before it.

    A document adds to the stems longer than that, since the start before has
    added to the shorter ones. The empty start counts all documents.
    """
    for batch in batches:
        counts: dict[int, Counter[tuple[str, int]]] = {0: Counter(), 1: Counter()}
        for starts, label in zip(batch["starts"], batch["label"], strict=True):
            found, before = [("", -1)], ""
            for start in starts.split():
                shared = STEM_LENGTHS[0] - 1
                while start[: shared + 1] == before[: shared + 1]:
                    shared += 1
                found.append((start, shared))
                before = start
            counts[int(label)].update(found)
        # In order, neighbours are alike and take less room on their way.
        keys = sorted(counts[0].keys() | counts[1].keys())
        rows = [(*key, counts[1][key], counts[0][key]) for key in keys]
        yield pd.DataFrame(rows, columns=["start", "shared", "toxic", "other"])


def count_stems(labelled: DataFrame) -> DataFrame:
    """Documents per word stem, ``toxic`` and ``other``; the empty stem counts them all."""
    sums = F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    counts = labelled.mapInPandas(_count_starts, "start string, shared int, toxic long, other long").groupBy("start", "shared").agg(*sums)
    # All stems of a start have its root. Dealt by that, each start moves once and not once per stem.
    counts = counts.withColumn("root", F.substring("start", 1, STEM_LENGTHS[0])).repartition("root")
    stems = F.transform(F.sequence(F.col("shared") + 1, F.length("start")), lambda n: F.substring("start", 1, n))
    return counts.select("root", F.explode(stems).alias("stem"), "toxic", "other").groupBy("root", "stem").agg(*sums).drop("root")


def learn_stems(labelled: DataFrame, max_stems: int = 5000) -> frozenset[str]:
    """Stems at least four times as common in toxic texts, by more than chance explains.

    ``labelled`` holds word starts and a 0/1 label. With ``toxic`` documents
    where ``expected`` would follow from the other texts, a stem must exceed it
    by four standard deviations.
    """
    counts = staged(count_stems(labelled), "toxic_stems")
    total = counts.where("stem = ''").first()
    if total is None or not total["toxic"] or not total["other"]:
        return frozenset()
    expected = (F.col("other") + 0.5) * (total["toxic"] / total["other"])
    excess = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    found = counts.where((F.col("stem") != "") & (F.col("toxic") >= 4 * expected) & (excess >= 4))
    return frozenset(r["stem"] for r in found.orderBy(excess.desc(), "stem").limit(max_stems).collect())


def measurements(documents: DataFrame, stems: frozenset[str]) -> DataFrame:
    """doc_id and the measurements of every text."""

    def measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matches = StemMatches(stems)
        for batch in batches:
            found = [measure(text, matches) for text in batch["text"]]
            rows = pd.DataFrame(found, columns=FEATURES, dtype="float64")
            rows.insert(0, "doc_id", batch["doc_id"].array)
            yield rows

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(measure_batches, "doc_id long, " + ", ".join(f"{x} double" for x in FEATURES))


def fit(labelled: DataFrame, trees: int = 20, depth: int = 3) -> Callable[[DataFrame], DataFrame]:
    """Learns from measurements with a 0/1 ``label`` and returns a function that adds ``score``.

    Three of four rows, by hash of the id, grow the trees; the others calibrate
    them. Where either part lacks one of the classes, every text scores the
    share of positive labels (0 without any labels).
    """
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    rows = assemble.transform(labelled.withColumn("label", F.col("label").cast("double")).withColumn("calibrates", part))
    counts = {(r["calibrates"], r["label"]): r["count"] for r in rows.groupBy("calibrates", "label").count().collect()}
    if len(counts) < 4:
        positive = sum(n for (_, label), n in counts.items() if label == 1)
        share = positive / max(sum(counts.values()), 1)
        return lambda measured: measured.withColumn("score", F.lit(share))
    grower = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=7)
    model = grower.fit(rows.where(~F.col("calibrates")))

    def probability(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("raw", vector_to_array("probability")[1])

    # Few trees give few different scores. Equal ones are fitted in one task, so they go there as one weighted row.
    calibration = probability(rows.where("calibrates")).groupBy("raw", "label").agg(F.count("*").cast("double").alias("weight"))
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="score").fit(calibration)

    def score(measured: DataFrame) -> DataFrame:
        scored = isotonic.transform(probability(assemble.transform(measured)))
        return scored.drop("features", "rawPrediction", "probability", "prediction", "raw")

    return score


def score_documents(documents: DataFrame, labels: DataFrame, training_folds: Iterable[int] = (0, 1, 3)) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is more toxic) of every document.

    ``documents`` needs doc_id and text, ``labels`` doc_id and toxic. Labels
    outside the training folds (of four, by id) are never read; an id labelled
    more than once takes its highest label. Stems and trees are both learned
    from all labelled documents of the training folds. Null and empty texts are
    scored like any text without insults. Repeated rows are each scored, and
    other columns play no part.
    """
    trains = fold(F.col("doc_id"), 4).isin(*training_folds)
    marks = labels.where(trains & F.col("toxic").isNotNull())
    marks = staged(marks.groupBy("doc_id").agg(F.max("toxic").alias("label")), "toxic_labels")
    stems = learn_stems(labelled_starts(documents.where(trains), marks))
    measured = staged(measurements(documents, stems), "toxicity")
    return fit(measured.where(trains).join(marks, "doc_id"))(measured).select("doc_id", "score")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below the threshold; rows without an id stay."""
    toxic = score_documents(documents, labels).where(F.col("score") >= threshold).select("doc_id").distinct()
    # Once written, the ids have a known size, and where they are few Spark need not move the texts to compare them.
    return documents.join(staged(toxic, "toxic_documents"), "doc_id", "left_anti").select(documents.columns)


def score_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from three of four folds of the labels."""
    scored = score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
