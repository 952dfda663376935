"""The corpus pipeline, stage by stage, over a small corpus made up here."""

from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from gavel.llm import latent_decontam, toxicity_trees

RNG = np.random.default_rng(12)
WORDS = ["".join(RNG.choice(list("abdeiklmnorstuv"), RNG.integers(3, 9))) for _ in range(2000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n):
    return " ".join(RNG.choice(WORDS, n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(25)
    texts = [f"{prose(45)}\nShare this page with all of your friends today\n{prose(45)}" for _ in range(120)]
    texts += [" ".join(f"{w.upper()}!!" for w in prose(20).split() * 4) + " you idiot, you pathetic fool" for _ in range(120)]
    texts += [texts[5], texts[5], f"{prose(50)} {item} {prose(20)}", None, ""]
    rows = [(i, t, "xx", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 120)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_removes_what_it_should_and_nothing_else(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).checkpoint()
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        if name == "line dedup":
            kept = docs.where("text LIKE '%Share this page%'").collect()
            assert [r.doc_id for r in kept] == [0]
            assert all(r.text is None or r.n_chars == len(r.text) for r in docs.collect())
    clean = set(range(120)) | set(range(240, 245))
    assert left["toxicity"] == left["line dedup"] == clean
    # Copies go, and of the null and the empty text one stays.
    assert left["near-duplicates"] == clean - {240, 241, 244}
    assert left["benchmark decontamination"] == clean - {240, 241, 242, 244}
    assert left["source mix"] <= left["benchmark decontamination"] - {243} and len(left["source mix"]) > 100


def test_decontamination_learns_from_all_documents_that_reach_it(spark, tmp_path, monkeypatch):
    fit, sizes = latent_decontam.latent_space, []
    monkeypatch.setattr(latent_decontam, "latent_space", lambda rows, *rest: sizes.append(rows.count()) or fit(rows, *rest))
    item = prose(20)
    texts = [prose(8) for _ in range(7000)] + [f"{prose(9)} {item}"]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in enumerate(texts)], SCHEMA)
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert {r.doc_id for r in left.collect()} == set(range(7000))
    assert sizes == [7001]


def test_toxic_stems_are_learned_from_all_labelled_documents(spark, tmp_path, monkeypatch):
    learn, sizes = toxicity_trees.learn_stems, []
    monkeypatch.setattr(toxicity_trees, "learn_stems", lambda rows: sizes.append(rows.count()) or learn(rows))
    # Made-up words stand for insults of a language that the fixed lexicon lacks.
    texts = [f"{prose(6)} {'zwubbelig zwubbeln' if i % 10 == 0 else ''}" for i in range(30_000)]
    labels = [(i, int(i % 10 == 0)) for i in range(30_000)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in enumerate(texts)], SCHEMA)
    left = corpus_pipeline.reject_toxic(spark, docs, str(tmp_path))
    assert {r.doc_id for r in left.select("doc_id").collect()} == {i for i in range(30_000) if i % 10}
    assert sizes == [sum(crc32(str(i).encode()) % 4 != 2 for i in range(30_000))]
