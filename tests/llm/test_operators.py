"""The text operators on small tables built here, against plain versions of their rules."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gavel.llm import (
    fair_mix,
    html_layout,
    language_backoff,
    latent_decontam,
    line_templates,
    quality_attention,
    repeated_text,
    rule_ledger,
    simhash_index,
    toxicity_trees,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(4)
VOCABULARY = ["".join(RNG.choice(list("abdeiklmnorstuv"), RNG.integers(2, 9))) for _ in range(900)]
FIELDS = "doc_id long, text string, lang string, source string, score double, rank long, size long"


def prose(n):
    return " ".join(RNG.choice(VOCABULARY, n))


def documents(spark, texts):
    """Documents with nulls and with extra columns that bear names the operators use themselves."""
    rows = [(i, t, "xx", None if i % 5 == 0 else f"s{i % 3}", 0.5, 7, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FIELDS)


@pytest.fixture(scope="module")
def texts():
    base = [prose(int(n)) for n in RNG.integers(60, 400, 30)]
    odd = [None, "", " \n\t ", "one", "two words", base[0], base[0], base[1] + " end", prose(30_000), "é" * 300, "é" * 300]
    return base + odd


def test_fingerprint_components_equal_brute_force(spark, texts):
    got = {r.doc_id: r for r in simhash_index.near_duplicates(documents(spark, texts)).collect()}
    codes = [simhash_index.fingerprint(t) & (2**64 - 1) for t in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        lowest = [min(lowest[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 3) for a in codes]
    assert [got[i].component_id for i in range(len(texts))] == lowest
    assert simhash_index.fingerprint(None) == simhash_index.fingerprint(" \n") == 0


def test_crowded_nodes_are_split_without_losing_links(spark):
    start = int(RNG.integers(1, 2**62))
    codes = {start ^ (1 << int(a)) ^ (1 << int(b)) for a, b in RNG.integers(0, 60, (300, 2))}
    df = spark.createDataFrame([(c,) for c in codes], "fingerprint long")
    split = simhash_index.components(simhash_index.links(df, crowded=20)).collect()
    assert sorted(split) == sorted(simhash_index.components(simhash_index.links(df)).collect())


def without_repeats(texts):
    """Id, size, removed bytes and what is left of every text, from all its 200-byte strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(b[i : i + 200]) for b in data for i in range(len(b) - 199))
    want = []
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for at in range(len(b) - 199):
            if seen[hash(b[at : at + 200])] > 1:
                gone[at : at + 200] = b"\1" * 200
        want.append((i, len(b), sum(gone), bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    return want


def repeats_removed(df, **options):
    got = repeated_text.remove_repeated(df, **options).collect()
    return sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got)


def test_repeated_bytes_equal_brute_force(spark, texts):
    assert repeats_removed(documents(spark, texts)) == without_repeats(texts)


def noise(n):
    return "".join(map(chr, RNG.integers(97, 123, n)))


def test_a_passage_in_many_contexts_goes_however_it_is_divided(spark):
    passage = noise(260)
    # Shared stretches of 150 to 260 characters, so that some reach 200 bytes and some do not.
    texts = [noise(150) + passage[int(a) : int(b)] + noise(150) for a, b in zip(RNG.integers(0, 55, 200), RNG.integers(205, 261, 200), strict=True)]
    want = without_repeats(texts)
    assert 0 < sum(removed > 0 for _, _, removed, _ in want) < 200
    assert repeats_removed(documents(spark, texts)) == want
    assert repeats_removed(documents(spark, texts), crowded=20) == want


def test_repeats_across_the_cuts_of_a_very_long_text_are_found(spark):
    passage = noise(900)
    long_text = noise(repeated_text.PIECE - 400) + passage + noise(5000)
    texts = [long_text, noise(300) + passage[200:700] + noise(300)]
    want = without_repeats(texts)
    assert [removed for _, _, removed, _ in want] == [500, 500]
    assert repeats_removed(documents(spark, texts)) == want


def test_suffixes_are_sorted_as_text_within_their_groups():
    raw = np.frombuffer(b"ab" * 150 + b"aab" * 150 + b"ab" * 150, np.uint8)
    suffixes = RNG.permutation(len(raw) - repeated_text.LENGTH)
    groups = np.sort(RNG.integers(0, 5, len(suffixes)))
    order = repeated_text.sort_suffixes(repeated_text.PrefixHashes(raw), suffixes, groups)
    text = lambda i: raw[suffixes[i] : suffixes[i] + repeated_text.LENGTH].tobytes()
    assert order.tolist() == sorted(range(len(suffixes)), key=lambda i: (groups[i], text(i)))


def test_ledger_measures_equal_plain_counts(spark, texts):
    texts = [*texts, "a b c a b c x\nx y\n\nx y\n #$ |", "a a a a a", "A B"]
    got = {r.doc_id: r for r in rule_ledger.ledger(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want


def test_ablation_counts_what_each_rule_rejects(spark, texts):
    entries = rule_ledger.ledger(documents(spark, texts))
    counts = {r.rule: r for r in rule_ledger.ablation(entries, "production-1").collect()}
    short = entries.where(F.col("failed_rules").bitwiseAND(F.lit(rule_ledger.mask(["too_short"]))) != 0).count()
    assert counts["too_short"].rejected == short > 0


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "big" if i % 3 else ("a", "b", None)[i % 9 // 3], int(n)) for i, n in enumerate(RNG.integers(0, 90, 600))]
    got = fair_mix.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    mixed = got.collect()
    assert all(0 <= r.taken <= 2 * r.size for r in mixed) and len(mixed) == 600
    taken, target = Counter(), {}
    for r in mixed:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(n for _, _, n in rows)) < 1
    assert sorted(map(str, got.collect())) == sorted(map(str, mixed))


def test_recurring_templates_go_but_one_copy_stays(spark):
    own = [prose(25) for _ in range(14)]
    texts = [f"{line}\nPrinted on day {i} of the year\n" + line[::-1] for i, line in enumerate(own)]
    got = line_templates.drop_recurring_lines(documents(spark, [*texts, None, ""])).orderBy("doc_id").collect()
    assert got[0].text == texts[0]
    assert [r.text for r in got[1:14]] == [f"{line}\n{line[::-1]}" for line in own[1:]]
    assert [(r.text, r.lines_dropped) for r in got[14:]] == [(None, 0), ("", 0)]


def test_long_lines_go_from_the_second_document_on(spark):
    long, short = prose(60), prose(15)
    texts = [f"{prose(20)}\n{long}\n{short}" for _ in range(3)]
    got = line_templates.drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], *(t.replace(f"{long}\n", "") for t in texts[1:])]


def test_lines_of_data_stay(spark):
    rows = [f"{i} {i * 7} {i * 31}\n| {i} | {i + 1} | {i + 2} |\nTotal: {i}.50\n" + " ".join(f"{i}{k}" for k in range(30)) for i in range(14)]
    got = line_templates.drop_recurring_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [r.text for r in got] == rows


def test_benchmark_items_are_found_exact_and_changed(spark):
    items = [prose(40) for _ in range(20)]
    changed = items[3].split()
    changed[5:7] = ["other"]
    texts = [prose(300) for _ in range(60)]
    texts[10] += " " + items[0] + " " + prose(80)
    texts[20] = prose(50) + " " + " ".join(changed)
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    found = latent_decontam.find_leaks(documents(spark, [*texts, None, ""]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(10, 0), (20, 3)]


def test_short_items_need_their_exact_words_and_unspaced_scripts_are_searched(spark):
    items = ["yes", "who wrote the book", "the auction closes at noon on friday", "市场上的买家在星期五中午之前必须支付全部款项否则交易无效", prose(20)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    table = [
        "Is it yes or no", "The author who later wrote about the war sold a book", "Yes.", prose(30),
        "noon on friday is when the auction closes at the latest", f"{prose(40)} The auction closes at noon, on Friday. {prose(40)}",
        f"今天的新闻说{items[3]}，大家都在讨论这件事情。", "今天的新闻说大家都在讨论市场上的事情，买家很高兴。", f"{prose(40)} {items[4]} {prose(9)}",
    ]
    found = latent_decontam.find_leaks(documents(spark, table), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 0), (5, 2), (6, 3), (8, 4)]


def test_repeated_words_do_not_outweigh_an_item():
    item = prose(16)
    space = np.random.default_rng(1).normal(size=(latent_decontam.FEATURES, 64)).astype(np.float32)
    items = latent_decontam.Items.prepare([1], [item], np.ones(latent_decontam.FEATURES, np.float32), space)
    batch = pd.DataFrame({"doc_id": [7], "text": [f"{'again ' * 64}{item}{' again' * 64}"]})
    found = list(latent_decontam._search(batch, latent_decontam._with_zeros(space), items, latent_decontam.COSINE))
    assert max((cosine for _, _, cosine, _ in found), default=0) >= latent_decontam.COSINE


def test_benchmark_items_are_found_in_many_copies(spark):
    item = prose(16)
    benchmark = spark.createDataFrame([(1, item), (2, prose(30))], "item_id long, text string")
    texts = [prose(int(n)) for n in RNG.integers(8, 31, 60)] + [item] * 20 + [f"{prose(12)} {item} {prose(12)}" for _ in range(10)]
    for table, want in ((texts, range(60, 90)), ([item], [0])):
        found = latent_decontam.find_leaks(documents(spark, table), benchmark).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 1) for i in want]


def test_the_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    fit, sizes = latent_decontam.latent_space, []
    monkeypatch.setattr(latent_decontam, "latent_space", lambda rows, *rest: sizes.append(rows.count()) or fit(rows, *rest))
    item = prose(20)
    texts = [prose(8) for _ in range(8000)] + [f"{prose(9)} {item}"]
    found = latent_decontam.find_leaks(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(8000, 1)]
    assert sizes == [8001]


def test_products_of_passages_equal_those_of_their_matrix(spark):
    texts = ["", "again " * 40, *(prose(int(n)) for n in RNG.integers(1, 60, 50))]
    idf = RNG.random(latent_decontam.FEATURES).astype(np.float32) + 0.5
    idf[::7] = 0
    basis = RNG.normal(size=(latent_decontam.FEATURES, 5)).astype(np.float32)
    runs = [words[at : at + 16] for words in map(str.split, texts) for at in range(0, len(words), 16)]
    matrix = np.zeros((len(runs), latent_decontam.FEATURES), np.float32)
    for row, run in zip(matrix, runs, strict=True):
        features = latent_decontam._features(latent_decontam.hashed_words([" ".join(run)])[0])
        row[features] = idf[features]
        row /= max(np.linalg.norm(row), 1e-9)
    rows = documents(spark, texts).repartition(3)
    inner = matrix @ basis
    assert np.allclose(latent_decontam.passage_product(rows, idf, basis), matrix.T @ inner, atol=1e-3)
    assert np.allclose(latent_decontam.passage_spread(rows, idf, basis), inner.T @ inner, atol=1e-2)


def test_runs_and_documents_are_counted(spark):
    seen, runs, size = latent_decontam.run_frequencies(documents(spark, ["a " * 40, "a b", ""]))
    assert (sorted(seen[seen > 0]), runs, size) == ([1, 4], 4, 3)


def test_rendering_follows_layout():
    page = """<head><title>x</title></head><h1>Head &amp; more</h1><p>One <b>two</b>
    three<p>Four<br>five<ul><li><p>a</p><li>b<ol><li>c</ol></ul><table><tr><th>Name<th>Qty<tr><td>Fig<td>2</table>
    <div style="display: none">no</div><p hidden>no</p><pre>  x
   y</pre><script>var a="</p>"</script>"""
    want = "Head & more\n\nOne two three\n\nFour\nfive\n\n- a\n- b\n  1. c\n\nName  Qty\nFig   2\n\n  x\n   y"
    assert re.sub(r"\n\n(- b)", r"\n\1", html_layout.page_text(page)) == want
    assert html_layout.page_text(None) == html_layout.page_text("") == ""
    assert html_layout.page_text("<div>" * 20_000 + "deep") == "deep"
    for odd in ("<![if !IE]>", "<![foo[bar]]>", "<![ 1 ]>", "<![CDATA[x]]>", "<!x>", "</>", "</p x>"):
        assert html_layout.page_text(f"a{odd}b").split() in (["ab"], ["a", "b"])
    assert html_layout.page_text("a<![") in ("a", "a<![")


def test_head_ends_where_the_body_begins():
    for page in ("<head><title>x</title><h1>Hi</h1><p>Text", "<html><head><meta charset=utf-8>\n<style>p {}</style>\n<p>Hi</head><p>Text"):
        assert html_layout.page_text(page) == "Hi\n\nText"
    assert html_layout.page_text("<head><title>x</title>Hi <b>you</b>") == "Hi you"


def test_tables_keep_text_outside_of_their_rows():
    rows = "<tr><td>a<td>b</tr>"
    for table, want in (
        (f"{rows}<td>c<td>d", "a  b\nc  d"),
        (f"{rows}<form hidden><tr><td>c</td><td>d</td></tr></form>", "a  b\nc  d"),
        (f"{rows}between<tr><td>c<td>d", "between\n\na  b\nc  d"),
        (f"<colgroup><col>{rows}<div>between<tr>own<td>c<td>d", "between\nown\n\na  b\nc  d"),
        (f"{rows}<table><tr><td>c", "a  b\n\nc"),
        ("<tr><td>one<br>two<td>x<td>y<tr><td>a<td>b<td>c", "one  x  y\ntwo\na    b  c"),
        ("<tr><td colspan=2>wide cell<td>z<tr><td>aaaa<td>b<td>c<tr><td colspan=x>d<td>e", "wide cell  z\naaaa  b  c\nd     e"),
        (f"<tr><td>a<td><table>{rows}between</table>", "a\nbetween\n\na  b"),
    ):
        assert html_layout.page_text(f"<table>{table}</table>") == want


def test_tables_stay_in_proportion_to_their_page():
    cell = "<td>" + "x" * 20_000 + "<tr>"
    page = f"<table><tr>{cell}{'<td>a<td>b<tr>' * 3000}{'<td colspan=9999>a<td>b<tr>' * 1000}</table>"
    assert len(html_layout.page_text(page)) < 6 * len(page)


def test_all_that_a_browser_shows_is_kept():
    for page, want in (
        ("a<math><mi>x</mi><mo>=</mo><annotation>no</annotation></math>", "ax="),
        ("<svg><title>no</title><desc>no</desc><text>label</text></svg>", "label"),
        ("<div style='visibility:hidden'>no<p>no<b style='visibility: visible'>yes</b></p><i style='display:none'><b style='visibility:visible'>no</b></i></div>", "yes"),
    ):
        assert html_layout.page_text(page) == want


def labelled(spark):
    """Plain texts, and texts that shout, repeat themselves and hold insults; made up for the test."""
    good = [prose(150) for _ in range(150)]
    bad = [" ".join(f"{w.upper()}!!" for w in prose(20).split() * 6) + " you idiot, you pathetic fool" for _ in range(150)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150), int(i >= 150)) for i in range(300)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_scores_tell_held_out_texts_apart(spark):
    docs, labels = labelled(spark)
    for score, folds, parts, high in (
        (quality_attention.score_documents, (1, 2, 3, 4), 5, lambda i: i < 150),
        (toxicity_trees.score_documents, (0, 1, 3), 4, lambda i: 150 <= i < 300),
    ):
        held = score(docs, labels, folds).where(~F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)).isin(*folds))
        rows = [r for r in held.collect() if r.doc_id < 300]
        assert len(rows) > 20 and all((r.score >= 0.3) == high(r.doc_id) and 0 <= r.score <= 1 for r in rows)
        assert score(docs, labels.limit(0), folds).count() == 302


def test_stems_count_every_labelled_document_that_has_them(spark):
    texts = [None, "", "ab 12", "Insulting insult, insults: insu", "élégante élégantes", *(prose(int(n)) for n in RNG.integers(1, 300, 60))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (4, "other words"), (None, "insult")]
    marks = {i: i % 2 for i in range(50)} | {900: 1}
    found = toxicity_trees.labelled_starts(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3), spark.createDataFrame(list(marks.items()), "doc_id long, label int")
    )
    want = {}
    for i, text in rows:
        if i in marks:
            words = re.findall(r"[^\W\d_]+", (text or "").lower())
            for stem in {w[:n] for w in words for n in range(4, 10) if len(w) >= n} | {""}:
                want.setdefault(stem, [0, 0])[marks[i]] += 1
    counts = toxicity_trees.count_stems(found).collect()
    assert len(counts) == len(want) and {r.stem: [r.other, r.toxic] for r in counts} == want


def test_toxic_stems_are_learned_without_moving_texts(spark, monkeypatch, capsys):
    given = []
    monkeypatch.setattr(toxicity_trees, "learn_stems", lambda rows: given.append(rows) or frozenset())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        toxicity_trees.score_documents(*labelled(spark))
        capsys.readouterr()
        given[0].explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any("text#" in columns for columns in moved)


def test_quality_is_learned_from_words_where_form_tells_nothing(spark):
    good, bad = ["good", "fine", "sound", "clear"], ["poor", "dull", "cheap", "wrong"]
    # Every text has the same shape, and one passage of two holds words of its class.
    texts = [" ".join([*RNG.choice(VOCABULARY, 128), *RNG.choice(VOCABULARY, 98), *RNG.choice(good if i % 2 else bad, 30)]) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    scores = quality_attention.score_documents(documents(spark, texts), labels)
    held = scores.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0).collect()
    assert len(held) > 50 and np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in held]) > 0.9


def test_language_from_words_and_ngrams(spark):
    other = ["zw" + w[::-1] + "ogh" for w in VOCABULARY]
    rows = [(i, "xx" if i % 2 else "yy", prose(30) if i % 2 else " ".join(RNG.choice(other, 30))) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, "xx", None), (901, None, "12 !"), (902, None, "zwunseenogh")], "doc_id long, lang string, text string")
    got = {r.doc_id: r.lang_pred for r in language_backoff.identify_documents(docs).collect()}
    assert all(got[i] == lang for i, lang, _ in rows)
    assert (got[900], got[901], got[902]) == ("und", "und", "yy")


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    results = [
        simhash_index.near_duplicates(none), repeated_text.remove_repeated(none), rule_ledger.ledger(none), fair_mix.mix(none),
        line_templates.drop_recurring_lines(none), latent_decontam.find_leaks(none, benchmark),
        quality_attention.score_documents(none, labels), toxicity_trees.score_documents(none, labels),
        language_backoff.identify_documents(none),
    ]
    assert [df.count() for df in results] == [0] * len(results)
