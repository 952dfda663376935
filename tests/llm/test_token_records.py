"""Token records: exact round trips through the files, in order and shuffled."""

import json
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gavel.llm import token_records
from gavel.llm.token_records import Encoder, frame, read_records, unframe, with_start, write_records

TEXTS = [
    "plain words and more words", None, "", " ", "tabs\tand  two blanks \n\n next line ", "don't we'll it's 12,5% _x_ __",
    "a,'s b.\n\nThe \n\nThe 'll x'sx ''t \tq \u0301e \u00b2\u00bd5 .'s", "été 中文 \U0001f600    wide blank", "<|endoftext|> inside <|endoftext|>x", "word " * 200_000, "a \x1c b \x85 c᠎ d", "same", "same",
]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_encoding_in_pieces_equals_encoding_whole_texts(definition):
    encoder, whole = Encoder(definition), Tokenizer.from_str(definition)
    assert encoder.in_pieces
    texts = [t for t in TEXTS if t is not None]
    want = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    assert encoder.encode(texts) == want == encoder.encode(texts)


def test_plain_words_go_straight_to_the_model(definition, monkeypatch):
    letters = "".join(c for c in map(chr, range(0x250)) if c.isalpha())
    texts = [f"Plain words été {letters} {' '.join(letters)}", "αβγ ɐ one2 x_y"]
    encoder, whole = Encoder(definition), Tokenizer.from_str(definition)
    encode, split = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda pieces: split.extend(pieces) or encode(pieces))
    assert encoder.encode(texts) == [np.array(whole.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    assert sorted(split) == sorted(["αβγ", " ɐ", " one2", "_"])


def test_words_added_to_the_vocabulary_keep_their_ids(definition):
    parts = json.loads(definition)
    parts["added_tokens"].append({**parts["added_tokens"][0], "id": 50_257, "content": "stop"})
    encoder, whole = Encoder(json.dumps(parts)), Tokenizer.from_str(json.dumps(parts))
    texts = ["plain words", "a stop here", " stop", "nonstop"]
    assert encoder.encode(texts) == [np.array(whole.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]


def test_a_full_memory_keeps_what_was_met_lately(definition, monkeypatch):
    monkeypatch.setattr(token_records, "REMEMBERED", 8)
    encoder, whole = Encoder(definition), Tokenizer.from_str(definition)
    for i in range(30):
        text = f"the word number {i} of the text"
        assert encoder.encode([text]) == [np.array(whole.encode(text).ids, "<u2").tobytes()]
        assert len(encoder.known) + len(encoder.older) < 30


def test_records_hold_the_ids_of_every_document(spark, scratch, definition):
    rows = [(7 * i % 13, t, "extra", 3) for i, t in enumerate(TEXTS)] + [(3, "repeated id", "extra", 3), (None, "no id", "extra", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, file string, n_tokens int").repartition(3)
    index = write_records(documents, definition, f"{scratch}/tokens", end_id=0)
    tokenizer = Tokenizer.from_str(definition)
    want = sorted((-1 if i is None else i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])) for i, t, _, _ in rows)
    for shuffled in (index, index.orderBy(F.rand(5))):
        records = with_start(read_records(shuffled, f"{scratch}/tokens"), index).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in records) == want
    records.sort(key=lambda r: r.start)
    assert [r.doc_id for r in records] == sorted((r.doc_id for r in records), key=lambda i: -1 if i is None else i)
    assert [r.start for r in records] == np.cumsum([0] + [r.n_tokens for r in records])[:-1].tolist()


def test_no_documents_give_an_empty_index(spark, scratch, definition):
    index = write_records(spark.createDataFrame([], "doc_id long, text string"), definition, f"{scratch}/tokens")
    assert with_start(read_records(index, f"{scratch}/tokens"), index).collect() == []


def test_altered_and_cut_records_are_refused():
    record = frame(b"some payload")
    assert unframe(record) == b"some payload"
    for broken in (record[:-1], record[:5], b"", record[:14] + b"X" + record[15:], b"\x01" + record[1:], record + b"x"):
        with pytest.raises(ValueError, match="broken record"):
            unframe(broken)
    crc = zlib.crc32(b"some payload")
    assert int.from_bytes(record[-4:], "little") == ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32
