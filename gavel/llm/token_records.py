"""Writes token ids as length-delimited binary records, with an index of offsets for reads in any order.

A record file holds one record after another, all numbers little-endian:

    8 bytes   length of the payload in bytes
    4 bytes   masked CRC-32 of those 8 bytes
    payload   the document's token ids, the end id last; 2 bytes each if the
              tokenizer has at most 65,536 ids, else 4
    4 bytes   masked CRC-32 of the payload

A mask keeps the checksum of data that itself holds checksums from being weak:
the CRC is rotated right by 15 bits and a constant is added. The index is a
Parquet table with one row per document. It names the file and the offset of
its record, so documents can be read one by one, in any order, from any task.

A task that is run again writes a new file. Spark commits the index rows of one
attempt only, so the files of failed attempts are never read; they stay in the
folder until its owner removes them.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W
from tokenizers import Tokenizer

from gavel.session import run_dir
from gavel.sources.tables import read_table

MASK_DELTA = 0xA282EAD8
LENGTH, CHECKSUM = struct.Struct("<Q"), struct.Struct("<I")
HEAD = LENGTH.size + CHECKSUM.size
INDEX = "doc_id long, shard int, file string, offset long, n_bytes long, first_token long, n_tokens long, id_bytes int"
INDEX_COLUMNS = [field.split()[0] for field in INDEX.split(", ")]
TOKENIZER_FILE = "byte_bpe_50k.json"

# Pieces of text that byte-level BPE encodes alike wherever they stand: letters and digits with the blank before
# them, or anything else up to such a blank. What follows an apostrophe or white space directly can depend on it.
PIECE = re.compile(r" ?[^\W_]+|(?:(?! [^\W_])[\W_])+(?:(?<=['\s])[^\W_]+)?")
# Words of letters are pieces that need no splitting. The byte-level alphabet writes each of their bytes as a character:
# printable ones as themselves, the others from U+0100 on. The line feed, which no word holds, stays as it is.
WORD = re.compile(" ?[A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_ALPHABET = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE) if byte != 0x0A}
# Pieces of text whose ids a Python worker remembers (half of them for being met lately), and characters encoded at a time.
REMEMBERED = 3 << 18
CHARACTERS = 1 << 20


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """The record that holds the payload."""
    length = LENGTH.pack(len(payload))
    head = length + CHECKSUM.pack(masked_checksum(length))
    return head + payload + CHECKSUM.pack(masked_checksum(payload))


def unframe(record: bytes) -> bytes:
    """The record's payload; raises if the record was cut off or altered."""
    length = record[: LENGTH.size]
    if len(record) < HEAD or record[LENGTH.size : HEAD] != CHECKSUM.pack(masked_checksum(length)):
        raise ValueError("broken record: its length does not match its checksum")
    end = HEAD + LENGTH.unpack(length)[0]
    payload = record[HEAD:end]
    if record[end:] != CHECKSUM.pack(masked_checksum(payload)):
        raise ValueError("broken record: its payload does not match its checksum")
    return payload


class Encoder:
    """Turns texts into the bytes of their token ids.

    Equal pieces of text are encoded once, if the tokenizer is of a kind that
    treats the pieces alike in any text; other tokenizers get every text whole,
    and so does each one a text that holds a token added to the vocabulary.
    Plain words go straight to the tokenizer's model.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.in_pieces = (
            parts["model"].get("type") == "BPE"
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not parts.get("normalizer")
        )
        self.added = [token["content"] for token in parts.get("added_tokens") or []]
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.written = [i.to_bytes(self.id_bytes, "little") for i in range(max(self.tokenizer.get_vocab().values(), default=-1) + 1)]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, f"<u{self.id_bytes}").tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """As ``_encode``, for pieces that match ``WORD``."""
        joined = "\n".join(words)
        if not words or any(token in joined for token in self.added):
            return self._encode(words)
        tokenize, written = self.tokenizer.model.tokenize, self.written
        spelled = joined.encode().decode("latin-1").translate(BYTE_ALPHABET).split("\n")
        return [b"".join([written[token.id] for token in tokenize(word)]) for word in spelled]

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.in_pieces:
            return self._encode(texts)
        pieces = [[text] if any(token in text for token in self.added) else PIECE.findall(text) for text in texts]
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        missing = set().union(*pieces).difference(self.known)
        self.known.update((piece, self.older[piece]) for piece in missing.intersection(self.older))
        unseen = missing.difference(self.older)
        words = list(filter(WORD.fullmatch, unseen))
        others = list(unseen.difference(words))
        self.known.update(zip(words, self._encode_words(words), strict=True))
        self.known.update(zip(others, self._encode(others), strict=True))
        return [b"".join(map(self.known.__getitem__, text)) for text in pieces]


_encoders: dict[str, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """The worker's encoder, kept from task to task with the pieces it has seen."""
    if definition not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def _portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in turn, as many at a time as hold about CHARACTERS characters."""
    portion: list[str] = []
    size = 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size >= CHARACTERS:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def write_records(documents: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> DataFrame:
    """Writes the token ids of every document below ``path`` and returns the index of the records.

    ``tokenizer`` is the definition of a tokenizer as JSON text. Records stand
    in the order of doc_id, nulls first, over all files by their shard number;
    ``first_token`` counts the ids before the record in its own file. Ties in
    doc_id are ordered by a hash of the text. A null text counts as empty and
    an empty one is the end id alone. Long texts are encoded whole; repeated
    rows are records of their own. Columns other than doc_id and text play no
    part. Without documents there are no files, and the index is empty. The
    path must be new, on storage that all machines share.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    folder = f"{path.rstrip('/')}/records"

    def write_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        width = encoder.id_bytes
        end = end_id.to_bytes(width, "little")
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        out, offset, first = None, 0, 0
        try:
            for batch in batches:
                if out is None and len(batch):
                    store, root = fs.FileSystem.from_uri(folder)
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}")
                rows = []
                for texts in _portions(batch["text"].tolist()):
                    for ids in encoder.encode(texts):
                        record = frame(ids + end)
                        out.write(record)
                        n_tokens = len(ids) // width + 1
                        rows.append((offset, len(record), first, n_tokens))
                        offset, first = offset + len(record), first + n_tokens
                found = pd.DataFrame(rows, columns=["offset", "n_bytes", "first_token", "n_tokens"])
                yield found.assign(doc_id=batch["doc_id"].array, shard=shard, file=name, id_bytes=width)[INDEX_COLUMNS]
        finally:
            if out is not None:
                out.close()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    place = [F.col("doc_id"), F.xxhash64("text")]
    ordered = texts.repartitionByRange(*place).sortWithinPartitions(*place)
    ordered.mapInPandas(write_batches, INDEX).write.parquet(f"{path.rstrip('/')}/index")
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index of the records below ``path``: any selection of its rows, in any order, can be read."""
    return spark.read.schema(INDEX).parquet(f"{path.rstrip('/')}/index")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The index rows with ``ids``, the record's token ids as little-endian numbers of 4 bytes.

    Records are read in the order of the rows, each by its offset, and checked
    against both of their checksums. A broken record stops the job.
    """
    folder = f"{path.rstrip('/')}/records"

    def read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            found = []
            for file, offset, n_bytes, width in batch[["file", "offset", "n_bytes", "id_bytes"]].itertuples(index=False):
                if file != name:
                    if source is not None:
                        source.close()
                    name, source = file, store.open_input_file(f"{root}/{file}")
                if source.tell() != offset:
                    source.seek(offset)
                ids = np.frombuffer(unframe(source.read(n_bytes)), f"<u{width}")
                found.append(ids.astype("<u4").tobytes())
            yield batch.assign(ids=found)
        if source is not None:
            source.close()

    return index.select(INDEX_COLUMNS).mapInPandas(read_batches, f"{INDEX}, ids binary")


def with_start(records: DataFrame, index: DataFrame) -> DataFrame:
    """Adds ``start`` to rows with the columns of the index: how many ids stand before the document over all files.

    Only one row per file goes through a single task.
    """
    files = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("_size"))
    earlier = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return records.join(starts, "file").withColumn("start", F.col("_before") + F.col("first_token")).drop("_before")


def token_records_query(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes all documents, writes their records and returns what the files hold for each.

    The tokenizer is ``byte_bpe_50k.json`` in the given folder or else in the
    one that the environment variable TOKENIZER_DIR names.
    """
    path = run_dir(spark, "token_records")
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        index = write_records(read_table(spark, sf_dir, "documents"), file.read(), path)
    records = read_records(index, path)
    sums = records.withColumn("ids_crc32", F.crc32("ids")).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))
    return with_start(sums.drop("ids"), index).select("doc_id", "start", "n_tokens", "ids_crc32")
