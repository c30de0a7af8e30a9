"""Documents as files of token ids, each document compressed by itself with a shared dictionary.

Layout of a file, all numbers little-endian:

* the sha256 of the dictionary that the frames need, 32 bytes;
* one zstandard frame for each document, holding its ids in 2 or 4 bytes each;
* the index: for each document its id (8 bytes), whether it has one (1), where its
  frame ends (8) and how many ids it has (8), stored as four arrays in this order;
* how many documents there are (8), where the index begins (8), bytes in an id (8).

The index gives any document with one small read and no other frame.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnkit.llm.grams import LOWER
from churnkit.llm.tables import stored
from churnkit.session import work_dir

END_ID = 2
DICTIONARY_BYTES = 64 << 10
#: Documents, and ids of each, that the dictionary is trained on.
SAMPLE_DOCS, SAMPLE_IDS = 2000, 16384
KNOWN = 1_000_000
#: Tables beside the files: their dictionary, and the list of them.
DICTIONARY, FILES = "dictionary", "files"
#: A word that ends in a letter or digit, and the punctuation after it; an apostrophe may belong to the word.
PUNCTUATED = re.compile(rb"(.*[a-z0-9])([!-&(-/:-@\[-`{-~]+)", re.DOTALL)


class WordEncoder:
    """Encodes texts with a tokenizer that splits at white space and lowers case.

    Such a tokenizer encodes each word by itself, so a word's ids are looked up
    once and kept.  At ``KNOWN`` words the store starts anew, which bounds its memory.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def pack(self, ids: list[int]) -> bytes:
        """Ids as little-endian numbers of 2 or 4 bytes."""
        return array(self.kind.char, ids).tobytes() if sys.byteorder == "little" else np.array(ids, self.kind).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        parts = {w: m.groups() for w in words if b"<|" not in w and (m := PUNCTUATED.fullmatch(w))}
        new = [*({p for both in parts.values() for p in both} | words.difference(parts)).difference(self.known)]
        plain = [w for w in new if w.isalpha() and w.islower()]  # a-z only: one pre-token, and the same after normalising
        for word in plain:
            self.known[word] = self.pack([piece.id for piece in self.model.tokenize(word.decode())])
        rest = [*set(new).difference(plain)]
        for word, found in zip(rest, self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False), strict=True):
            self.known[word] = self.pack(found.ids)
        for word, (core, rest) in parts.items():
            self.known[word] = self.known[core] + self.known[rest]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, 2 or 4 bytes each."""
        data = text.encode(errors="replace")
        words = (data if b"<|" in data else data.translate(LOWER)).split()  # special strings count in their own case only
        if len(self.known) > KNOWN:
            self.known = {}
        if new := set(words).difference(self.known):
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """One encoder for each Python process, so that tasks share the words it knows."""
    return WordEncoder(path)


def trained_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary for short frames, trained on the ids of about ``SAMPLE_DOCS`` documents."""
    every = max(1, docs.count() // SAMPLE_DOCS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in batches:
            ids = [encoder.encode(x.as_py() or "")[: SAMPLE_IDS * encoder.kind.itemsize] for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    # The row's number spreads repeated rows, so that the sample stays small whatever the texts are.
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text", F.monotonically_increasing_id()), F.lit(every)) == 0).select("text")
    samples = sorted(bytes(r.ids) for r in sample.mapInArrow(encode, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too short samples to train on
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write all documents to a new folder, in ascending order of doc_id.

    Null texts count as empty and hold only the end id.  Null doc_ids come first;
    rows with equal ids follow each other.  Columns other than doc_id and text are
    left out.  The folder also gets the dictionary and, last, the list of files
    (part, name, n_docs, start): a file that is not in it was left by a task that
    failed, and readers ignore it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = trained_dictionary(docs, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_of(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.kind).tobytes()
        compressor = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary), write_content_size=True)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"{part:06d}-{uuid.uuid4().hex}.tokens"
        ids, ends, counts = [], [], []
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(hashlib.sha256(dictionary).digest())
            for batch in batches:
                for value in batch["text"]:
                    frame = encoder.encode(value.as_py() or "") + end
                    out.write(compressor.compress(frame))
                    ends.append(out.tell())
                    counts.append(len(frame) // encoder.kind.itemsize)
                ids.extend(batch["doc_id"].to_pylist())
            index = out.tell()
            out.write(np.array([x or 0 for x in ids], "<i8").tobytes() + bytes(x is not None for x in ids))
            out.write(np.array(ends, "<i8").tobytes() + np.array(counts, "<i8").tobytes())
            out.write(np.array([len(ids), index, encoder.kind.itemsize], "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_docs": [len(ids)], "n_tokens": [sum(counts)]})

    order = ("doc_id", F.xxhash64("text"))
    files = docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "part long, name string, n_docs long, n_tokens long")
    files = stored(files, "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = files.select("part", "name", "n_docs", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    docs.sparkSession.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.parquet(f"{folder}/{DICTIONARY}")
    files.write.parquet(f"{folder}/{FILES}")


def token_files(spark: SparkSession, folder: str) -> tuple[DataFrame, bytes]:
    """The list of files in a folder that ``write_token_files`` has finished, and their dictionary."""
    return spark.read.parquet(f"{folder}/{FILES}"), bytes(spark.read.parquet(f"{folder}/{DICTIONARY}").first().dictionary)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, folder: str, name: str, dictionary: bytes) -> None:
        store, root = fs.FileSystem.from_uri(folder)
        self.file = store.open_input_file(f"{root}/{name}")
        if self.file.read_at(32, 0) != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        size = self.file.size()
        n, index, width = np.frombuffer(self.file.read_at(24, size - 24), "<i8").tolist()
        data = self.file.read_at(size - 24 - index, index)
        self.ids = np.ma.array(np.frombuffer(data, "<i8", n), mask=np.frombuffer(data, np.uint8, n, 8 * n) == 0)
        self.ends = np.frombuffer(data, "<i8", n, 9 * n)
        self.counts = np.frombuffer(data, "<i8", n, 17 * n)
        self.kind = np.dtype(f"<u{width}")
        self.unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress

    def __getitem__(self, k: int) -> np.ndarray:
        """The ids of the k-th document."""
        begin = int(self.ends[k - 1]) if k else 32
        return np.frombuffer(self.unpack(self.file.read_at(int(self.ends[k]) - begin, begin)), self.kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for each document; ``start`` counts the ids of all documents before it."""
    files, dictionary = token_files(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["name"], dictionary)
                starts = row["start"] + np.cumsum(file.counts) - file.counts
                for k in range(0, len(file.ids), 500):
                    ids = pa.array([file[i].astype("<u4").tobytes() for i in range(k, min(k + 500, len(file.ids)))], pa.binary())
                    span = slice(k, k + 500)
                    yield pa.RecordBatch.from_arrays([pa.array(file.ids[span].tolist(), pa.int64()), pa.array(starts[span]), pa.array(file.counts[span]), ids], ["doc_id", "start", "n_tokens", "ids"])

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to files and read them back."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = work_dir(spark, f"llm/tokens-{uuid.uuid4().hex}")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, tokenizer)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
