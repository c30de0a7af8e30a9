"""Encoding of texts as pieces of a SentencePiece vocabulary, and decoding.

A vocabulary made for merging pairs encodes each word by its merges, in the order of
their scores.  No merge reaches across words, so a giant text is split between words.

With a unigram vocabulary the encoding of a text is its cut into pieces with the largest
sum of scores: a best path, which max-plus algebra computes.  A giant text is split into chunks.  A
state at a chunk's edge is how far a piece reaches across it, and each chunk gives
a matrix of best scores from the states at its start to those at its end.  The
product of the matrices settles the states; then each chunk finds its own path.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from churnkit.llm.tables import stored

CHUNK = 50_000
KNOWN = 1_000_000
NEVER = -1e18
UNKNOWN = -1e10
SPACE = "▁"
#: A space that begins a run of spaces.  No piece reaches across one from the left.
CUT = re.compile(f"(?<!{SPACE}){SPACE}")
#: The same in a text whose spaces are not marked yet.
BREAK = re.compile(f"(?<![ {SPACE}]) ")


def has_merges(model: SentencePieceProcessor) -> bool:
    """Whether a model encodes by merging pairs."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    return proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE


class Pieces:
    """A vocabulary with the ids of words that were asked for before."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.text = [model.id_to_piece(k) for k in every]
        self.byte = {int(self.text[k][3:5], 16): k for k in every if model.is_byte(k)}
        self.value = {k: b for b, k in self.byte.items()}
        self.score = {self.text[k]: (model.get_score(k), k) for k in every if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))}
        #: The score of each piece, and None for what only begins pieces.
        self.begun = dict.fromkeys(p[:n] for p in self.score for n in range(1, len(p) + 1)) | {p: s for p, (s, _) in self.score.items()}
        self.reach = max(map(len, self.score))
        if any(CUT.search(p, 1) for p in self.score):
            raise ValueError("the vocabulary has pieces that span several words")
        self.merging = model if has_merges(model) else None
        self.known: dict[str, bytes] = {}
        #: Whether any word so far didn't decode to itself.
        self.lossy = False

    def paths(self, text: str, begin: int, end: int) -> tuple[list[float], list[int]]:
        """Best scores at all positions, and where the last piece began, for pieces that begin from ``begin`` to before ``end``."""
        best, back = [NEVER] * (len(text) + 1), [-1] * (len(text) + 1)
        best[begin] = 0.0
        find, stop = self.begun.get, len(text) + 1
        for i in range(begin, end):
            here = best[i]
            if here == NEVER:
                continue
            for j in range(i + 1, stop):
                value = find(text[i:j], False)
                if value is False:
                    break
                if value is not None and here + value > best[j]:
                    best[j], back[j] = here + value, i
            if text[i] not in self.score and here + UNKNOWN > best[i + 1]:
                best[i + 1], back[i + 1] = here + UNKNOWN, i
        return best, back

    def path(self, text: str, begin: int, end: int, stop: int) -> bytes:
        """Ids of the best path from ``begin`` to ``stop`` whose last piece begins before ``end``; unknown characters become bytes."""
        back, cuts = self.paths(text, begin, end)[1], [stop]
        while cuts[-1] > begin:
            cuts.append(back[cuts[-1]])
        ids: list[int] = []
        for i, j in zip(cuts[:0:-1], cuts[-2::-1], strict=True):
            found = self.score.get(text[i:j])
            ids += [found[1]] if found else [self.byte[b] for b in text[i:j].encode(errors="replace")]
        return struct.pack(f"<{len(ids)}i", *ids)

    def words(self, text: str) -> bytes:
        """Ids of a text that begins with a space and ends before one, or at the end."""
        words = CUT.split(text)[1:]
        if len(self.known) > KNOWN:
            self.known = {}
        new = [*set(words).difference(self.known)]
        if not new:
            return b"".join(map(self.known.__getitem__, words))
        if self.merging:  # the library puts a space before each word, but none alone
            found = [ids if word else [self.score[SPACE][1]] for word, ids in zip(new, self.merging.encode(new), strict=True)]
            self.known.update(zip(new, (struct.pack(f"<{len(ids)}i", *ids) for ids in found), strict=True))
        else:
            self.known.update((word, self.path(SPACE + word, 0, len(word) + 1, len(word) + 1)) for word in new)
        self.lossy = self.lossy or any(self.decode(np.frombuffer(self.known[word], "<i4")) != " " + word.replace(SPACE, " ") for word in new)
        return b"".join(map(self.known.__getitem__, words))

    def matrix(self, text: str, end: int) -> np.ndarray:
        """Best scores from each state at a chunk's start to each at its end.

        ``text`` goes on behind ``end`` as far as a piece may reach.  The part between
        the first and the last word is the same for all paths, and left out.
        """
        states, over = np.full((self.reach, self.reach), NEVER), len(text) - end + 1
        first, last = self._passes(text, end)
        if first is None:
            for a in range(min(self.reach, end)):
                states[a, :over] = self.paths(text, a, end)[0][end:]
            return states
        head = [self.paths(text[:first], a, first)[0][first] if a <= first else NEVER for a in range(self.reach)]
        tail = np.full(self.reach, NEVER)
        tail[:over] = self.paths(text[last:], 0, end - last)[0][end - last :]
        return np.maximum(np.add.outer(np.array(head), tail), NEVER)

    def _passes(self, text: str, end: int) -> tuple[int | None, int | None]:
        cuts = [m.start() for m in CUT.finditer(text, 1, end)]
        return (cuts[0], cuts[-1]) if cuts else (None, None)

    def chunk(self, text: str, end: int, begin: int, over: int) -> bytes:
        """Ids of a chunk whose states at its start and end are known."""
        first, last = self._passes(text, end)
        if first is None:
            return self.path(text, begin, end, end + over)
        return self.path(text[:first], begin, first, first) + self.words(text[first:last]) + self.path(text[last:], 0, end - last, end - last + over)

    def restores(self, ids: bytes, text: str) -> bool:
        """Whether the ids of a text decode to it.  If each word does, only the mark for a space can be lost."""
        return self.decode(np.frombuffer(ids, "<i4"))[1:] == text if self.lossy else SPACE not in text

    def decode(self, ids: np.ndarray) -> str:
        """The text of a run of pieces, with spaces for space marks."""
        ids = ids.tolist()
        if self.value.keys().isdisjoint(ids):
            return "".join(map(self.text.__getitem__, ids)).replace(SPACE, " ")
        parts = [bytes([self.value[k]]) if k in self.value else self.text[k].replace(SPACE, " ").encode() for k in ids]
        return b"".join(parts).decode()


@lru_cache(maxsize=1)
def pieces_of(model: str) -> Pieces:
    """One vocabulary for each Python process, so that tasks share the words it knows."""
    return Pieces(model)


def settled(matrices: list[np.ndarray]) -> list[tuple[int, int]]:
    """The states at the start and end of each chunk on the best path through all of them."""
    best, back = np.full(len(matrices[0]), NEVER), []
    best[0] = 0
    for matrix in matrices:
        through = best[:, None] + matrix
        back.append(through.argmax(0))
        best = through.max(0)
    state, found = 0, []
    for before in reversed(back):
        found.append((int(before[state]), state))
        state = int(before[state])
    return found[::-1]


def _ids(found: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))


SCHEMA = "doc_id long, chunk int, ids array<int>, restored boolean"


def encode_documents(docs: DataFrame, model: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, chunk, ids, restored): a row for each document, and for each chunk of a longer one.

    ``model`` is the path of a SentencePiece model, by default the piece_bpe_32k.model
    in TOKENIZER_DIR.  The ids of a document are those of its chunks in order.
    ``restored`` tells that they decode to the very same text, which one with the space
    mark U+2581 does not.  A null text counts as
    empty.  An empty text has no ids if the model merges pairs, and otherwise the one piece
    that stands for the leading space.  Null doc_ids and
    repeated rows come back as they are; other columns are ignored.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).alias("chunk"), F.coalesce("text", F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = part["text"].to_pylist()
                found = [pieces.words(SPACE + x.replace(" ", SPACE)) for x in texts]
                if pieces.merging:
                    found = [ids if x or k else b"" for ids, x, k in zip(found, texts, part["chunk"].to_pylist(), strict=True)]
                same = [pieces.restores(ids, x) for ids, x in zip(found, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["chunk"], _ids(found), pa.array(same)], ["doc_id", "chunk", "ids", "restored"])

    def between_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Chunks that leave out the space between them, so that each is encoded like a text."""
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                begin, k = 0, 0
                while begin is not None:
                    cut = BREAK.search(text, begin + chunk)
                    part = {"doc_id": doc_id, "chunk": k, "text": text[begin : cut.start() if cut else None]}
                    yield pa.RecordBatch.from_pylist([part], WORDS)
                    begin, k = cut and cut.end(), k + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = pieces_of(model).reach - 1
        for batch in batches:
            for row, doc_id, value in zip(*(batch[c].to_pylist() for c in ("_row", "doc_id", "text")), strict=True):
                text = " " + value
                for k in range(0, len(text), chunk):
                    end = min(chunk, len(text) - k)
                    yield pa.RecordBatch.from_pylist([{"_row": row, "doc_id": doc_id, "chunk": k // chunk, "end": end, "text": text[k : k + end + reach]}], PARTS)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for batch in batches:
            found = [pieces.matrix(x.replace(" ", SPACE), end).tobytes() for x, end in zip(batch["text"].to_pylist(), batch["end"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["chunk"], pa.array(found, pa.binary())], ["_row", "chunk", "matrix"])

    def settle(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("chunk", "matrix", "_row")), strict=True))
        size = int((len(rows[0][1]) // 8) ** 0.5)
        states = settled([np.frombuffer(m, np.float64).reshape(size, size) for _, m, _ in rows])
        return pa.table({"_row": [r for _, _, r in rows], "chunk": pa.array([k for k, _, _ in rows], pa.int32()), "begin": [a for a, _ in states], "over": [b for _, b in states]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(model)
        for batch in batches:
            found, same = [], []
            for row in batch.to_pylist():
                found.append(pieces.chunk(row["text"].replace(" ", SPACE), row["end"], row["begin"], row["over"]))
                same.append(pieces.decode(np.frombuffer(found[-1], "<i4")) == row["text"][row["begin"] : row["end"] + row["over"]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["chunk"], _ids(found), pa.array(same)], ["doc_id", "chunk", "ids", "restored"])

    short = docs.where(F.length("text") < chunk)
    if has_merges(SentencePieceProcessor(model_file=model)):
        parts = stored(docs.where(F.length("text") >= chunk).mapInArrow(between_words, "doc_id long, chunk int, text string"), "chunks")
        return short.union(parts).mapInArrow(encode, SCHEMA)
    short = short.mapInArrow(encode, SCHEMA)
    giant = stored(docs.where(F.length("text") >= chunk).withColumn("_row", F.monotonically_increasing_id()), "giant")
    parts = stored(giant.mapInArrow(split, "_row long, doc_id long, chunk int, end long, text string"), "chunks")
    states = parts.mapInArrow(matrices, "_row long, chunk int, matrix binary").groupBy("_row").applyInArrow(settle, "_row long, chunk int, begin long, over long")
    return short.union(parts.join(states, ["_row", "chunk"]).select("doc_id", "chunk", "end", "text", "begin", "over").mapInArrow(trace, SCHEMA))


WORDS = pa.schema([("doc_id", pa.int64()), ("chunk", pa.int32()), ("text", pa.string())])
PARTS = pa.schema([("_row", pa.int64()), ("doc_id", pa.int64()), ("chunk", pa.int32()), ("end", pa.int64()), ("text", pa.string())])


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of all documents."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
