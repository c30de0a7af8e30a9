"""Alignment of two tokenizers' pieces over a corpus.

Equal texts are gathered by a shuffle of the full text.  Each distinct text is cut by
both tokenizers and aligned once, its pairs of pieces count as often as the text
stands in the corpus, and its measures are joined to all documents that hold it.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnkit.llm.tables import stored

#: Both tokenizers end a piece before a single space that follows another character and precedes one that isn't white.
BETWEEN_WORDS = re.compile(r"(?<=[^ ▁]) (?=[^\s▁])")
KNOWN = 500_000
#: Pairs looked up, or gathered before they are summed, at a time.
PAIRS = 4_000_000
#: A text that makes up more than this part of all documents is joined to them without a shuffle.
OFTEN = 1000


def byte_alphabet() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable ones stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


class Word:
    """A stretch of text that both tokenizers cut by itself: how many pieces and groups it has, the groups in writing, and its links."""

    __slots__ = ("sizes", "groups", "links")

    def __init__(self, sizes: tuple[int, int, int], groups: str, links: bytes) -> None:
        self.sizes, self.groups, self.links = sizes, groups, links


class Aligner:
    """Aligned words of two tokenizers; words that were met before are kept."""

    def __init__(self, left: str, right: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.left, self.right = Tokenizer.from_file(left), SentencePieceProcessor(model_file=right)
        self.left.encode_special_tokens = True
        self.left.no_truncation()
        self.left.no_padding()
        alphabet = byte_alphabet()
        self.left_bytes = {k: bytes(alphabet[c] for c in piece) for piece, k in self.left.get_vocab(with_added_tokens=False).items()}
        self.n_right = self.right.get_piece_size()
        pieces = map(self.right.id_to_piece, range(self.n_right))
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        #: A link is a left id times the number of right ids, plus a right id.
        self.kind = "I" if (max(self.left_bytes) + 1) * self.n_right <= 1 << 32 else "Q"
        self.known: dict[str, Word | None] = {}

    def word(self, text: str, a: list[int], b: list[int]) -> Word | None:
        """Align the pieces of one word; None if their bytes are not those of the word."""
        data = text.encode()
        if b"".join([self.left_bytes[k] for k in a]) != data or b"".join([self.right_bytes[k] for k in b]) != data:
            return None
        if len(a) == 1 or len(b) == 1:  # one group, in which all pieces are linked
            links = [x * self.n_right + y for x in a for y in b]
            return Word((len(a), len(b), 1), f"{','.join(map(str, a))}|{','.join(map(str, b))}", array(self.kind, links).tobytes())
        groups, links, i, j, from_a, from_b = [], [], 0, 0, 0, 0
        a_end, b_end = len(self.left_bytes[a[0]]), len(self.right_bytes[b[0]])
        while True:
            links.append(a[i] * self.n_right + b[j])
            if a_end == b_end:
                groups.append(f"{a[i]}|{b[j]}" if from_a == i and from_b == j else f"{','.join(map(str, a[from_a : i + 1]))}|{','.join(map(str, b[from_b : j + 1]))}")
                from_a = i = i + 1
                from_b = j = j + 1
                if i == len(a):
                    return Word((i, j, len(groups)), ";".join(groups), array(self.kind, links).tobytes())
                a_end += len(self.left_bytes[a[i]])
                b_end += len(self.right_bytes[b[j]])
            elif a_end < b_end:
                i += 1
                a_end += len(self.left_bytes[a[i]])
            else:
                j += 1
                b_end += len(self.right_bytes[b[j]])

    def words(self, texts: list[str]) -> list[list[Word | None]]:
        """The words of each text, which is read with a space before it."""
        begun = [" " + text for text in texts]
        cuts = [[0, *(m.start() for m in BETWEEN_WORDS.finditer(text)), len(text)] for text in begun]
        parts = [[text[i:j] for i, j in pairwise(at)] for text, at in zip(begun, cuts, strict=True)]
        if len(self.known) > KNOWN:
            self.known = {}
        new = [*set().union(*parts).difference(self.known)]
        left = self.left.encode_batch_fast(new, add_special_tokens=False)
        right = self.right.encode([x[1:] for x in new], num_threads=1)
        self.known.update((x, self.word(x, a.ids, b)) for x, a, b in zip(new, left, right, strict=True))
        return [[self.known[x] for x in part] for part in parts]


@lru_cache(maxsize=1)
def aligner(left: str, right: str) -> Aligner:
    """One aligner for each Python process, so that tasks share what it knows."""
    return Aligner(left, right)


ALIGNED = pa.schema(
    [("digest", pa.binary()), *((c, pa.int64()) for c in ("copies", "n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string()), ("links", pa.binary())]
)
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def digest_of(text: Column) -> Column:
    """What stands for a text when its measures are joined; null for one without characters."""
    return F.unhex(F.sha2(F.nullif(text, F.lit("")).cast("binary"), 256))


def aligned_texts(docs: DataFrame, left: str, right: str) -> DataFrame:
    """One row for each distinct text that both tokenizers restore: its copies, its measures, and its links in ascending order."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = aligner(left, right)
        for batch in batches:
            for k in range(0, batch.num_rows, 100):
                part, rows = batch.slice(k, 100), []
                for digest, copies, words in zip(part["digest"].to_pylist(), part["copies"].to_pylist(), store.words(part["text"].to_pylist()), strict=True):
                    if None not in words:
                        sizes = [sum(n) for n in zip(*(w.sizes for w in words), strict=True)]
                        links = np.sort(np.frombuffer(b"".join(w.links for w in words), store.kind))
                        groups = hashlib.sha256(";".join(w.groups for w in words).encode()).hexdigest()
                        values = (digest, copies, *sizes, len(links), groups, links.tobytes())
                        rows.append(dict(zip(ALIGNED.names, values, strict=True)))
                yield pa.RecordBatch.from_pylist(rows, ALIGNED)

    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    return stored(texts.select(digest_of(F.col("text")).alias("digest"), "copies", "text").mapInArrow(align, from_arrow_schema(ALIGNED)), "aligned")


def pair_counts(aligned: DataFrame, left: str, right: str) -> DataFrame:
    """(a, b, link, n_docs): in how many documents each pair of a left and a right id is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = aligner(left, right).kind
        keys, sums, held = [np.array([], kind)], [np.array([], np.int64)], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            every, at = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.zeros(len(every), np.int64)
            np.add.at(total, at, np.concatenate(sums))
            return every, total

        for batch in batches:
            for links, copies in zip(batch["links"], batch["copies"].to_pylist(), strict=True):
                keys.append(np.unique(np.frombuffer(links.as_buffer(), kind)))
                sums.append(np.full(len(keys[-1]), copies))
                held += len(keys[-1])
                if held > PAIRS:
                    every, total = summed()
                    if len(every) > PAIRS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(every.astype(np.int64)), pa.array(total)], ["link", "n_docs"])
                        every, total = every[:0], total[:0]
                    keys, sums, held = [every], [total], len(every)
        every, total = summed()
        yield pa.RecordBatch.from_arrays([pa.array(every.astype(np.int64)), pa.array(total)], ["link", "n_docs"])

    n_right = SentencePieceProcessor(model_file=right).get_piece_size()
    pairs = aligned.select("links", "copies").mapInArrow(count, "link long, n_docs long").groupBy("link").agg(F.sum("n_docs").alias("n_docs"))
    return stored(pairs.select(F.expr(f"link div {n_right}").alias("a"), (F.col("link") % n_right).alias("b"), "link", "n_docs"), "pairs")


def link_scores(aligned: DataFrame, pairs: DataFrame, left: str, right: str, most: int = PAIRS) -> DataFrame:
    """(digest, n_best, count_sum) for each text.

    The pairs are looked up about ``most`` at a time, all of a left id together; there are no more of those than right ids.
    """
    top = pairs.groupBy("a").agg(F.max("n_docs").alias("top"))  # one row for each left id
    marked = pairs.join(F.broadcast(top), "a").select("a", "link", "n_docs", (F.col("n_docs") == F.col("top")).alias("best"))
    passes, found = pairs.count() // most + 1, []
    for k in range(passes):
        some = marked.where(F.col("a") % passes == k).toArrow().sort_by("link")
        found.append(_looked_up(aligned, *(some[c].to_numpy() for c in ("link", "n_docs", "best")), left, right))
    return reduce(DataFrame.union, found).groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _looked_up(aligned: DataFrame, links: np.ndarray, n_docs: np.ndarray, best: np.ndarray, left: str, right: str) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = aligner(left, right).kind
        known = links.astype(kind)
        for batch in batches:
            n_best, count_sum = [], []
            for row in batch["links"]:
                own = np.frombuffer(row.as_buffer(), kind)
                at = np.searchsorted(known, own)
                at = at[known.take(at, mode="clip") == own] if len(known) else at[:0]
                n_best.append(int(best[at].sum()))
                count_sum.append(int(n_docs[at].sum()))
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())], ["digest", "n_best", "count_sum"])

    return aligned.select("digest", "links").mapInArrow(score, "digest binary, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, left: str, right: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): one row for each document.

    ``left`` is a byte-level tokenizer file of the tokenizers library and ``right`` a SentencePiece
    model that puts a space before a text; the left one gets that space too.  Special strings are plain text.
    Groups end where pieces of both sides do.  Every two pieces that share bytes are a link.  A pair of ids counts the
    documents that hold it linked; ``count_sum`` adds that up over a document's links, and ``n_best`` has the
    links whose pair counts most among those of its left id.  ``groups_sha256`` is the hash of the groups in writing,
    such as ``5,6|9;7|8``.

    A text that is null or empty, or whose bytes either side doesn't restore, has no pieces: zeros and an empty hash.
    Null doc_ids and repeated rows come back as they are; columns other than doc_id and text are ignored.
    """
    aligned = aligned_texts(docs, left, right)
    scores = link_scores(aligned, pair_counts(aligned, left, right), left, right)
    measures = stored(aligned.drop("links").join(scores, "digest"), "measures")
    ids = stored(docs.select("doc_id", digest_of(F.col("text")).alias("digest")), "ids")
    often = F.broadcast(measures.where(F.col("copies") > ids.count() / OFTEN))  # fewer than OFTEN texts
    columns = ["doc_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")]
    whole = ids.where("digest is null").select("doc_id", *(F.lit(0).cast("long").alias(c) for c in MEASURES), F.lit("").alias("groups_sha256"))
    rest = ids.where("digest is not null").join(often, "digest", "left_anti").join(measures, "digest", "left")
    return ids.join(often, "digest").select(columns).union(rest.select(columns)).union(whole)


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the pieces of a byte-level and a SentencePiece tokenizer line up in each document."""
    files = (os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(spark.read.parquet(f"{folder}/documents.parquet"), *files)
