"""Benchmark passages in documents, by a prefix-filtered containment join.

An item is compared in windows of ten words.  A document contains a window only
if it contains each of the window's word pairs, so it is enough to look for the
rarest one.  Where that pair stands in a document fixes where the window would
begin; windows that would not fit are dropped, and the others compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.grams import LOWER_ALNUM, run_numbers, word_numbers
from churnkit.llm.tables import stored

WINDOW = 10
#: Benchmark text that one pass over the documents looks for.
PASS_BYTES = 8 << 20

Item = tuple[str, np.ndarray]


def _words(value: pa.Scalar) -> np.ndarray:
    return word_numbers((value.as_py() or "").encode(errors="replace"), LOWER_ALNUM)


def _found(wanted: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``numbers`` that hold a wanted one, and its index in the sorted ``wanted``."""
    near = np.zeros(1 << 16, bool)
    near[wanted & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(near[numbers & np.uint64(0xFFFF)])
    index = np.minimum(np.searchsorted(wanted, numbers[at]), max(0, len(wanted) - 1))
    same = wanted[index] == numbers[at]
    return at[same], index[same]


def pair_counts(docs: DataFrame, pairs: np.ndarray) -> np.ndarray:
    """How often each of the sorted word pairs stands in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pairs), np.int64)
        for batch in batches:
            for value in batch["text"]:
                total += np.bincount(_found(pairs, run_numbers(_words(value), 2))[1], minlength=len(pairs))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    total = np.zeros(len(pairs), np.int64)
    for row in docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        total[row.pair] = row.n
    return total


class Windows:
    """Distinct windows of equal length, found by their rarest pair."""

    def __init__(self, items: list[Item], length: int, rarity: dict[int, int]) -> None:
        rows: dict[bytes, set[str]] = {}
        for name, words in items:
            for k in range(len(words) - length + 1):
                rows.setdefault(words[k : k + length].tobytes(), set()).add(name)
        self.words = np.frombuffer(b"".join(rows), np.uint64).reshape(-1, length)
        self.items = list(rows.values())
        pairs = np.stack([run_numbers(w, 2) for w in self.words])
        self.offset = np.array([min(range(len(p)), key=lambda k: (rarity.get(int(p[k]), 0), int(p[k]))) for p in pairs])
        keys = pairs[np.arange(len(pairs)), self.offset]
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.begins = np.unique(keys[self.order], return_index=True)
        self.counts = np.diff(np.append(self.begins, len(keys)))

    def search(self, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin in a document, and which they are."""
        length = self.words.shape[1]
        at, key = _found(self.keys, words_or_pairs(words, pairs, length))
        many = self.counts[key]
        window = self.order[np.repeat(self.begins[key] - np.cumsum(many) + many, many) + np.arange(many.sum())]
        begin = np.repeat(at, many) - self.offset[window]
        fits = (begin >= 0) & (begin + length <= len(words))
        begin, window = begin[fits], window[fits]
        for k in range(length):
            same = words[begin + k] == self.words[window, k]
            begin, window = begin[same], window[same]
        return begin, window


def words_or_pairs(words: np.ndarray, pairs: np.ndarray, length: int) -> np.ndarray:
    """A window of one word is looked for among single words, any other one among pairs."""
    return pairs if length > 1 else np.concatenate([run_numbers(words[k : k + 1], 2) for k in range(len(words))]) if len(words) else words


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with a column ``contamination``: n_words, hit spans (start, end in words) and the items found.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
    case.  Items are matched in windows of ``window`` consecutive words; a shorter
    item is one window.  Spans are merged and don't overlap.  Null or empty texts,
    of documents or items, have no words and match nothing.  A null item_id is
    reported as an empty string.  Repeated rows are each marked.  All columns of the documents stay;
    one named ``contamination`` is replaced.

    The benchmark is read in blocks of bounded size, with a pass over the documents for each.
    """
    kind = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text").where("text is not null")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    docs = docs.withColumn("contamination", F.lit(None).cast(kind))
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == k).distinct().collect()
        block = [(r.name, words) for r in rows if len(words := word_numbers(r.text.encode(), LOWER_ALNUM))]
        pairs = np.unique(np.concatenate([np.zeros(0, np.uint64), *(run_numbers(w, 2) for _, w in block if len(w) > 1)]))
        rarity = dict(zip(pairs.tolist(), pair_counts(docs, pairs).tolist(), strict=True)) if len(pairs) else {}
        by_length: dict[int, list[Item]] = {}
        for name, words in block:
            by_length.setdefault(min(window, len(words)), []).append((name, words))
        docs = docs.withColumn("contamination", _search([Windows(x, n, rarity) for n, x in by_length.items()], kind)("text", "contamination"))
        if passes > 1:
            docs = stored(docs, "contamination")
    return docs


def _search(windows: list[Windows], kind: str):
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = []
        for value, old in zip(texts, before, strict=True):
            words, old = _words(value), old.as_py() or {"spans": [], "items": []}
            pairs = run_numbers(words, 2)
            spans, items = [(s["start"], s["end"]) for s in old["spans"]], set(old["items"])
            for group in windows:
                begins, which = group.search(words, pairs)
                spans += [(b, b + group.words.shape[1]) for b in begins.tolist()]
                items.update(*(group.items[w] for w in set(which.tolist())))
            merged: list[dict] = []
            for start, end in sorted(spans):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            found.append({"n_words": len(words), "spans": merged, "items": sorted(items)})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(search, kind)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns unchanged."""
    marked = contamination(docs.select("text", F.struct("*").alias("_doc")), benchmark)
    return marked.where(F.size("contamination.spans") == 0).select("_doc.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many words benchmark items cover, and a digest of those items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id", "contamination.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
