"""Token counts of whole texts, without keeping any ids.

A byte-level tokenizer cuts a text into pre-tokens and encodes each by itself.
So the pieces of a distinct pre-token are counted once and joined to how often the
pre-token stands in each document.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KNOWN = 1_000_000
BEFORE_WORD = re.compile(r" (?=\S)")


class PieceCounter:
    """How many pieces each pre-token has.

    The tokenizer starts a new pre-token at each space before another character.
    Texts are cut there; the part behind a space may hold several pre-tokens, such
    as a word and its comma, which are always cut alike.  Counts are kept until
    there are ``KNOWN`` of them, and then gathered anew, which bounds their memory.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def _pieces(self, texts: list[str]) -> list[int]:
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        """The number of tokens of a text."""
        head, *tail = BEFORE_WORD.split(text)
        often = Counter(tail)
        if len(self.known) > KNOWN:
            self.known = {}
        if new := [*set(often).difference(self.known)]:
            self.known.update(zip(new, self._pieces([" " + x for x in new]), strict=True))
        return self._pieces([head])[0] + sum(n * self.known[x] for x, n in often.items())


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): one row for each document.

    Counts are those of the tokenizer file at ``tokenizer`` without begin or end
    tokens; special strings inside a text count as one token, as the tokenizers
    library does by default.  Null texts count as empty and have none.  Repeated
    rows and null doc_ids come back as they are; other columns are ignored.
    """

    @F.arrow_udf("long")
    def count(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(tokenizer)
        for texts in parts:
            yield pa.array([counter.count(x.as_py() or "") for x in texts], pa.int64())

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    found = docs.select("doc_id", size.alias("n_bytes"), count("text").alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
