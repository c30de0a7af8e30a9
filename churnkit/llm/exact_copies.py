"""Exact copies of whole texts, found by naming blocks with integers.

A text is cut into blocks of fixed size.  Distinct blocks are sorted and
numbered, then distinct pairs of adjacent numbers are sorted and numbered, and so
on until one number stands for the whole text.  Equal texts get equal numbers and
different texts different ones; nothing rests on a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.tables import stored

BLOCK_BYTES = 16384


def _blocks(text: Column, size: int) -> Column:
    data = F.coalesce(text, F.lit("")).cast("binary")
    count = F.ceil(F.greatest(F.octet_length(data), F.lit(1)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.substring(data, k * size + 1, F.lit(size)))


def _numbered(keys: DataFrame) -> DataFrame:
    """Distinct keys in sorted order, with a number each."""
    return stored(keys.distinct().orderBy(*keys.columns).withColumn("name", F.monotonically_increasing_id()), "names")


def _block_names(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names by a block's ``mark``, and by mark and bytes for the marks that different blocks share.

    Blocks are ordered by mark, then bytes.  So only blocks with equal marks need
    their bytes compared, and bytes are left out where a mark has one block.
    """
    different = blocks.distinct()
    marks = stored(different.groupBy("mark").count(), "marks")
    shared = marks.where("count > 1").select("mark")
    alone = _numbered(marks.where("count = 1").select("mark"))
    return alone, _numbered(different.join(shared, "mark").select("mark", "block")) if not shared.isEmpty() else None


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES, mark=F.xxhash64) -> DataFrame:
    """(_row, n_blocks, name): equal texts, and no others, have equal n_blocks and name.

    ``docs`` has a stored number ``_row`` for each row, and ``text``; null counts as empty.
    ``mark`` gives a long for a block.
    """
    blocks = docs.select("_row", F.posexplode(_blocks(F.col("text"), block_bytes)).alias("pos", "block")).withColumn("mark", mark("block"))
    alone, shared = _block_names(blocks.select("mark", "block"))
    marks = stored(docs.select("_row", F.transform(_blocks(F.col("text"), block_bytes), lambda block: mark(block)).alias("marks")), "block-marks")
    placed = marks.select("_row", F.size("marks").alias("n_blocks"), F.posexplode("marks").alias("pos", "mark"))
    names = placed.join(alone, "mark").select("_row", "n_blocks", "pos", "name")
    if shared is not None:
        rest = blocks.join(shared, ["mark", "block"]).join(marks.select("_row", F.size("marks").alias("n_blocks")), "_row")
        names = names.union(rest.select("_row", "n_blocks", "pos", F.col("name") + (1 << 62)))
    names = stored(names, "level")
    whole, names = names.where("n_blocks = 1"), names.where("n_blocks > 1")
    longest = names.agg(F.max("n_blocks")).first()[0] or 1
    while longest > 1:
        side = lambda k: F.coalesce(F.max(F.when(F.col("pos") % 2 == k, F.col("name"))), F.lit(-1))
        pairs = names.groupBy("_row", "n_blocks", F.expr("pos div 2").cast("int").alias("pos")).agg(side(0).alias("left"), side(1).alias("right"))
        names = stored(pairs.join(_numbered(pairs.select("left", "right")), ["left", "right"]).select("_row", "n_blocks", "pos", "name"), "level")
        longest = (longest + 1) // 2
    return whole.union(names).drop("pos")


def copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES, mark=F.xxhash64) -> DataFrame:
    """(_row, doc_id, keep_id, group_size, kept, text_sha256): one row for each document.

    Texts are equal when their characters are; null counts as empty.  Of equal
    texts the row with the largest doc_id is kept, a null doc_id being the least;
    of several such rows one is kept.  Columns other than _row, doc_id and text
    are ignored.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    names = text_names(docs, block_bytes, mark)
    ids = stored(docs.select("_row", "doc_id", digest.alias("text_sha256")), "ids")
    named = stored(ids.join(names, "_row"), "named")
    groups = named.groupBy("n_blocks", "name").agg(F.max(F.struct("doc_id", "_row")).alias("last"), F.count("*").alias("group_size"))
    return named.join(stored(groups, "groups"), ["n_blocks", "name"]).select(
        "_row", "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("_row") == F.col("last._row")).alias("kept"), "text_sha256"
    )


def numbered_rows(docs: DataFrame) -> DataFrame:
    """The documents with a number ``_row`` for each row, stored so that it stays the same."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each distinct text, with all its columns, whatever their names."""
    rows = numbered_rows(docs.select(F.struct("*").alias("document")))
    kept = copies(rows.select("_row", "document.doc_id", "document.text")).where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select("document.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy of it that stays and how many there are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return copies(numbered_rows(docs)).drop("_row")
