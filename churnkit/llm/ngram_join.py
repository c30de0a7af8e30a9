"""Components of documents by the exact Jaccard similarity of their word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.grams import shingles
from churnkit.llm.similar_sets import band_keys, partition_keys, shared_key_clusters, similar_sets
from churnkit.llm.tables import stored


#: From this similarity up, blocking keys are sure to find every link.  Below it they would
#: rest on so few shingles that common passages join most of a corpus; MinHash keys find nearly all links.
CERTAIN = 90
#: Bits of the filter that keeps texts without a possible partner out of the shuffle: 16 MB at most.
FILTER_BITS = 1 << 27


def texts_in_clusters(texts: DataFrame, clusters: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """(node, cluster, data): the text of each node in ``clusters``, (node, root), once.

    One row stands for all copies of a text.  A bitmap of the hashes of these rows is sent to all
    tasks and drops nearly all other texts where they are read, so only texts that have a possible partner are shuffled.
    The bitmap never drops a text that is asked for; when very many are, more of the others pass, and the join drops those.
    """
    first = texts.groupBy("node").agg(F.min("doc_id").alias("_doc")).withColumnRenamed("node", "_node")
    chosen = stored(first.join(clusters.withColumnRenamed("node", "_node"), "_node"), "chosen")
    place = lambda *row: F.pmod(F.xxhash64(*row), F.lit(bits)) + 1
    marked = chosen.select(place("_node", "_doc").alias("place"))
    bitmap = marked.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    asked = texts.withColumn("place", place("node", "doc_id")).withColumn("bit", F.bitmap_bit_position("place"))
    byte = F.conv(F.hex(F.substring("bitmap", F.expr("cast(bit div 8 + 1 as int)"), F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number("place") == F.col("bucket")) & (F.floor(byte / F.pow(F.lit(2), F.col("bit") % 8)) % 2 == 1)
    asked = asked.join(F.broadcast(bitmap), marked, "left_semi")
    found = asked.join(chosen, (F.col("node") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
    return found.select("node", F.col("root").alias("cluster"), F.col("text").alias("data")).dropDuplicates(["node"])


def ngram_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, node, n_shingles, root, component_id): one row for each document.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A document is the set of its distinct ``width``-word shingles; a
    shorter one has its whole word sequence as its only shingle.  Documents link
    when their Jaccard similarity is ``percent`` or more, and ``component_id`` is
    the least doc_id that a document reaches by links, itself included.  Each link
    is verified exactly, whatever the size of a group.  From 90% up none is missed; below, a pair
    at 80% is missed in one case of 2,500.

    A null text, or one without words, has no shingles and links to nothing: its
    component is its own doc_id.  A null doc_id takes part, but is a component's
    name only if all its ids are null.  Repeated rows all come back.  Columns
    other than doc_id and text are ignored.  ``node`` identifies the text, and ``root`` the
    component also where doc_ids are null or repeat; it is null without shingles.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("node"))

    def keys_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = (shingles(x.as_py(), width) for x in batch["text"])
        found = [partition_keys(s, percent) if percent >= CERTAIN else band_keys(s) for s in sets]
        return np.concatenate(found), np.repeat(batch["node"].to_numpy(), [len(x) for x in found])

    filled = texts.where("text is not null")
    members = texts_in_clusters(filled, shared_key_clusters(filled.select("node", "text"), keys_of))
    roots = similar_sets(members, percent, lambda text: shingles(text, width))
    count = F.arrow_udf(lambda column: pa.array([len(shingles(x.as_py(), width)) for x in column], pa.int64()), "long")
    counted = stored(texts.select("doc_id", "node", count("text").alias("n_shingles")), "counted").join(roots, "node", "left")
    named = stored(counted.select("doc_id", "node", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("root")), "named")
    least = stored(named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")), "least")
    return named.join(least, "root", "left").select("doc_id", "node", "n_shingles", "root", F.coalesce("least", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each component the row with the least doc_id stays.

    All columns are kept.  Documents without words all stay.  A null doc_id counts as
    larger than all others.  Of rows with the same doc_id and component, one text stays.
    """
    found = ngram_components(docs, width, percent)
    other = found.where("n_shingles > 0").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node")).alias("first"))
    stay = other.select(F.col("first.doc_id").alias("_id"), F.col("first.node").alias("_node"))
    stay = stay.union(found.where("n_shingles = 0").select("doc_id", "node")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["_id"]) & (F.xxhash64(docs["text"]) == stay["_node"]), "left_semi")


def document_ngram_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 90% of their three-word shingles."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return ngram_components(docs, 3, 90).drop("node", "root")
