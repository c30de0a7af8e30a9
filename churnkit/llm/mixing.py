"""A mix of documents that takes words from several sources in given proportions.

Documents get hash-random keys.  Within a source they are sorted into ranges of
keys; the words of the ranges before a document and of those before it in its own
range place it in the source.  A source is taken whole as often as its target
allows, and then from its first document on until the target is met.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.tables import stored
from churnkit.operators.load import numbered

WHITE = r"\x20\x09-\x0D"
RANGE_ROWS = 100_000
#: Words that a source may give for each of its own: it is never taken more than twice.
REPEATS = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150) -> DataFrame:
    """(source_key, source_size, target): how many words the mix takes from each source.

    ``sizes`` has one row for each source.  In the order of their keys the sources weigh
    ``weights``, repeated as needed, and share ``percent`` of all words by weight.  A
    target ends at ``REPEATS`` times the source's size; what is over goes to the others by weight.
    """
    placed = numbered(sizes.orderBy("source_key"), 0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("id") % len(weights) + 1).cast("int"))
    weighed = stored(placed.select("source_key", "source_size", (F.col("source_size") * REPEATS).alias("most"), weight.alias("weight")), "sources")
    budget = (weighed.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    level, full = 0.0, None  # words for each unit of weight, and how many sources have all they can give
    while True:
        at_end = F.col("most") <= F.col("weight") * level
        now = weighed.agg(F.count_if(at_end).alias("full"), F.sum(F.when(at_end, F.col("most"))).alias("given"), F.sum(F.when(~at_end, F.col("weight"))).alias("open")).first()
        if now.full == full:
            break
        level, full = (budget - (now.given or 0)) / now.open if now.open else float("inf"), now.full
    return weighed.select("source_key", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def mix_shares(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, seed: int = 42, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, size, source_size, target, taken, source): one row for each document.

    ``size`` counts words: runs of characters other than ASCII white space.  A null text has none.
    ``taken`` is how many of them the mix takes, repeats counted.  Over a source they add up to its target,
    rounded to a whole word, so one document may be taken in part.  Sources are ordered by code point,
    with a null source last as one of its own.  The keys rest on ``seed``, doc_id and text, so another run agrees
    whatever the partitions; equal rows may change places.  Null doc_ids take part.  Of the other columns those in
    ``keep`` are carried along, if their names are none of the above.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"[^{WHITE}]+")).cast("long")
    source_key = F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b"))
    rows = docs.select("doc_id", "source", *keep, source_key.alias("source_key"), size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    rows = stored(rows, "keys")
    bits = max(8, (rows.count() // RANGE_ROWS).bit_length())
    rows = rows.withColumn("range", F.shiftright("key", 64 - bits))
    ranges = stored(rows.groupBy("source_key", "range").agg(F.sum("size").alias("range_size")), "ranges")
    before = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = ranges.withColumn("start", F.coalesce(F.sum("range_size").over(before), F.lit(0))).drop("range_size")
    targets = source_targets(ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size")), weights, percent)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    starts = starts.join(targets, "source_key").withColumn("rounds", rounds).withColumn("rest", F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long"))
    earlier = Window.partitionBy("source_key", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, ["source_key", "range"]).withColumn("begin", F.col("start") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    last = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("begin")))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("rounds") * F.col("size") + last).cast("long").alias("taken"), "source", *keep)


def mixed_texts(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, seed: int = 42) -> DataFrame:
    """(doc_id, source, epoch, text): the mix itself, a row for each time that a document is taken.

    A document that meets the end of its source's target is cut after its last taken word.  Documents without words are left out.
    """
    taken = mix_shares(docs, weights, percent, seed, ("text",)).where("taken > 0")
    each = taken.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int")
    begun = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"[{WHITE}]*[^{WHITE}]+"), F.lit(0)), F.lit(1), words), "")
    return each.select("doc_id", "source", "epoch", F.when(words == F.col("size"), F.col("text")).otherwise(begun).alias("text"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix_shares(spark.read.parquet(f"{folder}/documents.parquet"))
