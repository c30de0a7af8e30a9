"""Streaming ingest of extract files: conform, quarantine, insert new accounts, optionally score.

The extract arrives as files in a landing folder and is read with Structured
Streaming's file source (explicit schema, oldest file first).  Each micro-batch
is handled in ``foreachBatch``:

* rejected rows are written to ``quarantine/batch=<id>``;
* accepted rows whose key is neither in the base table nor inserted by an
  earlier batch insert one account each (first by received_at, file_name,
  row_no), written to ``inserts/batch=<id>`` with created_at = received_at;
* with a churn model, the inserted accounts are scored into ``scores/batch=<id>``.

Every output of batch N is a pure function of its input and of batches before
N (new ids start after the base table's largest id, taken once per run, and
after the ids of earlier batches), and is written by overwriting its own
``batch=N`` folder, so a batch replayed
after a restart (Spark re-runs the last uncommitted batch from the checkpoint)
rewrites the same rows: nothing is lost and nothing is inserted twice.  The
table is never rewritten per batch; only the new rows are appended.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnkit.operators.conform import conform_extract, reject_extract_rows
from churnkit.operators.load import as_new_subscribers, insert_if_absent, next_id
from churnkit.plans.models import score_churn
from churnkit.sources.schema import RAW_COLUMNS, SUBSCRIBERS_SCHEMA
from churnkit.sources.tables import read_version
from churnkit.streaming.parts import merge_parts, read_parts, run_stream

#: Batches after which the inserted accounts are merged into one folder, so that a late batch reads no more folders than an early one.
MERGE_EVERY = 16

# Landing files carry the raw text cells and where and when each row came from.
EXTRACT_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("churn_prediction", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
    ]
)


def current_table(spark: SparkSession, base_location: str, inserts_location: str, below: int | None = None) -> DataFrame:
    """Base subscribers version plus the accounts inserted by committed batches."""
    base = read_version(spark, base_location)
    inserted = read_parts(spark, inserts_location, SUBSCRIBERS_SCHEMA, below)
    return base.select(SUBSCRIBERS_SCHEMA.fieldNames()).unionByName(inserted)


def stream_extracts(
    spark: SparkSession,
    landing: str,
    base_location: str,
    output_location: str,
    churn_model: PipelineModel | None = None,
    max_files_per_trigger: int = 1,
    stop_after_batches: int | None = None,
    broadcast_keys_below: int = 1_000_000,
) -> DataFrame:
    """Run the ingest stream over every file in ``landing`` and return the resulting table.

    Progress lives in ``<output_location>/checkpoint``; calling again continues
    where the last run stopped.  ``stop_after_batches`` ends a run early (used
    to show that a restart neither loses nor repeats rows).  A batch with fewer
    distinct keys than ``broadcast_keys_below`` looks its keys up in the table
    by broadcasting them instead of shuffling the table's keys.
    """
    inserts = f"{output_location}/inserts"
    quarantine = f"{output_location}/quarantine"
    scores = f"{output_location}/scores"
    base_next_id = next_id(read_version(spark, base_location))

    known_keys = read_version(spark, base_location).select("customer_id").persist()
    free_id: dict[int, int] = {}  # the first free id of the batch that comes next in this run

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id % MERGE_EVERY == 0:
            merge_parts(session, inserts, SUBSCRIBERS_SCHEMA, least=MERGE_EVERY)
        earlier = read_parts(session, inserts, SUBSCRIBERS_SCHEMA, below=batch_id)
        first_id = free_id.pop(batch_id, None) or max(base_next_id, next_id(earlier))
        batch = batch.persist()
        reject_extract_rows(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        new_rows = insert_if_absent(conform_extract(batch), known_keys.union(earlier.select("customer_id")), broadcast_keys_below)
        accounts = as_new_subscribers(new_rows, None, first_id)
        target = f"{inserts}/batch={batch_id}"
        accounts.write.mode("overwrite").parquet(target)
        batch.unpersist()
        written = session.read.schema(SUBSCRIBERS_SCHEMA).parquet(target)
        free_id[batch_id + 1] = max(first_id, next_id(written))
        if churn_model is not None:
            score_churn(churn_model, written).select(SCORE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
                f"{scores}/batch={batch_id}"
            )

    stream = (
        spark.readStream.schema(EXTRACT_STREAM_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(landing)
    )
    try:
        run_stream(stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{output_location}/checkpoint"), stop_after_batches)
    finally:
        known_keys.unpersist()
    return current_table(spark, base_location, inserts)


def stream_quarantine(spark: SparkSession, output_location: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("row_no", T.IntegerType()),
            T.StructField("customerid", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return read_parts(spark, f"{output_location}/quarantine", schema)


def stream_scores(spark: SparkSession, output_location: str) -> DataFrame:
    return read_parts(spark, f"{output_location}/scores", SCORE_SCHEMA)
