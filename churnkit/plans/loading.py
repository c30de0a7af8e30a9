"""The load job: raw extract rows into a new version of the subscribers table.

Steps: make sure the table exists, validate and conform the rows, write the
rejects to a quarantine version, stop before writing when a new key repeats in
'error' mode, and write stored rows plus inserted accounts as one new table
version.  Loading the same extract again inserts nothing, because every key it
carries is then stored.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.features import wall_clock
from churnkit.operators.conform import conform_extract, reject_extract_rows
from churnkit.operators.load import append_new_accounts
from churnkit.operators.refresh import CHANGED, refresh_accounts
from churnkit.sources.tables import (
    committed_versions,
    conform_to_subscribers,
    create_subscribers_table,
    read_version,
    write_version,
)

log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    table_version: int
    quarantine_version: int
    inserted: int
    rejected: int


@dataclass
class RefreshResult:
    table_version: int
    quarantine_version: int
    changed: int
    rejected: int


def adopt_table(spark: SparkSession, existing: DataFrame, table_location: str) -> int:
    """Make an existing subscribers table the first version at a new location.

    A location that already holds a committed version is left untouched.
    """
    versions = committed_versions(spark, table_location)
    if versions:
        return versions[-1]
    return write_version(conform_to_subscribers(existing), table_location, 0)


def seed_subscribers(
    spark: SparkSession,
    raw: DataFrame,
    table_location: str,
    quarantine_location: str,
    load_time: dt.datetime | None = None,
    on_duplicate: str = "error",
) -> LoadResult:
    """Load raw extract rows into the subscribers table at ``table_location``.

    ``raw`` holds the 21 text columns plus file_name, row_no and received_at.
    The new version is committed only after it is completely written; on any
    failure the previous version stays the newest committed one.  The numbers of
    inserted accounts and rejected rows are returned and logged.
    """
    stored = create_subscribers_table(spark, table_location)
    before = stored.count()
    stamp = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    conformed = conform_extract(raw)
    rejects = reject_extract_rows(raw).withColumn("loaded_at", wall_clock(stamp))
    table = append_new_accounts(conformed, stored, stamp, on_duplicate)
    quarantine_version = write_version(rejects, quarantine_location)
    table_version = write_version(table, table_location)
    after = read_version(spark, table_location, table_version).count()
    rejected = read_version(spark, quarantine_location, quarantine_version).count()
    log.info("%s: version %d, %d accounts inserted, %d rows rejected", table_location, table_version, after - before, rejected)
    return LoadResult(table_version, quarantine_version, after - before, rejected)


def refresh_subscribers(
    spark: SparkSession, raw: DataFrame, table_location: str, quarantine_location: str, load_time: dt.datetime | None = None
) -> RefreshResult:
    """Update the stored accounts at ``table_location`` from raw extract rows; nothing is inserted.

    ``raw`` holds the 21 text columns plus file_name, row_no, extracted_at and received_at.  Rejected rows go to the
    quarantine with their reason.  The new version is committed only after it is completely written, so the old one stays
    the newest on any failure.  Both counts are taken while the rows are written.
    """
    stored = read_version(spark, table_location)
    stamp = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rejected, changed = Observation(), Observation()
    rejects = reject_extract_rows(raw).withColumn("loaded_at", wall_clock(stamp)).observe(rejected, F.count(F.lit(1)).alias("rows"))
    table = refresh_accounts(conform_extract(raw), stored).observe(changed, F.count_if(CHANGED).alias("rows")).drop(CHANGED)
    quarantine_version = write_version(rejects, quarantine_location)
    table_version = write_version(table, table_location)
    result = RefreshResult(table_version, quarantine_version, changed.get["rows"], rejected.get["rows"])
    log.info("%s: version %d, %d accounts changed, %d rows rejected", table_location, table_version, result.changed, result.rejected)
    return result
