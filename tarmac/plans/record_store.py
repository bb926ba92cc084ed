"""The current version of every delivered record, kept up to date load by load.

Rows are stored as plain Parquet by load and flight month.  A load rewrites only the months in
which a record changes, under its own number, and then notes for every month which load has its
rows.  That note is what readers go by: a load that stops before it leaves all as it was, and one
that is repeated replaces what it wrote.  Rows of months that were rewritten since are left to
their owner to remove.

The fact and the quarantine are projections of the stored rows, so reading them takes no shuffle.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.expressions import parse_flight_date
from tarmac.operators.fact import RAW_COLUMNS, latest_versions, normalise, version_key, with_quarantine_rule
from tarmac.schema import FLIGHT_COLUMNS, RAW_FLIGHT_RECORDS

STORED = T.StructType([*RAW_FLIGHT_RECORDS.fields, T.StructField("flight_month", T.IntegerType())])
NOTED = T.StructType().add("month", T.IntegerType()).add("stored_by", T.LongType()).add("until_micros", T.LongType())


def flight_month() -> Column:
    """Months since the year 0; -1 for a row without a readable date."""
    date = parse_flight_date("FlightDate")
    return F.coalesce(F.year(date) * 12 + F.month(date) - 1, F.lit(-1))


def write_load(rows: DataFrame, path: str, load: int, *partitions: str) -> None:
    """Write ``rows`` as the partition of ``load``, replacing what an earlier try left there."""
    (
        rows.withColumn("load", F.lit(load).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load", *partitions).parquet(path)
    )


def read_loads(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all loads with their number in ``load``; empty before the first one."""
    with_load = T.StructType([*schema.fields, T.StructField("load", T.LongType())])
    try:
        return spark.read.schema(with_load).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], with_load)


class State(NamedTuple):
    """What the store holds after a load: which load has the rows of each month, and how far deliveries are applied."""

    load: int | None
    months: dict[int, int]
    until_micros: int | None


def state(spark: SparkSession, store_dir: str, before: int | None = None) -> State:
    """The state after the last load, or after the last one ``before`` a load."""
    noted = read_loads(spark, os.path.join(store_dir, "applied"), NOTED)
    if before is not None:
        noted = noted.where(F.col("load") < before)
    last = noted.agg(F.max("load")).first()[0]
    rows = noted.where(F.col("load") == last).collect() if last is not None else []  # a row per month
    return State(last, {r.month: r.stored_by for r in rows if r.month is not None}, max((r.until_micros for r in rows if r.until_micros), default=None))


def stored_rows(spark: SparkSession, store_dir: str, months: dict[int, int]) -> DataFrame:
    """The current version of every record in the given months; only their files are read."""
    rows = read_loads(spark, os.path.join(store_dir, "records"), STORED)
    by_load: dict[int, list[int]] = {}
    for month, load in months.items():
        by_load.setdefault(load, []).append(month)
    wanted = F.lit(False)
    for load, own in by_load.items():
        wanted |= (F.col("load") == load) & F.col("flight_month").isin(own)
    return rows.where(wanted).select(*RAW_COLUMNS, "flight_month")


class Change(NamedTuple):
    """The records that a load changes: their versions before it (none for new ones) and after it."""

    before: DataFrame
    after: DataFrame
    persisted: tuple[DataFrame, ...]

    def release(self) -> None:
        for rows in self.persisted:
            rows.unpersist()


def merge(rows: DataFrame, store_dir: str, load: int, latest_only: bool = False) -> Change:
    """Merge raw rows into the store as ``load``; returns what changed.

    ``latest_only`` says that the rows are the latest versions already, one per record.

    Months are found by ids alone.  Then only the months of changed records are read in full and
    written anew, the old month of a record whose date has changed included.  If nothing changes,
    nothing is written.  The result is held in memory until it is released.
    """
    spark = rows.sparkSession
    now = state(spark, store_dir, before=load)
    rows = rows.select(*RAW_COLUMNS)
    incoming = (rows if latest_only else latest_versions(rows)).persist()
    ids = incoming.select("record_id")

    if now.months:
        places = stored_rows(spark, store_dir, now.months).select("record_id", "flight_month")
        homes = {r.flight_month for r in places.join(ids, "record_id", "left_semi").select("flight_month").distinct().collect()}
        stored = stored_rows(spark, store_dir, {m: now.months[m] for m in homes}).select(*RAW_COLUMNS)
        known = stored.join(ids, "record_id", "left_semi").persist()
        old = known.select("record_id", version_key(known).alias("old_key"))
        newer = F.col("old_key").isNull() | (version_key(incoming) < F.col("old_key"))
        after = incoming.join(old, "record_id", "left").where(newer).select(*RAW_COLUMNS).persist()
        before = known.join(after, "record_id", "left_semi")
    else:
        known, after = incoming.limit(0), incoming
        before = known

    touched = {r.month for r in before.unionByName(after).select(flight_month().alias("month")).distinct().collect()}
    if touched:
        kept = stored_rows(spark, store_dir, {m: now.months[m] for m in touched if m in now.months})
        kept = kept.join(after.select("record_id"), "record_id", "left_anti")
        written = kept.unionByName(after.withColumn("flight_month", flight_month()))
        write_load(written.hint("rebalance", "flight_month"), os.path.join(store_dir, "records"), load, "flight_month")
        until = incoming.agg(F.unix_micros(F.max("ingested_at"))).first()[0]
        until = max(filter(None, (until, now.until_micros)), default=None)
        months = now.months | dict.fromkeys(touched, load)
        noted = spark.createDataFrame([(month, by, until) for month, by in months.items()], NOTED)
        write_load(noted.coalesce(1), os.path.join(store_dir, "applied"), load)
    return Change(before, after, (incoming, known, after))


def current_fact(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """(fact, quarantine) after the last load."""
    checked = with_quarantine_rule(stored_rows(spark, store_dir, state(spark, store_dir).months))
    fact = normalise(checked.where("rule is null")).select(*FLIGHT_COLUMNS)
    return fact, checked.where("rule is not null").select("record_id", "source_file", "ingested_at", "rule")
