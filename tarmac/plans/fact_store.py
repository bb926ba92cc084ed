"""Materialise the flight fact once and let every report read it.

Almost every report starts from the fact.  Re-deriving it from the raw feed
per report would repeat the one big shuffle (latest version per record) for
each of them.  Instead the fact is written once as Parquet to the shared
folder and read back: downstream scans then get column pruning and
filter pushdown, and a lost executor costs a re-read of a file, not a replay
of the raw load.

A load is used until the raw feed changes.  It then replaces the earlier one,
but only when it is complete and its row counts add up.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.dims import build_airport_dim, build_carrier_dim
from tarmac.operators.fact import latest_versions, normalise, with_quarantine_rule
from tarmac.plans.published import kept, newest
from tarmac.schema import AIRLINES, AIRPORTS, FLIGHT_COLUMNS, FLIGHTS
from tarmac.sources.tables import read_flight_records, table_path

log = logging.getLogger(__name__)

TABLES = ("flights", "quarantine", "airlines", "airports", "counts")
COUNTS = "raw_rows long, superseded_rows long, quarantined_rows long, loaded_rows long, carriers long, airports long"


def fact_paths(folder: str) -> dict[str, str]:
    """Where a load in ``folder`` has its tables."""
    return {name: os.path.join(folder, name) for name in TABLES}


def write_fact_tables(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Load raw rows into the fact, quarantine and both dimensions under ``out_dir``.

    The latest versions are computed once (one shuffle on record_id) and written as they
    are; both the fact and the quarantine are made from that table, so no executor has to
    hold them.  Each table replaces any earlier load in the same folder.  At last the written
    tables are counted; the load fails if they do not account for every raw row.
    """
    spark, paths = raw.sparkSession, fact_paths(out_dir)
    latest = os.path.join(out_dir, "latest_versions")
    with_quarantine_rule(latest_versions(raw, versions="versions")).write.mode("overwrite").parquet(latest)
    checked = spark.read.parquet(latest)
    fact = normalise(checked.filter(F.col("rule").isNull()))
    quarantine = checked.filter(F.col("rule").isNotNull()).select(
        "record_id", "source_file", "ingested_at", "rule"
    )
    fact.select(*FLIGHT_COLUMNS).write.mode("overwrite").parquet(paths["flights"])
    quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    superseded = checked.agg(F.coalesce(F.sum(F.col("versions") - 1), F.lit(0))).first()[0]
    written = spark.read.schema(FLIGHTS).parquet(paths["flights"])
    build_carrier_dim(written).write.mode("overwrite").parquet(paths["airlines"])
    build_airport_dim(written).write.mode("overwrite").parquet(paths["airports"])

    quarantined, loaded, carriers, airports = (
        spark.read.parquet(paths[name]).count() for name in ("quarantine", "flights", "airlines", "airports")
    )
    counts = (raw.count(), superseded, quarantined, loaded, carriers, airports)
    if counts[0] != superseded + quarantined + loaded:
        raise ValueError(
            f"{counts[0]} raw rows, but {superseded} superseded, {quarantined} quarantined and {loaded} loaded"
        )
    spark.createDataFrame([counts], COUNTS).coalesce(1).write.mode("overwrite").parquet(paths["counts"])
    log.info("loaded %d of %d raw rows into %s", loaded, counts[0], paths["flights"])
    return paths


def fact_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Paths of the loaded fact tables for ``data_dir``, loading them if the raw feed is new."""

    def load(folder: str) -> None:
        write_fact_tables(read_flight_records(spark, data_dir), folder)

    return fact_paths(kept(spark, "flight_fact", table_path(data_dir, "flight_records"), load))


def last_loaded(spark: SparkSession, data_dir: str) -> dict[str, str] | None:
    """Paths of the last complete load for ``data_dir``, whatever has arrived since."""
    folder = newest(spark, "flight_fact", table_path(data_dir, "flight_records"))
    return fact_paths(folder) if folder else None


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row that accounts for every raw row of the load, and counts the dimensions."""
    return spark.read.schema(COUNTS).parquet(fact_tables(spark, data_dir)["counts"])


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight fact derived from ``data_dir``'s raw feed."""
    return spark.read.schema(FLIGHTS).parquet(fact_tables(spark, data_dir)["flights"])


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(fact_tables(spark, data_dir)["quarantine"])


def loaded_dimensions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    paths = fact_tables(spark, data_dir)
    return (
        spark.read.schema(AIRLINES).parquet(paths["airlines"]),
        spark.read.schema(AIRPORTS).parquet(paths["airports"]),
    )
