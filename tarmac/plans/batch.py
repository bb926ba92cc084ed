"""Batch jobs that write tables: question catalog, EDA outputs, exports, layouts, merges.

Every job takes its input DataFrames and an output folder, writes what it
must, and returns a DataFrame read back from what it wrote, so the returned
result is the stored result.
"""

from __future__ import annotations

import os
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import charts, hypothesis
from tarmac.operators.fact import RAW_COLUMNS, latest_versions
from tarmac.operators.reports import BUSINESS_QUESTIONS
from tarmac.plans import record_store
from tarmac.schema import FLIGHT_COLUMNS, FLIGHTS

STATUS_SCHEMA = "question string, status string, n_rows long, message string"


def run_question_catalog(
    flights: DataFrame,
    out_dir: str,
    catalog: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """Run each named question, write its result as its own table, record a status each.

    A failing question is recorded as 'failed' with its error text and the
    others still run.  The status table is written beside the results.
    """
    spark = flights.sparkSession
    catalog = catalog or BUSINESS_QUESTIONS
    statuses = []
    for name, build in catalog.items():
        path = os.path.join(out_dir, name)
        try:
            build(flights).write.mode("overwrite").parquet(path)
            n = spark.read.parquet(path).count()
            statuses.append((name, "ok", n, None))
        except Exception as exc:  # a failed question must not stop the batch
            message = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            statuses.append((name, "failed", None, message))
    status = spark.createDataFrame(statuses, STATUS_SCHEMA)
    status_path = os.path.join(out_dir, "_status")
    status.coalesce(1).write.mode("overwrite").parquet(status_path)
    return spark.read.schema(STATUS_SCHEMA).parquet(status_path)


# Chart datasets the exploratory analysis publishes.
EDA_CHARTS = {
    "arrival_delay_histogram": charts.arrival_delay_histogram,
    "carrier_delay_rate_chart": charts.carrier_delay_rate_chart,
    "hour_month_heatmap": charts.hour_month_heatmap,
    "monthly_delay_rate": charts.monthly_delay_rate,
}


def eda_statistics_report(flights: DataFrame, out_dir: str) -> DataFrame:
    """Write the four chart datasets and the three-test report; return the report."""
    spark = flights.sparkSession
    for name, build in EDA_CHARTS.items():
        build(flights).write.mode("overwrite").parquet(os.path.join(out_dir, name))
    report_path = os.path.join(out_dir, "statistics_report")
    hypothesis.statistics_report(flights).coalesce(1).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def export_fact_csv(flights: DataFrame, out_dir: str) -> DataFrame:
    """Write the fact as header-carrying CSV files and read them back with the fact schema.

    Dates are written as YYYY-MM-DD, nulls as empty fields, and text holding
    commas or quotes is quoted; reading back with the declared schema gives
    the same rows.  (An empty string is written as a quoted ``""`` but, like any
    empty field, reads back as null; the fact holds no empty strings.)
    """
    spark = flights.sparkSession
    path = os.path.join(out_dir, "flights_csv")
    (
        flights.select(*FLIGHT_COLUMNS)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return (
        spark.read.schema(FLIGHTS)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_partitioned_fact(flights: DataFrame, out_dir: str) -> tuple[str, DataFrame]:
    """Write the fact partitioned by flight year and month, sorted by carrier and origin.

    Rows are range-partitioned on (year, month, carrier, origin, flight_id)
    before the write: a month is spread over as many tasks as its size needs
    (the flight id keeps even one hot carrier-airport pair splittable), and each
    task writes few, sorted files instead of one file per month it happens to hold.
    """
    path = os.path.join(out_dir, "flights_by_month")
    laid_out = (
        flights.withColumn("flight_year", F.year("flight_date"))
        .withColumn("flight_month", F.month("flight_date"))
        .repartitionByRange("flight_year", "flight_month", "carrier_code", "origin", "flight_id")
        .sortWithinPartitions("flight_year", "flight_month", "carrier_code", "origin")
    )
    laid_out.write.mode("overwrite").partitionBy("flight_year", "flight_month").parquet(path)
    stored = flights.sparkSession.read.parquet(path)
    counts = stored.groupBy("flight_year", "flight_month").agg(F.count("*").alias("n_rows"))
    return path, counts.select(
        F.col("flight_year").cast("int"), F.col("flight_month").cast("int"), "n_rows"
    )


def revision_report(latest: DataFrame) -> DataFrame:
    """Per record delivered in at least two versions: first and last delivery, delay and label change.

    ``latest`` has the latest version of every record, with what ``latest_versions`` tells of the
    others in ``revisions``.  Versions are distinct raw rows.  A delay of minus zero is reported as zero.
    """
    first = F.col("revisions.first")
    return latest.where("revisions.n > 1").select(
        "record_id",
        F.col("revisions.n").alias("n_versions"),
        first["ingested_at"].alias("first_ingested_at"),
        F.col("ingested_at").alias("last_ingested_at"),
        (first["ArrDelayMinutes"] + F.lit(0.0)).alias("arr_delay_before"),
        (F.col("ArrDelayMinutes") + F.lit(0.0)).alias("arr_delay_after"),
        (~first["IsDelayed15"].eqNullSafe(F.col("IsDelayed15"))).alias("label_changed"),
    )


def fact_revision_merge(raw: DataFrame, out_dir: str) -> DataFrame:
    """Merge the delivered rows into the fact under ``out_dir`` and report the revised records.

    Both need the versions of each record side by side, so the rows are shuffled by record once for both.
    """
    latest = latest_versions(raw.select(*RAW_COLUMNS), revisions="revisions").persist()
    incremental_fact_load(latest, out_dir, latest_only=True)
    report_path = os.path.join(out_dir, "revisions")
    revision_report(latest).write.mode("overwrite").parquet(report_path)
    latest.unpersist()
    return raw.sparkSession.read.parquet(report_path)


def incremental_fact_load(raw: DataFrame, out_dir: str, latest_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Merge what has arrived since the last load into the fact; returns (fact, quarantine).

    A load takes the rows from the latest ``ingested_at`` already applied on, whichever file they
    are in; rows without a time are looked at each time.  After a stop, the next call repeats the
    load under the same number.  A call that finds nothing new changes nothing.  ``latest_only``
    says that ``raw`` has only the latest version of each record.
    """
    spark = raw.sparkSession
    applied = record_store.state(spark, out_dir)
    if applied.until_micros is not None:
        since = F.timestamp_micros(F.lit(applied.until_micros))
        raw = raw.where(F.col("ingested_at").isNull() | (F.col("ingested_at") >= since))
    record_store.merge(raw, out_dir, (applied.load or 0) + 1, latest_only).release()
    return record_store.current_fact(spark, out_dir)
