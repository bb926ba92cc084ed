"""Data-quality checks on the raw feed and on the loaded fact.

Checks that compare whole raw rows compare digests of them.  Only the record id, the file, the load
time and the digest of a row cross the network, and repeats within a task are counted there first.
A record that is sent again and again therefore stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.expressions import parse_flight_date, season_of_month
from tarmac.operators.fact import RAW_COLUMNS, latest_versions, quarantine_rule
from tarmac.schema import RAW_FLIGHT_RECORDS


def row_digest() -> Column:
    """SHA-256 over all columns of a raw row; equal for equal rows, with nulls equal and 0.0 equal to -0.0."""
    exact = {"timestamp": F.unix_micros, "double": lambda value: value + F.lit(0.0)}
    values = [exact.get(f.dataType.typeName(), lambda value: value)(F.col(f.name)).alias(f.name) for f in RAW_FLIGHT_RECORDS.fields]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def distinct_versions(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row, as its digest, with ``copies`` = how often it occurs."""
    keys = ["record_id", "source_file", "ingested_at"]
    return raw.select(*keys, row_digest().alias("version")).groupBy(*keys, "version").agg(F.count("*").alias("copies"))


def record_key_violations(raw: DataFrame) -> DataFrame:
    """Record ids delivered in more than one row: exact repeats or differing revisions."""
    per_record = distinct_versions(raw).groupBy("record_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count("*").cast("long").alias("n_versions"),
    )
    return per_record.filter(F.col("n_rows") > 1).select(
        "record_id",
        "n_rows",
        "n_versions",
        F.when(F.col("n_versions") == 1, F.lit("repeat")).otherwise(F.lit("revision")).alias("kind"),
    )


def per_file_and_record(raw: DataFrame) -> DataFrame:
    """Rows, distinct rows and first and last load time of every record in every file."""
    return distinct_versions(raw).groupBy("source_file", "record_id").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"),
        F.min("ingested_at").alias("first_load"), F.max("ingested_at").alias("last_load"),
    )


def resend_report(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, exact re-sent rows, and record ids that were revised.

    A record counts as revised when it was delivered with more than one
    ``ingested_at`` anywhere in the feed (a differing row with another load time).
    """
    files = F.collect_list(F.struct("source_file", "rows", "distinct_rows")).alias("files")
    revised = (F.min("first_load") != F.max("last_load")).cast("int").alias("revised")
    per_record = per_file_and_record(raw).groupBy("record_id").agg(files, revised)
    return per_record.select("revised", F.inline("files")).groupBy("source_file").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("n_exact_repeats"),
        F.coalesce(F.sum("revised"), F.lit(0)).cast("long").alias("n_revised_ids"),
    )


def dedup_distinct_flights(raw: DataFrame) -> DataFrame:
    """Per delivered file, the size of each deduplication step down to the loaded fact."""
    sizes = per_file_and_record(raw).groupBy("source_file").agg(
        F.sum("rows").cast("long").alias("raw_rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.count("*").cast("long").alias("distinct_records"),
    )
    latest = latest_versions(raw)
    loaded = latest.groupBy(F.col("source_file").alias("file")).agg(F.count_if(quarantine_rule(latest).isNull()).alias("loaded"))
    return sizes.join(loaded, F.col("source_file").eqNullSafe(F.col("file")), "left").select(
        *sizes.columns, F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded")
    )


def file_month_index(source_file: str = "source_file") -> F.Column:
    """Months since year 0 of the ``YYYY_MM`` in a file name, null when absent."""
    y = F.regexp_extract(F.col(source_file), r"(\d{4})_(\d{2})", 1)
    m = F.regexp_extract(F.col(source_file), r"(\d{4})_(\d{2})", 2)
    return F.when(y != "", y.cast("int") * 12 + m.cast("int") - 1)


def date_month_index(d: F.Column) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def late_file_report(raw: DataFrame) -> DataFrame:
    """Per file: rows with a parsed date, rows from an earlier flight month, largest lag."""
    flight_date = parse_flight_date("FlightDate")
    lag = file_month_index() - date_month_index(flight_date)
    late = flight_date.isNotNull() & (lag >= 1)
    return raw.groupBy("source_file").agg(
        F.count(flight_date).alias("n_rows"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("int").alias("max_lag_months"),
    )


def cancelled_measure_violations(raw: DataFrame) -> DataFrame:
    """Distinct raw rows of cancelled flights that still carry delay measures."""
    cause_filled = F.col("DelayCause").isNotNull() & (F.trim(F.col("DelayCause")) != "")
    n_filled = (
        F.col("DepDelayMinutes").isNotNull().cast("int")
        + F.col("ArrDelayMinutes").isNotNull().cast("int")
        + F.col("IsDelayed15").isNotNull().cast("int")
        + cause_filled.cast("int")
    )
    flagged = raw.filter(F.col("Cancelled") == 1).withColumn("n_filled", n_filled)
    return (
        flagged.filter(F.col("n_filled") > 0)
        .dropDuplicates(RAW_COLUMNS)
        .select("record_id", "ingested_at", F.col("n_filled").cast("int").alias("n_filled"))
    )


def label_consistency_check(flights: DataFrame) -> DataFrame:
    """Operated flights whose 15-minute label disagrees with their arrival delay."""
    arr = F.col("arr_delay_minutes")
    expected = F.when(arr >= 15, F.lit(1)).when(arr < 15, F.lit(0))
    return (
        flights.filter(F.col("cancelled") == 0)
        .withColumn("expected_label", expected.cast("int"))
        .filter(~F.col("is_delayed_15").eqNullSafe(F.col("expected_label")))
        .select("flight_id", "arr_delay_minutes", "is_delayed_15", "expected_label")
    )


def calendar_consistency_check(flights: DataFrame) -> DataFrame:
    """Flights whose delivered weekday, month or season disagrees with the flight date."""
    d = F.col("flight_date")
    derived = flights.select(
        "flight_id",
        "flight_date",
        "day_of_week",
        F.weekday(d).cast("int").alias("derived_day_of_week"),
        "month",
        F.month(d).cast("int").alias("derived_month"),
        "season",
        season_of_month(F.month(d)).alias("derived_season"),
    )
    checks = [
        ("day_of_week", ~F.col("day_of_week").eqNullSafe(F.col("derived_day_of_week"))),
        ("month", ~F.col("month").eqNullSafe(F.col("derived_month"))),
        ("season", ~F.col("season").eqNullSafe(F.col("derived_season"))),
    ]
    mismatch = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in checks])
    return derived.withColumn("mismatch", mismatch).filter(F.col("mismatch") != "")


def referential_violations(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Fact values missing from the reference lists (carrier, origin, dest).

    Each fact column is first reduced to its distinct values with counts
    (partial aggregation), and only those few rows are anti-joined with the
    reference list.
    """
    carriers = airlines.select(F.col("carrier_code").alias("ref"))
    ports = airports.select(F.col("airport_code").alias("ref"))
    parts = []
    for column, ref in (("carrier_code", carriers), ("origin", ports), ("dest", ports)):
        counts = (
            flights.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("bad_value"))
            .agg(F.count("*").alias("n_rows"))
        )
        missing = counts.join(ref, counts["bad_value"] == ref["ref"], "left_anti")
        parts.append(missing.select(F.lit(column).alias("column_name"), "bad_value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# SQL statements of the raw-feed checks over ``flight_records``.
RECORD_KEY_VIOLATIONS_SQL = """
SELECT record_id, SUM(copies) AS n_rows, COUNT(*) AS n_versions,
  CASE WHEN COUNT(*) = 1 THEN 'repeat' ELSE 'revision' END AS kind
FROM (SELECT *, COUNT(*) AS copies FROM flight_records GROUP BY ALL)
GROUP BY record_id HAVING SUM(copies) > 1
"""

LATE_FILE_REPORT_SQL = """
WITH p AS (
  SELECT source_file,
    CASE WHEN regexp_matches(trim(FlightDate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(FlightDate), '%Y-%m-%d') AS DATE)
         WHEN regexp_matches(trim(FlightDate), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(trim(FlightDate), '%m/%d/%Y') AS DATE) END AS d,
    CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 1) AS INTEGER) * 12 + CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 2) AS INTEGER) - 1 AS fm
  FROM flight_records
), l AS (SELECT *, fm - (year(d) * 12 + month(d) - 1) AS lag FROM p)
SELECT source_file, COUNT(d) AS n_rows,
  COUNT(CASE WHEN d IS NOT NULL AND lag >= 1 THEN 1 END) AS n_late,
  CAST(COALESCE(MAX(CASE WHEN d IS NOT NULL AND lag >= 1 THEN lag END), 0) AS INTEGER) AS max_lag_months
FROM l GROUP BY source_file
"""

LABEL_CONSISTENCY_CHECK_SQL = """
SELECT flight_id, arr_delay_minutes, is_delayed_15, expected_label FROM (
  SELECT *, CASE WHEN arr_delay_minutes >= 15 THEN 1 WHEN arr_delay_minutes < 15 THEN 0 END AS expected_label
  FROM flights WHERE cancelled = 0
) WHERE is_delayed_15 IS DISTINCT FROM expected_label
"""

REFERENTIAL_VIOLATIONS_SQL = """
SELECT 'carrier_code' AS column_name, carrier_code AS bad_value, COUNT(*) AS n_rows FROM flights
WHERE carrier_code IS NOT NULL AND carrier_code NOT IN (SELECT carrier_code FROM airlines) GROUP BY 2
UNION ALL
SELECT 'origin', origin, COUNT(*) FROM flights
WHERE origin IS NOT NULL AND origin NOT IN (SELECT airport_code FROM airports) GROUP BY 2
UNION ALL
SELECT 'dest', dest, COUNT(*) FROM flights
WHERE dest IS NOT NULL AND dest NOT IN (SELECT airport_code FROM airports) GROUP BY 2
"""
