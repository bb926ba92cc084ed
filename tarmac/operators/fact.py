"""Raw on-time rows -> validated flight fact of the star schema.

The load keeps, per ``record_id``, the latest delivered version (latest
``ingested_at``), rejects rows that break a validation rule into a quarantine
with the rule they broke, and normalises the rest into the fact layout:

* ``flight_id`` = ``record_id``; the flight date parsed from ``YYYY-MM-DD`` or
  ``M/D/YYYY`` text;
* carrier codes trimmed and upper-cased (unknown codes are kept);
* the label cast to an integer; delay measures, label and cause nulled for
  cancelled flights; the cause matched case-insensitively to its canonical name.

Scale: whole rows are shuffled once, by ``record_id``, to pick the latest
version.  ``record_id`` is nearly unique (re-sends repeat it a handful of
times), so this shuffle cannot be skewed by a hot airport or carrier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.expressions import canonical_cause, parse_flight_date
from tarmac.schema import FLIGHT_COLUMNS, RAW_FLIGHT_RECORDS

RAW_COLUMNS = [f.name for f in RAW_FLIGHT_RECORDS.fields]
TIE_BREAK_COLUMNS = [c for c in RAW_COLUMNS if c not in ("record_id", "ingested_at")]

# Validation rules in the order they are checked; a row is filed under the first it breaks.
QUARANTINE_RULES = ["bad_date", "same_airport", "bad_hour"]

# How delivered rows are dealt to tasks; see record_partitions.
MOST_ROWS, FEWEST_ROWS, SLICES = 250_000, 20_000, 12


def version_key(raw: DataFrame) -> Column:
    """One comparable value per version that is smallest for the current version.

    It is a struct compared field by field: later
    ``ingested_at`` first (a missing time last), then a version that passes
    validation, then the column values ascending with nulls last (each value
    paired with its null flag).
    """
    return F.struct(
        F.col("ingested_at").isNull().alias("no_time"),
        (-F.unix_micros("ingested_at")).alias("minus_time"),
        quarantine_rule(raw).isNotNull().alias("rejected"),
        *[
            F.struct(F.col(c).isNull().alias("is_null"), F.col(c).alias("value")).alias(c)
            for c in TIE_BREAK_COLUMNS
        ],
    )


def first_version_key(raw: DataFrame) -> Column:
    """One comparable value per version that is smallest for the one delivered first (a missing time last)."""
    return F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in ("ingested_at", *TIE_BREAK_COLUMNS)])


def record_partitions(n: int) -> int:
    """Over how many tasks ``n`` delivered rows are dealt by record, so that what a task holds does not grow with them."""
    return 1 + max(n // MOST_ROWS, min(SLICES, n // FEWEST_ROWS))


def latest_versions(
    raw: DataFrame, versions: str | None = None, within: list[str] | None = None, revisions: str | None = None
) -> DataFrame:
    """One row per ``record_id``: its latest delivered version.

    Versions are ordered by ``ingested_at`` (latest first); between versions
    delivered at the same instant, one that passes validation is preferred,
    then the column values decide (ascending, nulls last).  Batch, incremental
    and streaming loads all use this one order, so they keep the same version
    of every record.

    Most records are delivered once.  Which ones are not is told from the ids alone; only their rows
    are compared, by the least ``version_key``, which holds all values of its row.  All other rows are
    shuffled as they are and never sorted, so a task holds few of them at a time.  Ids are so small that
    Spark would put many millions of them into one task, so the rows are counted first and dealt by number.

    ``versions`` names a further column with the number of delivered rows of the record, ``revisions``
    one with its number of different versions (``n``) and the ``first`` of them, null for a record
    delivered once.  ``within`` names added columns; a record then keeps its latest version for each
    of their values.
    """
    keys = ["record_id", *(within or [])]
    record = F.struct(*keys)  # never null itself, so rows without an id are joined like all others
    ids = raw.select(record.alias("_record")).repartition(record_partitions(raw.count()), "_record")
    several = ids.groupBy("_record").agg(F.count("*").alias("_n")).where("_n > 1").select("_record").hint("shuffle_hash")
    once, repeated = (raw.join(several, record == F.col("_record"), kind) for kind in ("left_anti", "left_semi"))

    added = {}  # by name: the value for a record delivered once, and the one over the rows of any other
    if versions:
        added[versions] = F.lit(1).cast("long"), F.count("*")
    if revisions:
        first = F.min_by(F.struct("ingested_at", "ArrDelayMinutes", "IsDelayed15"), first_version_key(raw))
        added[revisions] = F.lit(None), F.struct(F.count_distinct(version_key(raw)).alias("n"), first.alias("first"))
    latest = repeated.groupBy(record.alias("_record")).agg(
        F.min(version_key(raw)).alias("_key"), *[over_rows.alias(name) for name, (_, over_rows) in added.items()]
    )
    values = {c: F.col(f"_key.{c}.value") for c in TIE_BREAK_COLUMNS}
    values |= {"ingested_at": F.timestamp_micros(-F.col("_key.minus_time"))} | {c: F.col(f"_record.{c}") for c in keys}
    picked = latest.select(*[values[c].alias(c) for c in raw.columns], *added)
    return once.select("*", *[single.alias(name) for name, (single, _) in added.items()]).union(picked)


def quarantine_rule(df: DataFrame) -> Column:
    """Name of the first validation rule a raw row breaks, null when it passes all."""
    return (
        F.when(parse_flight_date("FlightDate").isNull(), F.lit("bad_date"))
        .when(F.col("Origin") == F.col("Dest"), F.lit("same_airport"))
        .when(~F.col("CRSDepHour").between(0, 23), F.lit("bad_hour"))
    )


def with_quarantine_rule(raw: DataFrame) -> DataFrame:
    return raw.withColumn("rule", quarantine_rule(raw))


def normalise(raw_ok: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Map validated raw rows (one per record) to the fact columns and types.

    ``keep`` names raw columns to carry along unchanged (e.g. the source file).
    """
    cancelled = F.col("Cancelled") == 1
    return raw_ok.select(
        *(keep or []),
        F.col("record_id").alias("flight_id"),
        parse_flight_date("FlightDate").alias("flight_date"),
        F.upper(F.trim(F.col("Reporting_Airline"))).alias("carrier_code"),
        F.col("FlightNum").alias("flight_num"),
        F.col("TailNum").alias("tail_num"),
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("dest"),
        F.col("CRSDepHour").alias("crs_dep_hour"),
        F.col("CRSDepMinute").alias("crs_dep_minute"),
        F.col("CRSElapsedTime").alias("crs_elapsed_time"),
        F.col("Distance").alias("distance"),
        F.col("DayOfWeek").alias("day_of_week"),
        F.col("Month").alias("month"),
        F.col("Season").alias("season"),
        F.when(~cancelled, F.col("DepDelayMinutes")).alias("dep_delay_minutes"),
        F.when(~cancelled, F.col("ArrDelayMinutes")).alias("arr_delay_minutes"),
        F.when(~cancelled, F.col("IsDelayed15").cast("int")).alias("is_delayed_15"),
        F.col("Cancelled").alias("cancelled"),
        F.when(~cancelled, canonical_cause("DelayCause")).alias("delay_cause"),
    )


def split_latest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows, quarantined rows) from raw rows, after picking the latest version."""
    checked = with_quarantine_rule(latest_versions(raw))
    fact = normalise(checked.filter(F.col("rule").isNull()))
    quarantine = checked.filter(F.col("rule").isNotNull()).select(
        "record_id", "source_file", "ingested_at", "rule"
    )
    return fact, quarantine


def build_flights(raw: DataFrame) -> DataFrame:
    """The flight fact (19 columns, one row per surviving ``record_id``)."""
    fact, _ = split_latest(raw)
    return fact.select(*FLIGHT_COLUMNS)


def quarantine_counts(raw: DataFrame) -> DataFrame:
    """Rows rejected by the load, counted per delivered file and rule."""
    _, quarantine = split_latest(raw)
    return quarantine_counts_of(quarantine)


def quarantine_counts_of(quarantine: DataFrame) -> DataFrame:
    """Rejected rows of an already computed quarantine, counted per delivered file and rule."""
    return quarantine.groupBy("source_file", "rule").agg(F.count("*").alias("n_rows"))


# The fact load in DuckDB SQL over the raw table, used to cross-check the
# DataFrame load and as the ``flights`` input of the reports' SQL checks.
FLIGHT_FACT_SQL = """
SELECT
  record_id AS flight_id,
  fd AS flight_date,
  upper(trim(Reporting_Airline)) AS carrier_code,
  FlightNum AS flight_num,
  TailNum AS tail_num,
  Origin AS origin,
  Dest AS dest,
  CRSDepHour AS crs_dep_hour,
  CRSDepMinute AS crs_dep_minute,
  CRSElapsedTime AS crs_elapsed_time,
  Distance AS distance,
  DayOfWeek AS day_of_week,
  Month AS month,
  Season AS season,
  CASE WHEN Cancelled = 1 THEN NULL ELSE DepDelayMinutes END AS dep_delay_minutes,
  CASE WHEN Cancelled = 1 THEN NULL ELSE ArrDelayMinutes END AS arr_delay_minutes,
  CASE WHEN Cancelled = 1 THEN NULL ELSE CAST(IsDelayed15 AS INTEGER) END AS is_delayed_15,
  Cancelled AS cancelled,
  CASE WHEN Cancelled = 1 THEN NULL ELSE
    CASE upper(trim(DelayCause))
      WHEN 'CARRIER' THEN 'Carrier' WHEN 'WEATHER' THEN 'Weather' WHEN 'NAS' THEN 'NAS'
      WHEN 'SECURITY' THEN 'Security' WHEN 'LATEAIRCRAFT' THEN 'LateAircraft' END
  END AS delay_cause
FROM (
  SELECT *,
    CASE
      WHEN regexp_matches(trim(FlightDate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        THEN CAST(try_strptime(trim(FlightDate), '%Y-%m-%d') AS DATE)
      WHEN regexp_matches(trim(FlightDate), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
        THEN CAST(try_strptime(trim(FlightDate), '%m/%d/%Y') AS DATE)
    END AS fd
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY record_id
      ORDER BY ingested_at DESC,
        (Origin <> Dest AND CRSDepHour BETWEEN 0 AND 23 AND (
          (regexp_matches(trim(FlightDate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(trim(FlightDate), '%Y-%m-%d') IS NOT NULL)
          OR (regexp_matches(trim(FlightDate), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') AND try_strptime(trim(FlightDate), '%m/%d/%Y') IS NOT NULL))) DESC NULLS LAST,
        FlightDate, Reporting_Airline, FlightNum, TailNum, Origin, Dest, CRSDepHour, CRSDepMinute,
        CRSElapsedTime, Distance, DayOfWeek, Month, Season, DepDelayMinutes, ArrDelayMinutes,
        IsDelayed15, Cancelled, DelayCause, source_file
    ) AS rn
    FROM flight_records
  ) WHERE rn = 1
) WHERE fd IS NOT NULL AND Origin <> Dest AND CRSDepHour BETWEEN 0 AND 23
"""
