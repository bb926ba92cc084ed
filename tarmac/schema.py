"""Declared schemas of the raw feeds and of the star-schema tables.

Every reader in the package passes one of these to ``spark.read.schema(...)``
so that a malformed or drifting file fails loudly instead of being inferred
into different types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw on-time rows as delivered in the monthly files (delivery layout names).
RAW_FLIGHT_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("FlightDate", T.StringType()),
        T.StructField("Reporting_Airline", T.StringType()),
        T.StructField("FlightNum", T.IntegerType()),
        T.StructField("TailNum", T.StringType()),
        T.StructField("Origin", T.StringType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("CRSDepHour", T.IntegerType()),
        T.StructField("CRSDepMinute", T.IntegerType()),
        T.StructField("CRSElapsedTime", T.IntegerType()),
        T.StructField("Distance", T.IntegerType()),
        T.StructField("DayOfWeek", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Season", T.StringType()),
        T.StructField("DepDelayMinutes", T.DoubleType()),
        T.StructField("ArrDelayMinutes", T.DoubleType()),
        T.StructField("IsDelayed15", T.DoubleType()),
        T.StructField("Cancelled", T.IntegerType()),
        T.StructField("DelayCause", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The 18 data columns of a delivered CSV file, in header order.  The label is
# written as 1.0/0.0, so it is read as a double and cast to int afterwards.
RAW_CSV_COLUMNS = [
    ("FlightDate", T.DateType()),
    ("Reporting_Airline", T.StringType()),
    ("FlightNum", T.IntegerType()),
    ("TailNum", T.StringType()),
    ("Origin", T.StringType()),
    ("Dest", T.StringType()),
    ("CRSDepHour", T.IntegerType()),
    ("CRSDepMinute", T.IntegerType()),
    ("CRSElapsedTime", T.IntegerType()),
    ("Distance", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("Season", T.StringType()),
    ("DepDelayMinutes", T.DoubleType()),
    ("ArrDelayMinutes", T.DoubleType()),
    ("IsDelayed15", T.DoubleType()),
    ("Cancelled", T.IntegerType()),
    ("DelayCause", T.StringType()),
]

# Raw column name -> fact column name.
RAW_TO_FACT = {
    "FlightDate": "flight_date",
    "Reporting_Airline": "carrier_code",
    "FlightNum": "flight_num",
    "TailNum": "tail_num",
    "Origin": "origin",
    "Dest": "dest",
    "CRSDepHour": "crs_dep_hour",
    "CRSDepMinute": "crs_dep_minute",
    "CRSElapsedTime": "crs_elapsed_time",
    "Distance": "distance",
    "DayOfWeek": "day_of_week",
    "Month": "month",
    "Season": "season",
    "DepDelayMinutes": "dep_delay_minutes",
    "ArrDelayMinutes": "arr_delay_minutes",
    "IsDelayed15": "is_delayed_15",
    "Cancelled": "cancelled",
    "DelayCause": "delay_cause",
}

# The flight fact of the star schema.
FLIGHTS = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("carrier_code", T.StringType()),
        T.StructField("flight_num", T.IntegerType()),
        T.StructField("tail_num", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("crs_dep_hour", T.IntegerType()),
        T.StructField("crs_dep_minute", T.IntegerType()),
        T.StructField("crs_elapsed_time", T.IntegerType()),
        T.StructField("distance", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("season", T.StringType()),
        T.StructField("dep_delay_minutes", T.DoubleType()),
        T.StructField("arr_delay_minutes", T.DoubleType()),
        T.StructField("is_delayed_15", T.IntegerType()),
        T.StructField("cancelled", T.IntegerType()),
        T.StructField("delay_cause", T.StringType()),
    ]
)
FLIGHT_COLUMNS = [f.name for f in FLIGHTS.fields]

AIRLINES = T.StructType(
    [
        T.StructField("carrier_code", T.StringType()),
        T.StructField("carrier_name", T.StringType()),
    ]
)

AIRPORTS = T.StructType(
    [
        T.StructField("airport_code", T.StringType()),
        T.StructField("congestion_factor", T.DoubleType()),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PLANNED_FLIGHTS = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("carrier_code", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("crs_dep_hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("distance", T.IntegerType()),
        T.StructField("crs_elapsed_time", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PLAN_OUTCOMES = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("cancelled", T.IntegerType()),
        T.StructField("arr_delay_minutes", T.DoubleType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("pred_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "flight_records": RAW_FLIGHT_RECORDS,
    "csv_lines": CSV_LINES,
    "airlines": AIRLINES,
    "airports": AIRPORTS,
    "planned_flights": PLANNED_FLIGHTS,
    "plan_outcomes": PLAN_OUTCOMES,
    "prediction_log": PREDICTION_LOG,
}
