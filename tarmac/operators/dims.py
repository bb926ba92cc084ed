"""Dimensions of the star schema and the carrier directory.

Dimensions are derived from the fact with a distinct over one or two columns:
partial aggregation reduces each task to its distinct codes before the
shuffle, so the cost is one scan of the fact columns involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_carrier_dim(flights: DataFrame) -> DataFrame:
    """One row per carrier code seen in the fact; the name is the code as a placeholder."""
    return (
        flights.select("carrier_code")
        .filter(F.col("carrier_code").isNotNull())
        .distinct()
        .select("carrier_code", F.col("carrier_code").alias("carrier_name"))
    )


def build_airport_dim(flights: DataFrame) -> DataFrame:
    """One row per airport seen as origin or destination; no congestion measure yet."""
    codes = (
        flights.select(F.col("origin").alias("airport_code"))
        .union(flights.select(F.col("dest").alias("airport_code")))
        .filter(F.col("airport_code").isNotNull())
        .distinct()
    )
    return codes.select("airport_code", F.lit(None).cast("double").alias("congestion_factor"))


def clean_name(name: str | F.Column) -> F.Column:
    """Trim and collapse inner white space; an empty name becomes null."""
    c = F.col(name) if isinstance(name, str) else name
    cleaned = F.trim(F.regexp_replace(c, r"\s+", " "))
    return F.when(F.length(cleaned) > 0, cleaned)


def carrier_directory(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Every carrier flown or listed: cleaned display name, flight count, listed flag."""
    flown = flights.groupBy("carrier_code").agg(F.count("*").alias("flights")).filter(
        F.col("carrier_code").isNotNull()
    )
    listed = airlines.select(
        "carrier_code", clean_name("carrier_name").alias("carrier_name"), F.lit(True).alias("listed")
    ).dropDuplicates(["carrier_code"])
    return flown.join(listed, "carrier_code", "full_outer").select(
        "carrier_code",
        "carrier_name",
        F.coalesce(F.col("flights"), F.lit(0)).cast("long").alias("flights"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


# SQL statements of the derived dimensions over a ``flights`` relation.
BUILD_CARRIER_DIM_SQL = """
SELECT DISTINCT carrier_code, carrier_code AS carrier_name FROM flights WHERE carrier_code IS NOT NULL
"""

BUILD_AIRPORT_DIM_SQL = """
SELECT airport_code, CAST(NULL AS DOUBLE) AS congestion_factor FROM (
  SELECT origin AS airport_code FROM flights UNION SELECT dest FROM flights
) WHERE airport_code IS NOT NULL
"""
