"""Approximate summaries for very large fact tables.

Each is a single pass with a mergeable sketch per group: Spark's
``percentile_approx`` (Greenwald-Khanna summaries) and
``approx_count_distinct`` (HyperLogLog++) build a partial sketch per task and
merge sketches after the shuffle, so a carrier with a third of all flights
is sketched in parallel and only fixed-size sketches cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_delay_quantiles_by_carrier(
    flights: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile of arrival delay per carrier (rank error <= 1/accuracy)."""
    v = F.col("arr_delay_minutes")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (
        flights.filter((F.col("cancelled") == 0) & v.isNotNull())
        .groupBy("carrier_code")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "carrier_code",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_tails_by_carrier(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact flight count and HyperLogLog estimate of distinct tail numbers per carrier."""
    return (
        flights.filter(F.col("tail_num").isNotNull())
        .groupBy("carrier_code")
        .agg(
            F.count("*").alias("flights"),
            F.approx_count_distinct("tail_num", rsd).cast("double").alias("distinct_tails"),
        )
    )


def approx_busiest_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` directed routes with the most flights, in one pass over the fact.

    Counting per route is a partial aggregation: each task emits one row per
    route it saw, so the shuffle carries at most (tasks x routes) small rows and
    the counts are exact (an exact count is within any approximation bound).
    Only the ``k`` largest counts are kept, with a deterministic tie order.
    """
    counts = flights.groupBy("origin", "dest").agg(F.count("*").alias("est_flights"))
    return (
        counts.orderBy(F.col("est_flights").desc(), F.col("origin").asc(), F.col("dest").asc())
        .limit(k)
        .select("origin", "dest", F.col("est_flights").cast("long").alias("est_flights"))
    )
