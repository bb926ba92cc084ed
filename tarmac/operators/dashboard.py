"""Figures behind the dashboard pages: headline numbers, rankings, selectors.

The dashboard works on operated (not cancelled) flights and rounds the way
Python does: to nearest with exact binary halves to even (``F.bround``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.reports import top_positions
from tarmac.functions.expressions import pct


def operated(flights: DataFrame) -> DataFrame:
    return flights.filter(F.col("cancelled") == 0)


def carrier_ranking_operated(flights: DataFrame) -> DataFrame:
    return operated(flights).groupBy("carrier_code").agg(
        F.count("*").alias("flights"),
        F.bround(pct(F.col("is_delayed_15")), 1).alias("pct_delayed"),
        F.bround(F.avg("arr_delay_minutes"), 1).alias("avg_delay_min"),
    )


def origin_ranking_operated(flights: DataFrame, k: int = 10) -> DataFrame:
    by_origin = operated(flights).groupBy("origin").agg(
        F.count("*").alias("flights"),
        F.bround(pct(F.col("is_delayed_15")), 1).alias("pct_delayed"),
    )
    ranked = top_positions(
        by_origin, [F.col("pct_delayed").desc_nulls_last(), F.col("origin").asc()], k
    )
    return ranked.select("position", "origin", "flights", "pct_delayed")


def first_value(flights: DataFrame, column: str):
    """The first value of ``column`` in sorted order (a selector's default), as a scalar."""
    return flights.select(F.min(F.col(column))).scalar()


def carrier_worst_routes(
    flights: DataFrame, carrier: str | None = None, min_flights: int = 30, k: int = 3
) -> DataFrame:
    """One carrier's ``k`` most delay-prone routes with at least ``min_flights`` operated flights.

    The carrier filter is applied before the aggregation, so it reaches the scan.
    Without a chosen carrier the first carrier in sorted order is used, as the
    dashboard selector does.
    """
    chosen = F.lit(carrier) if carrier is not None else first_value(flights, "carrier_code")
    routes = (
        operated(flights)
        .filter(F.col("carrier_code") == chosen)
        .groupBy("origin", "dest")
        .agg(F.count("*").alias("n_flights"), F.avg("is_delayed_15").alias("delay_rate"))
        .filter(F.col("n_flights") >= min_flights)
    )
    ranked = top_positions(
        routes,
        [F.col("delay_rate").desc_nulls_last(), F.col("origin").asc(), F.col("dest").asc()],
        k,
    )
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "origin",
        "dest",
        "n_flights",
        F.bround(F.col("delay_rate") * 100.0, 1).alias("pct_delayed"),
    )


def dashboard_overview(flights: DataFrame) -> DataFrame:
    """One row of headline figures and the data span, unrounded."""
    return flights.agg(
        F.count("*").alias("total_flights"),
        (F.avg(F.when(F.col("cancelled") == 0, F.col("is_delayed_15"))) * 100.0).alias(
            "pct_delayed"
        ),
        (F.avg("cancelled") * 100.0).alias("pct_cancelled"),
        F.avg(F.when(F.col("cancelled") == 0, F.col("arr_delay_minutes"))).alias("avg_arr_delay"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )


def kpi_text(flights: DataFrame) -> DataFrame:
    """The headline figures formatted as the overview page shows them."""
    o = dashboard_overview(flights)
    total = F.format_number(F.col("total_flights"), 0)
    return o.select(
        total.alias("total_text"),
        F.concat(F.format_number(F.col("pct_delayed"), 1), F.lit("%")).alias("delayed_text"),
        F.concat(F.format_number(F.col("pct_cancelled"), 2), F.lit("%")).alias("cancelled_text"),
        F.concat(F.format_number(F.col("avg_arr_delay"), 1), F.lit(" min")).alias(
            "avg_delay_text"
        ),
        F.concat(
            total,
            F.lit(" flights | "),
            F.date_format("first_date", "yyyy-MM-dd"),
            F.lit(" to "),
            F.date_format("last_date", "yyyy-MM-dd"),
        ).alias("span_text"),
    )


def filter_options(flights: DataFrame, origin: str | None = None) -> DataFrame:
    """Selector lists: carriers, origins, and destinations offered for ``origin``.

    Destinations are offered from the origin list minus the chosen origin
    (by default the first origin in sorted order, the selector's default).
    Each list is a distinct over one column (partial aggregation before the
    shuffle); the sort order is ranked on the distinct values only.
    """
    carriers = flights.select(F.lit("carrier").alias("kind"), F.col("carrier_code").alias("value"))
    origins = flights.select(F.lit("origin").alias("kind"), F.col("origin").alias("value"))
    values = carriers.unionByName(origins).filter(F.col("value").isNotNull()).distinct()
    chosen = F.lit(origin) if origin is not None else first_value(flights, "origin")
    dests = values.filter(
        (F.col("kind") == "origin") & (F.col("value") != chosen)
    ).select(F.lit("dest").alias("kind"), "value")
    options = values.unionByName(dests)
    w = Window.partitionBy("kind").orderBy(F.col("value").cast("binary"))
    return options.withColumn("sort_order", F.row_number().over(w).cast("int"))


def result_preview(flights: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` flights with the smallest ids, numbered by id (a top-n, not a scan of all)."""
    first = flights.orderBy("flight_id").limit(n)
    w = Window.orderBy("flight_id")
    return first.select(
        F.row_number().over(w).cast("int").alias("position"),
        "flight_id",
        "flight_date",
        "carrier_code",
        "origin",
        "dest",
        "arr_delay_minutes",
        "is_delayed_15",
        "cancelled",
    )


def overall_positive_rate(flights: DataFrame) -> DataFrame:
    """Class balance and cancellation rate reported before modelling."""
    labelled = (F.col("cancelled") == 0) & F.col("is_delayed_15").isNotNull()
    rates = flights.agg(
        F.count("*").alias("n_flights"),
        F.count(F.when(labelled, F.lit(1))).alias("n_labelled"),
        F.avg(F.when(labelled, F.col("is_delayed_15"))).alias("positive_rate"),
        F.avg(F.col("cancelled").cast("double")).alias("cancel_rate"),
    )
    return rates.select(
        "*",
        F.bround("positive_rate", 3).alias("delay_rate_3dp"),
        F.bround("cancel_rate", 3).alias("cancel_rate_3dp"),
    )


# SQL statements of the dashboard figures over a ``flights`` relation.
CARRIER_RANKING_OPERATED_SQL = """
SELECT carrier_code, COUNT(*) AS flights,
  round_even(100.0 * AVG(is_delayed_15), 1) AS pct_delayed,
  round_even(AVG(arr_delay_minutes), 1) AS avg_delay_min
FROM flights WHERE cancelled = 0 GROUP BY carrier_code
"""

ORIGIN_RANKING_OPERATED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pct_delayed DESC NULLS LAST, origin) AS INTEGER) AS position, *
FROM (
  SELECT origin, COUNT(*) AS flights, round_even(100.0 * AVG(is_delayed_15), 1) AS pct_delayed
  FROM flights WHERE cancelled = 0 GROUP BY origin
) QUALIFY position <= 10
"""

DASHBOARD_OVERVIEW_SQL = """
SELECT COUNT(*) AS total_flights,
  100.0 * AVG(CASE WHEN cancelled = 0 THEN is_delayed_15 END) AS pct_delayed,
  100.0 * AVG(cancelled) AS pct_cancelled,
  AVG(CASE WHEN cancelled = 0 THEN arr_delay_minutes END) AS avg_arr_delay,
  MIN(flight_date) AS first_date, MAX(flight_date) AS last_date
FROM flights
"""

OVERALL_POSITIVE_RATE_SQL = """
SELECT COUNT(*) AS n_flights,
  COUNT(CASE WHEN cancelled = 0 AND is_delayed_15 IS NOT NULL THEN 1 END) AS n_labelled,
  AVG(CASE WHEN cancelled = 0 THEN is_delayed_15 END) AS positive_rate,
  AVG(cancelled) AS cancel_rate,
  round_even(AVG(CASE WHEN cancelled = 0 THEN is_delayed_15 END), 3) AS delay_rate_3dp,
  round_even(AVG(cancelled), 3) AS cancel_rate_3dp
FROM flights
"""
