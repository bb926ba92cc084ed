"""Punctuality profiles: routes, airports, hours, weekdays, days and aircraft chains.

All but the aircraft chain are grouped aggregations on bounded keys followed,
where a share of a parent total is needed, by a window over the aggregated
rows.  The aircraft chain is a window partitioned by (tail, date): each
partition is one aircraft-day, a handful of legs, so no partition can grow
with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import (
    CONTROLLABLE_CAUSES,
    day_name,
    haul_type,
    pct,
    when_operated,
)


def route_punctuality_profile(flights: DataFrame) -> DataFrame:
    """Per directed route: volume, carriers, distance, haul class, delay share and mean delays."""
    return (
        flights.groupBy("origin", "dest")
        .agg(
            F.count("*").alias("flights"),
            F.countDistinct("carrier_code").alias("carriers"),
            F.max("distance").alias("distance"),
            pct(when_operated("is_delayed_15")).alias("pct_delayed"),
            F.avg(when_operated("dep_delay_minutes")).alias("avg_dep_delay"),
            F.avg(when_operated("arr_delay_minutes")).alias("avg_arr_delay"),
            pct(F.col("cancelled")).alias("pct_cancelled"),
        )
        .select(
            "origin",
            "dest",
            "flights",
            "carriers",
            "distance",
            haul_type("distance").alias("haul_type"),
            "pct_delayed",
            "avg_dep_delay",
            "avg_arr_delay",
            "pct_cancelled",
        )
    )


def origin_hour_profile(flights: DataFrame) -> DataFrame:
    """Departures and delay share per (origin, hour), with the hour's share of the origin."""
    cells = flights.groupBy("origin", "crs_dep_hour").agg(
        F.count("*").alias("departures"),
        F.count(F.when(F.col("cancelled") == 0, F.lit(1))).alias("operated"),
        pct(when_operated("is_delayed_15")).alias("pct_delayed"),
        F.avg(when_operated("dep_delay_minutes")).alias("avg_dep_delay"),
    )
    origin_total = F.sum("departures").over(Window.partitionBy("origin"))
    return cells.withColumn("share_of_origin", F.col("departures") / origin_total)


def busiest_origin(flights: DataFrame) -> DataFrame:
    """The origin with the most departures (ties to the smaller code), as one row."""
    counts = flights.groupBy("origin").agg(F.count("*").alias("departures"))
    return counts.orderBy(F.col("departures").desc(), F.col("origin").asc()).limit(1).select("origin")


def hub_departure_bank_profile(flights: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Departures and delay share per scheduled departure slot at the busiest origin.

    The hub is found with one partial aggregation per origin and a top-1; the
    one-row result is broadcast into a semi-join, so only the hub's rows reach
    the slot aggregation.  Slots are ``slot_minutes`` wide, numbered from
    midnight, and labelled with their start time.
    """
    hub = busiest_origin(flights)
    at_hub = flights.join(F.broadcast(hub), "origin", "left_semi")
    minute_of_day = F.col("crs_dep_hour") * 60 + F.col("crs_dep_minute")
    slot = F.floor(minute_of_day / F.lit(slot_minutes)).cast("int")
    cells = at_hub.groupBy("origin", slot.alias("slot_no")).agg(
        F.count("*").alias("departures"),
        F.count(F.when(F.col("cancelled") == 0, F.lit(1))).alias("operated"),
        pct(when_operated("is_delayed_15")).alias("pct_delayed"),
        F.avg(when_operated("dep_delay_minutes")).alias("avg_dep_delay"),
    )
    start = F.col("slot_no") * slot_minutes
    return cells.select(
        "origin",
        "slot_no",
        F.format_string("%02d:%02d", F.floor(start / 60).cast("int"), F.pmod(start, F.lit(60))).alias(
            "slot_start"
        ),
        "departures",
        "operated",
        "pct_delayed",
        "avg_dep_delay",
        (F.col("departures") / F.sum("departures").over(Window.partitionBy("origin"))).alias(
            "share_of_hub"
        ),
    )


def airport_punctuality_both_ways(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport: delay share of its departures beside that of its arrivals.

    Departures and arrivals are aggregated separately (each a partial
    aggregation to one row per airport) and then joined; the airport list is
    a fixed reference table that Spark broadcasts on its measured size.
    """
    op = flights.filter(F.col("cancelled") == 0)
    deps = op.groupBy(F.col("origin").alias("airport_code")).agg(
        F.count("*").alias("departures"), pct(F.col("is_delayed_15")).alias("dep_pct_delayed")
    )
    arrs = op.groupBy(F.col("dest").alias("airport_code")).agg(
        F.count("*").alias("arrivals"), pct(F.col("is_delayed_15")).alias("arr_pct_delayed")
    )
    both = deps.join(arrs, "airport_code", "full_outer").filter(F.col("airport_code").isNotNull())
    factors = airports.select("airport_code", "congestion_factor").dropDuplicates(["airport_code"])
    return both.join(factors, "airport_code", "left").select(
        "airport_code",
        F.coalesce(F.col("departures"), F.lit(0)).cast("long").alias("departures"),
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("long").alias("arrivals"),
        "dep_pct_delayed",
        "arr_pct_delayed",
        "congestion_factor",
    )


def cause_mix_by_carrier(flights: DataFrame) -> DataFrame:
    """Each carrier's 15-minute delays split across causes, and which causes it controls."""
    counts = (
        flights.filter((F.col("is_delayed_15") == 1) & F.col("delay_cause").isNotNull())
        .groupBy("carrier_code", "delay_cause")
        .agg(F.count("*").alias("n_delays"))
    )
    carrier_total = F.sum("n_delays").over(Window.partitionBy("carrier_code"))
    return counts.select(
        "carrier_code",
        "delay_cause",
        "n_delays",
        (F.col("n_delays").cast("double") * 100.0 / carrier_total).alias("pct_of_carrier_delays"),
        F.col("delay_cause").isin(*CONTROLLABLE_CAUSES).alias("controllable"),
    )


def day_of_week_profile(flights: DataFrame) -> DataFrame:
    """Delay and cancel share per weekday with its short name (half-even rounding)."""
    return flights.groupBy("day_of_week").agg(
        F.count("*").alias("flights"),
        F.bround(pct(when_operated("is_delayed_15")), 1).alias("pct_delayed"),
        F.bround(pct(F.col("cancelled")), 1).alias("pct_cancelled"),
    ).select(
        "day_of_week", day_name("day_of_week").alias("day_name"), "flights", "pct_delayed", "pct_cancelled"
    )


def daily_delay_series(flights: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Daily delay share over a gap-free calendar, with a trailing ``trailing_days`` average.

    The calendar is generated from the data's own first and last date; the
    trailing window is a range frame over day numbers, so days before the span
    simply contribute nothing.  The window runs on one row per calendar day.
    """
    daily = flights.groupBy("flight_date").agg(
        F.count("*").alias("flights"),
        F.count(F.when(F.col("is_delayed_15") == 1, F.lit(1))).alias("delayed"),
        F.count(
            F.when((F.col("cancelled") == 0) & F.col("is_delayed_15").isNotNull(), F.lit(1))
        ).alias("labelled"),
    )
    calendar = flights.agg(
        F.explode(F.sequence(F.min("flight_date"), F.max("flight_date"))).alias("flight_date")
    )
    full = calendar.join(daily, "flight_date", "left").select(
        "flight_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("flights", "delayed", "labelled")],
    )
    day_no = F.datediff(F.col("flight_date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-(trailing_days - 1), 0)
    sum_delayed = F.sum("delayed").over(w)
    sum_labelled = F.sum("labelled").over(w)
    return full.select(
        "flight_date",
        "flights",
        "delayed",
        "labelled",
        F.when(F.col("labelled") > 0, F.col("delayed") * 100.0 / F.col("labelled")).alias(
            "pct_delayed"
        ),
        F.when(sum_labelled > 0, sum_delayed * 100.0 / sum_labelled).alias("avg7_pct"),
    )


def carrier_monthly_scorecard(flights: DataFrame) -> DataFrame:
    """Carrier punctuality per calendar year and month of the flight date, ranked within the month."""
    monthly = (
        flights.withColumn("flight_year", F.year("flight_date"))
        .withColumn("flight_month", F.month("flight_date"))
        .groupBy("carrier_code", "flight_year", "flight_month")
        .agg(
            F.count("*").alias("flights"),
            F.count(F.when(F.col("cancelled") == 0, F.lit(1))).alias("operated"),
            pct(when_operated("is_delayed_15")).alias("pct_delayed"),
            pct(F.col("cancelled")).alias("pct_cancelled"),
        )
    )
    w = Window.partitionBy("flight_year", "flight_month").orderBy(
        F.col("pct_delayed").desc_nulls_last()
    )
    return monthly.withColumn("delay_rank", F.dense_rank().over(w).cast("int"))


def valid_tail(tail: str = "tail_num", max_len: int = 10) -> F.Column:
    """A usable aircraft registration: present, not 'n/a', not an overlong junk value."""
    t = F.col(tail)
    return t.isNotNull() & (F.lower(F.trim(t)) != "n/a") & (F.length(t) <= max_len)


def tail_delay_propagation(flights: DataFrame) -> DataFrame:
    """Each aircraft's legs of a day in scheduled order, with the previous leg's arrival delay."""
    legs = flights.filter(valid_tail())
    day = Window.partitionBy("tail_num", "flight_date")
    order = day.orderBy("crs_dep_hour", "crs_dep_minute", "flight_id")
    prev_delay = F.lag("arr_delay_minutes").over(order)
    return legs.select(
        "flight_id",
        "tail_num",
        "flight_date",
        F.row_number().over(order).cast("int").alias("leg_number"),
        F.count("*").over(day).cast("int").alias("legs_that_day"),
        F.lag("flight_id").over(order).alias("prev_flight_id"),
        prev_delay.alias("prev_arr_delay"),
        (prev_delay >= 15).alias("prev_delayed"),
    )


# Two-sided 95% standard normal quantile, used for the Wilson interval.
Z_95 = 1.959963984540054


def wilson_interval(successes: F.Column, n: F.Column, z: float = Z_95) -> tuple[F.Column, F.Column]:
    """(lower, upper) Wilson score interval of a proportion; null when ``n`` is 0."""
    n_d = F.when(n > 0, n.cast("double"))
    p = successes.cast("double") / n_d
    z2 = z * z
    denom = 1.0 + z2 / n_d
    center = (p + z2 / (2.0 * n_d)) / denom
    half = z * F.sqrt(p * (1.0 - p) / n_d + z2 / (4.0 * n_d * n_d)) / denom
    return center - half, center + half


def carrier_route_delay_share_ci(flights: DataFrame, z: float = Z_95) -> DataFrame:
    """Delay share per carrier and directed route with a Wilson 95% interval (in percent).

    Counts cover operated flights with a delay label.  A route flown a few
    times gets a wide interval, so rankings can use the lower bound instead
    of a noisy point share.  One partial aggregation per (carrier, origin,
    dest), a bounded key set; the interval is arithmetic on each result row.
    """
    labelled = flights.filter((F.col("cancelled") == 0) & F.col("is_delayed_15").isNotNull())
    cells = labelled.groupBy("carrier_code", "origin", "dest").agg(
        F.count("*").alias("flights"), F.sum("is_delayed_15").cast("long").alias("delayed")
    )
    low, high = wilson_interval(F.col("delayed"), F.col("flights"), z)
    return cells.select(
        "carrier_code",
        "origin",
        "dest",
        "flights",
        "delayed",
        (F.col("delayed") / F.col("flights") * 100.0).alias("pct_delayed"),
        (low * 100.0).alias("ci_low_pct"),
        (high * 100.0).alias("ci_high_pct"),
    )


# Turnaround buffer bucket edges in minutes: below 0, then [0, 30), [30, 60), [60, 120), 120 or more.
TURNAROUND_EDGES = [0, 30, 60, 120]


def buffer_bucket(buffer: F.Column, edges: list[int]) -> tuple[F.Column, F.Column]:
    """(bucket order, bucket label) of a buffer in minutes; a missing buffer is 'unknown'."""
    order = F.when(buffer.isNull(), F.lit(len(edges) + 1))
    label = F.when(buffer.isNull(), F.lit("unknown"))
    order = order.when(buffer < edges[0], F.lit(0))
    label = label.when(buffer < edges[0], F.lit(f"<{edges[0]}"))
    for i in range(1, len(edges)):
        order = order.when(buffer < edges[i], F.lit(i))
        label = label.when(buffer < edges[i], F.lit(f"{edges[i - 1]}-{edges[i] - 1}"))
    return order.otherwise(F.lit(len(edges))), label.otherwise(F.lit(f"{edges[-1]}+"))


def tail_turnaround_buffer(flights: DataFrame, edges: list[int] | None = None) -> DataFrame:
    """How scheduled ground time between an aircraft's legs relates to the delay it passes on.

    Operated legs of one aircraft and day are ordered by scheduled departure;
    each leg after the first is paired with the one before it.  The buffer is
    the leg's scheduled departure minus the previous leg's scheduled arrival
    (its departure plus scheduled elapsed time), in minutes of the day.  Per
    buffer bucket: pairs, mean buffer, mean delays, the share of pairs whose
    previous leg arrived 15+ minutes late, and of those, the share whose next
    leg also departed 15+ minutes late.

    The window is partitioned by (tail, date): one aircraft-day, a handful of
    legs, so no partition grows with the data; the buckets are a fixed, small
    key set aggregated with partial aggregation.
    """
    edges = edges or TURNAROUND_EDGES
    legs = flights.filter(valid_tail() & (F.col("cancelled") == 0))
    order = Window.partitionBy("tail_num", "flight_date").orderBy(
        "crs_dep_hour", "crs_dep_minute", "flight_id"
    )
    dep_minute = F.col("crs_dep_hour") * 60 + F.col("crs_dep_minute")
    pairs = legs.select(
        F.lag("flight_id").over(order).alias("prev_flight_id"),
        (dep_minute - F.lag(dep_minute + F.col("crs_elapsed_time")).over(order)).alias("buffer"),
        F.lag("arr_delay_minutes").over(order).alias("prev_arr_delay"),
        "dep_delay_minutes",
    ).filter(F.col("prev_flight_id").isNotNull())
    bucket_order, bucket_label = buffer_bucket(F.col("buffer"), edges)
    prev, dep = F.col("prev_arr_delay"), F.col("dep_delay_minutes")
    return (
        pairs.groupBy(bucket_order.alias("bucket_order"), bucket_label.alias("buffer_bucket"))
        .agg(
            F.count("*").alias("connections"),
            F.avg("buffer").alias("avg_buffer_min"),
            F.avg(prev).alias("avg_prev_arr_delay"),
            F.avg(dep).alias("avg_dep_delay"),
            pct(F.when(prev.isNotNull(), (prev >= 15).cast("int"))).alias("pct_prev_delayed"),
            pct(F.when((prev >= 15) & dep.isNotNull(), (dep >= 15).cast("int"))).alias(
                "pct_delay_carried"
            ),
        )
    )


# SQL statements of the profiles over a ``flights`` relation (and ``airports``).
ROUTE_PUNCTUALITY_PROFILE_SQL = """
SELECT origin, dest, COUNT(*) AS flights, COUNT(DISTINCT carrier_code) AS carriers,
  MAX(distance) AS distance,
  CASE WHEN MAX(distance) < 800 THEN 'Short-haul (<800mi)'
       WHEN MAX(distance) < 1800 THEN 'Medium-haul (800-1800mi)'
       WHEN MAX(distance) IS NOT NULL THEN 'Long-haul (1800mi+)' END AS haul_type,
  100.0 * AVG(CASE WHEN cancelled = 0 THEN is_delayed_15 END) AS pct_delayed,
  AVG(CASE WHEN cancelled = 0 THEN dep_delay_minutes END) AS avg_dep_delay,
  AVG(CASE WHEN cancelled = 0 THEN arr_delay_minutes END) AS avg_arr_delay,
  100.0 * AVG(cancelled) AS pct_cancelled
FROM flights GROUP BY origin, dest
"""

ORIGIN_HOUR_PROFILE_SQL = """
SELECT origin, crs_dep_hour, COUNT(*) AS departures,
  COUNT(CASE WHEN cancelled = 0 THEN 1 END) AS operated,
  100.0 * AVG(CASE WHEN cancelled = 0 THEN is_delayed_15 END) AS pct_delayed,
  AVG(CASE WHEN cancelled = 0 THEN dep_delay_minutes END) AS avg_dep_delay,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY origin) AS share_of_origin
FROM flights GROUP BY origin, crs_dep_hour
"""

HUB_DEPARTURE_BANK_PROFILE_SQL = """
WITH hub AS (
  SELECT origin FROM flights GROUP BY origin ORDER BY COUNT(*) DESC, origin LIMIT 1
),
cells AS (
  SELECT f.origin, CAST(floor((crs_dep_hour * 60 + crs_dep_minute) / 15) AS INTEGER) AS slot_no,
    COUNT(*) AS departures,
    COUNT(CASE WHEN cancelled = 0 THEN 1 END) AS operated,
    100.0 * AVG(CASE WHEN cancelled = 0 THEN is_delayed_15 END) AS pct_delayed,
    AVG(CASE WHEN cancelled = 0 THEN dep_delay_minutes END) AS avg_dep_delay
  FROM flights f JOIN hub USING (origin) GROUP BY 1, 2
)
SELECT origin, slot_no,
  printf('%02d:%02d', (slot_no * 15) // 60, (slot_no * 15) % 60) AS slot_start,
  departures, operated, pct_delayed, avg_dep_delay,
  departures / SUM(departures) OVER (PARTITION BY origin) AS share_of_hub
FROM cells
"""

CARRIER_ROUTE_DELAY_SHARE_CI_SQL = """
WITH c AS (
  SELECT carrier_code, origin, dest, COUNT(*) AS flights, CAST(SUM(is_delayed_15) AS BIGINT) AS delayed
  FROM flights WHERE cancelled = 0 AND is_delayed_15 IS NOT NULL
  GROUP BY carrier_code, origin, dest
),
w AS (
  SELECT *, CAST(delayed AS DOUBLE) / flights AS p, 1.959963984540054 * 1.959963984540054 AS z2,
    1.959963984540054 AS z
  FROM c
)
SELECT carrier_code, origin, dest, flights, delayed, 100.0 * p AS pct_delayed,
  100.0 * ((p + z2 / (2.0 * flights)) - z * sqrt(p * (1 - p) / flights + z2 / (4.0 * flights * flights)))
    / (1 + z2 / flights) AS ci_low_pct,
  100.0 * ((p + z2 / (2.0 * flights)) + z * sqrt(p * (1 - p) / flights + z2 / (4.0 * flights * flights)))
    / (1 + z2 / flights) AS ci_high_pct
FROM w
"""

TAIL_TURNAROUND_BUFFER_SQL = """
WITH legs AS (
  SELECT * FROM flights
  WHERE cancelled = 0 AND tail_num IS NOT NULL AND lower(trim(tail_num)) <> 'n/a' AND length(tail_num) <= 10
),
pairs AS (
  SELECT
    lag(flight_id) OVER w AS prev_flight_id,
    crs_dep_hour * 60 + crs_dep_minute - lag(crs_dep_hour * 60 + crs_dep_minute + crs_elapsed_time) OVER w AS buffer,
    lag(arr_delay_minutes) OVER w AS prev_arr_delay,
    dep_delay_minutes
  FROM legs
  WINDOW w AS (PARTITION BY tail_num, flight_date ORDER BY crs_dep_hour, crs_dep_minute, flight_id)
),
b AS (
  SELECT *,
    CASE WHEN buffer IS NULL THEN 5 WHEN buffer < 0 THEN 0 WHEN buffer < 30 THEN 1
         WHEN buffer < 60 THEN 2 WHEN buffer < 120 THEN 3 ELSE 4 END AS bucket_order
  FROM pairs WHERE prev_flight_id IS NOT NULL
)
SELECT bucket_order,
  CASE bucket_order WHEN 0 THEN '<0' WHEN 1 THEN '0-29' WHEN 2 THEN '30-59' WHEN 3 THEN '60-119'
       WHEN 4 THEN '120+' ELSE 'unknown' END AS buffer_bucket,
  COUNT(*) AS connections,
  AVG(buffer) AS avg_buffer_min,
  AVG(prev_arr_delay) AS avg_prev_arr_delay,
  AVG(dep_delay_minutes) AS avg_dep_delay,
  100.0 * AVG(CASE WHEN prev_arr_delay IS NOT NULL THEN CASE WHEN prev_arr_delay >= 15 THEN 1 ELSE 0 END END) AS pct_prev_delayed,
  100.0 * AVG(CASE WHEN prev_arr_delay >= 15 AND dep_delay_minutes IS NOT NULL
                   THEN CASE WHEN dep_delay_minutes >= 15 THEN 1 ELSE 0 END END) AS pct_delay_carried
FROM b GROUP BY bucket_order
"""

AIRPORT_PUNCTUALITY_BOTH_WAYS_SQL = """
WITH op AS (SELECT * FROM flights WHERE cancelled = 0),
codes AS (SELECT origin AS airport_code FROM op UNION SELECT dest FROM op),
deps AS (SELECT origin AS airport_code, COUNT(*) AS departures, 100.0 * AVG(is_delayed_15) AS dep_pct_delayed FROM op GROUP BY 1),
arrs AS (SELECT dest AS airport_code, COUNT(*) AS arrivals, 100.0 * AVG(is_delayed_15) AS arr_pct_delayed FROM op GROUP BY 1)
SELECT c.airport_code, COALESCE(d.departures, 0) AS departures, COALESCE(a.arrivals, 0) AS arrivals,
  d.dep_pct_delayed, a.arr_pct_delayed, p.congestion_factor
FROM codes c
LEFT JOIN deps d USING (airport_code)
LEFT JOIN arrs a USING (airport_code)
LEFT JOIN airports p USING (airport_code)
WHERE c.airport_code IS NOT NULL
"""

CAUSE_MIX_BY_CARRIER_SQL = """
SELECT carrier_code, delay_cause, COUNT(*) AS n_delays,
  100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY carrier_code) AS pct_of_carrier_delays,
  delay_cause IN ('Carrier', 'LateAircraft') AS controllable
FROM flights WHERE is_delayed_15 = 1 AND delay_cause IS NOT NULL
GROUP BY carrier_code, delay_cause
"""

DAY_OF_WEEK_PROFILE_SQL = """
SELECT day_of_week,
  CASE day_of_week WHEN 0 THEN 'Mon' WHEN 1 THEN 'Tue' WHEN 2 THEN 'Wed' WHEN 3 THEN 'Thu'
                   WHEN 4 THEN 'Fri' WHEN 5 THEN 'Sat' WHEN 6 THEN 'Sun' END AS day_name,
  COUNT(*) AS flights,
  round_even(100.0 * AVG(CASE WHEN cancelled = 0 THEN is_delayed_15 END), 1) AS pct_delayed,
  round_even(100.0 * AVG(cancelled), 1) AS pct_cancelled
FROM flights GROUP BY day_of_week
"""

CARRIER_MONTHLY_SCORECARD_SQL = """
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY flight_year, flight_month ORDER BY pct_delayed DESC NULLS LAST) AS INTEGER) AS delay_rank
FROM (
  SELECT carrier_code, CAST(year(flight_date) AS INTEGER) AS flight_year, CAST(month(flight_date) AS INTEGER) AS flight_month,
    COUNT(*) AS flights, COUNT(CASE WHEN cancelled = 0 THEN 1 END) AS operated,
    100.0 * AVG(CASE WHEN cancelled = 0 THEN is_delayed_15 END) AS pct_delayed,
    100.0 * AVG(cancelled) AS pct_cancelled
  FROM flights GROUP BY 1, 2, 3
)
"""
