"""Chart datasets: the tables behind the bar, line, heat-map and histogram charts.

Histograms are computed as one aggregation of bin numbers: the value range is
a scalar subquery (one extra aggregate pass, no join with the data), each
value is mapped to its bin with column arithmetic, and the fixed bin axis is
joined to the counts afterwards so empty bins appear with n = 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import DELAY_CAUSES, pct

MONTHS = list(range(1, 13))


def operated(flights: DataFrame) -> DataFrame:
    return flights.filter(F.col("cancelled") == 0)


def carrier_delay_rate_chart(flights: DataFrame) -> DataFrame:
    """Unrounded delay share per carrier and its bar position (descending, nulls last)."""
    rates = operated(flights).groupBy("carrier_code").agg(
        pct(F.col("is_delayed_15")).alias("pct_delayed")
    )
    w = Window.orderBy(F.col("pct_delayed").desc_nulls_last(), F.col("carrier_code").asc())
    return rates.withColumn("bar_order", F.row_number().over(w).cast("int"))


def monthly_delay_rate(flights: DataFrame) -> DataFrame:
    """Unrounded delay share per month number (years merged)."""
    return operated(flights).groupBy("month").agg(
        F.count("*").alias("flights"), pct(F.col("is_delayed_15")).alias("pct_delayed")
    )


def hour_month_heatmap(flights: DataFrame) -> DataFrame:
    """Delay share by departure hour (rows) and month (columns m_1..m_12).

    The pivot values are given explicitly, so Spark runs no extra job to find
    them and all twelve columns exist even when a month has no flights.
    """
    wide = (
        operated(flights)
        .groupBy("crs_dep_hour")
        .pivot("month", MONTHS)
        .agg(pct(F.col("is_delayed_15")))
    )
    return wide.select("crs_dep_hour", *[F.col(str(m)).alias(f"m_{m}") for m in MONTHS])


def season_cause_crosstab(flights: DataFrame) -> DataFrame:
    """Delayed operated flights by season (rows) and cause (columns), zero-filled."""
    names = {"Carrier": "carrier", "Weather": "weather", "NAS": "nas",
             "Security": "security", "LateAircraft": "late_aircraft"}
    delayed = operated(flights).filter(
        (F.col("is_delayed_15") == 1) & F.col("delay_cause").isNotNull()
    )
    wide = delayed.groupBy("season").pivot("delay_cause", DELAY_CAUSES).count().na.fill(0)
    cols = [F.col(c).cast("long").alias(names[c]) for c in DELAY_CAUSES]
    total = sum((F.col(c) for c in DELAY_CAUSES), F.lit(0)).cast("long")
    return wide.select("season", *cols, total.alias("total"))


def bin_axis(spark: SparkSession, bins: int) -> DataFrame:
    """The bin numbers 1..bins (the histogram's x axis)."""
    return spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))


def exact_bin(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin 1..bins of ``v`` such that lo + (bin-1) w <= v < lo + bin w, the last bin closed.

    ``floor`` can land one bin off at an edge because of rounding, so the bin is
    moved by one when the edge test says so.  A zero width puts everything in bin 1.
    """
    raw = F.floor((v - lo) / width).cast("int") + 1
    guess = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    start = lo + (guess - 1).cast("double") * width
    end = lo + guess.cast("double") * width
    fixed = (
        F.when((v < start) & (guess > 1), guess - 1)
        .when((v >= end) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    return F.when(width > 0, fixed).otherwise(F.lit(1))


def arrival_delay_histogram(flights: DataFrame, bins: int = 60, cap: float = 180.0) -> DataFrame:
    """Arrival delays of operated flights, capped at ``cap``, in ``bins`` equal bins over their range."""
    spark = flights.sparkSession
    values = operated(flights).filter(F.col("arr_delay_minutes").isNotNull()).select(
        F.least(F.col("arr_delay_minutes"), F.lit(float(cap))).alias("v")
    )
    span = values.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    counts = (
        values.select(exact_bin(F.col("v"), lo, width, bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count("*").alias("n"))
    )
    axis = bin_axis(spark, bins)
    return (
        axis.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1).cast("double") * width).alias("bin_start"),
            (lo + F.col("bin").cast("double") * width).alias("bin_end"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def delay_histogram_window(
    flights: DataFrame, lo: float = -40.0, hi: float = 180.0, bins: int = 60, marker: float = 15.0
) -> DataFrame:
    """Arrival delays counted in fixed bins over [lo, hi]; values outside are not counted."""
    spark = flights.sparkSession
    lo_c, width = F.lit(float(lo)), F.lit((float(hi) - float(lo)) / bins)
    v = F.col("arr_delay_minutes")
    counts = (
        operated(flights)
        .filter(v.isNotNull() & (v >= float(lo)) & (v <= float(hi)))
        .select(exact_bin(v, lo_c, width, bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count("*").alias("n"))
    )
    axis = bin_axis(spark, bins).select(
        "bin",
        (lo_c + (F.col("bin") - 1).cast("double") * width).alias("bin_start"),
        (lo_c + F.col("bin").cast("double") * width).alias("bin_end"),
    )
    return axis.join(counts, "bin", "left").select(
        "bin",
        "bin_start",
        "bin_end",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        (F.col("bin_start") >= float(marker)).alias("above_15"),
    )


# SQL statements of the chart datasets over a ``flights`` relation.
CARRIER_DELAY_RATE_CHART_SQL = """
SELECT carrier_code, pct_delayed,
  CAST(row_number() OVER (ORDER BY pct_delayed DESC NULLS LAST, carrier_code) AS INTEGER) AS bar_order
FROM (SELECT carrier_code, 100.0 * AVG(is_delayed_15) AS pct_delayed
      FROM flights WHERE cancelled = 0 GROUP BY carrier_code)
"""

MONTHLY_DELAY_RATE_SQL = """
SELECT month, COUNT(*) AS flights, 100.0 * AVG(is_delayed_15) AS pct_delayed
FROM flights WHERE cancelled = 0 GROUP BY month
"""

SEASON_CAUSE_CROSSTAB_SQL = """
SELECT season,
  COUNT(*) FILTER (WHERE delay_cause = 'Carrier') AS carrier,
  COUNT(*) FILTER (WHERE delay_cause = 'Weather') AS weather,
  COUNT(*) FILTER (WHERE delay_cause = 'NAS') AS nas,
  COUNT(*) FILTER (WHERE delay_cause = 'Security') AS security,
  COUNT(*) FILTER (WHERE delay_cause = 'LateAircraft') AS late_aircraft,
  COUNT(*) AS total
FROM flights WHERE cancelled = 0 AND is_delayed_15 = 1 AND delay_cause IS NOT NULL
GROUP BY season
"""

DELAY_HISTOGRAM_WINDOW_SQL = """
WITH bins AS (
  SELECT CAST(b AS INTEGER) AS bin, -40.0 + (b - 1) * (220.0 / 60) AS bin_start, -40.0 + b * (220.0 / 60) AS bin_end
  FROM range(1, 61) t(b)
), vals AS (
  SELECT arr_delay_minutes AS v FROM flights
  WHERE cancelled = 0 AND arr_delay_minutes IS NOT NULL AND arr_delay_minutes BETWEEN -40 AND 180
)
SELECT bin, bin_start, bin_end,
  (SELECT COUNT(*) FROM vals WHERE v >= bin_start AND (v < bin_end OR (bin = 60 AND v <= 180))) AS n,
  bin_start >= 15 AS above_15
FROM bins
"""
