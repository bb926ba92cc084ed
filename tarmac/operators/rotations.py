"""Chains of flights: delays that spread along an aircraft's day, and what follows a cancellation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.profiles import valid_tail

LATE_MINUTES = 15
DAY_MINUTES = 24 * 60


def delay_cascade_roots(flights: DataFrame) -> DataFrame:
    """Per airport: the runs of late legs that began there, and how far they spread.

    A cascade is an unbroken run of late legs of one aircraft on one day.  A leg that is cancelled,
    on time or of unknown delay ends it.  All steps up to the cascades use the one partitioning by
    aircraft and day, which no airport or carrier can make uneven.
    """
    day = ["tail_num", "flight_date"]
    order = Window.partitionBy(*day).orderBy("crs_dep_hour", "crs_dep_minute", "flight_id")
    late = F.coalesce((F.col("cancelled") == 0) & (F.col("arr_delay_minutes") >= LATE_MINUTES), F.lit(False))
    legs = flights.where(valid_tail()).withColumn("late", late)
    begins = F.col("late") & ~F.coalesce(F.lag("late").over(order), F.lit(False))
    runs = (
        legs.withColumn("root", begins)
        .withColumn("cascade", F.sum(F.col("root").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where("late").groupBy(*day, "cascade")
        .agg(
            F.max(F.when(F.col("root"), F.struct("origin", "arr_delay_minutes"))).alias("root"),
            F.count("*").alias("legs"), F.sum("arr_delay_minutes").alias("minutes"),
        )
    )
    follower_minutes = F.when(F.col("legs") > 1, F.col("minutes") - F.col("root.arr_delay_minutes")).otherwise(0.0)
    return runs.groupBy("root.origin").agg(
        F.count("*").alias("cascades"),
        F.count_if(F.col("legs") > 1).alias("spread"),
        F.sum("root.arr_delay_minutes").alias("root_minutes"),
        F.sum(F.col("legs") - 1).alias("follower_legs"),
        F.sum(follower_minutes).alias("follower_minutes"),
        F.max("legs").alias("longest"),
    )


def next_operated(departures: DataFrame, route: list[str]) -> DataFrame:
    """(flight_id, next_id, wait) of each cancelled flight: the next operated one of the same ``route`` columns.

    A search within the day of the cancellation comes first.  Else the first departure of the next
    day that has one counts, found on one row per route and day; so a busy route is split by days.
    """
    day = Window.partitionBy(*route, "flight_date").orderBy(F.desc("minute"))
    operated = F.when(F.col("cancelled") == 0, F.struct("minute", "flight_id"))
    same_day = departures.withColumn("later", F.min(operated).over(day.rangeBetween(Window.unboundedPreceding, -1)))
    first = departures.groupBy(*route, "flight_date").agg(F.min(operated).alias("first"))
    dated = F.when(F.col("first").isNotNull(), F.struct("flight_date", "first"))
    days_after = Window.partitionBy(*route).orderBy(F.desc("flight_date")).rowsBetween(Window.unboundedPreceding, -1)
    following = first.select(*route, "flight_date", F.last(dated, ignorenulls=True).over(days_after).alias("following"))
    found = same_day.where("cancelled = 1").join(following, [*route, "flight_date"])
    days = F.datediff("following.flight_date", "flight_date")
    wait = F.coalesce(F.col("later.minute"), days * DAY_MINUTES + F.col("following.first.minute")) - F.col("minute")
    return found.select(
        "flight_id", F.coalesce("later.flight_id", "following.first.flight_id").alias("next_id"), wait.cast("long").alias("wait")
    )


def cancellation_rebooking(flights: DataFrame) -> DataFrame:
    """Per cancelled flight: the next operated flight on its route, of its own and of any carrier, and the wait for it."""
    departures = flights.select(
        "flight_id", "flight_date", "carrier_code", "origin", "dest", "cancelled",
        (F.col("crs_dep_hour") * 60 + F.col("crs_dep_minute")).alias("minute"),
    )
    own = next_operated(departures, ["carrier_code", "origin", "dest"]).toDF("flight_id", "own_flight_id", "own_wait")
    every = next_operated(departures, ["origin", "dest"]).toDF("flight_id", "any_flight_id", "any_wait")
    return own.join(every, "flight_id")


def carrier_delay_like_for_like(flights: DataFrame) -> DataFrame:
    """Delay share of each carrier beside that of its rivals at the same airport, hour and season.

    Each flight is held against the flights of other carriers in its cell.  Cells are aggregated
    first, so only one row per carrier and cell is compared.
    """
    cell = ["origin", "crs_dep_hour", "season"]
    own = flights.where("cancelled = 0 and is_delayed_15 is not null").groupBy("carrier_code", *cell).agg(
        F.count("*").alias("n"), F.sum("is_delayed_15").alias("delayed")
    )
    everyone = Window.partitionBy(*cell)
    rivals = F.sum("n").over(everyone) - F.col("n")
    rival_share = F.try_divide(F.sum("delayed").over(everyone) - F.col("delayed"), rivals)
    held = own.withColumn("rival_share", rival_share)
    compared = F.when(F.col("rival_share").isNotNull(), F.col("n"))
    sums = held.groupBy("carrier_code").agg(
        F.sum("n").alias("n_flights"), F.coalesce(F.sum(compared), F.lit(0)).alias("compared"),
        F.sum(F.when(compared.isNotNull(), F.col("delayed"))).alias("delayed"), F.sum(compared * F.col("rival_share")).alias("expected"),
    )
    return sums.select(
        "carrier_code", "n_flights", "compared",
        F.try_divide(100.0 * F.col("delayed"), F.col("compared")).alias("pct_delayed"),
        F.try_divide(100.0 * F.col("expected"), F.col("compared")).alias("expected_pct"),
        F.try_divide(F.col("delayed").cast("double"), F.col("expected")).alias("ratio"),
    )
