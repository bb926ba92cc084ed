"""Delay shares over time and across thin routes: a trend test, and shares shrunk by volume.

Both aggregate the fact once, to months or routes; all later steps run on those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.stats import t_two_sided


def labelled(flights: DataFrame) -> DataFrame:
    return flights.where("cancelled = 0 and is_delayed_15 is not null")


def carrier_delay_trend_test(flights: DataFrame) -> DataFrame:
    """Per carrier, the least-squares slope of its monthly delay share and the p-value of no slope."""
    month = F.year("flight_date") * 12 + F.month("flight_date")
    monthly = labelled(flights).groupBy("carrier_code", month.alias("x")).agg((100 * F.avg("is_delayed_15")).alias("y"))
    own = Window.partitionBy("carrier_code")
    centred = monthly.select(
        "carrier_code", (F.col("x") - F.avg("x").over(own)).alias("dx"), (F.col("y") - F.avg("y").over(own)).alias("dy")
    )
    sums = centred.groupBy("carrier_code").agg(
        F.count("*").alias("n_months"), F.sum(F.col("dx") ** 2).alias("xx"),
        F.sum(F.col("dx") * F.col("dy")).alias("xy"), F.sum(F.col("dy") ** 2).alias("yy"),
    )
    freedom = F.col("n_months") - 2
    slope = F.when(F.col("yy") < 1e-18, F.when(F.col("xx") > 0, 0.0)).otherwise(F.try_divide("xy", "xx"))
    left = F.greatest(F.col("yy") - F.col("slope") * F.col("xy"), F.lit(0.0))
    t = F.col("slope") / F.sqrt(left / freedom / F.col("xx"))
    p_value = (
        F.when(freedom < 1, None).when(F.col("slope") == 0, 1.0)
        .when(left <= 1e-14 * F.col("yy"), 0.0).otherwise(t_two_sided(t, freedom))
    )
    tested = sums.withColumn("slope", slope).withColumn("p_value", p_value)
    clear = F.col("p_value") < 0.05
    trend = F.when(clear & (F.col("slope") > 0), "worse").when(clear & (F.col("slope") < 0), "better").otherwise("none")
    return tested.select("carrier_code", "n_months", "slope", "p_value", trend.alias("trend"))


def route_delay_share_shrunk(flights: DataFrame) -> DataFrame:
    """Delay share per carrier and route, pulled toward the carrier's share the more the thinner the route."""
    routes = labelled(flights).groupBy("carrier_code", "origin", "dest").agg(
        F.count("*").alias("n_flights"), F.sum("is_delayed_15").alias("delayed")
    )
    n, p = F.col("n_flights"), F.col("delayed") / F.col("n_flights")
    share = F.col("all_delayed") / F.col("all_flights")
    totals = routes.groupBy("carrier_code").agg(
        F.sum(n).alias("all_flights"), F.sum("delayed").alias("all_delayed"), F.count("*").alias("k"),
        F.sum(n * n).alias("squares"), F.sum(n * p * p).alias("spread"),
    )
    chance = share * (1 - share)
    between = (F.col("spread") - F.col("all_flights") * share * share - (F.col("k") - 1) * chance) / (
        F.col("all_flights") - F.col("squares") / F.col("all_flights")
    )
    carriers = totals.select(
        F.col("carrier_code").alias("carrier"), share.alias("share"), chance.alias("chance"),
        F.when(F.col("k") == 1, 0.0).otherwise(F.greatest(between, F.lit(0.0))).alias("between"),
    )
    weight = F.when(F.col("between") == 0, 0.0).otherwise(n * F.col("between") / (n * F.col("between") + F.col("chance")))
    shrunk = routes.join(carriers, F.col("carrier_code").eqNullSafe(F.col("carrier"))).select(
        "carrier_code", "origin", "dest", "n_flights", (100 * p).alias("pct_delayed"),
        (100 * F.col("share")).alias("carrier_pct"), weight.alias("weight"),
        (100 * (F.col("share") + weight * (p - F.col("share")))).alias("shrunk_pct"),
    )
    ranks = Window.partitionBy("carrier_code").orderBy(F.desc("shrunk_pct"))
    return shrunk.withColumn("delay_rank", F.rank().over(ranks))
