"""How reported delay shares changed as late rows and revisions came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import utc_month
from tarmac.operators.fact import latest_versions, normalise, with_quarantine_rule


def loaded_versions(raw: DataFrame) -> DataFrame:
    """Every version of a flight that was in the fact at the end of some month, from ``vintage`` until ``until``.

    ``until`` is the month whose loads replaced the version, null if none did.  A version that breaks a
    validation rule ends the one before it and is left out itself.
    """
    dated = raw.where(F.col("ingested_at").isNotNull()).withColumn("vintage", utc_month("ingested_at"))
    checked = with_quarantine_rule(latest_versions(dated, within=["vintage"]))
    rows = normalise(checked, keep=["vintage", "rule"])
    operated = F.col("cancelled") == 0
    narrow = rows.select(
        "flight_id", "vintage", "rule", F.trunc("flight_date", "month").alias("flight_month"),
        F.when(operated, F.col("is_delayed_15")).alias("delayed"),
    )
    replaced = F.lead("vintage").over(Window.partitionBy("flight_id").orderBy("vintage"))
    return narrow.withColumn("until", replaced).where(F.col("rule").isNull()).drop("rule")


def delay_share_vintages(raw: DataFrame) -> DataFrame:
    """Flights and delay share of every flight month, as the fact showed them at the end of each later month.

    No fact is built again for a month.  A version adds its flight to the month in which it came and takes it
    from the month that replaced it, and the running sums of these changes are the figures.  Rows
    without a load time belong to no month and are left out.
    """
    came, went = F.struct("vintage", F.lit(1).alias("sign")), F.struct(F.col("until").alias("vintage"), F.lit(-1).alias("sign"))
    moves = loaded_versions(raw).select("flight_month", "delayed", F.inline(F.array(came, went))).where(F.col("vintage").isNotNull())
    labelled = F.when(F.col("delayed").isNotNull(), F.col("sign")).otherwise(0)
    changes = moves.groupBy("flight_month", "vintage").agg(
        F.sum("sign").alias("flights"), F.sum(labelled).alias("labelled"),
        F.sum(F.coalesce(F.col("sign") * F.col("delayed"), F.lit(0))).alias("delayed"),
    )
    last = raw.select(F.max(utc_month("ingested_at"))).scalar()
    spans = changes.groupBy("flight_month").agg(F.min("vintage").alias("first")).select(
        "flight_month", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("vintage")
    )
    so_far = Window.partitionBy("flight_month").orderBy("vintage")
    sums = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("flights", "labelled", "delayed")}
    return spans.join(changes, ["flight_month", "vintage"], "left").select("flight_month", "vintage", *sums.values()).select(
        "flight_month", "vintage", "flights", F.try_divide(100.0 * F.col("delayed"), F.col("labelled")).alias("pct_delayed")
    )
