"""Whether flights sent for scoring still look like those that the delay model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import utc_month
from tarmac.operators.modeling import FEATURES, NUMERIC_FEATURES


def value_counts(rows: DataFrame, keys: list[str], count: str) -> DataFrame:
    """How often every value of every model feature occurs, nulls included, per ``keys``."""
    values = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in FEATURES]
    return rows.select(*keys, F.inline(F.array(*values))).groupBy(*keys, "feature", "value").agg(F.count("*").alias(count))


def scoring_request_drift(training: DataFrame, planned: DataFrame) -> DataFrame:
    """Per month of request and model feature: missing values, values never learned from, and the drift.

    Drift compares the shares of the values that are not null.  For numbers it is the greatest difference
    between the two cumulative shares, for text half the sum of all differences.  Both can be read off at the
    values that the plans of a month hold, so months and learned values are never multiplied.  All windows run
    over distinct values (hours, days, miles and minutes), not over flights.
    """
    plans = value_counts(planned.withColumn("request_month", utc_month("requested_at")), ["request_month"], "n")
    plans = plans.where(F.col("request_month").isNotNull())
    number = F.col("value").try_cast("double")
    every_value = value_counts(training, [], "n_learned").unionByName(
        plans.select("feature", "value", F.lit(0).cast("long").alias("n_learned"))
    )
    learned = every_value.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.sum("n_learned").alias("n_learned"))

    def sums(count: str, per: list[str]) -> dict:
        """The total of a count, and its sum up to each number."""
        upto = Window.partitionBy(*per).orderBy(number).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return {f"{count}_all": F.sum(count).over(Window.partitionBy(*per)), f"{count}_upto": F.sum(count).over(upto)}

    learned = learned.withColumns(sums("n_learned", ["feature"]))
    given = plans.withColumn("n_given", F.when(F.col("value").isNotNull(), F.col("n"))).withColumns(
        sums("n_given", ["request_month", "feature"])
    )

    def ahead(given_rows, learned_rows):
        return F.try_divide(given_rows, F.col("n_given_all")) - F.try_divide(learned_rows, F.col("n_learned_all"))

    at = ahead(F.col("n_given_upto"), F.col("n_learned_upto"))
    below = ahead(F.col("n_given_upto") - F.col("n_given"), F.col("n_learned_upto") - F.col("n_learned"))
    more = ahead(F.col("n_given"), F.col("n_learned"))
    both = given.join(learned, ["feature", "value"], "left").select(
        "request_month", "feature", "value", "n", "n_learned",
        F.greatest(F.abs(at), F.abs(below)).alias("gap"), ((more + F.abs(more)) / 2).alias("surplus"),
    )
    return both.groupBy("request_month", "feature").agg(
        F.sum("n").alias("n_plans"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.coalesce(F.sum(F.when(F.col("n_learned") == 0, F.col("n"))), F.lit(0)).alias("n_unseen"),
        F.when(F.col("feature").isin(NUMERIC_FEATURES), F.max("gap")).otherwise(F.sum("surplus")).alias("drift"),
    )
