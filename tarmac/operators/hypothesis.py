"""Significance tests as distributed aggregates.

Each test reduces the fact to a handful of group summaries (count, mean,
sum of squared deviations) with one partial + final aggregation, then does
constant-size arithmetic on those rows.  No test collects group members:
Spark's ``var_pop``/``var_samp`` merge partial moments across tasks, so a
carrier holding a third of all flights is summarised in parallel like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.expressions import DELAY_CAUSES, is_weekend
from tarmac.functions.stats import chi2_upper_tail, f_upper_tail, t_two_sided

ALPHA = 0.05


def group_moments(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, mean, sample variance (null for n = 1) and sum of squared deviations."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(group)
        .agg(
            F.count(value).alias("n"),
            F.avg(value).alias("mean"),
            F.var_samp(value).alias("var"),
            (F.var_pop(value) * F.count(value)).alias("ssd"),
        )
        .select(
            group,
            "n",
            "mean",
            F.when(F.col("n") > 1, F.col("var")).alias("var"),
            "ssd",
        )
    )


def operated_arrivals(flights: DataFrame) -> DataFrame:
    return flights.filter((F.col("cancelled") == 0) & F.col("arr_delay_minutes").isNotNull())


def carrier_delay_moments(flights: DataFrame) -> DataFrame:
    m = group_moments(operated_arrivals(flights), "carrier_code", "arr_delay_minutes")
    return m.select(
        "carrier_code",
        "n",
        F.col("mean").alias("mean_delay"),
        F.col("var").alias("var_delay"),
        F.col("ssd").alias("sum_sq_dev"),
    )


def f_test_from_moments(moments: DataFrame, keys: list[str], alpha: float = ALPHA) -> DataFrame:
    """One-way ANOVA F test per value of ``keys`` (one row in all when empty).

    ``moments`` holds one row per (keys, group) with the group's n, mean and
    sum of squared deviations; the grand mean is a window over those rows.
    """
    per_key = Window.partitionBy(*keys)
    grand = F.sum(F.col("n") * F.col("mean")).over(per_key) / F.sum("n").over(per_key)
    pooled = moments.withColumn("grand", grand).groupBy(*keys).agg(
        F.count("*").alias("k"),
        F.sum("n").alias("N"),
        # Between-group sum of squares from the group means and the grand mean.
        F.sum(F.col("n") * (F.col("mean") - F.col("grand")) * (F.col("mean") - F.col("grand"))).alias("ssb"),
        F.sum("ssd").alias("ssw"),
    )
    ssb = F.col("ssb")
    df_b = (F.col("k") - 1).cast("long")
    df_w = (F.col("N") - F.col("k")).cast("long")
    f_stat = F.try_divide(F.try_divide(ssb, df_b.cast("double")), F.try_divide(F.col("ssw"), df_w.cast("double")))
    out = pooled.select(
        *keys, "k", "N", f_stat.alias("f_statistic"), df_b.alias("df_between"), df_w.alias("df_within")
    )
    p = f_upper_tail(F.col("f_statistic"), F.col("df_between"), F.col("df_within"))
    return out.select("*", p.alias("p_value")).withColumn(
        "significant", F.col("p_value") < alpha
    )


def one_way_anova(df: DataFrame, group: str, value: str, alpha: float = ALPHA) -> DataFrame:
    """F test that all group means of ``value`` are equal (one row)."""
    return f_test_from_moments(group_moments(df, group, value), [], alpha).select(
        "f_statistic", "df_between", "df_within", "p_value", "significant"
    )


def route_delay_anova(flights: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Per carrier: do its directed routes differ in mean arrival delay of operated flights?

    Moments are aggregated per (carrier, route), a bounded key set, with
    partial aggregation, so a carrier holding a third of all flights is
    summarised by many tasks; each carrier's test is then arithmetic on its
    route rows.  A carrier flying a single route has no test (null statistic).
    """
    op = operated_arrivals(flights).withColumn("route", F.concat_ws("-", "origin", "dest"))
    v = F.col("arr_delay_minutes")
    moments = op.groupBy("carrier_code", "route").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("ssd")
    )
    return f_test_from_moments(moments, ["carrier_code"], alpha).select(
        "carrier_code",
        F.col("k").cast("long").alias("routes"),
        F.col("N").cast("long").alias("flights"),
        "f_statistic",
        "df_between",
        "df_within",
        "p_value",
        "significant",
    )


def anova_carrier_arrival_delay(flights: DataFrame, alpha: float = ALPHA) -> DataFrame:
    return one_way_anova(operated_arrivals(flights), "carrier_code", "arr_delay_minutes", alpha)


def welch(n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column) -> tuple[Column, Column]:
    """(t statistic, degrees of freedom) of Welch's unequal-variance test, from the moments of both samples."""
    se_a, se_b = F.try_divide(var_a, n_a.cast("double")), F.try_divide(var_b, n_b.cast("double"))
    se2 = se_a + se_b
    t = F.try_divide(mean_a - mean_b, F.sqrt(se2))
    dof = F.try_divide(
        se2 * se2,
        F.try_divide(se_a * se_a, (n_a - 1).cast("double")) + F.try_divide(se_b * se_b, (n_b - 1).cast("double")),
    )
    return t, dof


def welch_t_test(df: DataFrame, in_a, value: str, alpha: float = ALPHA) -> DataFrame:
    """Welch's t test of ``value`` between rows where ``in_a`` holds and the rest."""
    v = F.col(value)
    a = F.when(in_a, v)
    b = F.when(~in_a, v)
    s = df.agg(
        F.count(a).alias("n_a"),
        F.count(b).alias("n_b"),
        F.avg(a).alias("mean_a"),
        F.avg(b).alias("mean_b"),
        F.var_samp(a).alias("var_a"),
        F.var_samp(b).alias("var_b"),
    )
    t, dof = welch(*(F.col(c) for c in ("n_a", "mean_a", "var_a", "n_b", "mean_b", "var_b")))
    return s.select("*", t.alias("t_statistic"), dof.alias("df")).select(
        "*", t_two_sided(F.col("t_statistic"), F.col("df")).alias("p_value")
    )


def findings_by_year(flights: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Whether four findings on delays hold in each year: evening, weekend, winter weather and carrier.

    The first three compare the share of some 0/1 outcome between two groups of flights.  Their
    moments come from one aggregation per year, however large a year is.
    """
    rows = flights.where("cancelled = 0 and is_delayed_15 is not null").withColumn("flight_year", F.year("flight_date"))
    delayed = F.col("is_delayed_15")
    weather = F.when((delayed == 1) & F.col("delay_cause").isNotNull(), (F.col("delay_cause") == "Weather").cast("int"))
    winter = F.coalesce(F.col("season") == "Winter", F.lit(False))
    samples = {
        "evening": (F.when(F.col("crs_dep_hour").between(16, 20), delayed), F.when(F.col("crs_dep_hour").between(0, 6), delayed)),
        "weekend": (F.when(is_weekend("day_of_week"), delayed), F.when(~is_weekend("day_of_week"), delayed)),
        "winter_weather": (F.when(winter, weather), F.when(~winter, weather)),
    }
    moments = {"n": F.count, "mean": F.avg, "var": lambda v: F.when(F.count(v) > 1, F.var_samp(v))}
    per_year = rows.groupBy("flight_year").agg(*(
        f(value).alias(f"{finding}_{name}_{side}")
        for finding, pair in samples.items() for side, value in zip("ab", pair) for name, f in moments.items()
    ))
    tests = []
    for finding in samples:
        a, b = ([F.col(f"{finding}_{name}_{side}") for name in moments] for side in "ab")
        t, dof = welch(*a, *b)
        tests.append(F.struct(
            F.lit(finding).alias("finding"), (100 * a[1]).alias("share_a"), (100 * b[1]).alias("share_b"), t_two_sided(t, dof).alias("p_value")
        ))
    compared = per_year.select("flight_year", F.inline(F.array(*tests)))

    value = F.col("arr_delay_minutes")
    carriers = rows.groupBy("flight_year", "carrier_code").agg(
        F.avg(delayed).alias("share"), F.count(value).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("ssd")
    )
    anova = f_test_from_moments(carriers.where("n > 0"), ["flight_year"]).select("flight_year", "p_value")
    extremes = carriers.groupBy("flight_year").agg((100 * F.max("share")).alias("share_a"), (100 * F.min("share")).alias("share_b"))
    by_carrier = extremes.join(anova, "flight_year", "left").select("flight_year", F.lit("carrier").alias("finding"), "share_a", "share_b", "p_value")
    holds = (F.col("share_a") > F.col("share_b")) & (F.col("p_value") < alpha)
    return compared.unionByName(by_carrier).withColumn("holds", F.coalesce(holds, F.lit(False)))


def welch_weekend_delay_test(flights: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Friday-to-Sunday versus other days, on the 0/1 delay label of operated flights."""
    labelled = flights.filter((F.col("cancelled") == 0) & F.col("is_delayed_15").isNotNull())
    r = welch_t_test(labelled, is_weekend("day_of_week"), "is_delayed_15", alpha)
    return r.select(
        "n_a",
        "n_b",
        F.round(F.col("mean_a") * 100.0, 2).alias("weekend_mean_pct"),
        F.round(F.col("mean_b") * 100.0, 2).alias("weekday_mean_pct"),
        "t_statistic",
        "df",
        "p_value",
        (F.col("p_value") < alpha).alias("significant"),
    )


def delayed_causes(flights: DataFrame) -> DataFrame:
    return flights.filter(
        (F.col("cancelled") == 0) & (F.col("is_delayed_15") == 1) & F.col("delay_cause").isNotNull()
    )


def contingency_cells(df: DataFrame, row: str, column: str, column_values: list[str]) -> DataFrame:
    """All (row, column) cells among the rows and columns present, zero-filled.

    Counts come from one aggregation pivoted on the known column values; the
    wide rows are turned back into cells with ``stack`` and the columns that
    never occur are dropped, so absent cells appear with a count of 0 without
    any join.
    """
    wide = df.groupBy(row).pivot(column, column_values).count().na.fill(0)
    stacked = wide.select(
        row,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(v).alias(column), F.col(f"`{v}`").cast("long").alias("observed"))
                    for v in column_values
                ]
            )
        ),
    )
    col_total = F.sum("observed").over(Window.partitionBy(column))
    return stacked.withColumn("_col_total", col_total).filter(F.col("_col_total") > 0).drop("_col_total")


def expected_counts(cells: DataFrame, row: str, column: str) -> DataFrame:
    """Observed, expected (row total x column total / grand total) and contribution per cell."""
    row_total = F.sum("observed").over(Window.partitionBy(row))
    col_total = F.sum("observed").over(Window.partitionBy(column))
    grand = F.sum("observed").over(Window.partitionBy())
    expected = row_total.cast("double") * col_total / grand
    with_e = cells.withColumn("expected", expected)
    contribution = F.try_divide(
        (F.col("observed") - F.col("expected")) * (F.col("observed") - F.col("expected")),
        F.col("expected"),
    )
    return with_e.withColumn("contribution", contribution)


def contingency_expected_counts(flights: DataFrame) -> DataFrame:
    cells = contingency_cells(delayed_causes(flights), "season", "delay_cause", DELAY_CAUSES)
    return expected_counts(cells, "season", "delay_cause").select(
        "season", "delay_cause", "observed", "expected", "contribution"
    )


def chi_square_independence(cells: DataFrame, row: str, column: str, alpha: float = ALPHA) -> DataFrame:
    """Pearson's chi-square test on a cell table; Yates' correction only when dof = 1."""
    e = expected_counts(cells, row, column)
    n_rows = F.countDistinct(row)
    n_cols = F.countDistinct(column)
    dev = F.abs(F.col("observed") - F.col("expected"))
    summary = e.agg(
        ((n_rows - 1) * (n_cols - 1)).cast("long").alias("dof"),
        F.sum(F.try_divide(dev * dev, F.col("expected"))).alias("chi2_plain"),
        F.sum(
            F.try_divide(
                F.greatest(dev - 0.5, F.lit(0.0)) * F.greatest(dev - 0.5, F.lit(0.0)),
                F.col("expected"),
            )
        ).alias("chi2_yates"),
        F.sum("observed").cast("long").alias("n_rows"),
    )
    chi2 = F.when(F.col("dof") == 1, F.col("chi2_yates")).otherwise(F.col("chi2_plain"))
    return summary.select(chi2.alias("chi2"), "dof", "n_rows").select(
        "chi2",
        "dof",
        chi2_upper_tail(F.col("chi2"), F.col("dof")).alias("p_value"),
        "n_rows",
    ).select(
        "chi2", "dof", "p_value", (F.col("p_value") < alpha).alias("significant"), "n_rows"
    )


def chi_square_cause_season(flights: DataFrame, alpha: float = ALPHA) -> DataFrame:
    cells = contingency_cells(delayed_causes(flights), "season", "delay_cause", DELAY_CAUSES)
    return chi_square_independence(cells, "season", "delay_cause", alpha)


def statistics_report(flights: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """The three tests as one labelled table (one row per test)."""
    anova = anova_carrier_arrival_delay(flights, alpha).select(
        F.lit("anova_carrier").alias("test"),
        F.col("f_statistic").alias("statistic"),
        F.col("df_between").cast("double").alias("df1"),
        F.col("df_within").cast("double").alias("df2"),
        "p_value",
        "significant",
    )
    welch = welch_weekend_delay_test(flights, alpha).select(
        F.lit("welch_weekend").alias("test"),
        F.col("t_statistic").alias("statistic"),
        F.col("df").alias("df1"),
        F.lit(None).cast("double").alias("df2"),
        "p_value",
        "significant",
    )
    chi = chi_square_cause_season(flights, alpha).select(
        F.lit("chi_square_season_cause").alias("test"),
        F.col("chi2").alias("statistic"),
        F.col("dof").cast("double").alias("df1"),
        F.lit(None).cast("double").alias("df2"),
        "p_value",
        "significant",
    )
    return anova.unionByName(welch).unionByName(chi)


# SQL statements of the group summaries behind the tests, over a ``flights`` relation.
CARRIER_DELAY_MOMENTS_SQL = """
SELECT carrier_code, COUNT(*) AS n, AVG(arr_delay_minutes) AS mean_delay,
  CASE WHEN COUNT(*) > 1 THEN VAR_SAMP(arr_delay_minutes) END AS var_delay,
  VAR_POP(arr_delay_minutes) * COUNT(*) AS sum_sq_dev
FROM flights WHERE cancelled = 0 AND arr_delay_minutes IS NOT NULL
GROUP BY carrier_code
"""

CONTINGENCY_EXPECTED_COUNTS_SQL = """
WITH d AS (
  SELECT season, delay_cause FROM flights
  WHERE cancelled = 0 AND is_delayed_15 = 1 AND delay_cause IS NOT NULL
), cells AS (
  SELECT s.season, c.delay_cause,
    (SELECT COUNT(*) FROM d WHERE d.season IS NOT DISTINCT FROM s.season AND d.delay_cause = c.delay_cause) AS observed
  FROM (SELECT DISTINCT season FROM d) s, (SELECT DISTINCT delay_cause FROM d) c
), e AS (
  SELECT *, CAST(SUM(observed) OVER (PARTITION BY season) AS DOUBLE) * SUM(observed) OVER (PARTITION BY delay_cause)
            / SUM(observed) OVER () AS expected
  FROM cells
)
SELECT season, delay_cause, observed, expected, (observed - expected) * (observed - expected) / expected AS contribution
FROM e
"""
