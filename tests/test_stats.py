"""Distribution tails against known values, and the tests against direct computation."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tarmac.functions.stats import chi2_upper_tail, f_upper_tail, t_two_sided
from tarmac.operators import hypothesis


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_known_tails(spark):
    assert one(spark, f_upper_tail(F.lit(2.5), F.lit(7), F.lit(1000))) == pytest.approx(0.015036532561506, rel=1e-9)
    assert one(spark, t_two_sided(F.lit(-2.5), F.lit(100))) == pytest.approx(0.014045789124077, rel=1e-9)
    assert one(spark, chi2_upper_tail(F.lit(10.40783005), F.lit(12))) == pytest.approx(0.58022877, rel=1e-7)


def test_tiny_tail_is_not_zero(spark):
    p = one(spark, chi2_upper_tail(F.lit(1200.0), F.lit(4)))
    assert 0.0 < p < 1e-200


def test_anova_matches_direct_formula(spark):
    rnd = random.Random(3)
    groups = {"A": [rnd.gauss(10, 5) for _ in range(40)], "B": [rnd.gauss(12, 5) for _ in range(30)],
              "C": [rnd.gauss(9, 7) for _ in range(1)]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    out = hypothesis.one_way_anova(df, "g", "v").first()
    allv = [v for vs in groups.values() for v in vs]
    gm = sum(allv) / len(allv)
    ssb = sum(len(vs) * (sum(vs) / len(vs) - gm) ** 2 for vs in groups.values())
    ssw = sum(sum((v - sum(vs) / len(vs)) ** 2 for v in vs) for vs in groups.values())
    f = (ssb / 2) / (ssw / (len(allv) - 3))
    assert out.f_statistic == pytest.approx(f, rel=1e-9)
    assert (out.df_between, out.df_within) == (2, len(allv) - 3)


def test_welch_matches_direct_formula(spark):
    a = [1, 0, 1, 1, 0, 1, 1]
    b = [0, 0, 1, 0, 0, 0, 1, 0, 0]
    rows = [(4, x) for x in a] + [(None, x) for x in b[:2]] + [(1, x) for x in b[2:]]
    df = spark.createDataFrame(rows, "day_of_week int, is_delayed_15 int").withColumn("cancelled", F.lit(0))
    out = hypothesis.welch_weekend_delay_test(df).first()

    def mv(x):
        m = sum(x) / len(x)
        return m, sum((v - m) ** 2 for v in x) / (len(x) - 1)

    (ma, va), (mb, vb) = mv(a), mv(b)
    se = va / len(a) + vb / len(b)
    t = (ma - mb) / math.sqrt(se)
    df_ = se ** 2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
    assert (out.n_a, out.n_b) == (7, 9)
    assert out.t_statistic == pytest.approx(t, rel=1e-9) and out.df == pytest.approx(df_, rel=1e-9)
    assert out.weekend_mean_pct == round(100 * ma, 2)


def test_chi_square_zero_cell_and_yates(spark):
    cells = spark.createDataFrame(
        [("r1", "c1", 10), ("r1", "c2", 0), ("r2", "c1", 5), ("r2", "c2", 5)],
        "r string, c string, observed long",
    )
    out = hypothesis.chi_square_independence(cells, "r", "c").first()
    obs = [[10, 0], [5, 5]]
    n = 20
    rows, cols = [10, 10], [15, 5]
    chi = sum((max(abs(obs[i][j] - rows[i] * cols[j] / n) - 0.5, 0)) ** 2 / (rows[i] * cols[j] / n)
              for i in range(2) for j in range(2))
    assert out.dof == 1 and out.chi2 == pytest.approx(chi, rel=1e-12)


def test_contingency_cells_zero_fill(spark):
    df = spark.createDataFrame(
        [("Winter", "Weather"), ("Winter", "NAS"), ("Summer", "NAS")], "season string, delay_cause string"
    )
    cells = hypothesis.contingency_cells(df, "season", "delay_cause", ["Carrier", "Weather", "NAS"])
    got = {(r.season, r.delay_cause): r.observed for r in cells.collect()}
    assert got == {("Winter", "Weather"): 1, ("Winter", "NAS"): 1, ("Summer", "NAS"): 1, ("Summer", "Weather"): 0}


def test_route_anova_per_carrier_matches_direct_formula(spark):
    from tarmac.schema import FLIGHTS

    rnd = random.Random(11)
    # Made-up flights: carrier XX flies three routes, YY one route; nulls and a cancelled row are odd rows.
    rows, fid = [], 0
    for carrier, routes in {"XX": [("A", "B", 40), ("B", "A", 25), ("A", "C", 2)], "YY": [("C", "D", 10)]}.items():
        for origin, dest, n in routes:
            for _ in range(n):
                fid += 1
                rows.append((fid, carrier, origin, dest, round(rnd.gauss(15, 9), 1), 0))
    rows += [(fid + 1, "XX", "A", "B", None, 0), (fid + 2, "XX", "A", "B", 500.0, 1)]
    df = spark.createDataFrame(rows, "flight_id long, carrier_code string, origin string, dest string, arr_delay_minutes double, cancelled int")
    flights = df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FLIGHTS.fields])
    out = {r.carrier_code: r for r in hypothesis.route_delay_anova(flights).collect()}
    groups = {}
    for _, carrier, origin, dest, v, cancelled in rows:
        if carrier == "XX" and v is not None and cancelled == 0:
            groups.setdefault((origin, dest), []).append(v)
    allv = [v for vs in groups.values() for v in vs]
    gm = sum(allv) / len(allv)
    ssb = sum(len(vs) * (sum(vs) / len(vs) - gm) ** 2 for vs in groups.values())
    ssw = sum(sum((v - sum(vs) / len(vs)) ** 2 for v in vs) for vs in groups.values())
    f = (ssb / 2) / (ssw / (len(allv) - 3))
    xx = out["XX"]
    assert (xx.routes, xx.flights, xx.df_between, xx.df_within) == (3, len(allv), 2, len(allv) - 3)
    assert xx.f_statistic == pytest.approx(f, rel=1e-9)
    assert 0.0 <= xx.p_value <= 1.0
    yy = out["YY"]
    assert (yy.routes, yy.flights, yy.df_between) == (1, 10, 0)
    assert yy.f_statistic is None and yy.p_value is None


def test_wilson_interval_known_values(spark):
    from tarmac.operators.profiles import wilson_interval

    low, high = wilson_interval(F.lit(8), F.lit(10))
    r = spark.range(1).select(low.alias("lo"), high.alias("hi")).first()
    # Wilson 95% interval of 8 successes in 10 trials.
    assert r.lo == pytest.approx(0.4901624, abs=1e-6)
    assert r.hi == pytest.approx(0.9433178, abs=1e-6)
    low0, high0 = wilson_interval(F.lit(0), F.lit(0))
    r0 = spark.range(1).select(low0.alias("lo"), high0.alias("hi")).first()
    assert r0.lo is None and r0.hi is None
