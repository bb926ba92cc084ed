"""Cascades, rebooking, rival comparison and yearly findings against plain loops over random made-up flights."""

import datetime as dt
import random
from collections import defaultdict
from statistics import mean

import pytest

from tarmac.operators import hypothesis, rotations
from test_reports import fact


def random_flights(seed, n=600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cancelled = rng.random() < 0.15
        delay = None if cancelled or rng.random() < 0.05 else rng.choice([-3.0, 4.0, 15.0, 40.0])
        rows.append(dict(
            flight_id=i, tail_num=rng.choice(["N1", "N2", "N3", "n/a", None]), flight_date=dt.date(2023 + i % 2, 1, 1) + dt.timedelta(rng.randrange(9)),
            carrier_code=rng.choice(["AA", "AA", "BB", "CC"]), origin=rng.choice(["X", "X", "Y"]), dest=rng.choice(["P", "Q"]),
            crs_dep_hour=rng.randrange(24), crs_dep_minute=rng.choice([0, 30]), day_of_week=rng.choice([None, *range(7)]),
            season=rng.choice(["Winter", "Summer"]), cancelled=int(cancelled), arr_delay_minutes=delay,
            is_delayed_15=None if delay is None else int(delay >= 15), delay_cause=rng.choice([None, "Weather", "NAS"]) if (delay or 0) >= 15 else None,
        ))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_cascades(spark, seed):
    rows = random_flights(seed)
    days = defaultdict(list)
    for r in rows:
        if r["tail_num"] in ("N1", "N2", "N3"):
            days[r["tail_num"], r["flight_date"]].append(r)
    runs = []
    for legs in days.values():
        run = []
        for leg in sorted(legs, key=lambda r: (r["crs_dep_hour"], r["crs_dep_minute"], r["flight_id"])) + [dict(arr_delay_minutes=None)]:
            if (leg["arr_delay_minutes"] or 0) >= 15:
                run.append(leg)
            elif run:
                runs.append(run)
                run = []
    got = {r.origin: tuple(r)[1:] for r in rotations.delay_cascade_roots(fact(spark, rows)).collect()}
    want = {}
    for origin in {run[0]["origin"] for run in runs}:
        own = [run for run in runs if run[0]["origin"] == origin]
        minutes = [[leg["arr_delay_minutes"] for leg in run] for run in own]
        want[origin] = (
            len(own), sum(len(m) > 1 for m in minutes), sum(m[0] for m in minutes),
            sum(len(m) - 1 for m in minutes), sum(sum(m[1:]) for m in minutes), max(map(len, minutes)),
        )
    assert got == want


@pytest.mark.parametrize("seed", [1, 2])
def test_next_flight_after_a_cancellation(spark, seed):
    rows = random_flights(seed, 250)
    when = lambda r: dt.datetime.combine(r["flight_date"], dt.time(r["crs_dep_hour"], r["crs_dep_minute"]))

    def following(row, keys):
        later = [(when(r), r["flight_id"]) for r in rows if not r["cancelled"] and when(r) > when(row) and all(r[k] == row[k] for k in keys)]
        at, flight = min(later, default=(None, None))
        return flight, at and int((at - when(row)).total_seconds() // 60)

    want = {(r["flight_id"], *following(r, ["carrier_code", "origin", "dest"]), *following(r, ["origin", "dest"])) for r in rows if r["cancelled"]}
    assert {tuple(r) for r in rotations.cancellation_rebooking(fact(spark, rows)).collect()} == want


def test_carriers_against_their_rivals(spark):
    rows = random_flights(3) + [dict(flight_id=9_000, carrier_code="DD", origin="Z", is_delayed_15=1)]
    known = [dict(season="Winter", crs_dep_hour=8, cancelled=0) | r for r in rows if r.get("is_delayed_15") is not None]
    got = {r.carrier_code: r for r in rotations.carrier_delay_like_for_like(fact(spark, rows)).collect()}
    for carrier in ("AA", "BB", "CC", "DD"):
        own, expected, late = [r for r in known if r["carrier_code"] == carrier], [], []
        for r in own:
            rivals = [x["is_delayed_15"] for x in known if x["carrier_code"] != carrier and all(x[k] == r[k] for k in ("origin", "crs_dep_hour", "season"))]
            if rivals:
                expected.append(mean(rivals))
                late.append(r["is_delayed_15"])
        row = got[carrier]
        assert (row.n_flights, row.compared) == (len(own), len(late))
        if late:
            assert (row.pct_delayed, row.expected_pct) == (pytest.approx(100 * mean(late)), pytest.approx(100 * mean(expected)))
            assert row.ratio == pytest.approx(mean(late) / mean(expected))
        else:
            assert (row.pct_delayed, row.expected_pct, row.ratio) == (None, None, None)


def test_findings_of_each_year(spark):
    rows = random_flights(4)
    flights = fact(spark, rows)
    got = {(r.flight_year, r.finding): r for r in hypothesis.findings_by_year(flights).collect()}
    assert len(got) == 8
    for year in (2023, 2024):
        known = [r for r in rows if r["is_delayed_15"] is not None and r["flight_date"].year == year]
        late = lambda rows: [r["is_delayed_15"] for r in rows]
        weather = lambda rows: [int(r["delay_cause"] == "Weather") for r in rows if r["is_delayed_15"] and r["delay_cause"]]
        samples = {
            "evening": (late(r for r in known if 16 <= r["crs_dep_hour"] <= 20), late(r for r in known if r["crs_dep_hour"] <= 6)),
            "weekend": (late(r for r in known if r["day_of_week"] in (4, 5, 6)), late(r for r in known if r["day_of_week"] not in (4, 5, 6))),
            "winter_weather": (weather(r for r in known if r["season"] == "Winter"), weather(r for r in known if r["season"] != "Winter")),
        }
        for finding, (a, b) in samples.items():
            row = got[year, finding]
            assert (row.share_a, row.share_b) == (pytest.approx(100 * mean(a)), pytest.approx(100 * mean(b)))
            both = spark.createDataFrame([(True, v) for v in a] + [(False, v) for v in b], "a boolean, v int")
            assert row.p_value == pytest.approx(hypothesis.welch_t_test(both, both.a, "v").first().p_value)
            assert row.holds == (row.share_a > row.share_b and row.p_value < 0.05)
        shares = [100 * mean(late(r for r in known if r["carrier_code"] == c)) for c in ("AA", "BB", "CC")]
        row = got[year, "carrier"]
        assert (row.share_a, row.share_b) == (pytest.approx(max(shares)), pytest.approx(min(shares)))
        one_year = flights.where(f"year(flight_date) = {year}")
        assert row.p_value == pytest.approx(hypothesis.anova_carrier_arrival_delay(one_year).first().p_value)


def test_findings_without_enough_flights(spark):
    got = {r.finding: tuple(r)[2:] for r in hypothesis.findings_by_year(fact(spark, [dict(is_delayed_15=1, crs_dep_hour=17)])).collect()}
    assert got == {
        "evening": (100.0, None, None, False), "weekend": (None, 100.0, None, False),
        "winter_weather": (None, None, None, False), "carrier": (100.0, 100.0, None, False),
    }
