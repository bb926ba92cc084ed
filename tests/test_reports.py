"""Reports on hand-made fact rows: rounding, ties, nulls, bins and windows."""

import datetime as dt
import random

from tarmac.operators import charts, dims, profiles
from tarmac.schema import FLIGHTS

COLS = [f.name for f in FLIGHTS.fields]


def fact(spark, rows):
    base = dict(flight_id=0, flight_date=dt.date(2023, 1, 2), carrier_code="AA", flight_num=1,
                tail_num="N1", origin="AAA", dest="BBB", crs_dep_hour=8, crs_dep_minute=0,
                crs_elapsed_time=60, distance=500, day_of_week=0, month=1, season="Winter",
                dep_delay_minutes=0.0, arr_delay_minutes=0.0, is_delayed_15=0, cancelled=0,
                delay_cause=None)
    data = [tuple({**base, "flight_id": i, **r}[c] for c in COLS) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, FLIGHTS)


def test_histogram_matches_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.uniform(-60, 250) for _ in range(400)] + [-40.0, 180.0, 15.0, -36.0, 0.0]
    rows = [dict(arr_delay_minutes=v) for v in values] + [dict(arr_delay_minutes=None)]
    df = fact(spark, rows)
    got = {r.bin: r.n for r in charts.delay_histogram_window(df).collect()}
    w = 220.0 / 60
    want = {b: 0 for b in range(1, 61)}
    for v in values:
        for b in range(1, 61):
            lo, hi = -40.0 + (b - 1) * w, -40.0 + b * w
            if lo <= v < hi or (b == 60 and v == 180.0):
                want[b] += 1
                break
    assert got == want
    capped = [min(v, 180.0) for v in values]
    lo, hi = min(capped), max(capped)
    hist = charts.arrival_delay_histogram(df).orderBy("bin").collect()
    assert len(hist) == 60 and sum(r.n for r in hist) == len(values)
    assert hist[0].bin_start == lo and abs(hist[-1].bin_end - hi) < 1e-9


def test_daily_series_fills_gaps_and_trails_seven_days(spark):
    d0 = dt.date(2023, 1, 1)
    rows = [dict(flight_date=d0, is_delayed_15=1), dict(flight_date=d0 + dt.timedelta(days=9))]
    out = profiles.daily_delay_series(fact(spark, rows)).orderBy("flight_date").collect()
    assert len(out) == 10 and out[1].flights == 0 and out[1].pct_delayed is None
    assert out[6].avg7_pct == 100.0 and out[7].avg7_pct is None
    assert out[9].avg7_pct == 0.0


def test_tail_chain_orders_legs_and_skips_junk_tails(spark):
    rows = [
        dict(tail_num="N7", crs_dep_hour=12, arr_delay_minutes=20.0),
        dict(tail_num="N7", crs_dep_hour=8, arr_delay_minutes=None),
        dict(tail_num="N7", crs_dep_hour=15, cancelled=1, arr_delay_minutes=None),
        dict(tail_num=" N/A "), dict(tail_num="X" * 11), dict(tail_num=None),
    ]
    out = {r.flight_id: r for r in profiles.tail_delay_propagation(fact(spark, rows)).collect()}
    assert sorted(out) == [0, 1, 2]
    assert out[1].leg_number == 1 and out[1].prev_flight_id is None
    assert out[0].leg_number == 2 and out[0].prev_flight_id == 1 and out[0].prev_delayed is None
    assert out[2].prev_arr_delay == 20.0 and out[2].prev_delayed is True
    assert {r.legs_that_day for r in out.values()} == {3}


def test_carrier_directory_cleans_names(spark):
    flights = fact(spark, [dict(carrier_code="AA"), dict(carrier_code="ZZ")])
    airlines = spark.createDataFrame(
        [("AA", "  Big   Sky\tAir "), ("BB", None), ("CC", "   ")], "carrier_code string, carrier_name string"
    )
    out = {r.carrier_code: r for r in dims.carrier_directory(flights, airlines).collect()}
    assert out["AA"].carrier_name == "Big Sky Air" and out["AA"].listed
    assert out["ZZ"].carrier_name is None and not out["ZZ"].listed and out["ZZ"].flights == 1
    assert out["BB"].flights == 0 and out["CC"].carrier_name is None


def test_turnaround_buffer_on_hand_made_legs(spark):
    import datetime as dt

    from tarmac.operators import profiles
    from tarmac.schema import FLIGHTS

    day = dt.date(2023, 5, 1)
    # Made-up legs: (id, tail, hour, minute, elapsed, dep_delay, arr_delay, cancelled)
    legs = [
        (1, "N1", 6, 0, 90, 0.0, 20.0, 0),  # arrives 07:30, 20 min late
        (2, "N1", 8, 0, 60, 18.0, 10.0, 0),  # buffer 30, carried delay
        (3, "N1", 9, 0, 60, None, None, 1),  # cancelled: skipped in the chain
        (4, "N1", 9, 10, None, 5.0, 30.0, 0),  # buffer 9:10 - 9:00 = 10; no elapsed time
        (5, "N1", 12, 0, 60, 40.0, 35.0, 0),  # previous arrival unknown -> 'unknown'
        (6, "N2", 10, 0, 120, 0.0, 16.0, 0),  # arrives 12:00 (another time zone)
        (7, "N2", 11, 30, 60, 0.0, 0.0, 0),  # buffer -30
        (8, "n/a", 7, 0, 60, 0.0, 0.0, 0),  # no usable tail
        (9, "n/a", 9, 0, 60, 0.0, 0.0, 0),
    ]
    rows = [
        {"flight_id": i, "flight_date": day, "tail_num": t, "crs_dep_hour": h, "crs_dep_minute": m,
         "crs_elapsed_time": e, "dep_delay_minutes": d, "arr_delay_minutes": a, "cancelled": c,
         "origin": "AAA", "dest": "BBB", "carrier_code": "XX"}
        for i, t, h, m, e, d, a, c in legs
    ]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in FLIGHTS.fields) for r in rows], FLIGHTS)
    got = {r.buffer_bucket: r for r in profiles.tail_turnaround_buffer(df).collect()}
    assert set(got) == {"<0", "0-29", "30-59", "unknown"}
    assert (got["30-59"].connections, got["30-59"].avg_buffer_min) == (1, 30.0)
    assert got["30-59"].pct_delay_carried == 100.0
    assert (got["0-29"].avg_buffer_min, got["0-29"].pct_prev_delayed) == (10.0, 0.0)
    assert got["0-29"].pct_delay_carried is None
    assert (got["unknown"].connections, got["unknown"].pct_delay_carried) == (1, 100.0)
    assert (got["<0"].avg_buffer_min, got["<0"].pct_delay_carried) == (-30.0, 0.0)
