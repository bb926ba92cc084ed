"""The fact load on hand-made raw rows with repeats, revisions and rule breaks."""

import datetime as dt

from pyspark.sql import functions as F

from rawrows import raw
from tarmac.operators import fact as fact_load
from tarmac.operators.fact import build_flights, latest_versions, quarantine_counts, split_latest

T0 = dt.datetime(2023, 4, 1)
T1 = dt.datetime(2023, 5, 1)


def rows(spark):
    return raw(spark, [
        # exact repeat of one row
        dict(record_id=1), dict(record_id=1),
        # a revision: the later ingested_at wins
        dict(record_id=2, ArrDelayMinutes=10.0, IsDelayed15=0.0),
        dict(record_id=2, ArrDelayMinutes=40.0, IsDelayed15=1.0, DelayCause=" weather ", ingested_at=T1),
        # rule breaks
        dict(record_id=3, FlightDate=None),
        dict(record_id=4, FlightDate="2023/03/10"),
        dict(record_id=5, Dest="AAA"),
        dict(record_id=6, CRSDepHour=24),
        # US-style date, padded lower-case carrier, upper-case cause
        dict(record_id=7, FlightDate="3/9/2023", Reporting_Airline=" aa ", ArrDelayMinutes=20.0,
             IsDelayed15=1.0, DelayCause="CARRIER"),
        # cancelled row still carrying measures
        dict(record_id=8, Cancelled=1, DepDelayMinutes=9.0, ArrDelayMinutes=9.0, IsDelayed15=0.0,
             DelayCause="NAS"),
        # two versions at the same instant: the valid one is kept
        dict(record_id=9, FlightDate=None, ingested_at=T1),
        dict(record_id=9, FlightDate="2023-03-11", ingested_at=T1),
        # an invalid later version replaces a valid earlier one
        dict(record_id=10),
        dict(record_id=10, CRSDepHour=24, ingested_at=T1),
    ])


def test_one_row_per_surviving_record(spark):
    fact = build_flights(rows(spark))
    ids = sorted(r.flight_id for r in fact.select("flight_id").collect())
    assert ids == [1, 2, 7, 8, 9]


def test_values_are_normalised(spark):
    fact = {r.flight_id: r for r in build_flights(rows(spark)).collect()}
    assert fact[2].arr_delay_minutes == 40.0 and fact[2].is_delayed_15 == 1
    assert fact[2].delay_cause == "Weather"
    assert fact[7].flight_date == dt.date(2023, 3, 9)
    assert fact[7].carrier_code == "AA" and fact[7].delay_cause == "Carrier"
    assert fact[1].delay_cause is None
    c = fact[8]
    assert (c.dep_delay_minutes, c.arr_delay_minutes, c.is_delayed_15, c.delay_cause) == (None,) * 4
    assert fact[9].flight_date == dt.date(2023, 3, 11)


def test_quarantine_rules_in_order(spark):
    _, q = split_latest(rows(spark))
    got = {r.record_id: r.rule for r in q.collect()}
    assert got == {3: "bad_date", 4: "bad_date", 5: "same_airport", 6: "bad_hour", 10: "bad_hour"}
    counts = quarantine_counts(rows(spark)).agg(F.sum("n_rows")).first()[0]
    assert counts == 5


def test_whole_rows_are_shuffled_once_and_only_repeated_ones_compared(spark):
    latest = latest_versions(raw(spark, [dict(record_id=i) for i in (1, 2, 2, 3, None, None)]), versions="n")
    assert {r.record_id: r.n for r in latest.collect()} == {1: 1, 2: 2, 3: 1, None: 2}
    plan = latest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan
    once, repeated = (next(line for line in plan.splitlines() if f"Left{kind}" in line) for kind in ("Anti", "Semi"))
    assert "ShuffledHashJoin" in once and "ShuffledHashJoin" in repeated


def test_ids_are_dealt_by_the_number_of_rows(spark, monkeypatch):
    for n in (0, 344_000, 3_400_000, 200_000_000):
        assert n / fact_load.record_partitions(n) <= fact_load.MOST_ROWS
        assert fact_load.record_partitions(n) <= 1 + fact_load.SLICES + n / fact_load.MOST_ROWS
    monkeypatch.setattr(fact_load, "MOST_ROWS", 2)
    latest = latest_versions(raw(spark, [dict(record_id=i // 2) for i in range(40)]))
    assert latest.count() == 20
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert ", 21), REPARTITION_BY_NUM" in plan
