"""Each vintage equals a full load of the rows that had arrived by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rawrows import raw
from tarmac.operators.fact import build_flights
from tarmac.operators.vintages import delay_share_vintages
from tarmac.sources.tables import read_flight_records


def full_load_until(rows, end):
    """Flight month -> (flights, delay share) of a fact loaded only from what had arrived before ``end``."""
    fact = build_flights(rows.where(F.col("ingested_at") < F.lit(end)))
    share = 100 * F.avg(F.when(F.col("cancelled") == 0, F.col("is_delayed_15")))
    return {r[0]: (r[1], r[2]) for r in fact.groupBy(F.trunc("flight_date", "month")).agg(F.count("*"), share).collect()}


def test_hand_made_history(spark):
    march, april, may, july = (dt.datetime(2023, m, 9) for m in (3, 4, 5, 7))
    rows = [
        dict(record_id=1, IsDelayed15=1.0, ingested_at=march),
        dict(record_id=1, IsDelayed15=0.0, ingested_at=march + dt.timedelta(days=1)),  # revised within the month
        dict(record_id=2, IsDelayed15=1.0, ingested_at=april),  # late
        dict(record_id=2, FlightDate="never", ingested_at=may),  # its new version is rejected
        dict(record_id=1, FlightDate="2023-06-01", ingested_at=july),  # moved to another month: none is left
        dict(record_id=3, Cancelled=1, FlightDate="2023-06-02", ingested_at=july),
        dict(record_id=4, ingested_at=None),
    ]
    got = [tuple(r) for r in delay_share_vintages(raw(spark, rows)).orderBy("flight_month", "vintage").collect()]
    day = dt.date
    assert got == [
        (day(2023, 3, 1), day(2023, 3, 1), 1, 0.0),
        (day(2023, 3, 1), day(2023, 4, 1), 2, 50.0),
        (day(2023, 3, 1), day(2023, 5, 1), 1, 0.0),
        (day(2023, 3, 1), day(2023, 6, 1), 1, 0.0),
        (day(2023, 3, 1), day(2023, 7, 1), 0, None),
        (day(2023, 6, 1), day(2023, 7, 1), 2, 0.0),
    ]


def test_vintages_equal_full_loads(spark, sf0001):
    rows = read_flight_records(spark, sf0001)
    got = {}
    for r in delay_share_vintages(rows).collect():
        got.setdefault(r.vintage, {})[r.flight_month] = (r.flights, r.pct_delayed)
    for vintage in (min(got), dt.date(2023, 9, 1), max(got)):
        end = dt.datetime(vintage.year + vintage.month // 12, vintage.month % 12 + 1, 1)
        assert {m: (n, pytest.approx(share)) for m, (n, share) in got[vintage].items() if n} == full_load_until(rows, end)


def test_no_rows(spark):
    assert delay_share_vintages(raw(spark, [])).count() == 0
