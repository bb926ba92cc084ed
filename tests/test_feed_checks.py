"""Checks of the raw feed against plain counts over the same rows."""

import datetime as dt
from collections import Counter, defaultdict

from rawrows import COLUMNS, raw
from tarmac.operators import quality
from tarmac.operators.fact import latest_versions, quarantine_rule
from tarmac.sources.tables import read_flight_records

LATER = dt.datetime(2023, 5, 1, 0, 0, 0, 1)
#: Made-up deliveries: repeats, revisions, rows that differ by a null, by a microsecond or only by the sign of zero.
ROWS = [
    dict(record_id=1), dict(record_id=1), dict(record_id=1, source_file="b.csv"),
    dict(record_id=2), dict(record_id=2, ingested_at=LATER, source_file="b.csv"), dict(record_id=2, ingested_at=LATER.replace(microsecond=2), source_file="b.csv"),
    dict(record_id=3, TailNum=None), dict(record_id=3, TailNum=None), dict(record_id=3, FlightNum=None),
    dict(record_id=4, ArrDelayMinutes=0.0), dict(record_id=4, ArrDelayMinutes=-0.0),
    dict(record_id=5), dict(record_id=6, Dest="AAA"),
]


def check(feed):
    rows = [tuple(r) for r in feed.select(*COLUMNS).collect()]
    at = {c: COLUMNS.index(c) for c in ("record_id", "source_file", "ingested_at")}
    ids = Counter(r[at["record_id"]] for r in rows)
    versions, loads, files = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in rows:
        versions[r[at["record_id"]]].add(r)
        loads[r[at["record_id"]]].add(r[at["ingested_at"]])
        files[r[at["source_file"]]].append(r)
    assert {tuple(r) for r in quality.record_key_violations(feed).collect()} == {
        (i, n, len(versions[i]), "repeat" if len(versions[i]) == 1 else "revision") for i, n in ids.items() if n > 1
    }
    records = {name: {r[at["record_id"]] for r in members} for name, members in files.items()}
    assert {tuple(r) for r in quality.resend_report(feed).collect()} == {
        (name, len(members), len(members) - len(set(members)), sum(len(loads[i]) > 1 for i in records[name])) for name, members in files.items()
    }
    latest = latest_versions(feed)
    loaded = Counter(r.source_file for r in latest.where(quarantine_rule(latest).isNull()).collect())
    assert {tuple(r) for r in quality.dedup_distinct_flights(feed).collect()} == {
        (name, len(members), len(set(members)), len(records[name]), loaded[name]) for name, members in files.items()
    }


def test_made_up_deliveries(spark):
    check(raw(spark, ROWS))


def test_delivered_feed(spark, sf0001):
    check(read_flight_records(spark, sf0001))


def test_measures_of_cancelled_flights(spark):
    empty = dict(Cancelled=1, DepDelayMinutes=None, ArrDelayMinutes=None, IsDelayed15=None, DelayCause=" ")
    rows = [dict(), dict(empty, record_id=2), dict(empty, record_id=3, DelayCause="NAS"), dict(empty, record_id=3, DelayCause="NAS"), dict(record_id=4, Cancelled=1)]
    assert sorted((r.record_id, r.n_filled) for r in quality.cancelled_measure_violations(raw(spark, rows)).collect()) == [(3, 1), (4, 3)]
