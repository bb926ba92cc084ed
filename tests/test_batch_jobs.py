"""Jobs that write tables: question batch, exports, layouts, merges and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

import rawrows
from tarmac.operators.fact import build_flights, latest_versions, split_latest
from tarmac.plans import batch, record_store
from tarmac.plans.fact_store import flights
from tarmac.sources.tables import read_flight_records


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_round_trip(spark, sf0001, tmp_path):
    fact = flights(spark, sf0001)
    # made-up awkward text values (a comma, quotes, a null) to exercise quoting
    odd = fact.limit(3).withColumn("tail_num", F.lit('N1,"X"')).withColumn("delay_cause", F.lit(None).cast("string"))
    both = fact.unionByName(odd.withColumn("flight_id", F.col("flight_id") + 10**9))
    back = batch.export_fact_csv(both, str(tmp_path))
    assert same_rows(back, both)


def test_partitioned_layout_reads_back(spark, sf0001, tmp_path):
    fact = flights(spark, sf0001)
    path, counts = batch.write_partitioned_fact(fact, str(tmp_path))
    assert counts.agg(F.sum("n_rows")).first()[0] == fact.count()
    stored = spark.read.parquet(path).drop("flight_year", "flight_month")
    assert same_rows(stored.select(fact.columns), fact)


def test_incremental_load_takes_what_arrives_later(spark, sf0001, tmp_path):
    raw = read_flight_records(spark, sf0001)
    out = str(tmp_path)
    # Later rows also reach files that an earlier load has read.
    for until in ("2023-03-01", "2023-06-01", "2024-02-01"):
        arrived = raw.where(F.col("ingested_at") <= F.lit(until).cast("timestamp"))
        fact, _ = batch.incremental_fact_load(arrived, out)
        assert same_rows(fact, build_flights(arrived))
    fact, quarantine = batch.incremental_fact_load(raw, out)
    expected_fact, expected_quarantine = split_latest(raw)
    assert same_rows(fact, expected_fact.select(*fact.columns))
    assert same_rows(quarantine, expected_quarantine)
    before = record_store.state(spark, out)
    again, _ = batch.incremental_fact_load(raw, out)
    assert same_rows(again, fact)
    assert record_store.state(spark, out) == before


def test_incremental_load_repeats_a_load_that_was_stopped(spark, sf0001, tmp_path):
    raw = read_flight_records(spark, sf0001)
    out = str(tmp_path)
    # A load that stopped after writing some of its rows, before it was noted as applied.
    part = raw.limit(50).withColumn("flight_month", record_store.flight_month())
    record_store.write_load(part, str(tmp_path / "records"), 1, "flight_month")
    assert record_store.current_fact(spark, out)[0].count() == 0
    fact, _ = batch.incremental_fact_load(raw, out)
    assert same_rows(fact, build_flights(raw))


def test_a_load_rewrites_only_the_months_it_changes(spark, tmp_path):
    out = str(tmp_path)
    first = [dict(record_id=i, FlightDate=f"2023-0{1 + i % 4}-05") for i in range(1, 9)] + [dict(record_id=20, FlightDate="never")]
    batch.incremental_fact_load(rawrows.raw(spark, first), out)
    january = 2023 * 12
    later = dt.datetime(2023, 6, 1)
    # One flight moves from February, which it leaves, to May; one in March is revised; one in April is sent again unchanged.
    moved = [dict(record_id=1, FlightDate="2023-05-05", ingested_at=later), dict(record_id=5, FlightDate="2023-05-06", ingested_at=later)]
    more = [*moved, dict(record_id=2, FlightDate="2023-03-05", ArrDelayMinutes=77.0, ingested_at=later), first[2]]
    fact, quarantine = batch.incremental_fact_load(rawrows.raw(spark, first + more), out)
    assert same_rows(fact, build_flights(rawrows.raw(spark, first + more)))
    assert [r.record_id for r in quarantine.collect()] == [20]
    stored_by = {month - january: load for month, load in record_store.state(spark, out).months.items() if month > 0}
    assert stored_by == {0: 1, 1: 2, 2: 2, 3: 1, 4: 2}


def test_revision_merge_ends_at_latest_versions(spark, sf0001, tmp_path):
    raw = read_flight_records(spark, sf0001)
    report = batch.fact_revision_merge(raw, str(tmp_path))
    versions = raw.distinct().groupBy("record_id").agg(F.count("*").alias("n_versions")).where("n_versions > 1")
    assert same_rows(report.select("record_id", "n_versions"), versions)
    stored, _ = record_store.current_fact(spark, str(tmp_path))
    assert same_rows(stored, build_flights(raw))


def test_revisions_are_told_from_the_latest_versions(spark):
    t1, t2, t3 = (dt.datetime(2023, month, 1) for month in (4, 5, 6))
    rows = [
        dict(record_id=1), dict(record_id=2), dict(record_id=2),  # delivered once; sent again unchanged
        dict(record_id=3, ingested_at=t3, ArrDelayMinutes=None, IsDelayed15=None), dict(record_id=3, ingested_at=t1, ArrDelayMinutes=4.0),
        dict(record_id=3, ingested_at=t2, ArrDelayMinutes=50.0, IsDelayed15=1.0), dict(record_id=3, ingested_at=t1, ArrDelayMinutes=4.0),
        # two versions at the same instant: the one that passes validation is the latest, the first goes by its values
        dict(record_id=4, CRSDepHour=24, ArrDelayMinutes=9.0), dict(record_id=4, CRSDepHour=5, ArrDelayMinutes=7.0), dict(record_id=4, CRSDepHour=6, ArrDelayMinutes=8.0),
        dict(record_id=None, ingested_at=None), dict(record_id=None, ingested_at=t2, ArrDelayMinutes=1.0),
        dict(record_id=5, ArrDelayMinutes=-0.0), dict(record_id=5, ArrDelayMinutes=-0.0, ingested_at=t2),
    ]
    latest = latest_versions(rawrows.raw(spark, rows), revisions="revisions").localCheckpoint()
    report = batch.revision_report(latest)
    found = {r.record_id: r for r in report.collect()}
    assert str(found[5].arr_delay_before) == str(found[5].arr_delay_after) == "0.0"
    assert {tuple(r) for r in found.values()} == {
        (5, 2, t1, t2, 0.0, 0.0, False),
        (3, 3, t1, t3, 4.0, None, True), (4, 3, t1, t1, 7.0, 7.0, False), (None, 2, t2, t2, 1.0, 1.0, False),
    }
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()
