"""Loads and other kept results: found again, replaced only when complete, counted in full."""

import os

import pytest

from rawrows import raw
from tarmac.plans import fact_store, published


def table(spark, tmp_path, rows):
    raw(spark, rows).write.mode("overwrite").parquet(str(tmp_path / "flight_records.parquet"))
    return str(tmp_path)


def test_counts_account_for_every_row(spark, tmp_path):
    rows = [dict(record_id=1), dict(record_id=1), dict(record_id=2, ArrDelayMinutes=8.0), dict(record_id=2), dict(record_id=3, CRSDepHour=24)]
    data_dir = table(spark, tmp_path, rows)
    assert [tuple(r) for r in fact_store.load_counts(spark, data_dir).collect()] == [(5, 2, 1, 2, 1, 2)]


def test_empty_feed_loads_nothing(spark, tmp_path):
    data_dir = table(spark, tmp_path, [])
    assert [tuple(r) for r in fact_store.load_counts(spark, data_dir).collect()] == [(0,) * 6]


def test_a_load_that_loses_rows_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fact_store, "normalise", lambda rows: rows.limit(0).select("record_id").withColumnsRenamed({"record_id": "flight_id"}))
    monkeypatch.setattr(fact_store, "FLIGHT_COLUMNS", ["flight_id"])
    with pytest.raises(ValueError, match="1 raw rows"):
        fact_store.write_fact_tables(raw(spark, [dict(record_id=1)]), str(tmp_path))


def test_version_changes_with_any_file(spark, tmp_path):
    folder = str(tmp_path / "data")
    spark.range(3).coalesce(1).write.parquet(os.path.join(folder, "part=1"))
    before = published.source_version(spark, folder)
    assert before == published.source_version(spark, folder)
    spark.range(4).coalesce(1).write.parquet(os.path.join(folder, "part=2"))
    assert published.source_version(spark, folder) != before


def test_load_holds_no_rows_in_memory(spark, tmp_path, monkeypatch):
    """The latest versions are made once and read from their table, however many there are."""
    rows = raw(spark, [dict(record_id=1), dict(record_id=2)])

    def held(*_):
        raise AssertionError("the load keeps rows on its executors")

    monkeypatch.setattr(type(rows), "persist", held)
    paths = fact_store.write_fact_tables(rows, str(tmp_path))
    assert {r.flight_id for r in spark.read.parquet(paths["flights"]).collect()} == {1, 2}
