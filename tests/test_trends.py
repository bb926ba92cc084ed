"""Trend test and shrunk shares against direct calculation; business questions and late rows on hand-made rows."""

import datetime as dt

import pytest

from rawrows import raw
from tarmac.functions.expressions import haul_type
from tarmac.operators import trends
from tarmac.operators.dims import clean_name
from tarmac.plans import batch
from test_reports import fact


def test_trend(spark):
    delayed = {"AA": [1, 2, 3, 5], "BB": [2, 2, 2], "CC": [4], "DD": [4, 3, 2, 1]}
    rows = [
        dict(carrier_code=c, flight_date=dt.date(2023 + (10 + m) // 12, (10 + m) % 12 + 1, 3), is_delayed_15=int(i < d))
        for c, months in delayed.items() for m, d in enumerate(months) for i in range(10)
    ]
    got = {r.carrier_code: r for r in trends.carrier_delay_trend_test(fact(spark, rows)).collect()}
    # With two degrees of freedom the p-value has a closed form.
    assert got["AA"].p_value == pytest.approx(1 - (1 + 2 * 3 / 13**2) ** -0.5)
    assert got["AA"].slope == pytest.approx(13) and got["AA"].trend == "worse"
    assert (got["BB"].slope, got["BB"].p_value, got["BB"].trend) == (0, 1, "none")
    assert (got["CC"].n_months, got["CC"].slope, got["CC"].p_value) == (1, None, None)
    assert got["DD"].slope == pytest.approx(-10) and got["DD"].p_value == 0 and got["DD"].trend == "better"


def test_shrunk_shares(spark):
    counts = {("AA", "B1"): (100, 60), ("AA", "B2"): (100, 10), ("AA", "B3"): (2, 2), ("BB", "B1"): (5, 1)}
    rows = [dict(carrier_code=c, dest=d, is_delayed_15=int(i < k)) for (c, d), (n, k) in counts.items() for i in range(n)]
    got = {(r.carrier_code, r.dest): r for r in trends.route_delay_share_shrunk(fact(spark, rows)).collect()}
    total, share = 202, 72 / 202
    between = (sum(n * (k / n - share) ** 2 for (c, _), (n, k) in counts.items() if c == "AA") - 2 * share * (1 - share)) / (total - (2 * 100**2 + 4) / total)
    for dest in ("B1", "B2", "B3"):
        n, k = counts["AA", dest]
        weight = n * between / (n * between + share * (1 - share))
        assert got["AA", dest].shrunk_pct == pytest.approx(100 * (share + weight * (k / n - share)))
    assert got["BB", "B1"].weight == 0 and got["BB", "B1"].delay_rank == 1 and got["BB", "B1"].shrunk_pct == pytest.approx(20)


def test_rows_that_reach_an_applied_file_are_loaded(spark, tmp_path):
    first = [dict(record_id=1), dict(record_id=2)]
    late = [dict(record_id=1, ArrDelayMinutes=44.0, ingested_at=dt.datetime(2023, 6, 1)), dict(record_id=3)]
    batch.incremental_fact_load(raw(spark, first), str(tmp_path))
    loaded, _ = batch.incremental_fact_load(raw(spark, first + late), str(tmp_path))
    assert {r.flight_id: r.arr_delay_minutes for r in loaded.collect()} == {1: 44.0, 2: 3.0, 3: 3.0}


def test_names_and_csv_keep_their_text(spark, tmp_path):
    assert spark.createDataFrame([("\tBlue  Air ",)], "n string").select(clean_name("n")).first()[0] == "Blue Air"
    flights = fact(spark, [dict(tail_num=" N1 ")])
    assert batch.export_fact_csv(flights, str(tmp_path)).first().tail_num == " N1 "
    assert flights.select(haul_type("distance")).first()[0] == "Short-haul (<800mi)"
