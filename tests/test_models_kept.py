"""Models outlive the application that trained them; a first-year model is held against later months."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from rawrows import raw
from tarmac.plans import models, published


def feed(spark, data_dir, days, per_day=12, seed=1):
    """Made-up flights: evening ones are mostly late."""
    rng = random.Random(seed)
    rows = []
    for day in days:
        for _ in range(per_day):
            hour = rng.randrange(24)
            late = rng.random() < (0.9 if hour > 15 else 0.1)
            rows.append(dict(
                record_id=len(rows), FlightDate=day.isoformat(), CRSDepHour=hour, Month=day.month, DayOfWeek=day.weekday(),
                ArrDelayMinutes=30.0 if late else 0.0, IsDelayed15=float(late),
            ))
    raw(spark, rows).write.mode("overwrite").parquet(os.path.join(data_dir, "flight_records.parquet"))


def no_training(*args, **kwargs):
    raise AssertionError("trained again")


def test_a_second_application_scores_without_training(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path)
    feed(spark, data_dir, [dt.date(2023, 1, 1) + dt.timedelta(d) for d in range(60)])
    first = models.trained(spark, data_dir, num_trees=3)
    published._KNOWN.clear()  # as in a new application
    with monkeypatch.context() as later:
        later.setattr(models, "fit_and_save", no_training)
        assert models.trained(spark, data_dir, num_trees=3) == first
        with pytest.raises(AssertionError):
            models.trained(spark, data_dir, num_trees=4)
    feed(spark, data_dir, [dt.date(2023, 1, 1) + dt.timedelta(d) for d in range(61)])
    assert models.trained(spark, data_dir, num_trees=3) != first


def test_backtest_by_month(spark, tmp_path, monkeypatch):
    data_dir, out = str(tmp_path / "data"), str(tmp_path / "out")
    days = [dt.date(2023, 3, 1) + dt.timedelta(d) for d in range(40)] + [dt.date(2024, m, d) for m in (1, 5) for d in range(1, 8)]
    feed(spark, data_dir, days)
    got = models.backtest(spark, data_dir, out, num_trees=5).orderBy("flight_month").collect()
    assert [(r.flight_year, r.flight_month, r.n_flights) for r in got] == [(2024, 1, 84), (2024, 5, 84)]
    scored = spark.read.parquet(os.path.join(out, "scored"))
    for row in got:
        month = [(r.probability, r.label) for r in scored.where(F.col("flight_month") == row.flight_month).collect()]
        late, fine = ([p for p, label in month if label == kind] for kind in (1, 0))
        wins = sum((a > b) + (a == b) / 2 for a in late for b in fine)
        assert row.auc == pytest.approx(wins / len(late) / len(fine)) and row.auc > 0.7
        assert row.n_delayed == len(late) and row.mean_probability == pytest.approx(sum(p for p, _ in month) / len(month))
    published._KNOWN.clear()
    monkeypatch.setattr(models, "fit_first_year", no_training)
    again = models.backtest(spark, data_dir, out, num_trees=5).orderBy("flight_month").collect()
    assert again == got


def test_backtest_of_a_single_year_is_empty(spark, tmp_path):
    feed(spark, str(tmp_path), [dt.date(2023, 3, 1)])
    assert models.backtest(spark, str(tmp_path), str(tmp_path / "out")).count() == 0


def test_boosted_trees_beside_the_forest(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path)
    feed(spark, data_dir, [dt.date(2023, 1, 1) + dt.timedelta(d) for d in range(60)])
    got = {r.model: r for r in models.compare_with_challenger(spark, data_dir, num_trees=3, rounds=3).collect()}
    assert set(got) == {"random_forest", "boosted_trees"} and {r.n_test for r in got.values()} == {144}
    top = max(r.test_auc for r in got.values())
    assert all(r.test_auc > 0.7 and r.best == (r.test_auc == top) for r in got.values())
    published._KNOWN.clear()
    monkeypatch.setattr(models, "fit_challenger", no_training)
    again = {r.model: r for r in models.compare_with_challenger(spark, data_dir, num_trees=3, rounds=3).collect()}
    assert again == got
