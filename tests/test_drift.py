"""Drift of planned flights equals a plain computation over all values."""

import datetime as dt

import pytest

from tarmac.operators.drift import scoring_request_drift
from tarmac.operators.modeling import FEATURES, NUMERIC_FEATURES, training_table
from tarmac.plans.fact_store import flights
from tarmac.schema import PLANNED_FLIGHTS
from tarmac.sources.tables import read_planned_flights


def plain_drift(feature, learned, given):
    """The difference between two lists of values, counted value by value."""
    if not learned or not given:
        return None
    if feature in NUMERIC_FEATURES:
        return max(abs(sum(v <= x for v in learned) / len(learned) - sum(v <= x for v in given) / len(given)) for x in {*learned, *given})
    return sum(abs(learned.count(x) / len(learned) - given.count(x) / len(given)) for x in {*learned, *given}) / 2


def check(training, planned):
    learned, plans = training.toPandas(), planned.toPandas()
    learned, plans = (t.astype(object).where(t.notna(), None) for t in (learned, plans))
    got = {(r.request_month, r.feature): r for r in scoring_request_drift(training, planned).collect()}
    months = plans["requested_at"].map(lambda t: dt.date(t.year, t.month, 1))
    assert len(got) == len(FEATURES) * months.nunique()
    for (month, feature), row in got.items():
        known = [v for v in learned[feature] if v is not None]
        values = list(plans[feature][months == month])
        given = [v for v in values if v is not None]
        assert (row.n_plans, row.n_missing) == (len(values), len(values) - len(given))
        assert row.n_unseen == sum(v not in set(known) for v in given)
        want = plain_drift(feature, known, given)
        assert row.drift == (want if want is None else pytest.approx(want, abs=1e-12))


def test_delivered_plans(spark, sf0001):
    check(training_table(flights(spark, sf0001)), read_planned_flights(spark, sf0001))


def test_odd_plans(spark):
    # Made-up rows: values outside the learned range, a feature without values, and text that differs by case or spaces.
    names = PLANNED_FLIGHTS.fieldNames()
    base = dict(carrier_code="AA", origin="AAA", dest="BBB", season=None, crs_dep_hour=8, day_of_week=0, month=1, distance=None, crs_elapsed_time=60)
    learned = [dict(base, crs_dep_hour=h, distance=500) for h in (6, 8, 8, 20)]
    asked = [dict(base, crs_dep_hour=h, carrier_code=c, plan_id=i, requested_at=dt.datetime(2024, 1 + i % 2, 28, 23)) for i, (h, c) in enumerate(
        [(1, "AA"), (8, "aa"), (23, None), (8, "AA "), (9, "AA"), (20, "AA")]
    )]
    rows = lambda dicts: spark.createDataFrame([tuple(d.get(n) for n in names) for d in dicts], PLANNED_FLIGHTS)
    check(rows(learned), rows(asked))
    check(rows(learned).limit(0), rows(asked))
    assert scoring_request_drift(rows(learned), rows([])).count() == 0
