"""Builders of small raw feed tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tarmac.schema import RAW_FLIGHT_RECORDS

COLUMNS = [f.name for f in RAW_FLIGHT_RECORDS.fields]

BASE = dict(
    record_id=1, FlightDate="2023-03-10", Reporting_Airline="AA", FlightNum=100, TailNum="N100AA",
    Origin="AAA", Dest="BBB", CRSDepHour=8, CRSDepMinute=0, CRSElapsedTime=120, Distance=900,
    DayOfWeek=4, Month=3, Season="Spring", DepDelayMinutes=5.0, ArrDelayMinutes=3.0, IsDelayed15=0.0,
    Cancelled=0, DelayCause="", source_file="ontime_2023_03.csv",
    ingested_at=dt.datetime(2023, 4, 1, 0, 0, 0),
)


def raw(spark, rows: list[dict]):
    full = [tuple({**BASE, **r}[c] for c in COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_FLIGHT_RECORDS)
