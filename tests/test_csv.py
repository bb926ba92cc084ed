"""CSV line parsing on made-up delivered lines, including malformed ones."""

from tarmac.sources import csv_text

HEADER = ("FlightDate,Reporting_Airline,FlightNum,TailNum,Origin,Dest,CRSDepHour,CRSDepMinute,"
          "CRSElapsedTime,Distance,DayOfWeek,Month,Season,DepDelayMinutes,ArrDelayMinutes,"
          "IsDelayed15,Cancelled,DelayCause")

# All lines below are made up for the test.
LINES = [
    (0, "f.csv", 0, HEADER),
    (1, "f.csv", 1, "2023-06-30,I6,4932,N79162FD,MTS,OFA,10,15,195,1170,4,6,Summer,82.0,87.0,1.0,0,Weather"),
    (2, "f.csv", 2, "2023-06-30,I6,4932,\"N7,9\",MTS,OFA,10,15,195,1170,4,6,Summer,-1.0,-3.0,0.0,0,\r"),
    (3, "f.csv", 3, "2023-06-30,I6,4932,N7,MTS,OFA,10,15,195,1170,4,6,Summer,,,,1,"),
    (4, "f.csv", 4, "6/30/2023,I6,4932,N7,MTS,OFA,10,15,195,1170,4,6,Summer,1.0,2.0,0.0,0,"),
    (5, "f.csv", 5, "2023-06-30,I6,4932,N7,MTS,OFA,10,15,195,1170,4,6,Summer,1.0,2.0"),
    (6, "f.csv", 6, "2023-02-30,I6,4932,N7,MTS,OFA,10,15,195,1170,4,6,Summer,1.0,2.0,0.0,0,"),
]


def test_parse_and_reject(spark):
    lines = spark.createDataFrame(LINES, "line_id long, file_name string, line_no int, line string")
    good, bad = csv_text.parse_lines(lines)
    g = {r.line_id: r for r in good.collect()}
    assert sorted(g) == [1, 2, 3]
    assert g[1].is_delayed_15 == 1 and g[1].delay_cause == "Weather" and g[1].arr_delay_minutes == 87.0
    assert g[2].tail_num == "N7,9" and g[2].delay_cause is None and g[2].arr_delay_minutes == -3.0
    assert g[3].cancelled == 1 and g[3].dep_delay_minutes is None and g[3].is_delayed_15 is None
    b = {r.line_id: r.reason for r in bad.collect()}
    assert b == {4: "bad_date", 5: "field_count", 6: "bad_date"}
