"""Late arrivals match a brute-force scan of the files in row order."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from tablecare.jobs import arrivals


def test_late_rows_match_brute_force(spark, sf001):
    got = {(r["register"], r["position"]): (r["event_date"], r["latest_before"], r["days_late"])
           for r in arrivals.late_arrival_report(spark, sf001).collect()}
    event_cols = {"production_log": "date", "downtime_register": "date", "complain_register": "complained_date"}
    for register, col in event_cols.items():
        values = pq.read_table(f"{sf001}/{register}.parquet", columns=[col]).column(col).to_pylist()
        latest = None
        expected = {}
        for i, text in enumerate(values, start=1):
            d = None
            if text is not None:
                t = text.strip(" ")
                for fmt in (("%d/%m/%Y",) if "/" in t else ("%Y-%m-%d",)):
                    try:
                        d = dt.datetime.strptime(t, fmt).date()
                    except ValueError:
                        d = None
            if d is not None and latest is not None and (latest - d).days > arrivals.LATE_AFTER_DAYS:
                expected[(register, i)] = (d, latest, (latest - d).days)
            if d is not None and (latest is None or d > latest):
                latest = d
        mine = {k: v for k, v in got.items() if k[0] == register}
        assert mine == expected, register
    assert any(k[0] == "hold_register" for k in got)
