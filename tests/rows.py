"""Small hand-made trip rows for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fareline.schema import RAW_TRIP_SCHEMA, ZONE_SCHEMA

NAN = float("nan")


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


# (pickup, dropoff, passengers, distance, PU, DO, payment, tip, total)
GOLDEN = [
    ("g1", "2020-01-05 00:00:00", "2020-01-05 00:10:00", 1, 1.5, 1, 2, 1, 2, 12),
    ("g2", "2020-03-08 02:30:00", "2020-03-08 03:10:00", 0, 0.01, 56, 57, 2, 0, 0.01),
    ("g3", "2020-07-04 12:00:00", "2020-07-04 11:00:00", 2, 3, 264, 265, 3, -1, 20),
    ("g4", "2020-10-12 08:15:00", None, -1, 4, 999, None, None, None, 30),
    ("g5", "2019-12-31 23:59:59", "2020-01-01 00:20:00", 1, 5, 105, 0, 0, 1, 25),
    ("g6", None, "2020-01-02 10:00:00", 1, 2, 3, 3, 1, 0, 9),
    ("g7", "2020-02-29 18:00:00", "2020-02-29 18:30:00", NAN, NAN, 4, 5, 2, 0, 15),
    ("g8", "2020-01-05 00:00:00", "2020-01-05 00:10:00", 1, 1.5, 1, 2, 1, 2, 12),
    ("g9", "2020-01-06 09:00:00", "2020-01-06 09:10:00", None, 1, 1, 2, 1, 0, 10),
    ("g10", "2020-01-06 09:00:00", "2020-01-06 09:10:00", 1, 0, 1, 2, 1, 0, 10),
    ("g11", "2020-01-06 09:00:00", "2020-01-06 09:10:00", 1, -1, 1, 2, 1, 0, 10),
    ("g12", "2020-01-06 09:00:00", "2020-01-06 09:10:00", 1, None, 1, 2, 1, 0, 10),
    ("g13", "2020-01-06 09:00:00", "2020-01-06 09:10:00", 1, 1, 1, 2, 1, 0, 0),
    ("g14", "2020-01-06 09:00:00", "2020-01-06 09:10:00", 1, 1, 1, 2, 1, 0, -10),
    ("g15", "2020-01-06 09:00:00", "2020-01-06 09:10:00", 1, 1, 1, 2, 1, 0, None),
]


def _f(v):
    return None if v is None else float(v)


def raw_rows(rows=GOLDEN, year: int = 2020, month: int = 1) -> list[tuple]:
    out = []
    for _, pu, do, pax, dist, pul, dol, pay, tip, total in rows:
        out.append((2, ts(pu), ts(do), _f(pax), _f(dist), 1, "N", pul, dol, pay, 10.0, 0.5,
                    0.5, _f(tip), 0.0, 0.3, _f(total), 2.5, None, year, month))
    return out


def raw_frame(spark, rows=GOLDEN, year: int = 2020, month: int = 1):
    return spark.createDataFrame(raw_rows(rows, year, month), RAW_TRIP_SCHEMA)


def zone_frame(spark):
    """265 made-up zones; 57 shares a name with 56, 104 and 105 with 103, 264 is 'NV'
    and 265 is 'NA' (a name, not a null)."""
    rows = []
    for i in range(1, 266):
        name = {264: "NV", 265: "NA", 57: "Zone 56", 104: "Zone 103", 105: "Zone 103"}.get(
            i, f"Zone {i}")
        rows.append((str(i), f"Borough {i % 6}", name, "N/A" if i > 263 else "Boro Zone"))
    return spark.createDataFrame(rows, ZONE_SCHEMA)
