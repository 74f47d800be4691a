"""Trips counted for publication, against counting level by level in plain Python; all rows are made up."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from fareline.plans import publishing
from rows import raw_frame

#: Two zones share a name, one is named like a borough, one has no name, and one id comes twice.
ZONES = [("1", "North", "Park"), ("2", "South", "Park"), ("3", "South", "North"), ("4", "North", None), ("5", "South", "Pier"), ("5", "South", "Pier")]


def _zones(spark):
    return spark.createDataFrame(ZONES, "LocationID string, Borough string, Zone string")


def _level_by_level(trips, least):
    places = {int(i): (zone, borough) for i, borough, zone in ZONES if i != "5"}
    left = [t for t in set(trips) if t[1] and t[5] in places and t[6] in places]
    for level, which, width in ((1, 0, 13), (2, 0, 10), (3, 1, 13), (4, 1, 10), (5, 1, 7)):
        groups = defaultdict(list)
        for t in left:
            groups[places[t[5]][which], places[t[6]][which], t[1][:width]].append(t)
        for (start, end, period), found in groups.items():
            if len(found) >= least:
                at = datetime.fromisoformat((period + "-01")[:10] + (f" {period[11:]}:00" if width == 13 else " 00:00"))
                yield level, start, end, at, len(found), round(sum(t[9] for t in found) / len(found), 6)
        left = [t for found in groups.values() if len(found) < least for t in found]


def test_counts_equal_those_of_one_level_after_the_other(spark):
    trips = [("t", f"2020-{1 + n % 2:02}-{1 + n % 3:02} {n % 4:02}:{n % 60:02}:00", "2020-03-01 00:00:00", 1, 1.0, 1 + n * 7 % 11 % 6, 1 + n % 5, 1, 0, 10 + n % 13)
             for n in range(400)]
    trips += [*trips[:90], ("t", None, "2020-03-01 00:00:00", 1, 1.0, 1, 1, 1, 0, 10)]
    levels = set()
    for least in (3, 6, 12):
        expected = sorted(_level_by_level(trips, least), key=repr)
        found = publishing.publishable_trip_counts(raw_frame(spark, trips), _zones(spark), least).collect()
        assert sorted(((*r[:5], round(r[5], 6)) for r in found), key=repr) == expected
        levels |= {r[0] for r in expected}
    assert levels == {1, 2, 3, 4, 5}
    assert publishing.publishable_trip_counts(raw_frame(spark, trips[:1]), _zones(spark)).isEmpty()


def test_trips_are_shuffled_for_all_levels_together(spark):
    plan = publishing.publishable_trip_counts(raw_frame(spark), _zones(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 5
