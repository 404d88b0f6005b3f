import datetime as dt

import pytest
from pyspark.sql import functions as F

from stridekit import schemas
from stridekit.functions.calendar import parse_wall_clock
from stridekit.operators import enrich as E
from stridekit.operators import payloads as P
from stridekit.plans import ingest

# Titles, distances and expected title-derived fields. Elapsed time is 2000 s in every row.
TITLE_CASES = [
    ("Easy run", 7.999, "S", 0, "W", 2000),
    ("Easy run", 8, "M", 0, "W", 2000),
    ("Easy run", 16, "L", 0, "W", 2000),
    ("Track WU", 20, "I", 0, "W", 2000),
    ("track day", 5, "S", 0, "W", 2000),
    ("Fastest 10k", 10, "WU", 0, "W", 2000),
    ("WD jog", 2, "WD", 0, "W", 2000),
    ("Park PR", 5, "S", 0, "PR", 2000),
    ("Park PR (19:05 - 3rd)", 5, "S", 3, "PR", 1145),
    ("Park PR (39:05 - 3rd)", 10, "M", 3, "R", 2345),
    ("Half (1:25:30 - 112th)", 21.1, "L", 112, "R", 5130),
    ("Race (19:05 - 12)", 5, "S", 1, "R", 1145),
    ("Race (19:05 - 7)", 5, "S", 0, "W", 2000),
    ("Ultra (10:02:03 - 5th)", 90, "L", 0, "W", 2000),
    ("Relay (19:05 - 3rd) (20:00 - 4th)", 10, "M", 4, "R", 1200),
    ("Race (:19:05 - 3rd)", 5, "S", 3, "R", 2000),
    # The first line holding a tag counts, and on it the last tag.
    ("Warm day\nRace (19:05 - 3rd) (20:00 - 4th)\n(21:00 - 9th)", 5, "S", 4, "R", 1200),
    ("Race (19:05 - 3rd)\r\n(21:00 - 9th)", 5, "S", 3, "R", 1145),
    ("Club race (2:44:47 - 481st) (165:42 - 482nd)", 30, "L", 482, "R", 9942),
    ("  Park PR (22:57 - 50th) 🏃 ", 5, "S", 50, "PR", 1377),
]


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_ACTIVITY)


def _payload(i, name, metres, **kw):
    base = dict(id=i, athlete_id=1, start_date_local="2026-10-03T07:12:09Z", name=name,
                type="Run", distance=metres, elapsed_time=2000, start_latlng=None,
                total_elevation_gain=None, average_speed=None, max_speed=None,
                average_heartrate=None, max_heartrate=None, average_cadence=None,
                kudos_count=None, suffer_score=None, landed_at=dt.datetime(2026, 10, 3, 9))
    base.update(kw)
    return tuple(base[f.name] for f in schemas.RAW_ACTIVITY.fields)


def test_title_rules(spark):
    rows = [_payload(i, t, float(km * 1000)) for i, (t, km, *_rest) in enumerate(TITLE_CASES)]
    got = E.apply_title_rules(P.normalize_activities(_raw(spark, rows)))
    got = {r.id: (r.run_type, r.position, r.event_type, r.chip_time) for r in got.collect()}
    for i, (title, _km, rt, pos, ev, chip) in enumerate(TITLE_CASES):
        assert got[i] == (rt, pos, ev, chip), title


def test_long_note_is_scanned_whole(spark):
    note = "notes: " + "legs heavy, windy. " * 3000
    rows = [_payload(1, note + "\nRace (19:05 - 3rd)", 5000.0),
            _payload(2, "Race" + " x" * 20000 + " (19:05 - 2nd)", 5000.0)]
    got = E.apply_title_rules(P.normalize_activities(_raw(spark, rows)))
    assert sorted((r.id, r.position) for r in got.collect()) == [(1, 3), (2, 2)]


@pytest.mark.parametrize("text,ok", [
    ("2026-10-03T07:12:09Z", True), ("2026-11-31T07:00:00Z", False), ("", False),
    ("03/11/2026 07:15", False), ("2026-11-03 07:15:00", False), ("2026-11-03T24:00:00Z", False),
    ("2026-2-03T07:12:09Z", False), (None, False),
])
def test_start_parsing(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(parse_wall_clock(F.col("s"))).first()[0]
    assert (got is not None) == ok


def test_quarantine_reasons_and_defaults(spark):
    rows = [
        _payload(1, "ok", 5000.0, suffer_score=2.5, average_heartrate=150.0),
        _payload(2, "x", 1.0, start_date_local=None),
        _payload(3, "x", 1.0, start_date_local="2026-11-31T07:00:00Z"),
        _payload(4, None, 1.0),
        _payload(5, "x", 1.0, type=None),
        _payload(6, None, 1.0, start_date_local=""),
    ]
    raw = _raw(spark, rows)
    reasons = {r.id: r.reason for r in P.quarantine_invalid_payloads(raw).collect()}
    assert reasons == {2: "missing_start", 3: "bad_start", 4: "missing_name", 5: "missing_type",
                       6: "bad_start"}
    (ok,) = P.normalize_activities(raw).collect()
    assert (ok.distance, ok.time, ok.suffer_score, ok.average_hr, ok.kudos, ok.latlng) == \
        (5.0, 2000, 2, 150.0, 0, [])


def test_latest_version_wins_and_copies_count_once(spark):
    t0 = dt.datetime(2026, 10, 3, 9)
    rows = [_payload(1, "a", 1.0, landed_at=t0), _payload(1, "a", 1.0, landed_at=t0),
            _payload(1, "b", 1.0, kudos_count=3, landed_at=t0 + dt.timedelta(hours=1))]
    (r,) = P.latest_payload_version(_raw(spark, rows)).collect()
    assert (r.name, r.kudos_count, r.versions) == ("b", 3, 2)


def test_locality_rules(spark):
    def comp(name, *types):
        return {"short_name": name, "types": list(types)}
    rows = [
        (1.0, 1.0, [{"address_components": [comp("A", "postal_town"), comp("B", "postal_town")]}]),
        (2.0, 2.0, [{"address_components": [comp("A", "locality", "postal_town")]}]),
        (3.0, 3.0, []),
        (4.0, 4.0, [{"address_components": [comp(" SOUTHWICK", "postal_town")]},
                    {"address_components": [comp("Other", "postal_town")]}]),
    ]
    geo = spark.createDataFrame(rows, schemas.RAW_GEOCODE)
    got = {r.lat: r.location for r in E.extract_locality(geo).collect()}
    assert got == {1.0: "B", 2.0: "missing", 3.0: "missing", 4.0: " SOUTHWICK"}


def test_laps_and_zones_unpivot(spark):
    laps = spark.createDataFrame(
        [(7, [(1, 1000.0, 300, None, 3.5, None, None, None, None),
              (None, 1000.0, 300, None, None, None, None, None, None)]),
         (7, [(1, 1000.0, 300, None, 3.5, None, None, None, None),
              (None, 1000.0, 300, None, None, None, None, None, None)]),
         (8, [])], schemas.RAW_LAPS)
    got = [(r.activity_id, r.split_index, r.distance, r.average_speed, r.average_hr)
           for r in P.normalize_laps(laps).collect()]
    assert got == [(7, 1, 1.0, 3.5 * 3.6, 0.0)]
    zones = spark.createDataFrame(
        [(9, [("heartrate", [(10.0,), (0.0,), (30.4,)]), ("pace", [])]), (10, [])],
        schemas.RAW_ZONES)
    got = sorted((r.zone_type, r.zone_index, r.time) for r in P.unpivot_zones(zones).collect())
    assert got == [("heartrate", 1, 10), ("heartrate", 2, 0), ("heartrate", 3, 30)]


def test_only_rows_without_a_parent_are_grouped(spark):
    acts = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    splits = spark.createDataFrame([(1, 1), (1, 2), (7, 1), (7, 1), (7, 2)], "activity_id bigint, split_index int")
    zones = spark.createDataFrame([(2, "pace", 1), (8, "pace", 1)], "activity_id bigint, zone_type string, zone_index int")
    got = ingest.orphan_child_rows(acts, splits, zones)
    assert got._jdf.queryExecution().executedPlan().toString().count("LeftSemi") == 2
    assert sorted(map(tuple, got.collect())) == [("splits", 7, 2), ("zones", 8, 1)]
