import datetime as dt
import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stridekit import schemas
from stridekit.operators.ordered import running_position_and_prior_min
from stridekit.plans import races, run_mix

BASE = dict(distance=5.0, time=1300, elevation_gain=0.0, average_speed=14.0, max_speed=0.0,
            average_hr=150.0, max_hr=0.0, average_cadence=0.0, kudos=0, suffer_score=0,
            location="Park", run_type="S", position=0, event_type="PR")


def acts(spark, rows):
    data = [Row(**{**BASE, "chip_time": r.get("time", 1300), **r}) for r in rows]
    return spark.createDataFrame(data).select(*schemas.ACTIVITY_COLUMNS)


def test_progression_margins(spark):
    start = dt.datetime(2020, 1, 4, 9, 0)
    times = [1200, 1230, 1190, 1190]
    rows = [dict(athlete_id=1, id=10 + i, timestamp=start + dt.timedelta(days=7 * i),
                 chip_time=t) for i, t in enumerate(times)]
    rows.append(dict(rows[1]))  # a copy from a retried load counts once
    got = races.best_time_progression(acts(spark, rows)).orderBy("n").collect()
    assert [r.time_diff for r in got] == [0, -30, 10, 0]
    assert [r.n for r in got] == [1, 2, 3, 4]
    assert got[0].chip_time == "20:00"


def test_progression_excludes_dates_but_event_number_does_not(spark):
    rows = [dict(athlete_id=1, id=1, timestamp=dt.datetime(2019, 11, 9, 9), chip_time=1100),
            dict(athlete_id=1, id=2, timestamp=dt.datetime(2019, 11, 16, 9), chip_time=1200)]
    df = acts(spark, rows)
    assert [r.id for r in races.prior_best(df).collect()] == [2]
    assert sorted((r.id, r.n) for r in races.event_number(df).collect()) == [(1, 1), (2, 2)]


def test_chunked_running_min_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2021, 1, 1, 8)
    rows = []
    for i in range(400):
        # Few distinct timestamps, so ties (broken by id) and many rows per day occur.
        ts = base + dt.timedelta(days=rng.randint(0, 20), hours=rng.choice([0, 0, 1]))
        rows.append((rng.choice([1, 2]), rng.choice(["A", "B"]), i, ts, rng.randint(900, 1500)))
    df = spark.createDataFrame(rows, "g long, loc string, id long, ts timestamp_ntz, v long")
    got = running_position_and_prior_min(df, ["g", "loc"], ["ts", "id"], "v",
                                         chunk=F.to_date("ts"))
    got = {r.id: (r.n, r.prior_min) for r in got.collect()}
    for key in {(r[0], r[1]) for r in rows}:
        seq = sorted([r for r in rows if (r[0], r[1]) == key], key=lambda r: (r[3], r[2]))
        best = None
        for n, r in enumerate(seq, start=1):
            assert got[r[2]] == (n, best)
            best = r[4] if best is None else min(best, r[4])


def test_split_pace_rounds_half_to_even_and_zero_speed_is_null(spark):
    a = acts(spark, [dict(athlete_id=1, id=1, timestamp=dt.datetime(2020, 3, 7, 9))])
    sp = spark.createDataFrame(
        [(1, 1, 1, 16.1, 150.0), (1, 1, 2, 0.0, 0.0), (1, 1, 2, 0.0, 0.0), (1, 1, 6, 15.0, 150.0)],
        "activity_id long, athlete_id long, split_index int, average_speed double, average_hr double")
    got = races.race_split_profile(a, sp).orderBy("split_index").collect()
    assert [(r.split_index, r.split_time) for r in got] == [(1, 224), (2, None)]
    assert [r.total_average_hr for r in got] == [150, 0]


def test_kernel_density_closed_form(spark):
    a = acts(spark, [dict(athlete_id=1, id=1, timestamp=dt.datetime(2020, 3, 7, 9))])
    sp = spark.createDataFrame([(1, 1, 1, 18.0, 150.0)],
                               "activity_id long, athlete_id long, split_index int, "
                               "average_speed double, average_hr double")
    dens = {r.pace: r.density for r in races.pace_distribution(a, sp).collect()}
    assert len(dens) == 76
    assert dens[200] == pytest.approx(0.079788, abs=1e-6)
    assert dens[205] == pytest.approx(0.048394, abs=1e-6)


def test_kernel_density_averages_a_groups_splits(spark):
    a = acts(spark, [dict(athlete_id=1, id=i, timestamp=dt.datetime(2020, 3, i, 9)) for i in range(1, 5)])
    speeds = [18.0, 18.0, 17.5, 0.01]  # 200, 200, 206 and, at a standstill, 360,000 s/km
    sp = spark.createDataFrame([(i, 1, 1, speed, 150.0) for i, speed in enumerate(speeds, start=1)],
                               "activity_id long, athlete_id long, split_index int, "
                               "average_speed double, average_hr double")
    dens = {r.pace: r.density for r in races.pace_distribution(a, sp).collect()}
    assert sorted(dens) == list(range(180, 256))
    for pace, density in dens.items():
        kernels = [math.exp(-(pace - t) ** 2 / 50) / (5 * math.sqrt(2 * math.pi)) for t in (200, 200, 206)]
        assert density == pytest.approx(sum(kernels) / 4)


def test_monthly_rank_fewest_first(spark):
    counts = {"S": 2, "M": 2, "L": 0, "I": 5, "WU": 3}
    rows, i = [], 0
    for rt, n in counts.items():
        for _ in range(n):
            i += 1
            rows.append(dict(athlete_id=1, id=i, run_type=rt, event_type="W",
                             timestamp=dt.datetime(2020, 5, 1 + i)))
    got = {r.run_type: r.rt_rank for r in run_mix.monthly_run_mix(acts(spark, rows)).collect()}
    assert got == {"L": 1, "S": 2, "M": 2, "I": 4}


def test_podium_classes(spark):
    rows = [dict(athlete_id=1, id=p + 1, position=p, timestamp=dt.datetime(2020, 1, 1 + p))
            for p in range(6)]
    got = {r.position: r.podium for r in races.podium_class(acts(spark, rows)).collect()}
    assert got == {0: None, 1: "1st", 2: "2nd", 3: "3rd", 4: "Other", 5: "Other"}


def test_band_edges_include_lower_value(spark):
    sp = spark.createDataFrame(
        [(1, i, hr, speed) for i, (hr, speed) in enumerate(
            [(0.0, 0.0), (135.9, 3600 / 298), (136.0, 3600 / 297.9), (182.0, 3600 / 201.9)])],
        "activity_id long, split_index int, average_hr double, average_speed double")
    hr = {r.split_index: r.hr_zone for r in races.label_hr_bands(sp).collect()}
    pace = {r.split_index: r.pace_zone for r in races.label_pace_bands(sp).collect()}
    assert hr == {0: None, 1: 1, 2: 2, 3: 5}
    assert pace == {0: None, 1: 1, 2: 2, 3: 6}


def test_parkrun_pace_trend_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        day = dt.datetime(2021, 1, 2, 9) + dt.timedelta(days=rng.randrange(20))  # same-day races
        rows.append(dict(athlete_id=rng.choice([1, 2]), id=100 + i, timestamp=day,
                         location=rng.choice(["Park", "Lake"]), chip_time=rng.randrange(1100, 1500),
                         distance=rng.choice([5.0, 5.1, 0.0])))  # zero distance: no pace
    rows += [dict(rows[3]), dict(rows[8])]  # copies from a retried load count once
    got = {r.id: r for r in races.parkrun_pace_trend(acts(spark, rows)).collect()}
    by_group = {}
    for r in {r["id"]: r for r in rows}.values():
        by_group.setdefault((r["athlete_id"], r["location"]), []).append(r)
    assert len(got) == 60
    for group in by_group.values():
        group.sort(key=lambda r: (r["timestamp"], r["id"]))
        paces = [r["chip_time"] / r["distance"] if r["distance"] else None for r in group]
        for n, r in enumerate(group, start=1):
            earlier = [p for p in paces[max(0, n - 6):n - 1] if p is not None]
            g = got[r["id"]]
            assert g.n == n and g.n_previous == min(n - 1, 5)
            assert g.chip_pace == pytest.approx(paces[n - 1]) if paces[n - 1] else g.chip_pace is None
            if earlier:
                assert g.prev_mean_pace == pytest.approx(sum(earlier) / len(earlier))
            else:
                assert g.prev_mean_pace is None
