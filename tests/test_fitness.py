import datetime as dt
import math

import numpy as np
import pytest

from stridekit import schemas
from stridekit.plans import fitness


def activity(id_, athlete, when, km, seconds, climb=0.0, event="R", load=0, run_type="M"):
    return (athlete, id_, when, km, seconds, climb, 0.0, 0.0, 0.0, 0.0, 0.0, 0, load, "X", run_type, 0, event, seconds)


def races(rng, athletes=6, per_athlete=8):
    start = dt.datetime(2021, 1, 4, 9)
    rows = []
    for a in range(athletes):
        for n in range(per_athlete):
            km, climb = float(rng.choice([5, 10, 21.1])), float(rng.integers(0, 300))
            seconds = int((200 + 15 * a) * km ** 1.06 * math.exp(0.002 * climb / km) * rng.uniform(0.95, 1.05))
            rows.append(activity(100 * a + n, a, start + dt.timedelta(days=int(rng.integers(0, 7)) + 7 * n), km,
                                 seconds, climb, "PR" if n % 2 else "R", int(rng.integers(0, 200))))
    return rows


def solved(groups, inputs, target):
    """Slopes of a plain least-squares fit with one column for each group."""
    own = (np.array(groups)[:, None] == np.unique(groups)[None]).astype(float)
    found, *_ = np.linalg.lstsq(np.hstack([np.array(inputs), own]), np.array(target), rcond=None)
    return found[:2], dict(zip(np.unique(groups).tolist(), found[2:]))


def test_equivalent_times_match_a_plain_solver(spark):
    rows = races(np.random.default_rng(4))
    left_out = [activity(900, 1, rows[0][2], 0.0, 1000), activity(901, 1, rows[0][2], 5.0, 0),
                activity(902, 1, rows[0][2], math.inf, 900), activity(903, 1, rows[0][2], 5.0, 900, math.nan),
                activity(904, 1, rows[0][2], 5.0, 900, event="W")]
    df = spark.createDataFrame(rows + rows[:5] + left_out, schemas.ACTIVITY)  # some rows are there twice
    (p, q), _ = solved([r[0] for r in rows], [(math.log(r[3]), r[5] / r[3]) for r in rows],
                       [math.log(r[4]) for r in rows])
    got = {r.id: r.equivalent_time for r in fitness.race_equivalent_times(df).collect()}
    assert set(got) == {r[1] for r in rows}
    for r in rows:
        assert got[r[1]] == pytest.approx(r[4] * (5 / r[3]) ** p * math.exp(-q * r[5] / r[3]), rel=1e-9)


def test_equal_races_keep_their_times(spark):
    when = dt.datetime(2021, 1, 4, 9)
    rows = [activity(n, n % 2, when + dt.timedelta(days=n), 5.0, 1200 + n) for n in range(6)]
    got = fitness.race_equivalent_times(spark.createDataFrame(rows, schemas.ACTIVITY)).collect()
    assert all(r.equivalent_time == pytest.approx(r.chip_time) for r in got) and len(got) == 6
    assert fitness.race_equivalent_times(spark.createDataFrame([], schemas.ACTIVITY)).count() == 0


def test_fitness_matches_a_plain_solver(spark):
    rows = races(np.random.default_rng(5))
    monday = {r[1]: r[2].date() - dt.timedelta(days=r[2].weekday()) for r in rows}
    only_runs = [activity(800 + n, 77, dt.datetime(2021, 1, 4 + 7 * n, 9), 8.0, 2400, event="W") for n in range(3)]
    df = spark.createDataFrame(rows + rows[:3] + only_runs, schemas.ACTIVITY)
    times = {r.id: r.equivalent_time for r in fitness.race_equivalent_times(df).collect()}

    def inputs(athlete, week):
        before = [r for r in rows if r[0] == athlete and 0 < (week - monday[r[1]]).days <= 42]
        return sum(r[3] for r in before) / 6, sum(r[12] for r in before) / 6

    first = {a: min(monday[r[1]] for r in rows if r[0] == a) for a in {r[0] for r in rows}}
    used = [r for r in rows if monday[r[1]] > first[r[0]]]
    (u, v), constant = solved([r[0] for r in used], [inputs(r[0], monday[r[1]]) for r in used],
                              [times[r[1]] for r in used])
    got = fitness.fitness_estimate(df).collect()
    assert {r.athlete_id for r in got} == set(first)
    for r in got:
        km, load = inputs(r.athlete_id, r.week)
        assert r.week > first[r.athlete_id]
        assert r.fitness_time == pytest.approx(constant[r.athlete_id] + u * km + v * load, rel=1e-7)


def test_buildup_counts_by_the_wall_clock(spark):
    race = dt.datetime(2021, 4, 30, 9)  # the clocks change in the six weeks before
    offsets = [dt.timedelta(0), dt.timedelta(seconds=1), dt.timedelta(days=42), dt.timedelta(days=42, seconds=1)]
    rows = [activity(1, 1, race, 5.0, 1200)]
    rows += [activity(2 + n, 1, race - by, 10.0 + n, 3000, event="W", load=1) for n, by in enumerate(offsets)]
    df, zones = spark.createDataFrame(rows, schemas.ACTIVITY), spark.createDataFrame([], schemas.ZONE)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        (got,) = fitness.race_buildup(df, zones).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (got.n_runs, got.distance, got.longest_run, got.suffer_score) == (2, 23.0, 12.0, 2)
    assert got.zone_1 is None and got.days_since_race is None
