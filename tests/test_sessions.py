import datetime as dt

import numpy as np

from stridekit import schemas
from stridekit.plans import sessions
from tests.test_fitness import activity


def plain_sessions(rows, gap):
    """Groups of ids by going through the runs in order of their start."""
    found = {}
    for athlete in {r[0] for r in rows}:
        end = None
        for r in sorted((r for r in rows if r[0] == athlete), key=lambda r: (r[2], r[1])):
            if end is None or r[2] >= end + gap:
                start, end = r[2], r[2]
            end = max(end, r[2] + dt.timedelta(seconds=max(r[4], 0)))
            found.setdefault((athlete, start), set()).add(r[1])
    return found


def test_chained_and_overlapping_runs(spark):
    rng = np.random.default_rng(6)
    start = dt.datetime(2021, 5, 1, 0)
    rows = [activity(n, n % 3, start + dt.timedelta(minutes=int(m)), 5.0, int(s))
            for n, (m, s) in enumerate(zip(rng.integers(0, 12_000, 300), rng.integers(-60, 4_000, 300)))]
    rows.append(activity(1000, 1, start, 5.0, 3 * 86_400))  # goes on over several days
    rows.append(activity(1001, 2, start, 5.0, 1800))
    rows.append(activity(1002, 2, start + dt.timedelta(minutes=60), 5.0, 60))  # exactly the gap later
    got = sessions.training_sessions(spark.createDataFrame(rows + rows[:9], schemas.ACTIVITY)).collect()
    expected = plain_sessions(rows, dt.timedelta(minutes=30))
    assert {(r.athlete_id, r.session_start): r.n_runs for r in got} == {k: len(v) for k, v in expected.items()}


def test_main_run_of_a_session(spark):
    at = dt.datetime(2021, 5, 1, 23, 30)  # goes on after midnight
    rows = [activity(1, 1, at, 6.0, 1200, run_type="WU"),
            activity(3, 1, at + dt.timedelta(minutes=25), 4.0, 900, run_type="I"),
            activity(2, 1, at + dt.timedelta(minutes=45), 4.0, 900, run_type="S"),
            activity(4, 1, at + dt.timedelta(minutes=80), 2.0, 600, run_type="WD")]
    (got,) = sessions.training_sessions(spark.createDataFrame(rows, schemas.ACTIVITY)).collect()
    assert (got.n_runs, got.distance, got.warmup_distance, got.main_id, got.run_type) == (4, 16.0, 8.0, 2, "S")
    assert got.session_end == at + dt.timedelta(minutes=90)


def test_streaks_end_with_the_year(spark):
    days = ["2020-12-30", "2020-12-31", "2021-01-01", "2021-01-02", "2021-01-03", "2021-01-05"]
    rows = [activity(n, 1, dt.datetime.fromisoformat(day), 5.0, 900) for n, day in enumerate(days)]
    rows.append(activity(9, 1, dt.datetime(2021, 1, 1, 20), 5.0, 900))
    got = {r.year: r for r in sessions.year_in_review(spark.createDataFrame(rows, schemas.ACTIVITY)).collect()}
    assert (got[2020].longest_streak, got[2021].longest_streak) == (2, 3)
    assert (got[2021].n_runs, got[2021].active_days, got[2021].longest_run_id) == (5, 4, 2)
