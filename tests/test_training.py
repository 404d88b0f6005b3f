import datetime as dt

import pytest

from stridekit import schemas
from stridekit.plans import training


def test_split_pacing_halves(spark):
    acts = spark.createDataFrame(
        [(1, 10, dt.datetime(2021, 5, 1, 8), 5.0, 1500, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 40,
          "X", "S", 0, "W", 1500)], schemas.ACTIVITY)
    # Five full splits and a short last lap; the middle split belongs to neither half.
    laps = [(1, 300), (2, 310), (3, 999), (4, 290), (5, 280)]
    rows = [(10, 1, i, 1.0, t, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for i, t in laps]
    rows.append((10, 1, 6, 0.3, 80, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    rows.append(rows[0])  # a copy from a retried load counts once
    sp = spark.createDataFrame(rows, schemas.SPLIT)
    (r,) = training.split_pacing(acts, sp).collect()
    assert r.n_splits == 5
    assert r.first_half_pace == pytest.approx(305.0)
    assert r.second_half_pace == pytest.approx(285.0)
    assert r.negative_split is True


def test_training_load_rolling_mean(spark):
    base = dt.datetime(2021, 5, 3, 8)
    loads = [40, None, 20, 60, 10]
    rows = [(1, 100 + i, base + dt.timedelta(days=7 * i), 5.0, 1500, 0.0, 0.0, 0.0, 0.0, 0.0,
             0.0, 0, v, "X", "S", 0, "W", 1500) for i, v in enumerate(loads) if v is not None]
    got = training.weekly_training_load(spark.createDataFrame(rows, schemas.ACTIVITY))
    got = [(r.training_load, r.rolling_load) for r in got.orderBy("week").collect()]
    assert got == [(40, 40.0), (0, 20.0), (20, 20.0), (60, 30.0), (10, 22.5)]


def test_weekly_load_ratio(spark):
    base = dt.datetime(2021, 5, 3, 8)
    kms = [10.0, None, 10.0, 10.0, 10.0, 25.0]  # the second week has no run
    rows = [(1, 100 + i, base + dt.timedelta(days=7 * i), d, 1500, 0.0, 0.0, 0.0, 0.0, 0.0,
             0.0, 0, 0, "X", "S", 0, "W", 1500) for i, d in enumerate(kms) if d is not None]
    rows.append(rows[-1])  # a copy from a retried load counts once
    got = training.weekly_load_ratio(spark.createDataFrame(rows, schemas.ACTIVITY))
    got = [(r.total_distance, r.chronic_distance, r.load_ratio, r.spike)
           for r in got.orderBy("week").collect()]
    assert got[0] == (10.0, None, None, False)
    assert got[1] == (0.0, 10.0, 0.0, False)
    assert got[2] == (10.0, 5.0, 2.0, True)
    assert got[5][1] == pytest.approx(7.5) and got[5][2] == pytest.approx(25 / 7.5)
    assert got[5][3] is True


def test_best_efforts_need_consecutive_full_splits(spark):
    acts = spark.createDataFrame(
        [(1, 10, dt.datetime(2021, 5, 1, 8), 7.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0,
          "X", "M", 0, "W", 0),
         (1, 11, dt.datetime(2021, 6, 1, 8), 6.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0,
          "X", "S", 0, "W", 0)], schemas.ACTIVITY)
    # Run 10: splits 1-7 but split 4 is a short lap, so no five full splits in a row.
    # Run 11: splits 1-6, the fastest stretch of five starting at split 2.
    laps = {10: [(1, 1.0, 250), (2, 1.0, 240), (3, 1.0, 245), (4, 0.5, 100), (5, 1.0, 230),
                 (6, 1.0, 300), (7, 1.0, 300)],
            11: [(1, 1.0, 300), (2, 1.0, 260), (3, 1.0, 260), (4, 1.0, 255), (5, 1.0, 255),
                 (6, 1.01, 250)]}
    rows = [(a, 1, i, d, t, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for a, ls in laps.items()
            for i, d, t in ls]
    rows.append(rows[0])  # a copy from a retried load counts once
    got = {r.km: r for r in training.best_efforts(acts, spark.createDataFrame(rows, schemas.SPLIT))
           .collect()}
    assert set(got) == {1, 5}
    assert (got[1].best_time, got[1].id, got[1].start_split) == (230, 10, 5)
    assert (got[5].best_time, got[5].id, got[5].start_split) == (1280, 11, 2)
    assert got[5].pace == pytest.approx(1280 / 5.01)
