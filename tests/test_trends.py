import datetime as dt
import re

import pytest
from pyspark.sql import Row

from stridekit import schemas
from stridekit.plans import reference_sql, trends, zones
from tests.oracle import assert_same_rows


def _acts(spark, rows):
    base = dict(elevation_gain=0.0, average_speed=10.0, max_speed=0.0, average_hr=0.0,
                max_hr=0.0, average_cadence=0.0, kudos=0, suffer_score=0, location="X",
                run_type="S", position=0, event_type="W")
    data = [Row(**{**base, **r, "time": 1000, "chip_time": 1000}) for r in rows]
    return spark.createDataFrame(data).select(*schemas.ACTIVITY_COLUMNS)


def test_weekly_trend_small_example(spark):
    # Eight consecutive weeks after the cutoff: 6, 12, none, 18, 6, 6, 12 and 30 km.
    monday = dt.date(2020, 1, 6)
    kms = [6, 12, None, 18, 6, 6, 12, 30]
    rows = []
    for i, km in enumerate(kms):
        if km is None:
            continue
        d = monday + dt.timedelta(days=7 * i)
        rows.append(dict(athlete_id=1, id=100 + i, distance=float(km),
                         timestamp=dt.datetime(d.year, d.month, d.day, 7, 0)))
    # A copy of one row, as left by a retried load, counts once.
    rows.append(dict(rows[0]))
    got = trends.weekly_distance_trend(_acts(spark, rows)).orderBy("week").collect()
    table = [(r.total_distance, r.moving_avg, r.lower_bound, r.upper_bound) for r in got]
    assert table == [
        (12.0, 1.0, None, None),
        (0.0, 3.0, -1.2, 7.2),
        (18.0, 3.0, -3.0, 9.0),
        (6.0, 6.0, -1.7, 13.7),
        (6.0, 7.0, 0.2, 13.8),
        (12.0, 8.0, 1.8, 14.2),
        (30.0, 9.0, 2.7, 15.3),
    ]


def test_period_filter_keeps_iso_week_one(spark):
    rows = [dict(athlete_id=1, id=i, distance=5.0, timestamp=dt.datetime(2018, 12, 24) +
                 dt.timedelta(days=7 * i)) for i in range(3)]
    got = trends.weekly_distance_trend(_acts(spark, rows)).orderBy("week").collect()
    assert [r.week for r in got] == [dt.date(2018, 12, 31), dt.date(2019, 1, 7)]


def test_weekly_distance_preserves_totals(spark, sf001):
    from pyspark.sql import functions as F
    from stridekit.sources import tables
    acts = tables.activities(spark, sf001)
    got = trends.weekly_distance(acts).agg(F.sum("total_distance"), F.sum("n_runs")).first()
    exp = acts.dropDuplicates().agg(F.sum("distance"), F.count("*")).first()
    assert got[0] == pytest.approx(exp[0])
    assert got[1] == exp[1]


def test_weekly_trend_matches_join_form(spark, sf001):
    df = trends.weekly_distance_trend_from_tables(spark, sf001)
    assert_same_rows(df, reference_sql("weekly_distance_trend"), sf001)


def test_moving_average_weights_sum_to_one():
    from stridekit.operators import series as S
    for weights in (S.SIMPLE_WEIGHTS, S.LINEAR_WEIGHTS, S.EXPONENTIAL_WEIGHTS):
        assert len(weights) == S.LOOKBACK_WEEKS
        assert sum(weights) == pytest.approx(1.0)
    # Nearer weeks weigh more in the linear and exponential averages.
    assert list(S.LINEAR_WEIGHTS) == sorted(S.LINEAR_WEIGHTS, reverse=True)
    assert list(S.EXPONENTIAL_WEIGHTS) == sorted(S.EXPONENTIAL_WEIGHTS, reverse=True)


@pytest.mark.parametrize("report", [zones.rolling_zone_share, zones.running_zone_time])
def test_zone_sums_over_weeks_are_computed_once(spark, report):
    acts = _acts(spark, [dict(athlete_id=1, id=100 + i, distance=5.0, timestamp=dt.datetime(2020, 1, 6 + 7 * i))
                         for i in range(3)])
    rows = spark.createDataFrame([(100, 1, "heartrate", 1, 60)],
                                 "activity_id long, athlete_id long, zone_type string, zone_index int, time long")
    plan = report(acts, rows)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"sum\(_z\d#\d+L?\) windowspecdefinition", plan)) == zones.HEART_RATE_ZONES
