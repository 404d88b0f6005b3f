from collections import Counter

from stridekit.plans import percentiles
from stridekit.plans.races import race_split_profile
from stridekit.session import scratch_path
from stridekit.sources import tables


def test_loads_add_up(spark, sf0001):
    """Counting history and later runs one after the other gives what counting them at once gives."""
    acts, splits = tables.activities(spark, sf0001), tables.splits(spark, sf0001)
    once, parts = scratch_path(spark, "once"), scratch_path(spark, "parts")
    percentiles.add_parkruns(percentiles.uncounted_parkruns(spark, acts, once), splits, once)
    for some in (acts.where("id % 3 = 0"), acts.where("id % 3 < 2"), acts, acts):
        percentiles.add_parkruns(percentiles.uncounted_parkruns(spark, some, parts), splits, parts)
    summaries = [Counter(percentiles.pace_percentiles(percentiles.read_summary(spark, path)).collect())
                 for path in (once, parts)]
    assert summaries[0] == summaries[1] and summaries[0]
