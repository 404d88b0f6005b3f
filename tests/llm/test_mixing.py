import math
from collections import Counter

from pyspark.sql import functions as F

from stridekit.llm.mixing import mix_sources, poisson_cdf

SCHEMA = "doc_id long, text string, source string, copy string, rate double, size string"


def corpus(spark, sizes):
    rows = [(n, "x" * 50, source, "theirs", 1.0, None)
            for source, count in sizes.items() for n in range(count)]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_reach_their_weights(spark):
    docs = corpus(spark, {"large": 6_000, "small": 1_000, None: 1_000})
    got = Counter(r.source for r in mix_sources(docs, {"large": 1, "small": 3}).collect())
    assert set(got) == {"large", "small"}
    assert abs(got["large"] - 2_000) < 5 * math.sqrt(2_000)
    assert abs(got["small"] - 6_000) < 5 * math.sqrt(6_000 * 7)


def test_copies_follow_poisson_and_keep_columns(spark):
    docs = corpus(spark, {"a": 20_000})
    mixed = mix_sources(docs, epochs=1.5, copy_column="copy")
    assert sorted(mixed.columns) == sorted(docs.columns)
    times = Counter(r["count"] for r in mixed.groupBy("doc_id").count().collect())
    for n in range(1, 5):
        expected = 20_000 * math.exp(-1.5) * 1.5 ** n / math.factorial(n)
        assert abs(times[n] - expected) < 5 * math.sqrt(expected)


def test_large_and_small_rates(spark):
    rates = spark.createDataFrame([(1e-6,), (3.0,), (2_000.0,)], "rate double")
    tiny, three, large = (r.cdf for r in rates.select(
        "rate", poisson_cdf(F.col("rate")).alias("cdf")).orderBy("rate").collect())
    assert abs(tiny[0] - math.exp(-1e-6)) < 1e-12
    assert abs(three[2] - math.exp(-3) * 8.5) < 1e-12
    assert abs(large[-1] - 1) < 1e-6 and abs(large[2_000] - 0.506) < 0.01


def test_same_seed_same_copies_and_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, "c", None, "s"), (1, "", "a", "c", 1.0, "s"),
                                  (1, "", "a", "c", 1.0, "s")], SCHEMA)
    first = mix_sources(docs, epochs=40.0).collect()
    assert sorted(map(str, first)) == sorted(map(str, mix_sources(docs, epochs=40.0).collect()))
    assert {r.source for r in first} == {None, "a"}
    assert mix_sources(docs.limit(0)).count() == 0
