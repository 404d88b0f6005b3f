import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
from stridekit.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def grams(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[at:at + n]) for n in range(1, longest + 1) for at in range(len(words) - n + 1)]


def bucket(feature):
    return zlib.crc32(feature.encode()) % resampling.BUCKETS


def expected(docs, target, longest, percent, seed=2024):
    source = Counter(bucket(g) for _, text in docs for g in grams(text, longest))
    wanted = Counter(bucket(g) for text in target for g in grams(text, longest))
    s, t = sum(source.values()) + resampling.BUCKETS, sum(wanted.values()) + resampling.BUCKETS
    rows = []
    for doc_id, text in docs:
        own = grams(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
                     for b in map(bucket, own))
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(own), weight, weight + noise, len(grams(text, 1))))
    fit = sorted((r for r in rows if r[4] >= resampling.LEAST_WORDS),
                 key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {r[0]: n + 1 for n, r in enumerate(fit[:len(fit) * percent // 100])}
    return sorted(((*r[:4], ranks.get(r[0])) for r in rows), key=str)


def test_scores_and_draw_match_a_plain_count(spark):
    target = ["The river Rises, the river falls", None, "", "lok 9 naïve Ünder"]
    docs = [(n, " ".join(["River" if n % 3 else "stone", "9lok", "ünder–bar", "X_y"] * (n % 9)))
            for n in range(60)]
    docs += [(100, None), (101, ""), (102, " .,;\n"), (None, "river falls " * 12), (103, "the river rises " * 4000)]
    for longest in (1, 3):
        df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", resampling.F.lit("old"))
        scored = resampling.importance_scores(df, spark.createDataFrame([(t,) for t in target], "text string"),
                                              longest=longest)
        assert scored.columns == ["doc_id", "text", "n_words", "n_features", "weight", "score"]
        got = resampling.ranked_draw(scored, percent=20).select(
            "doc_id", "n_features", "weight", "score", "rank").collect()
        assert sorted(map(tuple, got), key=str) == expected(docs, target, longest, 20)


def test_runs_do_not_cross_texts():
    (_, ones), (_, twos) = resampling.features(pa.array(["a b", None, "c", "d e f"]), 2)
    assert ones.tolist() == [0, 2, 2, 3, 6] and twos.tolist() == [0, 1, 1, 1, 3]


def test_drawn_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(n, "river stone " * 10, "x") for n in range(20)],
                                 "doc_id long, text string, place string")
    drawn = resampling.resampled(docs, docs.select("text"), percent=50)
    assert drawn.count() == 10 and {"text", "place"} <= set(drawn.columns)
    assert sorted(r.rank for r in drawn.select("rank").collect()) == list(range(1, 11))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resampled(docs, docs).count() == 0
    one = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert resampling.importance_scores(one, docs).first().n_words == 30
