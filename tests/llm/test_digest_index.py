import hashlib
import re

from pyspark.sql import functions as F
from stridekit.llm.digest_index import DigestIndex, label_copies
from stridekit.session import scratch_path

SCHEMA = "doc_id long, text string"


def labels(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in df.collect()}


def test_labels_match_a_plain_grouping(spark):
    texts = ["a b", "a\t\n b", "a  b", " a b", "A b", "", None, "a b", "a b" + " c" * 50_000]
    rows = [(7 * n % 101, texts[n % len(texts)]) for n in range(101)] + [(200 + n, "same") for n in range(500)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    expected = {doc_id: (min(ids), len(ids), doc_id == min(ids)) for ids in groups.values() for doc_id in ids}
    got = label_copies(spark.createDataFrame(rows, SCHEMA).repartition(5),
                       DigestIndex.open(spark, scratch_path(spark, "digests"), 4))
    assert labels(got) == expected
    digest = got.where("doc_id = 200").select(F.hex("text_sha256")).first()[0]
    assert digest.lower() == hashlib.sha256(b"same").hexdigest()


def test_later_batches_meet_earlier_ones(spark):
    path = scratch_path(spark, "digests")
    first = spark.createDataFrame([(5, "x"), (9, "y"), (None, "z")], SCHEMA)
    second = spark.createDataFrame([(1, "x"), (2, "new"), (3, "new")], SCHEMA)
    assert labels(label_copies(first, DigestIndex.open(spark, path, 4)))[5] == (5, 1, True)
    for _ in range(2):  # adding a batch again changes nothing
        index = DigestIndex.open(spark, path, 4)
        assert labels(label_copies(second, index)) == {1: (5, 1, False), 2: (2, 2, True), 3: (2, 2, False)}
        assert index.read().count() == 4


def test_a_new_session_finds_the_index(spark):
    path = scratch_path(spark, "digests")
    index = DigestIndex.open(spark, path, 4)
    label_copies(spark.createDataFrame([(5, "x")], SCHEMA), index)
    spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": index.table})  # files of such a table stay
    again = DigestIndex.open(spark, path, 4)
    assert labels(label_copies(spark.createDataFrame([(1, "x")], SCHEMA), again)) == {1: (5, 1, False)}


def test_the_index_is_joined_without_a_shuffle(spark):
    index = DigestIndex.open(spark, scratch_path(spark, "digests"), 4)
    label_copies(spark.createDataFrame([(5, "x")], SCHEMA), index)
    new = spark.createDataFrame([(bytearray(b"1"), 1)], "digest binary, keep_id long")
    plan = new.join(index.read().hint("merge"), "digest")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_empty_table_and_clashing_columns(spark):
    index = DigestIndex.open(spark, scratch_path(spark, "digests"), 4)
    docs = spark.createDataFrame([], SCHEMA + ", kept string, digest int, key int, label int, hot int")
    assert label_copies(docs, index).count() == 0
    one = spark.createDataFrame([(1, "x", "old", 3, 4, 5, 6)], docs.schema)
    row = label_copies(one, index).first()
    assert (row.kept, row.digest, row.key, row.label, row.hot) == (True, 3, 4, 5, 6)
