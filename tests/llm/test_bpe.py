import hashlib
import os

import pytest

from stridekit.llm import bpe

SCHEMA = "doc_id long, text string, token_ids string"


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_ids_equal_those_of_the_whole_text(spark, ranks):
    whole = bpe.encoding(ranks, bpe.SPLIT)
    # Made-up texts: long ones with and without places where neighbouring scans can meet.
    texts = [None, "", "a b", "a b" * 9_000 + " ünï  x\n\n\n y", "a b" * 9_000 + " ünï  x\n\n\n y",
             "q" * 20_000, "ab \n\n \n" * 5_000 + "x  y", "hello wörld, it's 123  fine\n\n  " * 900,
             " " * 12_000 + "end", "<|endoftext|> 👩‍👩‍👧 नमस्ते " * 700]
    docs = spark.createDataFrame([(i // 2, t, "kept out") for i, t in enumerate(texts)], SCHEMA)
    rows = bpe.encode_documents(docs, ranks, chunk=5_000, overlap=300).collect()
    assert sorted(r.text or "" for r in rows) == sorted(t or "" for t in texts)
    for r in rows:
        assert r.token_ids == whole.encode_ordinary(r.text or "")


def test_round_trip_of_documents(spark, ranks):
    whole = bpe.encoding(ranks, bpe.SPLIT)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or ""
             for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = bpe.encoded_documents(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = whole.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_empty_table(spark, ranks):
    assert bpe.encode_documents(spark.createDataFrame([], SCHEMA), ranks).count() == 0
