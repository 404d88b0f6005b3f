import os
import random

import pytest

from stridekit.llm import near_duplicates
from stridekit.llm.near_duplicates import drop_near_duplicates, link_documents

SCHEMA = "doc_id long, text string, node string, size int, entry long"


def plain_components(texts):
    """(doc_id, n_shingles, component_id) by comparing all pairs."""
    sets, root = {}, {}
    for i, text in texts:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        root[i] = i

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets, key=lambda i: len(sets[i]))
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if 5 * len(sets[i]) < 4 * len(sets[j]):
                break
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return sorted((i, len(s), find(i)) for i, s in sets.items())


@pytest.mark.parametrize("frequent", [{2: 4, 3: 50}, {2: 2, 3: 5}])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rng = random.Random(3)

    def words(n):
        return [str(rng.randrange(10 ** 6)) for _ in range(n)]

    # Made-up texts: variants of common ones, shared passages, tiny texts, copies.
    bases, passages = [words(n) for n in (5, 6, 9, 14, 40, 90, 200)], [words(30) for _ in range(4)]
    texts = [None, "", " \n", "one", "ONE", "a b c d", "a b c e", "a  B c d"]
    for _ in range(500):
        text = list(rng.choice(bases))
        for _ in range(rng.choice((0, 0, 1, 1, 2, 4))):
            text[rng.randrange(len(text))] = str(rng.randrange(10 ** 6))
        texts.append(" ".join(text))
    texts += [" ".join(words(rng.randrange(20)) + rng.choice(passages) + rng.choice(passages)) for _ in range(150)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, "theirs", 1, 1) for r in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in link_documents(docs).collect())
    want = plain_components(rows)
    assert got == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, c in want if i == c]


def test_documents_and_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    want = plain_components([(r.doc_id, r.text) for r in docs.collect()])
    assert sorted(tuple(r) for r in link_documents(docs).collect()) == want
    assert link_documents(docs.limit(0)).count() == 0


def test_rows_that_repeat_a_doc_id(spark):
    other = "something else entirely that nobody has written before"
    copy = "the quick brown fox jumps over the lazy dog and runs away"
    rows = [(1, copy), (5, copy), (5, other), (7, other + " today and tomorrow or later"),
            (7, other + " today and tomorrow or later"), (8, None), (8, ""), (None, copy), (None, None)]
    docs = spark.createDataFrame([(*r, "theirs", 1, 1) for r in rows], SCHEMA)
    kept = sorted(((r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([rows[0], *rows[2:4], *rows[5:]], key=str)
