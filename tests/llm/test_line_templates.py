import os
from collections import Counter

from stridekit.llm.line_templates import documents_without_recurring_lines, drop_recurring_lines

SCHEMA = "doc_id long, text string, key string, first int, gone array<int>"


def own(n, words=30):
    """A made-up line that only document n has."""
    return " ".join(f"{chr(97 + n % 26)}{chr(97 + i % 26)}{'xyz'[n // 26 % 3]}" for i in range(words))


def test_lines_of_a_template_stay_in_the_first_document(spark):
    texts = {
        1: own(1) + "\nUser 12 logged in from 10.0.0.1\nShort one here",
        2: own(2) + "\nUser 99 logged in from 10.7.0.1\nShort one here\n\n" + own(2),
        3: own(3) + "\nthe quick brown fox jumps over the lazy dog and then it goes home again today",
        4: own(4) + "\nthe quick brown fox jumps over the lazy cat and then it goes home again today",
        5: own(5) + "\nthe quick red cow jumps over the lazy cat and later it went home again alone",
    }
    docs = spark.createDataFrame([(i, t, "theirs", 1, [1]) for i, t in texts.items()], SCHEMA)
    result = drop_recurring_lines(docs, dropped_column="dropped")
    assert result.columns == [*docs.columns, "dropped"]
    rows = {r.doc_id: r for r in result.collect()}
    assert [rows[i].dropped for i in range(1, 6)] == [0, 1, 0, 1, 0]
    assert rows[2].text == own(2) + "\nShort one here\n\n" + own(2)
    assert rows[4].text == own(4)
    assert all(rows[i].text == texts[i] and rows[i].key == "theirs" for i in (1, 3, 5))


def test_copies_and_odd_rows_stay(spark):
    text = own(7) + "\n" + own(8)
    rows = [(1, text), (2, text), (2, text), (3, None), (4, ""), (None, text), (5, "\n\n")]
    docs = spark.createDataFrame([(*r, "k", 1, None) for r in rows], SCHEMA)
    got = sorted((str(r.doc_id), str(r.text)) for r in drop_recurring_lines(docs).collect())
    assert got == sorted((str(a), str(b)) for a, b in rows)
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_a_passage_goes_from_within_other_lines(spark):
    sentence = "This long notice stands in the middle of lines that have nothing else in common."
    unmarked = " ".join(f"q{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(120))
    texts = {1: f"{own(1)}. {sentence} {own(2, 60)}.", 2: f"{own(3, 12)}. {sentence} {own(4)}",
             3: f"{own(5, 90)} {unmarked} {own(6, 70)}", 4: f"{own(7, 40)} {unmarked} {own(8, 200)}"}
    docs = spark.createDataFrame([(i, t, "k", 1, None) for i, t in texts.items()], SCHEMA)
    rows = {r.doc_id: r for r in drop_recurring_lines(docs, dropped_column="dropped").collect()}
    assert [rows[i].text for i in (1, 3)] == [texts[1], texts[3]]
    assert rows[2].text == f"{own(3, 12)}. {own(4)}" and rows[2].dropped == 1
    left = rows[4].text.split()
    assert len(set(left) & set(unmarked.split())) < 60
    assert set(left) >= set(own(7, 40).split()) | set(own(8, 200).split())


def test_short_lines_go_if_many_documents_have_them(spark):
    texts = {i: f"{own(i)}\nAll rights reserved.\n{own(i + 40)}" + "\nOh no." * (8 if i < 3 else 0)
             for i in range(1, 9)}
    docs = spark.createDataFrame([(i, t, "k", 1, None) for i, t in texts.items()], SCHEMA)
    rows = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert rows == {i: t if i == 1 else t.replace("All rights reserved.\n", "") for i, t in texts.items()}


def test_only_copies_of_one_document_stay_whole(spark):
    texts = {1: own(1) + "\n" + own(2), 2: own(3) + "\n" + own(4), 3: own(2) + "\n" + own(3),
             4: "\n".join(own(n) for n in range(5, 25)), 5: own(7), 6: own(3) + "\n" + own(4)}
    docs = spark.createDataFrame([(i, t, "k", 1, None) for i, t in texts.items()], SCHEMA)
    rows = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert rows == texts | {3: "", 5: ""}


def test_no_long_line_remains_in_two_partly_equal_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = documents_without_recurring_lines(spark, folder).collect()
    assert len(rows) == len(before)
    first = {}
    for i in sorted(before):
        for line in before[i].split("\n"):
            first.setdefault(line.strip(), i)
    for r in rows:
        lines = before[r.doc_id].split("\n")
        if r.dropped_lines:
            left = r.text.split("\n")
            assert not [x for x in left if len(x.split()) > 5 and first.get(x.strip(), r.doc_id) != r.doc_id]
            assert (Counter(lines) - Counter(left)).total() == r.dropped_lines or not r.text
            rest = iter(before[r.doc_id].split())
            assert all(word in rest for word in r.text.split())
        else:
            assert r.text == before[r.doc_id]


def test_a_passage_stays_if_only_a_copy_had_it_before(spark):
    base = "\n".join(own(n, 40) for n in range(10, 20))
    passage = own(30, 45)
    texts = {1: base, 2: base + "\n" + passage, 3: own(31) + "\n" + passage, 4: own(32) + "\n" + passage}
    docs = spark.createDataFrame([(i, t, "k", 1, None) for i, t in texts.items()], SCHEMA)
    rows = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert rows == texts | {4: own(32)}
