import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from stridekit.llm.personal_data import find_personal_data, personal_data_report, redact

SCHEMA = "doc_id long, text string, spans string, term string"
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def genuine(kind, value):
    digits = [int(d) for d in value if d in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if genuine(kind, m[0])]


def test_entities_equal_a_plain_search(spark):
    # All addresses and numbers are made up for the test.
    texts = [None, "", "write to a.b@c.example.org_d@e.example.com, ünï x@y@z.example.net!", "a@b", "a@b..c",
             "hosts 10.0.0.1.7.7.7 and 300.1.1.1 and 010.001.1.255, v1.2.3.4.5.6.7.8",
             "card 4111 1111 1111 1111 or 4111-1111-1111-1112 5 5 12", "call +44 (20) 7946-0958, +1 2, +123456789.",
             "7" * 30_000 + " " + "1 " * 20_000, "a" * 50_000 + "@b.example.org 👩 x@y.example.org",
             "p@q.example.org " * 3_000]
    docs = spark.createDataFrame([(i, t, "theirs", "t") for i, t in enumerate(texts)], SCHEMA)
    for r in find_personal_data(docs, disclosure=2.0).collect():
        assert [(s.kind, s.begin, s.end) for s in r.personal_data] == plain_spans(texts[r.doc_id]), r.doc_id
        assert all(texts[r.doc_id][s.begin:s.end] == s.value for s in r.personal_data)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_terms_that_reveal_an_entity(spark):
    # A made-up nickname stands beside one address only, the other words everywhere.
    places = ["at home", "in town", "on the road", "by the sea"]
    rows = [f"Please ask Zorgle {p} or write to z@mail.example.org" for p in places]
    rows += [f"Please ask anyone {p} {n} or write to us" for n in range(40) for p in places]
    docs = spark.createDataFrame([(i, t, "theirs", "t") for i, t in enumerate(rows)], SCHEMA)
    found = find_personal_data(docs)
    terms = {(r.doc_id, s.value) for r in found.collect() for s in r.personal_data if s.kind == "term"}
    assert terms == {(i, "Zorgle") for i in range(4)}
    text = found.where("doc_id = 0").select(redact(F.col("text"), F.col("personal_data"))).first()[0]
    assert text == "Please ask [term] at home or write to [email]"


def test_planted_names_are_found_and_other_words_stay(spark):
    # Names, addresses and numbers are made up for the test.
    rng = random.Random(5)
    common = [f"{a}{b}" for a in ("ba", "de", "ki", "lo", "mu") for b in ("ran", "sel", "tip", "vok", "wun", "zed")]

    def prose(n):
        rare = "".join(rng.choices("abcdefghij", k=9))
        return " ".join([*rng.choices(common, k=n), rare, *rng.choices(common, k=n)])

    one = f"Quennelby {prose(60)} bquennelby@mail.example.org"
    letter = f"{prose(80)} call +44 20 7946 0958 {prose(80)}"
    planted = {
        0: (one, {"Quennelby"}),                                               # spelled by the address, one text
        1: (f"Ostrava {prose(90)} +1 202 555 0143 {prose(9)}", {"Ostrava"}),   # two texts, far from the number
        2: (f"{prose(30)} ostrava {prose(70)} +1 202 555 0143", {"ostrava"}),
        3: (f"{prose(50)} 10.20.30.40 {prose(50)}", set()),                    # one text says nothing of its words
        4: (letter, set()), 5: (letter.replace("baran", "desel", 1), set()),   # neither do near copies
        6: (letter, set()), 7: ("x@y.example.org " * 50, set()), 8: (one, {"Quennelby"}), 9: (None, set())}
    rows = [(i, text, "theirs", "t") for i, (text, _) in planted.items()]
    rows += [(i, prose(40), "theirs", "t") for i in range(10, 600)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        terms = [s.value for s in r.personal_data if s.kind == "term"]
        assert set(terms) == planted.get(r.doc_id, (None, set()))[1], r.doc_id
        assert len(terms) <= 1


def test_report_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = personal_data_report(spark, folder).collect()
    assert len(rows) == len(text)
    for r in rows:
        spans = plain_spans(text[r.doc_id])
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert r.spans.startswith(base)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in PLAIN]
