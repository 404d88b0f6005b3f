import os
import re

from stridekit.llm.licenses import PHRASES, find_licenses, license_report, rules

SCHEMA = "doc_id long, text string, licenses string, words string"


def plain_phrases(text):
    """Places of the phrases by comparing words one by one."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_statements_and_suppression(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "Licensed\nunder the terms of the GNU General Public License, version 3": {"gpl-3"},
        "See the MIT License. Also CC BY-NC 4.0 and CC-BY.": {"mit", "cc-by-nc-4.0"},
        "SPDX-License-Identifier: BSD 3-clause": {"bsd-3-clause"},
        "Copyright (c) 2019 by us, all rights reserved": {"copyright"},
        "Mit der Post kam nichts, was die Lizenz betrifft.": set(),
        "Permission is hereby granted, free of charge, to any person obtaining a copy": {"mit"},
        "An ordinary text about the weather": set(),
    }
    docs = spark.createDataFrame([(i, t, "theirs", "w") for i, t in enumerate(texts)], SCHEMA)
    for r in find_licenses(docs).collect():
        assert {d.label for d in r.licenses.detections} == texts[r.text], r
    assert len(rules()) > 200


def test_statements_anywhere_in_long_notices(spark):
    filler = " ".join(f"word{i}" for i in range(20))
    texts = {
        f"license {filler} licensed under the Apache License, Version 2.0": {"apache-2.0"},
        f"MIT License {filler} {filler} GNU GPL v3 {filler} see the GNU GPL": {"mit", "gpl-3", "gpl"},
        "It is distributed under the LGPL 2.1": {"lgpl-2.1"},
        "AGPL v3": {"agpl-3"},
        "released under the Unlicense": {"unlicense"},
        "BSD 3-Clause": {"bsd-3-clause"},
    }
    docs = spark.createDataFrame([(i, t, "theirs", "w") for i, t in enumerate(texts)], SCHEMA)
    for r in find_licenses(docs).collect():
        assert {d.label for d in r.licenses.detections} == texts[r.text], r


def test_phrases_equal_a_word_by_word_search(spark):
    # Made-up texts with odd separators, repeated phrases and letters beyond ASCII.
    texts = [None, "", " ", "cc by", "CC-BY cc by,cc\x00by ÉCC BY cc byé", "all rights reserved" * 2,
             "All.rights\nreserved all rights reserved", "general public license " * 500, "İcc by K"]
    docs = spark.createDataFrame([(1, t, "theirs", "w") for t in texts], SCHEMA)
    got = sorted((str(r.text), r.licenses.n_words, r.licenses.n_phrases, str(r.licenses.first_word),
                  str(r.licenses.last_word)) for r in find_licenses(docs).collect())
    want = sorted((str(t), p[0], p[1], str(p[2]), str(p[3])) for t in texts for p in [plain_phrases(t)])
    assert got == want
    assert find_licenses(docs.limit(0)).count() == 0


def test_report_of_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in license_report(spark, folder).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_phrases(text[r.doc_id])
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert (r.score > 0) == bool(r.labels)
