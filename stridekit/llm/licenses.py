"""Licence statements in documents, found by ordered signature rules.

Each rule is a regular expression for one way of stating one licence. Rules see only the
passages around their keywords and words like "license", and only those rules run whose keyword
a passage holds. Passages that would meet are one, so none ends within a statement.
Where detections overlap, one that lies within another of at least the same priority is
suppressed, so "GNU General Public License v3" is not also reported as a licence without a
version. Everything is a projection of built-in functions: no row leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.common import ascii_lower, bound, read
from stridekit.llm.personal_data import located

#: Characters between words: ASCII signs and controls. All others belong to words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: A word before A-Z are lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that are always reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: label | keyword | how the licence is named, in lower-case words between single blanks.
#: {v} stands for a version, whose forms follow after a further bar.
NAMES = r"""
apache-{v} | apache | apache (?:software )?licen[sc]e (?:version |v)?{v} | 1.0 1.1 2.0
apache | apache | apache (?:software )?licen[sc]e
mit | mit | (?:the )?mit(?: x11)? (?:licen[sc]e|lizenz)
mit-0 | mit | mit no attribution|mit 0 licen[sc]e
bsd-{v}-clause | bsd | bsd {v} clause(?: licen[sc]e)?|{v} clause bsd(?: licen[sc]e)? | 0 1 2 3 4
bsd | bsd | (?:new |simplified |modified |revised |original )?bsd (?:style )?licen[sc]e
isc | isc | isc licen[sc]e
zlib | zlib | zlib(?: libpng)? licen[sc]e
gpl-{v} | general public | (?:gnu )?general public licen[sc]e (?:as published by the free software foundation )?(?:either )?(?:version |v){v} | 1.0 2.0 3.0 1 2 3
gpl-{v} | gpl | (?:gnu )?gpl ?(?:version |v)?{v} | 1.0 2.0 3.0 1 2 3
gpl | gpl | gnu gpl|gpl licen[sc]ed?
lgpl-{v} | general public | (?:gnu )?(?:lesser|library) general public licen[sc]e (?:either )?(?:version |v){v} | 2.0 2.1 3.0 2 3
lgpl-{v} | lgpl | (?:gnu )?lgpl ?(?:version |v)?{v} | 2.0 2.1 3.0 2 3
lgpl | general public | (?:gnu )?(?:lesser|library) general public licen[sc]e
agpl-{v} | general public | (?:gnu )?affero general public licen[sc]e (?:either )?(?:version |v){v} | 1.0 3.0 1 3
agpl-{v} | agpl | (?:gnu )?agpl ?(?:version |v)?{v} | 1.0 3.0 1 3
agpl | general public | (?:gnu )?affero general public licen[sc]e
gfdl-{v} | free documentation | gnu free documentation licen[sc]e (?:version |v){v} | 1.1 1.2 1.3
gfdl | free documentation | gnu free documentation licen[sc]e
mpl-{v} | mozilla | mozilla public licen[sc]e (?:version |v)?{v} | 1.0 1.1 2.0
mpl | mozilla | mozilla public licen[sc]e
epl-{v} | eclipse | eclipse public licen[sc]e (?:version |v)?{v} | 1.0 2.0
epl | eclipse | eclipse public licen[sc]e
cddl-{v} | common development | common development and distribution licen[sc]e (?:version |v)?{v} | 1.0 1.1
cddl | common development | common development and distribution licen[sc]e
eupl-{v} | european union | european union public licen[sc]e (?:version |v)?{v} | 1.1 1.2
eupl | european union | european union public licen[sc]e
artistic-{v} | artistic | artistic licen[sc]e (?:version |v)?{v} | 1.0 2.0
artistic | artistic | artistic licen[sc]e
bsl-1.0 | boost | boost software licen[sc]e
unlicense | unlicense | unlicen[sc]e
wtfpl | what the | do what the \w+ you want to public licen[sc]e
ofl-1.1 | open font | (?:sil )?open font licen[sc]e
openssl | openssl | openssl licen[sc]e
php-{v} | php | php licen[sc]e (?:version |v)?{v} | 3.0 3.01
python-2.0 | python | python software foundation licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
odbl-1.0 | open database | open database licen[sc]e|open data commons open database licen[sc]e
pddl-1.0 | public domain | public domain dedication and licen[sc]e
ogl-{v} | open government | open government licen[sc]e (?:version |v)?{v} | 1.0 2.0 3.0
ogl | open government | open government licen[sc]e
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | creative commons | creative commons zero
cc-by-{v} | cc by | cc by {v} | 1.0 2.0 2.5 3.0 4.0
cc-by-sa-{v} | cc by | cc by sa {v} | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-{v} | cc by | cc by nc {v} | 1.0 2.0 2.5 3.0 4.0
cc-by-nd-{v} | cc by | cc by nd {v} | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-sa-{v} | cc by | cc by nc sa {v} | 1.0 2.0 2.5 3.0 4.0
cc-by-nc-nd-{v} | cc by | cc by nc nd {v} | 1.0 2.0 2.5 3.0 4.0
cc-by-sa | cc by | cc by sa
cc-by-nc | cc by | cc by nc
cc-by-nd | cc by | cc by nd
cc-by-nc-sa | cc by | cc by nc sa
cc-by-nc-nd | cc by | cc by nc nd
cc-by-{v} | creative commons | creative commons attribution (?:\w+ ){0,2}?{v} | 2.0 2.5 3.0 4.0
cc-by-sa-{v} | creative commons | creative commons attribution share ?alike (?:\w+ ){0,2}?{v} | 2.0 2.5 3.0 4.0
cc-by-nc-{v} | creative commons | creative commons attribution non ?commercial (?:\w+ ){0,2}?{v} | 2.0 2.5 3.0 4.0
cc-by-nd-{v} | creative commons | creative commons attribution no ?deriv(?:ative)?s (?:\w+ ){0,2}?{v} | 2.0 2.5 3.0 4.0
cc | creative commons | creative commons
"""

#: label | keyword | wording of a licence's own text or of a notice, which needs no name.
WORDINGS = r"""
mit | permission is | permission is hereby granted free of charge to any person obtaining a copy
isc | permission to | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd | redistribution | redistribution and use in source and binary forms with or without modification
gpl | free software | this program is free software you can redistribute it and or modify it
lgpl | free software | this library is free software you can redistribute it and or modify it
zlib | as is | this software is provided as is without any express or implied warranty
public-domain | public domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain | public domain | this work is (?:in )?the public domain
copyright | copyright | copyright (?:c )?(?:19|20)\d\d
copyright | copyright | (?:19|20)\d\d copyright
reserved | rechte | alle rechte vorbehalten
reserved | droits | tous droits r[eé]serv[eé]s
reserved | derechos | todos los derechos reservados
proprietary | proprietary | proprietary and confidential
proprietary | permission | (?:may )?not be (?:reproduced|copied|distributed) without (?:\w+ ){0,3}permission
"""

#: Ways to state a licence by name: priority, and the words before the name.
FRAMES = {
    3: r"(?:licen[sc]ed|released|distributed|available|published|provided|issued|covered) "
       r"(?:\w+ )?(?:under|by) (?:the )?(?:(?:terms|conditions) of )?(?:the )?",
    4: r"spdx licen[sc]e identifier ",
    1: "",
}
WORDING_PRIORITY = 2
#: Score of a document by the highest priority found; the phrases alone give the first.
CONFIDENCE = {1: 0.5, 2: 0.7, 3: 0.9, 4: 1.0}

#: Words on either side of an anchor that belong to its passage.
BEFORE, AFTER = 12, 24


def rules() -> list[tuple[str, str, str, int]]:
    """All signature rules as (keyword, pattern, label, priority)."""
    found = []
    for line in NAMES.strip().splitlines():
        label, keyword, name, *versions = (part.strip() for part in line.split(" | "))
        for version in versions[0].split() if versions else [""]:
            named = name.replace("{v}", version.replace(".", " "))
            for priority, before in FRAMES.items():
                found.append((keyword, f" {before}(?:{named})(?= )", label.replace("{v}", version),
                              priority))
    for line in WORDINGS.strip().splitlines():
        label, keyword, wording = (part.strip() for part in line.split(" | "))
        found.append((keyword, f" (?:{wording})(?= )", label, WORDING_PRIORITY))
    return found


def anchors() -> list[str]:
    """How the words begin of which every statement holds one. "mit" is also a common word; its
    statements hold another anchor or go on as given here."""
    keywords = {keyword for keyword, *_ in rules()} - {"mit"}
    return sorted(keywords | set(PHRASES) | {"licen", "lizenz", "mit no attribution"})


def words_of(text: Column) -> Column:
    """Lower-case words with single blanks between and around them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(text), f"{BETWEEN}+", " ")),
                    F.lit(" "))


def passages(words: Column) -> Column:
    """The different stretches of ``words`` around anchors, with blanks around them."""
    mark = "\x01"

    def around(marked: Column) -> Column:
        at = F.filter(F.transform(marked, lambda w, i: F.when(F.startswith(w, F.lit(mark)), i)),
                      lambda i: i.isNotNull())
        return bound(at, lambda at: F.transform(
            F.arrays_zip(
                F.filter(at, lambda i, n: (n == 0) | (i - F.get(at, n - 1) > BEFORE + AFTER)).alias("first"),
                F.filter(at, lambda i, n: (n == F.size(at) - 1) | (F.get(at, n + 1) - i > BEFORE + AFTER))
                .alias("last")),
            lambda p: stretch(marked, F.greatest(p["first"] - BEFORE, F.lit(0)), p["last"] + AFTER)))

    def stretch(marked: Column, first: Column, last: Column) -> Column:
        text = F.array_join(F.slice(marked, first + 1, last - first + 1), " ")
        return F.concat(F.lit(" "), F.replace(text, F.lit(mark), F.lit("")), F.lit(" "))

    marked = F.regexp_replace(words, f" (?={'|'.join(anchors())})", f" {mark}")
    return F.array_distinct(bound(F.split(F.trim(marked), " "), around))


def detections(words: Column) -> Column:
    """The rules that hold in ``words`` after suppression, as an array of (label, priority,
    statement). Equal passages of a document are examined once."""
    table = F.array(*[F.struct(F.lit(k).alias("keyword"), F.lit(p).alias("pattern"),
                               F.lit(label).alias("label"), F.lit(n).alias("priority"))
                      for k, p, label, n in rules()])

    def places(text: Column) -> Column:
        holding = F.filter(table, lambda r: F.contains(text, r["keyword"]) & F.regexp_like(text, r["pattern"]))
        return F.flatten(F.transform(holding, lambda r: F.transform(
            located(text, r["pattern"], "licence"), lambda s: F.struct(
                s["begin"].alias("begin"), s["value"].alias("statement"),
                r["label"].alias("label"), r["priority"].alias("priority")))))

    def unsuppressed(found: Column) -> Column:
        def end(p: Column) -> Column:
            return p["begin"] + F.length(p["statement"])

        def covers(q: Column, p: Column) -> Column:
            larger = F.length(q["statement"]) > F.length(p["statement"])
            return ((q["begin"] <= p["begin"]) & (end(q) >= end(p)) & (q["priority"] >= p["priority"])
                    & (larger | (q["priority"] > p["priority"])))

        return F.filter(found, lambda p: ~F.exists(found, lambda q: covers(q, p)))

    each = F.transform(F.transform(passages(words), places), lambda found: bound(found, unsuppressed))
    return F.array_distinct(F.transform(F.flatten(each), lambda p: F.struct(
        p["label"].alias("label"), p["priority"].alias("priority"),
        F.trim(p["statement"]).alias("statement"))))


def blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def find_licenses(docs: DataFrame, *, column: str = "licenses") -> DataFrame:
    """``docs`` with a struct column that replaces one of the same name:

    - n_words: words of the whole text;
    - n_phrases, first_word, last_word: places of ``PHRASES`` and the first and last word (from 0)
      at which one begins, null without any;
    - phrase_labels: the labels of these phrases;
    - detections: (label, priority, statement) by the signature rules.

    Null and empty texts have no words and no statements; repeated rows stay repeated.
    """
    rows = docs.drop(column).select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    # Only texts with an anchor can hold a phrase or match a rule.
    spelled = "|".join(anchors()).replace(" ", f"{BETWEEN}+")
    possible = ascii_lower(F.col("text")).rlike(f"(?:^|{BETWEEN})(?:{spelled})")
    counted = rows.select("row", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
                          F.when(possible, words_of(F.col("text"))).alias("words"))

    def phrase(words: str, label: str) -> Column:
        parts, size = F.split("words", f" {words}(?= )", -1), len(words.split())
        return F.struct(
            F.lit(label).alias("label"), (F.size(parts) - 1).cast("long").alias("n"),
            blanks(F.element_at(parts, 1)).cast("long").alias("first"),
            (F.col("n_words") - size + 1 - blanks(F.element_at(parts, -1))).alias("last"))

    places = F.filter(F.array(*[phrase(w, label) for w, label in PHRASES.items()]), lambda p: p["n"] > 0)
    found = counted.select(
        "row", "n_words", F.when(F.col("words").isNotNull(), places).alias("places"),
        F.when(F.col("words").isNotNull(), detections(F.col("words"))).alias("detections"))
    nothing = F.lit(0).cast("long")
    return found.select("row.*", F.struct(
        "n_words",
        F.coalesce(F.aggregate("places", nothing, lambda n, p: n + p["n"]), nothing).alias("n_phrases"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.coalesce(F.transform("places", lambda p: p["label"]), F.array().cast("array<string>"))
        .alias("phrase_labels"),
        F.coalesce("detections", F.expr(
            "cast(array() as array<struct<label:string,priority:int,statement:string>>)"))
        .alias("detections")).alias(column))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the licences it states and how explicit the clearest statement is."""
    found = find_licenses(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "licenses.*")
    confidence = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
    best = F.array_max(F.transform("detections", lambda d: d["priority"]))
    method = F.transform("detections", lambda d: d["label"])
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join(F.array_sort("phrase_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", method)), ",").alias("labels"),
        F.coalesce(confidence[best], F.when(F.col("n_phrases") > 0, CONFIDENCE[1]), F.lit(0.0))
        .alias("score"))
