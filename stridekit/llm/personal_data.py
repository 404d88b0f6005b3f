"""Personal data in documents, and the terms that give it away.

E-mail and IP addresses, payment cards and phone numbers are recognised by their form. Hiding
them is not always enough: a name or nickname that only ever occurs with one address still
reveals it. How much a term tells about such an entity is estimated from all documents as their
pointwise mutual information, relative to the information of the entity itself: 1 if the term
occurs with nobody else, 0 if it is independent. Terms above a threshold are hidden as well.

One text alone says nothing about its words: any rare word in it occurs with the entity only. So a
term needs two texts that are no copies of each other, or an address that spells it, as
``jzorgle@...`` spells Zorgle; the address then counts as a text of its own.

Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.common import bound, joinable, read, staged

#: Kinds in the order in which spans are listed: what a text must hold, and the pattern. A match
#: begins where its run of characters begins or the previous match ended; saying so keeps the
#: search linear in long runs.
KINDS = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][\x20-]?[0-9]", r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TERM = "term"
IP_PART = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"

WORD = r"(?<!\p{L})\p{L}{3,40}(?!\p{L})"
#: The share of an entity's information that a term must tell.
DISCLOSURE = 0.9
BROADCAST_TERMS = 500_000


def running(values: Column, combine: Callable[[Column, Column], Column], zero: Column) -> Column:
    """For each value, the combination of all before it. Works block by block, so that arrays of
    any length are not copied for every element."""
    empty = F.array_remove(F.array(zero), zero)

    def scan(items: Column, start: Column) -> Column:
        return F.aggregate(
            items, F.struct(start.alias("now"), empty.alias("before")),
            lambda s, x: F.struct(combine(s["now"], x).alias("now"),
                                  F.concat(s["before"], F.array(s["now"])).alias("before")),
            lambda s: s["before"])

    def split(values: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / width).cast("int")),
                           lambda b: F.slice(values, b * width + 1, width))

    def joined(blocks: Column) -> Column:
        starts = scan(F.transform(blocks, lambda b: F.aggregate(b, zero, combine)), zero)
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("block"), starts.alias("start")),
                                     lambda p: scan(p["block"], p["start"])))

    return bound(values, lambda v: F.when(F.size(v) > 0, bound(split(v), joined)).otherwise(empty))


def located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches as an array of (kind, begin, end, value), in code points, end exclusive."""
    def placed(pairs: Column) -> Column:
        before = running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"])),
                         lambda a, b: a + b, F.lit(0))
        return F.transform(F.arrays_zip(pairs.alias("pair"), before.alias("before")), lambda p: F.struct(
            F.lit(kind).alias("kind"), (p["before"] + F.length(p["pair"]["gap"])).alias("begin"),
            (p["before"] + F.length(p["pair"]["gap"]) + F.length(p["pair"]["value"])).alias("end"),
            p["pair"]["value"].alias("value")))

    # The last part of the text follows no match.
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))
    return bound(F.filter(pairs, lambda p: p["value"].isNotNull()), placed)


def luhn(digits: Column) -> Column:
    """Whether the check digit fits."""
    size = F.length(digits)

    def share(place: Column) -> Column:
        digit = F.substring(digits, size - place, F.lit(1)).cast("int")
        return F.when(place % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda s, n: s + share(n)) % 10 == 0


def genuine(kind: str, value: Column) -> Column:
    """What a match must fulfil beyond its form."""
    digits = F.translate(value, "+ ().-", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(IP_PART))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """The personal data recognised by form, by kind and then by place."""
    none = F.expr("cast(array() as array<struct<kind:string,begin:int,end:int,value:string>>)")

    def of_kind(kind: str, needs: str, pattern: str) -> Column:
        found = F.filter(located(text, F.lit(pattern), kind), lambda s: genuine(kind, s["value"]))
        return F.when(text.rlike(needs), found).otherwise(none)

    return F.concat(*[of_kind(kind, *how) for kind, how in KINDS.items()])


def sketch(text: Column) -> Column:
    """Three hashes of runs of five words, nearly always equal in near copies and different in others.
    Addresses aside, since texts that share one need not be copies."""
    def least(hashes: Column, mask: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: h.bitwiseXOR(F.lit(mask).cast("long"))))

    words = F.split(F.lower(F.regexp_replace(text, KINDS["email"][1], " ")), r"[^\p{L}]+")
    runs = bound(words, lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 4, F.lit(1))),
                                              lambda i: F.xxhash64(F.slice(w, i, 5))))
    return bound(runs, lambda hashes: F.struct(least(hashes, 0).alias("first"), least(hashes, 1 << 61).alias(
        "second"), least(hashes, 1 << 62).alias("third")))


def copies_only() -> Column:
    """Aggregate: whether the texts of a group are copies of one another, by their ``sketch``."""
    return ((F.min("sketch.first") == F.max("sketch.first")) | (F.min("sketch.second") == F.max("sketch.second"))
            | (F.min("sketch.third") == F.max("sketch.third")))


def surroundings(text: Column, spans: Column) -> Column:
    """For each entity the text around it, up to the next entity on either side."""
    def around(ordered: Column) -> Column:
        def between(begin: Column, end: Column) -> Column:
            return F.substring(text, begin + 1, F.greatest(end - begin, F.lit(0)))

        return F.transform(ordered, lambda s, i: F.struct(s["value"].alias("value"), F.concat_ws(
            " ", between(F.when(i > 0, F.get(ordered, i - 1)["end"]).otherwise(0), s["begin"]),
            between(s["end"], F.coalesce(F.get(ordered, i + 1)["begin"], F.length(text)))).alias("around")))

    return bound(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["begin"].alias("begin"), s["end"].alias("end"), s["value"].alias("value")))), around)


def spells(value: Column, term: Column) -> Column:
    """Whether a name in an e-mail address begins or ends with ``term``."""
    names = F.split(F.lower(F.substring_index(value, "@", 1)), r"[^\p{L}]+")
    return value.contains("@") & F.exists(names, lambda n: n.startswith(term) | n.endswith(term))


def documents_by_term(texts: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """(term, documents): how many of ``texts`` (text) hold each word, or each of ``terms`` (term)."""
    words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"))
    chosen = words if terms is None else words.join(joinable(terms, BROADCAST_TERMS), "term")
    return chosen.groupBy("term").agg(F.count("*").alias("documents"))


def revealing_terms(texts: DataFrame, found: DataFrame, disclosure: float) -> DataFrame:
    """(value, term) for each term that reveals an entity, from all ``texts`` (text) and the rows
    among them that hold entities, ``found`` (row_id, text, spans, sketch).

    Each word of a text counts for the nearest entity on either side. Estimates allow for small
    numbers: every term is taken to have one more text, without the entity. Unless the address spells
    the term, copies of a text count once for it and each against it, so that a much copied text isn't
    torn apart.
    """
    total = F.lit(float(max(texts.count(), 2)))
    holders = found.select("sketch", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"])))
                           .alias("value")).groupBy("value").agg(
        F.greatest(F.ln(total / F.count("*")), F.lit(1e-9)).alias("information"),
        (~copies_only()).alias("repeated"))
    around = (found.select("row_id", "sketch", F.explode(surroundings(F.col("text"), F.col("spans"))).alias("s"))
              .select("row_id", "sketch", "s.*").join(holders, "value"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("around"), F.lit(WORD), F.lit(0)))
    together = (around.select("row_id", "value", "information", "sketch", F.explode(F.filter(
        words, lambda w: F.col("repeated") | spells(F.col("value"), w))).alias("term"))
        .groupBy("row_id", "value", "information", "term").agg(F.first("sketch").alias("sketch"))
        .groupBy("value", "information", "term").agg(
            F.count("*").alias("rows"), F.count_distinct("sketch.first").alias("originals"),
            copies_only().alias("copies"))
        .withColumn("spelled", spells(F.col("value"), F.col("term")).cast("int"))
        .where(~F.col("copies") | (F.col("spelled") == 1))
        .withColumn("together", F.when(F.col("spelled") == 1, F.col("rows")).otherwise(F.col("originals")))
        .select("value", "information", "term", "spelled", "together"))

    def telling(pairs: DataFrame, used: DataFrame) -> DataFrame:
        """The pairs whose term tells enough about the entity if it has as many documents as in ``used``."""
        odds = (F.col("documents") + F.col("spelled") + 1) / (F.col("together") + F.col("spelled"))
        return pairs.join(used, "term").where(
            1 - F.ln(F.greatest(odds, F.lit(1.0))) / F.col("information") >= disclosure).drop("documents")

    # The few texts with entities settle most words before all texts are searched for the rest.
    rare = staged(telling(together, documents_by_term(found)))
    terms = staged(rare.select("term").distinct())
    return telling(rare, documents_by_term(texts, terms)).select("value", "term")


def find_personal_data(docs: DataFrame, *, disclosure: float = DISCLOSURE,
                       column: str = "personal_data") -> DataFrame:
    """``docs`` with an array of (kind, begin, end, value) that replaces a column of that name:
    the kinds in the order of ``KINDS``, then revealing terms, each by place.

    A term is marked wherever it stands in a document that holds the entity it reveals, except within
    e-mail addresses. Null and empty texts hold nothing. Equal texts get equal spans. With a
    ``disclosure`` above 1 no term is marked.
    """
    rows = staged(docs.drop(column).select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
        .select("row", "text", entities(F.col("text")).alias("spans")).where(F.size("spans") > 0)
        .select(F.monotonically_increasing_id().alias("row_id"), "row", "spans", sketch(F.col("text")).alias("sketch")))
    text = F.coalesce("row.text", F.lit(""))
    found = rows.select("row_id", text.alias("text"), "spans", "sketch")
    terms = revealing_terms(docs.select(F.coalesce("text", F.lit("")).alias("text")), found, disclosure)
    keyed = rows.withColumn("text_key", F.sha2(text, 256))
    by_text = (keyed.select("text_key", F.explode(F.array_distinct(
        F.transform("spans", lambda s: s["value"]))).alias("value")).distinct()
        .join(terms, "value").groupBy("text_key").agg(F.collect_set("term").alias("terms")))
    # Terms are letters only, so they need no escaping. Addresses are matched first, to be left out.
    pattern = F.concat(F.lit(rf"(?iu){KINDS['email'][1]}|(?<!\p{{L}})(?:"), F.array_join(F.array_sort("terms"), "|"),
                       F.lit(r")(?!\p{L})"))
    marked = keyed.join(by_text, "text_key", "left").select("row.*", F.when(
        F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", F.filter(
            located(text, pattern, TERM), lambda s: ~s["value"].contains("@")))).alias(column))
    clean = docs.drop(column).select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    nothing = F.expr("cast(array() as array<struct<kind:string,begin:int,end:int,value:string>>)")
    return (clean.where(F.size(entities(F.col("text"))) == 0).select("row.*", nothing.alias(column))
            .unionAll(marked))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, overlapping ones together."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["begin"].alias("begin"), s["end"].alias("end"), s["kind"].alias("kind"))))
    before = running(F.transform(ordered, lambda s: s["end"]), lambda a, b: F.greatest(a, b), F.lit(0))
    parts = F.transform(F.arrays_zip(ordered.alias("span"), before.alias("before")), lambda p: F.when(
        p["span"]["begin"] < p["before"], F.lit("")).otherwise(F.concat(
            F.substring(text, p["before"] + 1, p["span"]["begin"] - p["before"]),
            F.lit("["), p["span"]["kind"], F.lit("]"))))
    last = F.coalesce(F.array_max(F.transform(ordered, lambda s: s["end"])), F.lit(0))
    return F.concat(F.array_join(parts, ""), F.substring(text, last + 1, F.length(text)))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much personal data it holds and where, with a digest to compare runs."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")

    by_form = F.filter("personal_data", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(by_form), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))
