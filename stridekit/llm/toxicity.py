"""Toxic documents, found with a weighted lexicon.

A lexicon entry is the beginning of a word, so it also covers inflected and compound forms.
Entries and weights are learned from labelled documents on top of a short hand-written list.
Texts are folded before they are matched: letters of other scripts that look like Latin ones,
digits and signs that stand in for letters, and characters that are not visible. One
Aho-Corasick pass finds the longest entry at each word; phrases that contain an entry but
are harmless are entries of weight 0, matched as whole words, and so shadow the shorter one. The weights found are
summed and normalised by the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.common import read

#: Insults in four languages, as beginnings of words.
INSULTS = (
    "idiot moron stupid loser pathetic worthless trash scum disgusting clown imbecile dumbass "
    "asshole bastard bitch vermin filthy subhuman degenerate retard arschloch dummkopf wichser "
    "abschaum hurensohn connard salaud abruti crétin enculé gilipollas imbécil cabrón pendejo "
    "estúpid").split()
INSULT_WEIGHT = 5.0
#: Phrases with one of these words that insult nobody.
HARMLESS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "clownfish",
            "sore loser rule", "stupidity of crowds", "flame retardant", "fire retardant",
            "expansion retardation", "degenerate case", "degenerate matter", "class clown")

#: Letters and signs that look like a Latin letter.
LOOKALIKES = str.maketrans(
    {"а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
     "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i",
     "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
     "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
    | {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
    | dict.fromkeys("­​‌‍⁠﻿", ""))
NOT_LETTERS = re.compile(r"[\W_]+")

SHORTEST, LONGEST = 3, 12
LEAST_DOCUMENTS, LEAST_WEIGHT = 3, 1.5
#: The lexicon is learned from at most so many labelled documents.
TRAINING_DOCUMENTS = 20_000
MAX_ENTRIES = 50_000
#: A flush of partial counts keeps a task's memory bounded.
MAX_COUNTED = 1_000_000


@dataclass(frozen=True)
class Lexicon:
    """Weights by beginning of a word, and the density that gives a score of 0.7."""
    entries: tuple[tuple[str, float], ...]
    density: float = 0.2


def fold(text: str) -> str:
    """Lower-case words, each with a blank on either side, look-alikes replaced."""
    return f" {NOT_LETTERS.sub('  ', text.lower().translate(LOOKALIKES)).strip()} "


@lru_cache(maxsize=4)
def automaton(entries: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for begin, weight in entries:
        if " " in begin:  # a phrase, which must be there as a whole
            for end in (" ", "s "):
                found.add_word(f" {begin.replace(' ', '  ')}{end}", weight)
        else:
            found.add_word(f" {begin}", weight)
    found.make_automaton()
    return found


def weight_density(text: str | None, entries: tuple[tuple[str, float], ...]) -> float:
    """Sum of the weights found, over the number of words to the power 3/4: one insult in a
    short remark weighs more than in a long article, but many in an article weigh more still."""
    folded = fold(text or "")
    total = sum(weight for _, weight in automaton(entries).iter_long(folded))
    return total / (folded.count(" ") // 2 + 20) ** 0.75


def density_column(entries: tuple[tuple[str, float], ...]):
    @F.arrow_udf("double")
    def density(texts: pa.Array) -> pa.Array:
        return pa.array([weight_density(t, entries) for t in texts.to_pylist()], pa.float64())

    return density


def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows (text, toxic), how many toxic and clean texts have a word that begins so."""
    counts = Counter()

    def flush() -> pd.DataFrame:
        out = pd.DataFrame([(b, t, n) for (b, t), n in counts.items()],
                           columns=["beginning", "toxic", "documents"])
        counts.clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(fold(text).split())
            counts.update((b, toxic) for b in {
                w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
            if len(counts) > MAX_COUNTED:
                yield flush()
    yield flush()


def best_density(densities: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the best F1 on the labelled documents."""
    order = np.argsort(-densities, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    f1[densities[order] <= 0] = 0
    best = int(np.argmax(f1))
    below = densities[order][best + 1] if best + 1 < len(order) else 0.0
    return float(densities[order][best] + max(below, 0.0)) / 2


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from the labelled documents (doc_id, toxic 0 or 1), of which the first
    ``TRAINING_DOCUMENTS`` in hash order are used. Labels that are null teach nothing, equal
    texts count once; without toxic labels the hand-written list remains."""
    chosen = (labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_DOCUMENTS))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .where("text is not null").select("text", "toxic").distinct())
    total = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    known = dict.fromkeys(INSULTS, INSULT_WEIGHT)
    if toxic:
        sums = (sample.mapInPandas(beginnings, "beginning string, toxic int, documents long")
                .groupBy("beginning").agg(
                    F.sum(F.expr("if(toxic = 1, documents, 0)")).alias("t"),
                    F.sum(F.expr("if(toxic = 0, documents, 0)")).alias("n"))
                .where(F.col("t") >= LEAST_DOCUMENTS)
                .withColumn("weight", F.ln(F.col("t") / (toxic + 1))
                            - F.ln((F.col("n") + 1) / (clean + 1)))
                .where(F.col("weight") >= LEAST_WEIGHT)
                .orderBy(F.desc(F.col("weight") * F.sqrt("t")), "beginning").limit(MAX_ENTRIES))
        known |= {r.beginning: r.weight for r in sums.select("beginning", "weight").collect()}
    known |= dict.fromkeys(HARMLESS, 0.0)
    entries = tuple(sorted((fold(k).strip(), w) for k, w in known.items()))
    if not toxic:
        return Lexicon(entries)
    seen = sample.select("toxic", density_column(entries)("text").alias("density")).toPandas()
    return Lexicon(entries, best_density(seen["density"].to_numpy(), seen["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, *, score_column: str = "toxicity"
                   ) -> DataFrame:
    """``docs`` with a score from 0 (nothing found) to 1 for each whole text, which replaces a
    column of that name. Null and empty texts score 0; equal texts score alike."""
    density = density_column(lexicon.entries)(F.col("text"))
    scored = docs.drop(score_column).select(F.struct("*").alias("row"), density.alias("density"))
    # The density at the threshold gives 0.7.
    middle = lexicon.density * 3 / 7 if lexicon.density > 0 else math.inf
    return scored.select("row.*", (F.col("density") / (F.col("density") + F.lit(middle)))
                         .alias(score_column))


def for_learning(doc_id: str = "doc_id"):
    """Two thirds of the documents; the rest are held out to measure the scores."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    lexicon = learn_lexicon(docs, labels.where(for_learning()))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return (score_toxicity(rows, lexicon, score_column="toxicity")
            .where(F.col("toxicity") < threshold).select("row.*"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it was held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs, read(spark, folder, "labels").where(for_learning()))
    return score_toxicity(docs, lexicon).select(
        "doc_id", (~for_learning()).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
