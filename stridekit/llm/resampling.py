"""Resampling documents towards a target distribution.

Every run of words is a feature, and features share a fixed number of buckets by their CRC. A
bucket gains where the target texts use it more often than the documents do, and a document's
weight is the sum of the gains of its features. Drawing the highest weights after adding Gumbel
noise is a weighted draw without replacement.

Texts are scanned by an Aho-Corasick automaton over their different words, each bounded by a
delimiter, which gives every place where a word stands the word's CRC and length. The CRC of a run
of words is composed from those of its neighbours, so no run is ever built as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from stridekit.llm.common import UPPER, read
from stridekit.llm.shingles import slices
from stridekit.sources.files import stage

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a blank.
DELIMITED = bytes(b + 32 if b < 128 and chr(b) in UPPER else b if b > 127 or chr(b).isalnum() else 32
                  for b in range(256))


def carry_tables() -> np.ndarray:
    """For each k, what carrying a CRC over 2^k zero bytes makes of each of its four bytes."""
    byte = np.arange(256, dtype=np.uint32)
    step = byte
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0))
    tables = [np.stack([step, *(byte << np.uint32(8 * n) for n in range(3))])]
    for _ in range(31):
        tables.append(carried(tables[-1], tables[-1]))
    return np.stack(tables)


def carried(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][crc >> 8 & 255]
            ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24])


CARRY = carry_tables()


def composed(left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRCs of texts made of two parts, from those of the parts and the right ones' bytes."""
    for k in range(int(size.max(initial=0)).bit_length()):
        left = np.where(size >> k & 1, carried(CARRY[k], left), left)
    return left ^ right


def scanned_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC and length of every word, one text after the other, and the position where each text's
    words begin and the last one's end."""
    parts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = b" ".join([b"", *parts, b""]).translate(DELIMITED)
    inside = np.frombuffer(data, np.uint8) != 32
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    first = np.searchsorted(begins, np.cumsum([1, *(len(part) + 1 for part in parts)]))
    words = list(set(data.split()))
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64), first
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    # One character for each byte; a blank ends one word and begins the next.
    for n, word in enumerate(b" ".join(words).decode("latin-1").split(" ")):
        automaton.add_word(f" {word} ", n)
    automaton.make_automaton()
    found = np.fromiter((n for _, n in automaton.iter(data.decode("latin-1"))), np.int64, len(begins))
    crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    return crc[found], np.fromiter(map(len, words), np.int64, len(words))[found], first


def features(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words up to ``longest``, the buckets of all runs of so many words, and
    the position where each text's runs begin and the last one's end."""
    crc, size, first = scanned_words(texts)
    end = np.repeat(first[1:], np.diff(first))
    blank, run = np.uint32(zlib.crc32(b" ")), crc
    for n in range(1, longest + 1):
        if n > 1:
            after = slice(n - 1, None)
            run = composed(composed(run[:-1], blank, np.ones(len(run[:-1]), np.int64)),
                           crc[after], size[after])
        whole = np.flatnonzero(np.arange(len(run)) + n <= end[:len(run)])
        yield run[whole] % BUCKETS, np.searchsorted(whole, first)


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of all ``texts`` (one column) each bucket has."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                for bucket, _ in features(part, longest):
                    total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    rows = (texts.mapInArrow(counts, "bucket long, n long").groupBy("bucket")
            .agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(BUCKETS, np.int64)
    total[rows["bucket"]] = rows["n"]
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target uses each bucket."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))
                    ).astype(np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends only on ``doc_id`` and ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0 ** 32)
    return F.floor(-1000 * F.log(-F.log(part)))


def importance_scores(docs: DataFrame, target: DataFrame, *, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``docs`` with n_words, n_features, weight and score (weight plus noise).

    ``target`` needs only a text column. Features are runs of one to ``longest`` words. A null or
    empty text has no features and the weight 0; rows with the same doc_id get the same noise.
    Columns of ``docs`` with the names of the new ones are replaced.
    """
    gain = gains(*(bucket_counts(table.select("text"), longest) for table in (docs, target)))

    @F.arrow_udf(StructType().add("n_words", LongType()).add("n_features", LongType())
                 .add("weight", LongType()))
    def weighed(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            columns = np.zeros((3, len(part)), np.int64)
            for n, (bucket, first) in enumerate(features(part, longest)):
                total = np.concatenate([[0], np.cumsum(gain[bucket])])
                columns[0] += np.diff(first) if n == 0 else 0
                columns[1] += np.diff(first)
                columns[2] += np.diff(total[first])
            parts.append(columns)
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in np.hstack([np.zeros((3, 0), np.int64), *parts])],
            ["n_words", "n_features", "weight"])

    new = ("n_words", "n_features", "weight", "score")
    row = docs.select(F.struct("*").alias("row"), weighed("text").alias("new"))
    return row.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new],
                      "new.*", (F.col("new.weight") + gumbel_noise(F.col("row.doc_id"), seed)).alias("score"))


def ranked_draw(scored: DataFrame, *, percent: int = 10, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scored`` with the rank (from 1) of each row among those drawn, null for the others.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred (rounded down) with
    the highest scores are drawn, ties in the order of doc_id, null last. The order comes from one
    sort over all machines: a row's rank is its place in its part plus the sizes of the parts before.
    """
    spark, row = scored.sparkSession, F.col("row")
    fit = row["n_words"] >= least_words
    # Sorting reads its input twice, the first time to learn where to cut it.
    rows = stage(spark, scored.select(F.struct("*").alias("row")), "scored")
    ordered = stage(spark, rows.orderBy(fit.desc(), row["score"].desc(), row["doc_id"].asc_nulls_last())
                    .withColumn("place", F.monotonically_increasing_id()), "ranked-draw")
    part = F.shiftright("place", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("size"), F.count_if(fit).alias("fit"))
    # One row for each part of the sort, however many documents there are.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    drawn = sizes.agg(F.floor(F.coalesce(F.sum("fit"), F.lit(0)) * percent / 100)).scalar()
    rank = F.col("before") + F.col("place").bitwiseAND(2 ** 33 - 1) + 1
    return ordered.join(F.broadcast(before), part == F.col("part")).select(
        *[row[c].alias(c) for c in scored.columns if c != "rank"],
        F.when(rank <= drawn, rank).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, *, percent: int = 10, longest: int = 1,
              seed: int = 2024) -> DataFrame:
    """The drawn documents with their own columns, n_words, n_features, weight, score and rank."""
    scored = importance_scores(docs, target, longest=longest, seed=seed)
    return ranked_draw(scored, percent=percent).where("rank is not null")


def documents_by_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document fits the benchmark's distribution, and the tenth that is drawn."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = importance_scores(docs, read(spark, folder, "benchmark"))
    return ranked_draw(scored.drop("text")).select("doc_id", "n_features", "weight", "score", "rank")
