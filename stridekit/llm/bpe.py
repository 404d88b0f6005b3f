"""Byte-level BPE encoding and decoding of documents.

A text is first split into pre-tokens by a pattern, and the merges run inside each pre-token.
That makes a long text divisible: two scans that start at different places cut it at the same
places as soon as they share one boundary. Long texts are therefore scanned in overlapping
chunks side by side, stitched where the scans of neighbours agree, and encoded piece by
piece; the pieces' ids together are those of the whole text.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.common import read

#: The split pattern that belongs to the rank files.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS, OVERLAP_CHARS = 65_536, 2_048


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; one per worker process."""
    merges = {base64.b64decode(token): int(rank)
              for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges,
                             special_tokens={})


def resynchronised(window: str, start: int, pattern: str) -> int | None:
    """The first place from ``start`` on where a scan of ``window`` from its beginning and one
    from ``start`` both begin a pre-token, or None if they never meet.

    A place after white space is not taken, as the pattern looks ahead there. Nor are the last
    two boundaries, which depend on where the window ends.
    """
    def boundaries(at: int) -> list[int]:
        return [m.start() for m in regex.finditer(pattern, window, pos=at)][:-2]

    fresh = set(boundaries(start))
    return next((b for b in boundaries(0)
                 if b >= start and b in fresh and b and not window[b - 1].isspace()), None)


def encode_texts(spark: SparkSession, ranks: bytes, pattern: str):
    """A function from a text column to its token ids; null gives no ids."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encode_one = encoding(shared.value, pattern).encode_ordinary
        ids = [np.array(encode_one(text.as_py() or ""), np.int32) for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

    return encode


def decode_ids(spark: SparkSession, ids: Column | str, ranks: bytes, pattern: str = SPLIT
               ) -> Column:
    """The bytes that token ids stand for: those of each token, one after the other."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        to_bytes = encoding(shared.value, pattern).decode_bytes
        return pa.array([to_bytes(one.values.to_numpy().tolist()) if one.is_valid else b""
                         for one in ids], pa.binary())

    return decode(ids)


def long_text_ids(texts: DataFrame, encode, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Token ids of each row (text_key, text) whose text is longer than ``chunk``."""
    @F.arrow_udf("int")
    def meeting_place(windows: pa.Array) -> pa.Array:
        return pa.array([resynchronised(w, chunk, pattern) for w in windows.to_pylist()],
                        pa.int32())

    windows = texts.select(
        "text_key", F.explode(F.expr(f"sequence(0, (length(text) - 1) div {chunk} - 1)"))
        .alias("n"), "text").select(
        "text_key", "n", F.substring("text", F.col("n") * chunk + 1, F.lit(chunk + overlap))
        .alias("window"))
    joints = windows.repartition("text_key", "n").select(
        "text_key", (F.col("n") * chunk + meeting_place("window")).alias("cut"), "n")
    # Where neighbours never meet (a run without boundaries), the text stays in one piece.
    cuts = joints.groupBy("text_key").agg(
        F.when(F.count("cut") == F.count("n"), F.array_sort(F.collect_list("cut")))
        .otherwise(F.array().cast("array<bigint>")).alias("cuts"))
    pieces = (texts.join(cuts, "text_key")
              .withColumn("ends", F.concat("cuts", F.array(F.length("text").cast("bigint"))))
              .select("text_key", "text", "cuts", F.posexplode("ends").alias("n", "end"))
              .withColumn("begin", F.when(F.col("n") == 0, F.lit(0))
                          .otherwise(F.expr("try_element_at(cuts, n)")))
              .select("text_key", "n", F.expr("substring(text, begin + 1, end - begin)")
                      .alias("piece")))
    return (pieces.repartition("text_key", "n").select("text_key", "n", encode("piece").alias("ids"))
            .groupBy("text_key").agg(F.flatten(F.transform(
                F.array_sort(F.collect_list(F.struct("n", "ids"))), lambda p: p["ids"]))
                .alias("ids")))


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str = SPLIT, *,
                     chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
                     ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_column`` (which replaces a column
    of that name). Special tokens' strings are ordinary text. A null or empty text gives an
    empty list, repeated rows stay repeated, and an empty table gives an empty one.

    Texts of up to ``chunk`` characters are encoded where they are read. Each different longer
    one is scanned and encoded in parallel pieces, then joined to its documents.
    """
    encode = encode_texts(docs.sparkSession, ranks, pattern)
    rows = docs.drop(ids_column).select(F.struct("*").alias("row"), "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    short = rows.where(~long).select("row.*", encode("text").alias(ids_column))
    keyed = rows.where(long).withColumn("text_key", F.sha2("text", 256))
    ids = long_text_ids(keyed.select("text_key", "text").dropDuplicates(["text_key"]),
                        encode, pattern, chunk, overlap)
    return short.unionAll(keyed.join(ids, "text_key").select("row.*", F.col("ids").alias(ids_column)))


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file, by default the multilingual one in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document the number of its tokens, and digests of the ids and of the text that they
    decode to, which show whether two tokenizer set-ups agree."""
    encoded = encode_documents(docs.select("doc_id", "text"), ranks).select("doc_id", "token_ids")
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_ids(docs.sparkSession, "token_ids", ranks), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return round_trip(read(spark, folder, "documents"), read_ranks())
