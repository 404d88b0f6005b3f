"""From raw documents to a tokenised training corpus.

The stages run one after the other, each on all that the one before has kept:

1. toxicity: documents that score as toxic go;
2. line_dedup: lines that recur across documents stay only in the first;
3. near_duplicates: one document of each group of near copies stays;
4. source_mix: documents are repeated or left out so that no source dominates;
5. tokens: texts are encoded, and decoded again to prove that nothing was lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm import bpe
from stridekit.llm.common import read
from stridekit.llm.line_templates import drop_recurring_lines
from stridekit.llm.mixing import mix_sources
from stridekit.llm.near_duplicates import drop_near_duplicates
from stridekit.llm.toxicity import drop_toxic
from stridekit.sources.files import stage


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Also brings ``n_chars`` up to date."""
    shorter = drop_recurring_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``token_ids``, ``n_tokens``, and whether the ids decode to the text."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode_documents(docs, ranks)
    decoded = bpe.decode_ids(spark, "token_ids", ranks)
    same = decoded == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "round_trip": same})


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_recurring_lines),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. Each result is written to the shared
    checkpoint folder, so a lost executor costs no more than part of one stage."""
    docs = read(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, sf_dir), name)
    return docs
