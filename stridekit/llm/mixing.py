"""Mixing sources to target weights by Poisson replication.

A corpus takes its sources in proportions that differ from their sizes. Each document is
repeated a Poisson number of times whose mean is its source's target rate, so a rate of 0.4
keeps two documents in five and a rate of 2.5 gives two or three copies on average, and no
document waits for any other. The copies are then put in a random global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.common import joinable, read, staged, uniform

#: Source rates are broadcast up to so many sources (some 40 MB).
BROADCAST_SOURCES = 100_000


def poisson_cdf(rate: Column) -> Column:
    """P(N <= 0), P(N <= 1), ... for a Poisson number N with mean ``rate``, as an array that
    reaches 1 to double precision. Summed from logarithms, so large rates do not underflow."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.lit(0.0).alias("total"), (-rate).alias("log_p"),
                     F.array().cast("array<double>").alias("cdf"))

    def add(state: Column, n: Column) -> Column:
        total = state["total"] + F.exp(state["log_p"])
        return F.struct(total.alias("total"),
                        (state["log_p"] + F.ln(rate) - F.ln(n + F.lit(1.0))).alias("log_p"),
                        F.concat(state["cdf"], F.array(total)).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(0), last), start, add, lambda state: state["cdf"])


def source_rates(sizes: DataFrame, weights: dict[str, float] | None, evenness: float,
                 epochs: float) -> DataFrame:
    """Mean number of copies per document for each row (source, size) of ``sizes``."""
    if weights is None:
        weight = F.pow("size", F.lit(1.0 - evenness))
    else:
        pairs = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        weight = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs \
            else F.lit(0.0)
    weighted = sizes.where("size > 0").withColumn("weight", weight).where("weight > 0")
    total = sizes.agg(F.sum("size")).first()[0] or 0.0
    shares = weighted.agg(F.sum("weight")).first()[0] or 1.0
    return weighted.select("source", (F.col("weight") * F.lit(epochs * total / shares)
                                      / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, *,
                evenness: float = 0.5, epochs: float = 1.0, seed: int = 17,
                copy_column: str | None = None) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the characters.

    ``weights`` gives the wanted share of each source (they need not sum to 1; sources that
    are missing there get none). Without it a source weighs ``size ** (1 - evenness)``: 0 keeps
    the proportions, 1 makes all sources equal. The result has about ``epochs`` times the
    characters of ``docs``, the same columns, and in ``copy_column``, if named, the number of
    the copy from 1; that column replaces one of the same name.

    A null source is a source of its own, which only the size-based weights can reach. A
    null or empty text counts as one character. Rows with equal doc_id, source and text are
    repeated equally often. The same input and seed give the same copies; the order depends
    on the seed alone within each partition. An empty table gives an empty one.
    """
    kept = docs.drop(copy_column) if copy_column else docs
    rows = kept.select(
        F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
        F.greatest(F.length("text"), F.lit(1)).cast("double").alias("size"),
        uniform("doc_id", "source", "text", F.lit(seed)).alias("u"))
    sizes = staged(rows.groupBy("source").agg(F.sum("size").alias("size")))
    rates = source_rates(sizes, weights, evenness, epochs).select(
        F.col("source").alias("rated"), poisson_cdf(F.col("rate")).alias("cdf"))
    copies = F.size(F.filter("cdf", lambda p: p < F.col("u")))
    mixed = (rows.join(joinable(rates, BROADCAST_SOURCES),
                       F.col("source").eqNullSafe(F.col("rated")))
             .select("row", "u", copies.alias("copies")).where("copies > 0")
             .select("row", "u", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
             .withColumn("place", F.xxhash64("u", "copy", F.lit(seed)))
             .repartition("place").sortWithinPartitions("place"))
    return mixed.select("row.*", *([F.col("copy").alias(copy_column)] if copy_column else []))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``, small sources repeated and the largest thinned out."""
    return mix_sources(read(spark, folder, "documents"), copy_column="copy")
