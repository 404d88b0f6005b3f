"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table in buckets, each sorted by digest. A batch of documents is reduced to
its different digests; those that the index lacks are found by a merge join, for which the index
needs no shuffle, and are appended. So every batch meets all earlier ones, and the texts themselves
are neither moved nor kept.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.common import read, with_labels
from stridekit.session import scratch_path
from stridekit.sources.files import stage


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which every stretch of white space counts as one blank; null is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


@dataclass(frozen=True)
class DigestIndex:
    """The digests of all texts seen so far, each with the document that had it first."""

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, buckets: int = 64) -> DigestIndex:
        """The index in folder ``path``, which may be new. ``buckets`` is fixed when it is made; take
        enough that a bucket of the final index fits into a task."""
        table = f"digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql("CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION :path",
                  {"table": table, "path": path})
        return cls(spark, table, buckets)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append_new(self, digests: DataFrame) -> None:
        """Add the rows (digest, keep_id) whose digest is not there yet; digests must differ."""
        fresh = digests.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        (fresh.select("digest", "keep_id").repartition(self.buckets, "digest").write.mode("append")
         .format("parquet").bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def label_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` with text_sha256 (binary), keep_id, group_size and kept, after adding them to ``index``.

    Of equal texts, the document that the index had already stays, or else the one with the
    smallest doc_id of this batch: its id is keep_id. group_size counts the batch's rows with that
    text, and kept marks the row that stays, which is never one of a later batch. Null texts are
    empty ones. Rows that repeat a doc_id and its text are kept or not together. Columns of ``docs``
    with the names of the new ones are replaced. Adding a batch again changes nothing in the index,
    and labels it as before.
    """
    new = ("text_sha256", "keep_id", "group_size", "kept")
    # Numbered names clash with no other; single columns, unlike a struct, are left out if nobody reads them.
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in new}
    doc_id = F.col(names["doc_id"])
    rows = docs.select(*[docs[c].alias(name) for c, name in names.items()], text_digest(docs["text"]).alias("digest"))
    groups = stage(index.spark, rows.groupBy("digest").agg(F.min(doc_id).alias("keep_id"),
                                                           F.count("*").alias("group_size")), "digests")
    index.append_new(groups)
    first = index.read().hint("merge").withColumnRenamed("keep_id", "first_id")
    # A text that stands only once and is new needs no label.
    labels = stage(index.spark, groups.join(first, "digest").where("group_size > 1 or not first_id <=> keep_id")
                   .select(F.col("digest").alias("key"), F.struct("first_id", "group_size").alias("label"),
                           F.col("group_size").alias("size")), "labels")
    found = with_labels(rows.withColumnRenamed("digest", "key"), labels, groups.agg(F.sum("group_size")).scalar(),
                        F.unhex(F.hex(F.xxhash64(doc_id))))
    label = F.col("label")
    keep_id = F.when(label.isNull(), doc_id).otherwise(label["first_id"])
    return found.select(*[F.col(name).alias(c) for c, name in names.items()], F.col("key").alias("text_sha256"), keep_id.alias("keep_id"),
                        F.coalesce(label["group_size"], F.lit(1)).alias("group_size"),
                        doc_id.eqNullSafe(keep_id).alias("kept"))


def first_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text, using a new index."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labelled = label_copies(docs, DigestIndex.open(spark, scratch_path(spark, "digest-index")))
    return labelled.select("doc_id", "keep_id", "group_size", "kept",
                           F.lower(F.hex("text_sha256")).alias("text_sha256"))
