"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link if their sets of five-word shingles have a similarity of 0.8 or more. Then
each lacks at most a fifth of its shingles in the other, so prefixes slightly longer than that,
in one order for all documents, must share some. Shingles are ordered from rare to frequent.
A rare one is indexed by itself. Frequent ones, as in passages that many documents quote, say
little alone: they are indexed in combinations of two or three, for which the prefix is
extended. Documents that share an index entry are compared exactly.

Documents with equal sets are one node of the graph of links. A rare shingle yields its few pairs
of nodes. Nodes that combinations connect form regions, such as all variants of one text; these
are compared block by block, and only one link for each node leaves a block, not its pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from stridekit.llm.common import joinable, read, staged, with_labels
from stridekit.llm.shingles import mixed, shingle_sets, slices

#: Documents with a shingle from which it is indexed in combinations of two, and of three.
FREQUENT = {2: 4, 3: 50}
#: So many of the most frequent shingles are told apart; each task holds them (5 bytes each).
MAX_FREQUENT = 8_000_000
#: Shingles that are counted in one task.
COUNTED = 4_000_000
#: Hashes from which on shingles are not counted; they come last in the order.
UNCOUNTED = np.uint64(2 ** 63)
#: Bytes of a shingle's hash that comparisons use.
KEPT_BYTES = 5
BROADCAST_DOCUMENTS = 2_000_000
#: Nodes of a region in a block; two blocks meet in a task. Small regions share tasks: at least so
#: many, and more as their nodes become more.
BLOCK, SHARED_CELLS = 1_000, 256
#: Shingles whose occurrences are multiplied at once.
COLUMNS = 4_096


def sets_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.uint64]]:
    """Position, shingles and node of each text; the node is a hash of the set."""
    at = 0
    for part in slices(texts):
        shingles, limits = shingle_sets(part)
        spread = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles ^ np.uint64(0x5BD1E995)),
                                                           dtype=np.uint64)])
        nodes = mixed(spread[limits[1:]] - spread[limits[:-1]]) >> np.uint64(1)
        for i, node in enumerate(nodes):
            yield at + i, shingles[limits[i]:limits[i + 1]], node
        at += len(part)


def new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """The different sets in a task's texts, without those too small to have a partner."""
    seen = set()
    for batch in batches:
        for _, shingles, node in sets_of(batch.column("text")):
            if len(shingles) > 3 and node not in seen:
                seen.add(node)
                yield shingles, node


def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), int(node)) for _, s, node in sets_of(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), batch.column("text_key"),
             pa.array([n for n, _ in found], pa.int64()), pa.array([node for _, node in found], pa.int64())],
            ["doc_id", "text_key", "n_shingles", "node"])


def dealt(sets: Iterator[tuple[np.ndarray, np.ndarray]], parts: int, dtype: np.dtype
          ) -> Iterator[pa.RecordBatch]:
    """Rows (part, records) of records of ``dtype``, given the part that each goes to."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def out() -> pa.RecordBatch:
        part = np.concatenate([p for p, _ in held] or [np.empty(0, np.int64)])
        record = np.concatenate([r for _, r in held] or [np.empty(0, dtype)])
        held.clear()
        record = record[np.argsort(part, kind="stable")]
        limits = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
        some = np.flatnonzero(limits[1:] > limits[:-1])
        return pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int64()),
             pa.array([record[limits[p]:limits[p + 1]].tobytes() for p in some], pa.binary())],
            ["part", "records"])

    count = 0
    for part, record in sets:
        held.append((part, record))
        count += len(record)
        if count >= 1_000_000:
            yield out()
            count = 0
    yield out()


def part_of(shingles: np.ndarray, parts: int) -> np.ndarray:
    """The part that counts or compares each shingle. It depends on the high half of the hash, so that
    the low half is enough to tell the shingles of a part from each other, however many parts."""
    return ((shingles >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def gathered(group: pa.Table, dtype: np.dtype, column: str = "records") -> np.ndarray:
    return np.frombuffer(b"".join(group[column].to_pylist()), dtype)


def frequent_shingles(texts: DataFrame, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The low halves of the hashes of frequent shingles, sorted, and how many to combine. Only
    shingles in the lower half of the hash range are counted."""
    least, low = min(FREQUENT.values()), np.dtype(np.uint32)

    def deal(batches):
        counted = (s[:np.searchsorted(s, UNCOUNTED)] for s, _ in new_sets(batches))
        for batch in dealt(((part_of(s, parts), s.astype(low)) for s in counted), parts, low):
            # A shingle that most documents have leaves a task as a few counts, not once for each.
            found = [np.unique(np.frombuffer(r.as_py(), low), return_counts=True) for r in batch["records"]]
            yield pa.RecordBatch.from_arrays(
                [batch["part"], pa.array([s.tobytes() for s, _ in found], pa.binary()),
                 pa.array([n.astype(low).tobytes() for _, n in found], pa.binary())],
                ["part", "records", "times"])

    def count(group: pa.Table) -> pa.Table:
        shingle, place = np.unique(gathered(group, low), return_inverse=True)
        documents = np.bincount(place, gathered(group, low, "times")).astype(np.int64)
        often = documents >= least
        return pa.table({"shingle": shingle[often].astype(np.int64), "documents": documents[often]})

    counted = (texts.mapInArrow(deal, "part long, records binary, times binary").groupBy("part")
               .applyInArrow(count, "shingle long, documents long")
               .orderBy(F.desc("documents"), "shingle").limit(MAX_FREQUENT).toArrow())
    shingle, documents = counted["shingle"].to_numpy(), counted["documents"].to_numpy()
    order = np.argsort(shingle)
    size = np.where(documents >= FREQUENT[3], 3, 2).astype(np.uint8)
    return shingle[order].astype(np.uint32), size[order]


def combination_sizes(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Into how large combinations each shingle of a sorted set goes; 0 if it was not counted."""
    known, combined = frequent
    size = (shingles < UNCOUNTED).astype(np.uint8)
    if len(known):
        low = shingles.astype(np.uint32)
        at = np.minimum(np.searchsorted(known, low), len(known) - 1)
        size = np.where((known[at] == low) & (size == 1), combined[at], size)
    return size


def frequent_entries(shingles: np.ndarray, size: np.ndarray) -> list[int]:
    """Index entries of a set beyond its rare shingles, if those are too few: combinations of the
    frequent ones, and last the uncounted ones.

    Partners' sizes differ by a quarter at most. Combinations are formed within groups of
    shingles, whose number follows the size, so a set joins the groups of each size class that
    a larger partner may have.
    """
    needed = len(shingles) // 5 + 1 - np.count_nonzero(size == 1)
    if needed <= 0:
        return []
    ordered = {k: shingles[size == k].tolist() for k in FREQUENT}
    found, most = [], 0
    for level in {len(shingles).bit_length(), (len(shingles) * 5 // 4).bit_length()}:
        left = needed
        for k, items in ordered.items():
            groups, before = max(1, 2 ** (level - 1) // (12 * k)), defaultdict(list)
            for item in items if left else ():
                group = before[item % groups]
                # Hashes of tuples of numbers are the same in every process.
                found += [hash((level, item, *others)) for others in combinations(group, k - 1)]
                left -= len(group) >= k - 1
                group.append(item)
                if not left:
                    break
        most = max(most, left)
    return found + [hash((0, item)) for item in shingles[size == 0][:most].tolist()]


def rare_pairs(texts: DataFrame, shared: Broadcast, parts: int) -> DataFrame:
    """Pairs (a, b) of nodes of close size that share a rare shingle in their prefixes."""
    record = np.dtype([("entry", "<u4"), ("node", "<i8"), ("size", "<u4")])

    def deal(batches):
        def entries():
            for shingles, node in new_sets(batches):
                own = shingles[combination_sizes(shingles, shared.value) == 1][:len(shingles) // 5 + 1]
                out = np.empty(len(own), record)
                out["entry"], out["node"], out["size"] = own.astype(np.uint32), node, len(shingles)
                yield part_of(own, parts), out

        return dealt(entries(), parts, record)

    def pairs(group: pa.Table) -> pa.Table:
        rows, found, apart = np.unique(gathered(group, record)), [], 1
        while (same := np.flatnonzero(rows["entry"][apart:] == rows["entry"][:-apart])).size:
            a, b = rows[same], rows[same + apart]
            close = 5 * np.minimum(a["size"], b["size"]) >= 4 * np.maximum(a["size"], b["size"])
            found.append(np.stack([a["node"], b["node"]])[:, close])
            apart += 1
        a, b = np.unique(np.concatenate([np.empty((2, 0), np.int64), *found], axis=1), axis=1)
        return pa.table({"a": a, "b": b})

    return (texts.mapInArrow(deal, "part long, records binary").groupBy("part")
            .applyInArrow(pairs, "a long, b long").distinct())


def regions(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """(node, root) for the nodes that entries of frequent shingles connect."""
    def entries(batches):
        for shingles, node in new_sets(batches):
            if found := frequent_entries(shingles, combination_sizes(shingles, shared.value)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(node)], pa.int64()), pa.array([found], pa.list_(pa.int64()))],
                    ["node", "entries"])

    # Any share of all nodes may have one of these entries, so each task first reduces its own.
    found = staged(texts.mapInArrow(entries, "node long, entries array<long>")
                   .select(F.explode("entries").alias("entry"), "node"))
    centres = (found.groupBy("entry").agg(F.min("node").alias("a"), F.max("node").alias("last"))
               .where("a < last").select("entry", "a"))
    hung = components(found.join(centres, "entry").select("a", F.col("node").alias("b")).distinct())
    return hung.unionAll(hung.select(F.col("root").alias("node"), "root").distinct())


def linked_nodes(sets: list[bytes]) -> np.ndarray:
    """For each set, the position of the first one in its component of links."""
    unpacked_sets = [unpacked(s) for s in sets]
    size = np.array([len(s) for s in unpacked_sets])
    shingle, column, count = np.unique(np.concatenate(unpacked_sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    row = np.repeat(np.arange(len(sets)), size)
    keep = count[column] > 1
    row, column = row[keep], shared[column[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared[-1]) + 1, COLUMNS):
        here = (column >= at) & (column < at + COLUMNS)
        holds = np.zeros((len(sets), min(COLUMNS, int(shared[-1]) + 1 - at)), np.float32)
        holds[row[here], column[here] - at] = 1
        common += holds @ holds.T
    links = 100 * common >= 80 * (size[:, None] + size[None] - common)
    first = np.arange(len(sets))
    while True:
        least = np.minimum(first, np.where(links, first[None], len(sets)).min(axis=1))
        if (least == first).all():
            return first
        first = least


def region_links(placed: DataFrame, docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Links (a, b) that connect the nodes of each region (node, root) as far as they link."""
    shared_cells = placed.count() // BLOCK + SHARED_CELLS
    counts = placed.groupBy("root").agg((F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("blocks"))
    cells = (placed.join(counts, "root")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             # Regions of one block share tasks.
             .withColumn("cell", F.when(F.col("blocks") == 1, F.col("root") % shared_cells)
                         .otherwise(F.col("root")))
             .select("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "root", "node"))

    def compare(cell: pa.Table) -> pa.Table:
        root, node = cell["root"].to_numpy(), cell["node"].to_numpy()
        order = np.argsort(root, kind="stable")
        found = []
        for members in np.split(order, np.flatnonzero(np.diff(root[order])) + 1):
            members = members[np.unique(node[members], return_index=True)[1]]
            first = linked_nodes([s.as_py() for s in cell["shingles"].take(pa.array(members))])
            moved = first != np.arange(len(members))
            found.append(np.stack([node[members[first[moved]]], node[members[moved]]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    sets = sets_of_nodes(placed.select("node"), docs, listed)
    return cells.join(sets, "node").groupBy("cell", "low", "high").applyInArrow(compare, "a long, b long")


def packed_sets(texts: DataFrame) -> DataFrame:
    """(node, shingles) with each shingle cut to ``KEPT_BYTES``, sorted."""
    def pack(batches):
        for shingles, node in new_sets(batches):
            short = np.sort(shingles & np.uint64(2 ** (8 * KEPT_BYTES) - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(node)], pa.int64()),
                 pa.array([short.view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES].tobytes()], pa.binary())],
                ["node", "shingles"])

    return texts.mapInArrow(pack, "node long, shingles binary")


def unpacked(shingles: bytes) -> np.ndarray:
    out = np.zeros((len(shingles) // KEPT_BYTES, 8), np.uint8)
    out[:, :KEPT_BYTES] = np.frombuffer(shingles, np.uint8).reshape(-1, KEPT_BYTES)
    return out.view(np.uint64).ravel()


@F.arrow_udf(BooleanType())
def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    def linked(a: np.ndarray, b: np.ndarray) -> bool:
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        common = np.count_nonzero(both[1:] == both[:-1])
        return 100 * common >= 80 * (len(both) - common)

    return pa.array([linked(unpacked(a.as_py()), unpacked(b.as_py())) for a, b in zip(left, right)],
                    pa.bool_())


def sets_of_nodes(needed: DataFrame, docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Packed sets of the nodes in ``needed``, each from one of its documents."""
    chosen = staged(listed.join(needed, "node", "left_semi").groupBy("node")
                    .agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
    return staged(packed_sets(docs.join(joinable(chosen, BROADCAST_DOCUMENTS), "doc_id", "left_semi")))


def compared(pairs: DataFrame, docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of nodes that link."""
    sets = sets_of_nodes(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), docs, listed)
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(first, "a").join(second, "b").where(similar("left", "right")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``links`` (a, b) except the roots, which are the smallest node of
    each component.

    In turns, every node hangs its larger neighbours and then its smaller ones on the smallest
    node that it knows, until nothing changes. The number of turns grows with the logarithm of
    the number of nodes.
    """
    def hang(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct())
    now, before = state(edges), None
    while now != before and now[0]:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = hang(large.distinct())
        edges = staged(small.select(F.inline(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"),
                                                                      F.col("least").alias("b")))))
            .where("a != b").distinct())
        now, before = state(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def placed_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, part) for every row of ``docs`` (doc_id, text). Linked rows have
    the same part; it is null for texts without shingles."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    texts = docs.select("text").where("text is not null")
    listed = staged(docs.withColumn("text_key", F.xxhash64("text"))
                    .mapInArrow(nodes, "doc_id long, text_key long, n_shingles long, node long"))
    parts = (listed.agg(F.sum("n_shingles")).first()[0] or 0) // COUNTED + 1
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(texts, parts))
    pairs = staged(rare_pairs(texts, shared, parts))
    placed = regions(texts, shared)
    roots = components(compared(pairs, docs, listed).unionAll(region_links(placed, docs, listed)))
    return listed.join(roots, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).alias("part"))


def link_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words stand between ASCII white space, A-Z equal a-z. ``n_shingles`` counts different ones; a
    text of fewer than five words has one of them all. ``component_id`` is the smallest doc_id
    that can be reached by links. A null or empty text has no shingles, links with nothing, and
    is a component of its own. Rows that repeat a doc_id are treated as documents of their own.
    """
    placed = staged(placed_documents(docs).select("doc_id", "n_shingles", F.col("part").alias("key")))
    least = placed.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("label"), F.count("*").alias("size"))
    return with_labels(placed, least, placed.agg(F.count("*")).scalar(), F.xxhash64("doc_id")).select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: that with the smallest doc_id, and of several texts
    with this doc_id any one. Rows without a doc_id stay, and so do those without words."""
    placed = staged(placed_documents(docs).where("part is not null and doc_id is not null"))
    row = ["doc_id", "text_key"]
    stay = staged(placed.groupBy("part", *row).agg(F.count("*").alias("rows")).groupBy("part").agg(
        F.min(F.struct(*row, "rows")).alias("first")).select("first.*"))
    copies = placed.join(stay, row, "left_anti").select(*row).distinct()

    def without(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        others = others.select(F.col("doc_id").alias("other_id"), F.col("text_key").alias("other_key"))
        return rows.join(others, (rows["doc_id"] == F.col("other_id"))
                         & (F.xxhash64(rows["text"]) == F.col("other_key")), how)

    kept = without(docs, copies, "left_anti")
    repeated = stay.where("rows > 1")
    if repeated.isEmpty():
        return kept
    return without(kept, repeated, "left_anti").unionAll(
        without(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to."""
    return link_documents(read(spark, folder, "documents"))
