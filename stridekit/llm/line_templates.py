"""Removing lines and passages that recur across documents, by their templates.

Lines are parsed like log messages, in a tree of fixed depth: by their number of words, then by
their first words, then by the rest. Words with digits or an at-sign are variable fields. In
longer lines any one quarter of the remaining words may vary as well, so a line that differs
from another in a name or a short phrase has the same template. Long lines are also cut into
passages, at places that depend only on the words nearby, and each passage is parsed like a line:
it has the same templates wherever it stands. The first document with a template keeps its text;
the others lose theirs. Copies of whole documents are left alone, and no text goes because a copy
has it, for the copy may go later.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructType

from stridekit.llm.common import joinable, read, staged, with_labels
from stridekit.llm.shingles import mixed, slices, stretch_hashes, text_buffer, word_hashes

#: Lines with fewer words also recur by chance. They go only if this share of all texts has them,
#: and at least so many texts.
LEAST_WORDS, SHORT_SHARE, SHORT_TEXTS = 5, 0.001, 5
#: Bytes that make a word a variable field: digits and the at-sign.
FIELD = np.isin(np.arange(256), [*range(48, 58), 64])
#: First words that must agree, and the length from which a quarter of the others may differ.
LEADING_WORDS, VARIABLE_FROM = 2, 14
#: Bytes that end a sentence, and the least words of a sentence that is a passage of its own;
#: a shorter one belongs to the next.
STOP, PASSAGE_WORDS = np.isin(np.arange(256), list(b".!?")), 10
#: So many words away from the ends of a passage, it is cut before each word whose hash is the
#: lowest of the ``NEAR`` words on either side.
FAR, NEAR = 24, 8
#: A document that has this share of its text, and of that of one earlier document, in common with
#: it is a copy, which is for the removal of whole documents to judge, and stays as it is.
COPY_SHARE = 0.8
#: Bits of the filter that keeps most keys without a match out of the second shuffle (16 MB). With
#: very many recurring keys it lets more of the others pass, which changes no result.
FILTER_BITS = 2 ** 27
#: The most copies, or keys that copies have first, that are broadcast (two numbers each).
BROADCAST_ROWS = 1_000_000


def template_keys(wanted: np.ndarray | None = None) -> Callable[..., Column]:
    """A function for the hashes of the templates of a text's lines and passages, and the bytes where
    these lie. ``short`` is 1 where a text has a line of few words for the first time, and 0
    elsewhere. ``wanted``, if given, is a filter that leaves out keys."""
    @F.arrow_udf(ArrayType(StructType().add("begin", IntegerType()).add("end", IntegerType())
                           .add("key", LongType()).add("short", IntegerType())))
    def keys(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([text_keys(part, wanted) for part in slices(texts)])

    return keys


def key_filter(keys: DataFrame) -> np.ndarray:
    """One bit for each of ``FILTER_BITS`` values of a key's last bits, in words of 64."""
    place = F.col("key").bitwiseAND(FILTER_BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def passage_starts(word: np.ndarray, line: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Whether a passage begins at each word, from where lines begin and sentences end."""
    def sizes(start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of the same piece before each word, and from it on."""
        first = np.flatnonzero(start)
        size = np.diff(np.append(first, len(start)))
        before = np.arange(len(start)) - np.repeat(first, size)
        return before, np.repeat(size, size) - before

    after = np.concatenate([[False], stop[:-1]])
    before, _ = sizes(line | after)
    start = line | after & np.concatenate([[False], before[:-1] + 1 >= PASSAGE_WORDS])
    before, rest = sizes(start)
    inner = np.flatnonzero((before >= FAR) & (rest > FAR))
    order = mixed(word)
    around = order[inner[:, None] + np.arange(-NEAR, NEAR + 1)]
    lowest = ((around[:, :NEAR].min(axis=1) > order[inner])
              & (around[:, NEAR:].min(axis=1) == order[inner]))
    start[inner[lowest]] = True
    return start


def text_keys(texts: pa.Array, wanted: np.ndarray | None = None) -> pa.Array:
    data, limits = text_buffer(texts)
    word, begin, end = word_hashes(data, limits)
    fields = np.concatenate([[0], np.cumsum(FIELD[data])])
    word = np.where(fields[end] > fields[begin], np.uint64(1), word)
    text = np.searchsorted(limits, begin, side="right") - 1
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    new = np.ones(len(word), bool)
    new[1:] = (text[1:] != text[:-1]) | (breaks[begin[1:]] != breaks[begin[:-1]])
    lines = np.flatnonzero(new)
    passages = np.flatnonzero(passage_starts(word, new, STOP[data[end - 1]]))
    sizes = [np.diff(np.append(starts, len(word))) for starts in (lines, passages)]
    # A passage that is a whole line is there already.
    part = (sizes[1] >= PASSAGE_WORDS) & ~(
        new[passages] & np.append(new, True)[passages + sizes[1]])
    first = np.concatenate([lines, passages[part]])
    count = np.concatenate([sizes[0], sizes[1][part]])

    short = np.flatnonzero(count < VARIABLE_FROM)
    long = np.flatnonzero(count >= VARIABLE_FROM)
    rest = count[long] - LEADING_WORDS
    begins, ends = [first[short]], [first[short] + count[short]]
    for quarter in range(4):
        begins += [first[long], first[long] + LEADING_WORDS + rest * (quarter + 1) // 4]
        ends += [first[long] + LEADING_WORDS + rest * quarter // 4, first[long] + count[long]]
    hashes = stretch_hashes(word, np.concatenate(begins), np.concatenate(ends))
    # The parts before and after each variable quarter, and the number of words.
    parts = hashes[len(short):].reshape(4, 2, -1)
    sides = mixed(parts[:, 0]) + parts[:, 1]
    keys = [hashes[:len(short)], (sides + count[long].astype(np.uint64)
                                  + np.arange(4, dtype=np.uint64)[:, None]).ravel()]
    piece, key = np.concatenate([short, *[long] * 4]), np.concatenate(keys)
    order = np.argsort(first[piece], kind="stable")
    piece, key = piece[order], key[order]
    owner = text[first[piece]]
    few = np.flatnonzero(count[piece] < LEAST_WORDS)
    by_key = few[np.lexsort((few, key[few], owner[few]))]
    again = (key[by_key[1:]] == key[by_key[:-1]]) & (owner[by_key[1:]] == owner[by_key[:-1]])
    once = np.zeros(len(piece), np.int32)
    once[by_key] = 1
    once[by_key[1:][again]] = 0
    if wanted is not None:
        low = key & np.uint64(FILTER_BITS - 1)
        passed = (wanted.view(np.uint64)[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1)).astype(bool)
        piece, key, owner, once = piece[passed], key[passed], owner[passed], once[passed]
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays(
        [(begin[first[piece]] - limits[owner]).astype(np.int32),
         (end[first[piece] + count[piece] - 1] - limits[owner]).astype(np.int32),
         key.view(np.int64), once], ["begin", "end", "key", "short"]))


def without_spans(text: bytes, spans: list[tuple[int, ...]]) -> tuple[bytes, int]:
    """``text`` without the bytes in ``spans`` (begin, end, ...), which are sorted and lie within lines, and the
    number of lines that lost any. A line of which nothing remains goes as a whole."""
    kept, changed, at, n = [], 0, 0, 0
    for line in text.split(b"\n"):
        parts, done, limit = [], at, at + len(line)
        while n < len(spans) and spans[n][0] < limit:
            begin, end = spans[n][:2]
            if begin > done:
                parts.append(text[done:begin].strip() if parts else text[done:begin].rstrip())
            done, n = max(done, end), n + 1
        if done == at:
            kept.append(line)
        else:
            changed += 1
            rest = b" ".join(part for part in [*parts, text[done:limit].strip()] if part.strip())
            kept += [rest] if rest else []
        at = limit + 1
    return b"\n".join(kept), changed


def copied(size: int, spans: list[tuple[int, int, int, int]]) -> bool:
    """Whether a text of ``size`` bytes is a copy of one earlier document, from its sorted spans
    (begin, end, first document with that text, bytes of that document)."""
    shared: dict[int, int] = {}
    done: dict[int, int] = {}
    sizes = {first: other for _, _, first, other in spans}
    for begin, end, first, _ in spans:
        begin = max(begin, done.get(first, 0))
        if end > begin:
            shared[first] = shared.get(first, 0) + end - begin
            done[first] = end
    return any(both >= COPY_SHARE * (size + sizes[first] - both) for first, both in shared.items())


@F.arrow_udf(BooleanType())
def is_copy(sizes: pa.Array, shared: pa.Array) -> pa.Array:
    """Whether each text of that many bytes is a copy, given what it shares with earlier ones."""
    return pa.array([copied(size, sorted(tuple(s.values()) for s in own))
                     for size, own in zip(sizes.to_pylist(), shared.to_pylist())], pa.bool_())


@F.arrow_udf(StructType().add("text", BinaryType()).add("lines", IntegerType()))
def shortened(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Each text without the spans in ``gone``, and how many lines that changes."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(gone), 0).to_numpy(zero_copy_only=False))
    spans = list(zip(*(part.to_numpy(zero_copy_only=False).tolist() for part in gone.flatten().flatten())))
    return pa.array([text and dict(zip(("text", "lines"), without_spans(text, sorted(spans[a:b]))))
                     for text, a, b in zip(texts.to_pylist(), [0, *ends], ends)],
                    pa.struct([("text", pa.binary()), ("lines", pa.int32())]))


def recurring_spans(docs: DataFrame, short_share: float) -> DataFrame:
    """(text_key, gone) for the texts that lose something, with the bytes (begin, end) that go."""
    def keys(*columns: str, wanted: np.ndarray | None = None) -> DataFrame:
        return (docs.where("text is not null")
                .select(F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("place"), text_key(),
                        F.octet_length("text").alias("size"), F.inline(template_keys(wanted)("text")))
                .select("key", "place", *columns))

    common = max(SHORT_TEXTS, short_share * docs.count())
    recurs = (F.col("first") < F.col("last")) & ((F.col("texts") == 0) | (F.col("texts") >= common))
    ends = [F.min("place").alias("first"), F.max("place").alias("last"), F.sum("short").alias("texts")]
    wanted = key_filter(keys("short").groupBy("key").agg(*ends).where(recurs))
    # All holders of a key pass the filter or none does, so what recurs is settled among them.
    holders = staged(keys("short", "text_key", "size", "begin", "end", wanted=wanted))
    first = staged(holders.groupBy("key").agg(*ends, F.count("*").alias("size"), F.min(
        F.struct("place", "size", "text_key")).alias("label")).where(recurs).select("key", "size", "label"))
    later = staged(with_labels(holders, first, holders.count(), F.xxhash64("text_key", "begin"))
                   .where("place > label.place"))
    copies = joinable(staged(later.groupBy("text_key").agg(F.first("size").alias("size"), F.collect_set(F.struct(
        "begin", "end", F.col("label.place").alias("first"), F.col("label.size").alias("first_size"))).alias("shared"))
        .where(is_copy("size", "shared")).select(F.col("text_key").alias("copy"))), BROADCAST_ROWS)
    originals = later.join(copies, F.col("text_key") == F.col("copy"), "left_anti")
    # Where a copy has a key first, the first of the others keeps the text.
    keepers = joinable(staged(originals.join(copies, F.col("label.text_key") == F.col("copy"), "left_semi")
                              .groupBy("key").agg(F.min("place").alias("keeper"))
                              .withColumnRenamed("key", "kept_key")), BROADCAST_ROWS)
    return (originals.join(keepers, (F.col("key") == F.col("kept_key")) & (F.col("place") == F.col("keeper")), "left_anti")
            .groupBy("text_key").agg(F.collect_set(F.struct("begin", "end")).alias("gone")))


def text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def drop_recurring_lines(docs: DataFrame, *, dropped_column: str | None = None,
                         short_share: float = SHORT_SHARE) -> DataFrame:
    """``docs`` without the lines and passages whose template an earlier document has.

    Documents are ordered by doc_id, null last; rows with the same doc_id are one document, and
    text that recurs only within it stays. So do lines of few words, unless ``short_share`` of all
    texts have them. Other lines keep their order and their blanks. Null and empty texts stay as
    they are, and so do copies of one earlier document (see ``COPY_SHARE``); a document made of
    several others' text may lose all of it. ``dropped_column``, if named, gets the number of lines
    taken out as a whole or in part and replaces a column of that name.
    """
    kept = docs.drop(dropped_column) if dropped_column else docs
    text = F.col("row")["text"]
    changed = kept.select(F.struct("*").alias("row"), text_key()).join(
        recurring_spans(docs, short_share), "text_key", "left").select(
        "row", shortened(F.when(F.col("gone").isNotNull(), text.cast("binary")), "gone").alias("new"))
    return changed.select(
        *[F.coalesce(F.col("new.text").cast("string"), text).alias("text") if c == "text"
          else F.col("row")[c].alias(c) for c in kept.columns],
        *([F.coalesce("new.lines", F.lit(0)).alias(dropped_column)] if dropped_column else []))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without recurring lines and passages, and how many lines lost any."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, dropped_column="dropped_lines")
