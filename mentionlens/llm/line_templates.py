"""Lines that recur across documents, found with a tree of log templates.

A line's leaf in the tree is its number of words and its first words. Words with
a digit, such as dates and numbers, are variable fields, and lines that agree in
all other words have one template. Where many lines of a leaf show different
words in one place and agree in the others, that place is a variable field too.
A template that several documents use stays in the first of them and is dropped
from the others. A line that differs from all others in an ordinary word stays.

Running prose has whole paragraphs on a line, and a passage copied into one
shares the line with other text. Lines are therefore read sentence by sentence:
below, a line is a sentence, or a whole line that has only one.

Where that leaves a long line, as in text without full stops, its pieces count
as lines too. Pieces begin where the words around say so, and so at the same
words in every copy of a passage, whatever text surrounds it.

Lines of fewer than ``MIN_WORDS`` words have no variable fields. Text written
without blanks is compared like other lines; really short lines, which can
agree by chance, go once ``short_documents`` documents have them. Those without
a letter or digit, such as a closing bracket, are layout and stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.arrays import NOT_ALPHANUMERIC, SPACES, Words, mix, ranges, slices, split, utf8
from mentionlens.session import shared_dir

# Lines with fewer words and fewer characters are short.
MIN_WORDS = 3
MIN_CHARACTERS = 16
SHORT_DOCUMENTS = 10
# A shorter sentence belongs to the next one on its line. Ordinary words vary
# only in lines that have as many words in common.
SENTENCE_WORDS = 8
# A line with as many words is also read in pieces, each of SENTENCE_WORDS or more.
LONG_WORDS = 32
# Bytes that begin a character other than white space.
CHARACTERS = ~SPACES & (np.arange(256) & 0xC0 != 0x80)
SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
LEADING_WORDS = 4
# The least share of a line's words that are no variable fields.
SIMILARITY = 0.8
# An ordinary word is a variable field where so many lines have different ones.
MANY_LINES = 10

WILDCARD = np.uint64(0)
# Bits of the filter that tells which leaves have many lines.
FILTER_BITS = 1 << 24


@dataclass
class Lines:
    """Lines of a batch, each long one before its pieces: the text each is in, its
    bytes with the white space after it, whether it is short, whether it is a
    piece and the hash of the line that it is from (else its own), whether its
    ordinary words may vary, the hashes of its leaf and of all its words, and
    those of single words with the index of each line's first one."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    short: np.ndarray
    piece: np.ndarray
    whole: np.ndarray
    varies: np.ndarray
    leaf: np.ndarray
    line: np.ndarray
    words: np.ndarray
    first: np.ndarray


def sentence_starts(words: Words) -> np.ndarray:
    """Bytes at which a sentence begins within a line."""
    last = np.zeros(len(words), bool)
    last[words.first[1:][np.diff(words.first) > 0] - 1] = True
    stops = np.flatnonzero(last | np.isin(words.data[words.ends - 1], SENTENCE_ENDS))
    long_enough = np.diff(stops, prepend=-1) >= SENTENCE_WORDS
    return words.starts[stops[long_enough & ~last[stops]] + 1]


def piece_starts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words at which a piece of a long line begins, given the first word of each
    line: those where the hash of the word and the one before it is the least
    among its neighbours. Only words of the same line are looked at."""
    pairs = mix(hashes[1:] + mix(hashes[:-1] + np.uint64(1)))
    sizes = np.diff(first)
    room = np.zeros(len(hashes) + 1, np.int64)
    long = sizes >= LONG_WORDS
    np.add.at(room, first[:-1][long] + SENTENCE_WORDS, 1)
    np.add.at(room, first[1:][long] - SENTENCE_WORDS + 1, -1)
    at = np.flatnonzero(np.cumsum(room))
    for shift in range(1, SENTENCE_WORDS):
        here = pairs[at - 1]
        at = at[(here < pairs[at - 1 - shift]) & (here < pairs[at - 1 + shift])]
    return at


def marked_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """How many bytes of each span are marked, given a mark for each of the 256 values."""
    sizes = ends - starts
    hits = marked[data[ranges(starts, sizes)]]
    return np.bincount(np.repeat(np.arange(len(starts)), sizes)[hits], minlength=len(starts))


def parse(texts: pa.Array, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> Lines:
    """The lines of all texts, the sentences of longer lines that have
    ``SENTENCE_WORDS``, and the pieces of those that have ``LONG_WORDS``."""
    data, offsets = utf8(texts)
    # Bytes at which a line of the text, a sentence and a piece begin.
    line_begins = np.zeros(len(data) + 1, bool)
    line_begins[offsets] = line_begins[np.flatnonzero(data == 0x0A) + 1] = True
    words = split(data, np.flatnonzero(line_begins), SPACES)
    begins = line_begins.copy()
    begins[sentence_starts(words)] = True
    edges = np.flatnonzero(begins)
    words.first = np.searchsorted(words.starts, edges)
    at_break = line_begins[edges]
    least = np.where(at_break[:-1] & at_break[1:], min_words, max(min_words, SENTENCE_WORDS))
    sizes = np.diff(words.first)
    few = at_break[:-1] & at_break[1:] & (sizes < min_words)
    hashes = words.hashes()
    few = np.flatnonzero(few)
    kept = sizes >= least
    kept[few] |= marked_bytes(data, edges[few], edges[few + 1], ~NOT_ALPHANUMERIC) > 0
    kept = np.flatnonzero(kept)
    inner = begins.copy()
    inner[words.starts[piece_starts(hashes, words.first)]] = True
    inner = np.flatnonzero(inner)
    whole = begins[inner]
    pieces = np.flatnonzero(~(whole[:-1] & whole[1:]))
    begins, ends = np.append(edges[kept], inner[pieces]), np.append(edges[kept + 1], inner[pieces + 1])
    order = np.lexsort((-ends, begins))
    begins, ends, piece = begins[order], ends[order], order >= len(kept)
    starts = np.searchsorted(words.starts, begins)
    sizes = np.searchsorted(words.starts, ends) - starts
    short = sizes < min_words
    short[short] = marked_bytes(data, begins[short], ends[short], CHARACTERS) < MIN_CHARACTERS
    first = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
    word = np.repeat(starts, sizes) + place
    digits = np.zeros(len(words), bool)
    digits[np.searchsorted(words.starts, np.flatnonzero(data - np.uint8(0x30) < 10), "right") - 1] = True
    digits = digits[word]
    fixed = sizes - (np.add.reduceat(digits, first[:-1], dtype=np.int64) if len(sizes) else 0)
    # A row of numbers is no template: all its words count.
    templates = (fixed >= similarity * sizes - 1e-9) & (sizes >= min_words)
    hashes = np.where(digits & np.repeat(templates, sizes), WILDCARD, hashes[word])
    placed = mix(hashes + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    leading = np.where(place < LEADING_WORDS, placed, np.uint64(0))
    leaf, line = (np.add.reduceat(x, first[:-1]) if len(sizes) else x for x in (leading, placed))
    # Pieces are compared with pieces only.
    line = mix(line + piece).view(np.int64)
    return Lines(
        text=np.searchsorted(offsets, begins, "right") - 1,
        starts=begins,
        ends=ends,
        short=short,
        piece=piece,
        whole=line[np.maximum.accumulate(np.where(piece, 0, np.arange(len(piece))))],
        varies=~piece & (fixed > SENTENCE_WORDS),
        leaf=mix(leaf + sizes.astype(np.uint64)).view(np.int64),
        line=line,
        words=hashes.view(np.int64),
        first=first,
    )


def leaf_filter(leaves: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits, of which those of the given leaves are set. However
    many leaves there are, the filter has this size; it lets some others pass."""
    bit = F.pmod("leaf", F.lit(FILTER_BITS)) + 1
    parts = leaves.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        out[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def varied_templates(rows: DataFrame, lines: DataFrame, min_words: int, similarity: float, many: int, folder: str) -> DataFrame:
    """The ``template`` of each ``line`` in which ordinary words vary.

    Only leaves with ``many`` lines or more are looked at. There, a word is a
    variable field if fewer than ``many`` lines have it in its place, and as many
    have others. Words are counted, so a leaf of any size needs no task of its own.
    """
    leaves = lines.where("leaf is not null").groupBy("leaf").agg(F.count("*").alias("n"), F.min("line").alias("a"), F.max("line").alias("b"))
    leaves.where((F.col("n") >= many) & (F.col("a") != F.col("b"))).select("leaf").write.parquet(f"{folder}/leaves")
    leaves = rows.sparkSession.read.parquet(f"{folder}/leaves")
    shared = rows.sparkSession.sparkContext.broadcast(leaf_filter(leaves))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = parse(batch["text"], min_words, similarity)
            bit = x.leaf % FILTER_BITS
            at = np.flatnonzero(x.varies & (shared.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0))
            at = at[np.unique(x.line[at], return_index=True)[1]]
            words = pa.LargeListArray.from_arrays(x.first, x.words).take(pa.array(at))
            yield pa.record_batch([pa.array(x.leaf[at]), pa.array(x.line[at]), words.cast(pa.list_(pa.int64()))], ["leaf", "line", "words"])

    worded = rows.select("text").mapInArrow(run, "leaf long, line long, words array<long>").join(leaves, "leaf", "left_semi")
    worded.groupBy("leaf", "line").agg(F.first("words").alias("words")).write.parquet(f"{folder}/words")
    places = rows.sparkSession.read.parquet(f"{folder}/words").select("leaf", "line", F.posexplode("words").alias("place", "word"))
    counts = places.groupBy("leaf", "place", "word").count()
    kinds = counts.groupBy("leaf", "place").agg(F.count("*").alias("kinds")).where(F.col("kinds") >= many)
    counts.where(F.col("count") < many).join(kinds, ["leaf", "place"], "left_semi").select(
        "leaf", "place", "word", F.lit(True).alias("free")
    ).write.parquet(f"{folder}/fields")
    fields = rows.sparkSession.read.parquet(f"{folder}/fields")
    word = F.when(F.col("free").isNull(), F.col("word"))
    found = places.join(fields, ["leaf", "place", "word"], "left").groupBy("leaf", "line").agg(
        F.bit_xor(F.xxhash64("leaf", "place", F.coalesce(word, F.lit(0)))).alias("template"),
        F.count("free").alias("free"),
        F.count_if((F.col("free").isNull()) & (F.col("word") != 0)).alias("fixed"),
        F.count("*").alias("size"),
    )
    found = found.where((F.col("free") > 0) & (F.col("fixed") >= F.greatest(F.lit(SENTENCE_WORDS), similarity * F.col("size") - 1e-9)))
    common = found.groupBy("template").count().where(F.col("count") >= many)
    return found.join(common, "template", "left_semi").select("line", "template")


def recurring_lines(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    min_words: int = MIN_WORDS,
    similarity: float = SIMILARITY,
    short_documents: int = SHORT_DOCUMENTS,
    many: int = MANY_LINES,
) -> DataFrame:
    """Lines to drop: ``id`` of a document and ``lines``, the hashes of its lines
    whose template an earlier document (by id) uses.

    Rows that repeat an id are one document; rows without an id take no part.
    Repeats within a document don't count. A template's variable fields are at
    most the share of its words that ``similarity`` leaves. Short lines go only if
    ``short_documents`` documents have them, and ordinary words vary only between
    ``many`` lines or more. Work follows the number of lines.
    """
    spark = documents.sparkSession
    folder = f"{shared_dir(spark).rstrip('/')}/lines-{uuid.uuid4().hex}"
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = parse(batch["text"], min_words, similarity)
            columns = {"id": batch["id"].take(pa.array(x.text)), "line": pa.array(x.line), "short": pa.array(x.short)}
            columns |= {"leaf": pa.array(x.leaf, mask=~x.varies), "whole": pa.array(x.whole, mask=~x.piece)}
            yield pa.record_batch(columns)

    rows.mapInArrow(run, f"id {kind}, line long, short boolean, leaf long, whole long").write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    varied_templates(rows, lines, min_words, similarity, many, folder).write.parquet(f"{folder}/templates")
    templates = spark.read.parquet(f"{folder}/templates")

    def repeated(lines: DataFrame, name: str) -> DataFrame:
        """Lines that another document keeps. The keepers are written first, so
        that a line which very many documents have can be joined in parts."""
        kinds = lines.groupBy("line").agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
        same = kinds.where("keeper <> last").select("line", "keeper")
        varied = kinds.join(templates, "line").select("line", "template", "keeper")
        varied = varied.join(varied.groupBy("template").agg(F.min("keeper").alias("first")), "template").select("line", "first")
        same.union(varied).groupBy("line").agg(F.min("keeper").alias("keeper")).write.parquet(f"{folder}/{name}")
        return lines.select("id", "line").join(spark.read.parquet(f"{folder}/{name}"), "line").where("id <> keeper").select("id", "line")

    short = lines.where("short").select("id", "line").distinct()
    common = short.groupBy("line").count().where(F.col("count") >= short_documents)
    longer = lines.where("not short and whole is null").select("id", "line")
    repeated(longer.unionByName(short.join(common, "line", "left_semi")), "kept").distinct().write.parquet(f"{folder}/dropped")
    dropped = spark.read.parquet(f"{folder}/dropped")
    # A document whose whole line goes can't be the one that keeps a piece of it.
    pieces = lines.where("whole is not null").join(dropped.withColumnRenamed("line", "whole"), ["id", "whole"], "left_anti")
    return dropped.union(repeated(pieces, "pieces")).groupBy("id").agg(F.collect_set("line").alias("lines"))


def cuts_of(data: np.ndarray, begin: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes to cut for the given lines of the text that begins at ``begin``:
    adjacent ones together, without the last line break if the cut begins
    within a line."""
    starts, ends = np.setdiff1d(starts, ends), np.setdiff1d(ends, starts)
    within = (starts > begin) & (data[starts - 1] != 0x0A)
    return np.stack([starts, ends - (within & (data[ends - 1] == 0x0A))], axis=1)


def drop_recurring_lines(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    min_words: int = MIN_WORDS,
    similarity: float = SIMILARITY,
    short_documents: int = SHORT_DOCUMENTS,
    many: int = MANY_LINES,
) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with its ``text``
    without the lines that recur from earlier documents, and ``n_dropped``, how
    many lines that were.

    A line goes with its line break, which stays if text before it on the line
    does. Null texts stay null, texts without such lines stay as they are, and a
    text can end up empty.
    """
    found = recurring_lines(documents, id_column, text_column, min_words, similarity, short_documents, many)
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id")).join(found, "id", "left")
    # The text is taken from the row after the join, so that it is shuffled once.
    rows = rows.select("row", F.col("row")[text_column].alias("text"), "lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, counts = batch["text"].to_pylist(), np.zeros(batch.num_rows, np.int64)
            at = np.flatnonzero(batch["lines"].is_valid().to_numpy(zero_copy_only=False))
            some = batch["text"].take(pa.array(at))
            x = parse(some, min_words, similarity)
            data, offsets = utf8(some)
            cuts = np.searchsorted(x.text, np.arange(len(at) + 1))
            for i, lines in enumerate(batch["lines"].take(pa.array(at)).to_pylist()):
                here = np.arange(cuts[i], cuts[i + 1])
                here = here[np.isin(x.line[here], lines)]
                # Without the pieces of lines that go as a whole.
                here = here[x.ends[here] > np.maximum.accumulate(np.append(0, x.ends[here]))[:-1]]
                spans = cuts_of(data, int(offsets[i]), x.starts[here], x.ends[here])
                edges = [offsets[i], *spans.ravel(), offsets[i + 1]]
                kept = (data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True))
                texts[at[i]], counts[at[i]] = b"".join(kept).decode(), len(here)
            yield pa.record_batch([batch["row"], pa.array(texts, pa.string()), pa.array(counts)], ["row", "text", "n_dropped"])

    out = rows.select("row", "text", F.lit(0).cast("long").alias("n_dropped")).schema
    return rows.mapInArrow(run, out)
