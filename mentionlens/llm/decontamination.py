"""Find and cut passages of test sets in training documents.

Every slice of the documents gets an FM-index over its words, which is searched
backwards for all phrases of the test set at once. Words that no test item
contains can't be part of a match, so only runs of known words are indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.arrays import NOT_ALPHANUMERIC, Words, slices, split, utf8
from mentionlens.llm.fm_index import FMIndex

WINDOW = 10
# Test texts are sent to the tasks in blocks of about this size.
BLOCK_BYTES = 16 << 20

SPANS = "array<struct<first:long,last:long,start:long,end:long>>"


class Phrases:
    """The phrases of a block of test items: each ``window`` consecutive words,
    or the whole item if it has fewer."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int):
        words = split(*utf8(texts), NOT_ALPHANUMERIC)
        self.ids = ids.cast(pa.string()).to_pylist()
        self.vocabulary, symbols = np.unique(words.hashes(), return_inverse=True)
        # Symbol 1 stands between runs of known words.
        symbols = np.concatenate([np.zeros(window, np.int64), symbols + 2])
        sizes = np.diff(words.first)
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        item = np.repeat(np.arange(len(sizes)), counts)
        place = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        length = np.minimum(sizes, window)[item]
        end = words.first[:-1][item] + place + length
        rows = symbols[end[:, None] + np.arange(window)]
        rows[np.arange(window) < window - length[:, None]] = 0
        self.patterns, phrase = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = (self.patterns > 0).sum(axis=1)
        pairs = np.unique(np.stack([phrase.ravel(), item]), axis=1)
        self.items = pairs[1]
        self.items_from = np.searchsorted(pairs[0], np.arange(len(self.patterns) + 1))

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Word positions at which phrases begin, and which phrases."""
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(words) or not len(self.patterns):
            return nothing
        hashes = words.hashes()
        symbols = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[symbols] == hashes
        begins, ends = known.copy(), known.copy()
        begins[1:] &= ~known[:-1]
        ends[:-1] &= ~known[1:]
        edges = words.first[(words.first > 0) & (words.first < len(words))]
        begins[edges] = known[edges]
        ends[edges - 1] = known[edges - 1]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        long_enough = ends - begins >= self.lengths.min()
        begins, sizes = begins[long_enough], (ends - begins)[long_enough] + 1
        if not len(begins):
            return nothing
        starts = np.cumsum(sizes) - sizes
        source = np.arange(sizes.sum()) + np.repeat(begins - starts, sizes)
        sequence = symbols[np.minimum(source, len(words) - 1)] + 2
        sequence[starts + sizes - 1] = 1
        index = FMIndex(sequence, len(self.vocabulary) + 1)
        low, high = index.search(self.patterns, self.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(len(phrase)) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return source[index.locate(rows)], phrase


def mark_phrases(
    documents: DataFrame, text_column: str, items: DataFrame, item_id: str, item_text: str, window: int = WINDOW
) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with ``n_words``, the
    ids of the test ``items`` of which a phrase occurs in its text (as sorted
    distinct strings), and the ``spans`` of words that phrases cover: the first
    word and the one after the last, and the same in UTF-8 bytes.

    Words are runs of letters, digits and non-ASCII characters, after A-Z is
    lower-cased. A null text has no words; neither has an item without text,
    which matches nothing. An item without an id marks words but isn't listed.
    Repeated rows and overlapping phrases are all found; spans are merged.
    """
    spark = documents.sparkSession
    test = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    size = test.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    marked = documents.select(
        F.struct("*").alias("row"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast(SPANS).alias("spans"),
    )
    for block in range(max(1, blocks)):
        part = test.where(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == block).toArrow().combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in part.columns]
        phrases = spark.sparkContext.broadcast(Phrases(*columns, window))
        marked = marked.mapInArrow(_marker(phrases), marked.schema)
    return marked.drop("text")


def _marker(phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield _mark(batch, phrases.value)

    return run


def _mark(batch: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    data, offsets = utf8(batch["text"])
    words = split(data, offsets, NOT_ALPHANUMERIC)
    at, phrase = phrases.occurrences(words)
    items, spans = batch["items"].to_pylist(), batch["spans"]
    # Words that earlier blocks of items have marked.
    owner = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy(zero_copy_only=False))
    earlier = spans.flatten()
    first = words.first[owner] + earlier.field("first").to_numpy(zero_copy_only=False).astype(np.int64)
    last = words.first[owner] + earlier.field("last").to_numpy(zero_copy_only=False).astype(np.int64)
    cover = np.zeros(len(words) + 1, np.int64)
    for begins, ends in ((at, at + phrases.lengths[phrase]), (first, last)):
        np.add.at(cover, begins, 1)
        np.add.at(cover, ends, -1)
    hit = np.cumsum(cover)[:-1] > 0
    begins, ends = hit.copy(), hit.copy()
    begins[1:] &= ~hit[:-1]
    ends[:-1] &= ~hit[1:]
    edges = words.first[(words.first > 0) & (words.first < len(words))]
    begins[edges] = hit[edges]
    ends[edges - 1] = hit[edges - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(words.first, begins, "right") - 1
    fields = [
        begins - words.first[text],
        ends - words.first[text],
        words.starts[begins] - offsets[text],
        words.ends[ends - 1] - offsets[text],
    ]
    merged = pa.StructArray.from_arrays([pa.array(x) for x in fields], fields=list(spans.type.value_type))
    per_text = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
    for where, which in np.unique(np.stack([np.searchsorted(words.first, at, "right") - 1, phrase]), axis=1).T.tolist():
        names = (phrases.ids[i] for i in phrases.items[phrases.items_from[which] : phrases.items_from[which + 1]])
        items[where] = [*(items[where] or []), *(x for x in names if x is not None)]
    columns = {
        "n_words": pa.array(np.diff(words.first)),
        "items": pa.array([sorted(set(x)) for x in items], batch["items"].type),
        "spans": pa.ListArray.from_arrays(pa.array(per_text), merged, type=spans.type),
    }
    names = batch.schema.names
    return pa.record_batch([columns.get(n, batch[n]) for n in names], schema=batch.schema)


def n_marked(spans: Column) -> Column:
    """The number of words that spans cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def cut_spans(text: Column, spans: Column) -> Column:
    """The text without the bytes of its spans."""
    data = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text).cast("long")))
    kept = F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda x: data.substr((x["a"] + 1).cast("int"), (x["b"] - x["a"]).cast("int")).cast("string"),
    )
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)


def without_phrases(
    documents: DataFrame, text_column: str, items: DataFrame, item_id: str, item_text: str, window: int = WINDOW
) -> DataFrame:
    """The same rows and columns, with the words that phrases of the test items
    cover cut from the text; texts without such words stay as they are."""
    marked = mark_phrases(documents, text_column, items, item_id, item_text, window)
    text = cut_spans(F.col("row")[text_column], F.col("spans"))
    return marked.select(*(text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns))
