"""Counting the mentions of very many names.

Testing each name against each text costs text size times dictionary size. Here
texts are read once, however many names there are. Every stretch of a text that is
as long as some name is hashed and looked up in a bitmap of the names' hashes. The
few that pass, names and a small share of others, are joined with the names. The
bitmap also knows how names begin, so most places of a text are soon given up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_case
from ..session import run_dir

# Characters of text that are searched together; a longer text is searched alone.
BLOCK_CHARACTERS = 2_000_000
# Places of a text that are hashed at once, few enough for the processor's cache.
PLACES = 1 << 15

# The bitmap has 32 bits or more for each name, up to 64 MB. More names than that
# let more other stretches pass, which the join drops.
BITS_PER_NAME = 32
MOST_BITS = 1 << 29
# Spark builds bitmaps in parts of this many bits.
PART_BITS = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Each name sets one bit for each of these factors.
_FACTORS = np.array([1, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
# It also sets a bit for its first 6, 12, 24 ... bytes.
_BEGINNING = 6
_BEGINNING_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def count_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Per ``name``, the ``texts`` that mention it, where at least one does.

    Both tables have one column. A text mentions a name if, both lowercased, it
    contains it as a substring, once however often. NULL texts mention nothing,
    NULL and empty names are left out, and names that differ only by case are one.
    The cost grows with the texts and with the number of different name lengths.
    """
    spark = texts.sparkSession
    folder = run_dir(spark, "names")
    names = names.toDF("name").select(fold_case("name").alias("name")).where("name <> ''").distinct()
    names.write.parquet(folder)
    names = spark.read.schema("name string").parquet(folder).withColumn("bytes", F.col("name").cast("binary"))
    n, sizes = names.agg(F.count("*"), F.sort_array(F.collect_set(F.octet_length("name")))).first()
    bitmap = spark.sparkContext.broadcast(_bitmap(names.select("bytes"), n))
    block = BLOCK_CHARACTERS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _flat(batch["bytes"])
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block, "right")) - 1)
                here = offsets[first : last + 1]
                yield from _find(data[here[0] : here[-1]], here - here[0], sizes, bitmap.value)
                first = last

    lowered = texts.toDF("text").where("text is not null").select(fold_case("text").cast("binary").alias("bytes"))
    found = lowered.mapInArrow(run, "bytes binary, texts long").groupBy("bytes").agg(F.sum("texts").alias("texts"))
    return names.join(found, "bytes").select("name", "texts")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column, and where each value begins, with the end as last."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` and ``inverses`` so that ``(sums[b] - sums[a]) * inverses[a]`` is a
    hash of the bytes from a to b, the same wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * np.cumprod(np.full(len(data), _BASE, np.uint64)), out=sums[1:])
    inverses = np.full(len(data) + 1, _INVERSE, np.uint64)
    inverses[0] = 1
    return sums, np.cumprod(inverses)


def _places(hashes: np.ndarray, factor: np.uint64, bits: int) -> np.ndarray:
    """The bit for each hash in a bitmap of ``bits`` bits, a power of two."""
    return ((hashes * factor) >> np.uint64(65 - bits.bit_length())).view(np.int64)


def _bitmap(names: DataFrame, n: int) -> np.ndarray:
    """A bitmap of the names' hashes, put together from parts that Spark builds."""
    bits = min(MOST_BITS, max(PART_BITS, 1 << (BITS_PER_NAME * n).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _flat(batch["bytes"])
            sums, inverses = _sums(data)
            starts, ends = offsets[:-1], offsets[1:]
            for factor in _FACTORS:
                yield pa.record_batch([pa.array(_places((sums[ends] - sums[starts]) * inverses[starts], factor, bits))], ["bit"])
            size = _BEGINNING
            while len(starts):
                starts, ends = starts[ends - starts >= size], ends[ends - starts >= size]
                hashes = (sums[starts + size] - sums[starts]) * inverses[starts]
                yield pa.record_batch([pa.array(np.unique(_places(hashes, _BEGINNING_FACTOR, bits)))], ["bit"])
                size *= 2

    places = names.mapInArrow(run, "bit long").select(F.expr(f"bit div {PART_BITS}").alias("part"), (F.col("bit") % PART_BITS).alias("bit"))
    bitmap = np.zeros((bits // PART_BITS, PART_BITS // 8), np.uint8)
    for r in places.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bitmap[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return bitmap.ravel()


def _find(data: np.ndarray, offsets: np.ndarray, sizes: list[int], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The stretches of some texts that are in the bitmap, with the number of texts
    that hold them."""

    def passes(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
        place = _places(hashes, factor, 8 * len(bitmap))
        return np.flatnonzero((bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1)

    starts, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for first in range(0, len(data) if sizes else 0, PLACES):
        sums, inverses = _sums(data[first : first + PLACES + sizes[-1]])
        at = np.arange(min(PLACES, len(data) - first))
        beginning = _BEGINNING
        for size in sizes:
            while beginning <= size:
                at = at[: np.searchsorted(at, len(sums) - beginning)]
                at = at[passes((sums[at + beginning] - sums[at]) * inverses[at], _BEGINNING_FACTOR)]
                beginning *= 2
            at = at[: np.searchsorted(at, len(sums) - size)]
            hashes = (sums[at + size] - sums[at]) * inverses[at]
            found = passes(hashes, _FACTORS[0])
            for factor in _FACTORS[1:]:
                found = found[passes(hashes[found], factor)]
            starts.append(at[found] + first)
            lengths.append(np.full(len(found), size))
    start, length = np.concatenate(starts), np.concatenate(lengths)
    text = np.searchsorted(offsets, start, "right") - 1
    within = start + length <= offsets[text + 1]
    start, length, text = start[within], length[within], text[within]
    ends = np.concatenate([[0], np.cumsum(length)])
    held = data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)]
    stretches = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(held)]).dictionary_encode()
    n = len(stretches.dictionary)
    pairs = np.sort(text * n + stretches.indices.to_numpy())
    once = pairs[np.diff(pairs, prepend=-1) > 0]
    counts = np.bincount(once % max(n, 1), minlength=n)
    yield pa.record_batch([stretches.dictionary.cast(pa.binary()), pa.array(counts)], ["bytes", "texts"])
