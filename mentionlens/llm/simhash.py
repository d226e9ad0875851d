"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Two fingerprints link when few bits differ. Candidates share two of five parts
of the fingerprint, which any two with three or fewer differing bits do. Among
the fingerprints of such a bucket, bit planes are stored vertically, 64
fingerprints to a machine word, so that one pass over the planes updates 64
distances with bitwise counters and stops once all exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mentionlens.llm.arrays import SPACES, slices, split, utf8
from mentionlens.llm.buckets import Near, dealt, spanning_links, whole_groups
from mentionlens.llm.components import connected_components
from mentionlens.session import shared_dir

BITS = 64
SEED = 42


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (a 64-bit number, as a signed long) of each row.

    A-Z is lower-cased, words are runs of bytes other than white space, and a
    shingle is so many words joined by single blanks; fewer words form one
    shingle. A bit is set if it is set in over half of the shingles' hashes,
    repeats included. A null text, or one without words, has fingerprint zero.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.fromiter(_fingerprints(batch["text"], shingle), np.uint64, batch.num_rows)
            yield pa.record_batch([batch["id"], pa.array(found.view(np.int64))], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long")


def _fingerprints(texts: pa.Array, shingle: int) -> Iterator[int]:
    words = split(*utf8(texts), SPACES)
    # The words of all texts, each followed by one blank.
    lengths = words.ends - words.starts + 1
    ends = np.cumsum(lengths)
    source = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(words.starts - (ends - lengths), lengths)
    spaced = np.append(words.data, np.uint8(0x20))[np.minimum(source, len(words.data))]
    spaced[ends - 1] = 0x20
    joined = spaced.tobytes()
    starts, ends = (ends - lengths).tolist(), (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if a == b:
            yield 0
            continue
        last = ends[min(a + shingle, b) - 1 : b]
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[a:b], last, strict=False)], np.uint64)
        ones = np.zeros(BITS, np.int64)
        for part in range(0, len(hashes), 1 << 16):
            octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        yield int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def near_duplicates(
    documents: DataFrame, id_column: str, text_column: str, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """One row per row of ``documents``: ``id``, ``fingerprint`` and
    ``component``, the smallest id that it reaches over fingerprints that
    differ in at most ``radius`` bits.

    Texts with equal fingerprints link, those without words among them.
    Repeated ids keep their rows; null ids take part, but a component is named
    by a null only if it has no other id. An empty table gives no rows.
    """
    shared_dir(documents.sparkSession)
    prints = fingerprints(documents, id_column, text_column, shingle).checkpoint()
    kinds = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    linked = connected_components(links(kinds.select("fingerprint"), radius))
    kinds = kinds.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    kinds = kinds.withColumn("component", F.coalesce("component", "fingerprint"))
    names = kinds.groupBy("component").agg(F.min("first").alias("name"))
    named = kinds.join(names, "component").select("fingerprint", F.col("name").alias("component"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")


def one_per_group(
    documents: DataFrame, id_column: str, text_column: str, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: that of the
    smallest id. A row without an id stays only if its group has no other, and
    of rows that repeat id and text one stays."""
    key = F.struct(F.col(id_column).isNull(), F.col(id_column), F.xxhash64(text_column)).alias("key")
    found = near_duplicates(documents.select(key, F.col(text_column).alias("text")), "key", "text", shingle, radius)
    kept = found.select(F.col("component").alias("key")).distinct()
    rows = documents.select(F.struct("*").alias("row"), key).join(kept, "key", "left_semi")
    place = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("place", place).where("place = 1").select("row.*")


def buckets(fingerprint: Column, radius: int) -> Column:
    """Keys of which fingerprints within the radius share at least one: of
    radius + 2 parts, any two that so few bits leave unchanged."""
    parts = radius + 2
    edges = [BITS * i // parts for i in range(parts + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    keys = []
    for i, (x, y) in enumerate(combinations(masks, 2)):
        mask = x | y
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(i).alias("pair"), fingerprint.bitwiseAND(F.lit(signed)).alias("value")))
    return F.array(*keys)


def links(kinds: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints, enough of them to connect all that
    links within the radius connect."""
    keyed = kinds.select("fingerprint", F.explode(buckets(F.col("fingerprint"), radius)).alias("bucket"))
    rows = dealt(keyed, "bucket", "fingerprint", keyed.groupBy("bucket").count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            prints = table["fingerprint"].to_numpy()
            ends = spanning_links(table["group"].to_numpy(), lambda order: comparer(prints[order], radius))
            yield pa.record_batch([pa.array(prints[x]) for x in ends], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def _packed(flags: np.ndarray) -> np.ndarray:
    """Booleans as 64-bit words, the first in the lowest bit, with a spare word."""
    words = np.zeros((len(flags) + 63) // 64 + 1, np.uint64)
    octets = np.packbits(flags, bitorder="little")
    words.view(np.uint8)[: len(octets)] = octets
    return words


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row j holds bit j of all fingerprints, 64 of them to a word."""
    return np.stack([_packed((prints >> np.uint64(j)) & np.uint64(1) != 0) for j in range(BITS)])


def comparer(prints: np.ndarray, radius: int) -> Near:
    """Compares fingerprints by their bit planes."""
    planes = bit_planes(prints.view(np.uint64))
    return lambda shift, compare: within(planes, shift, compare, radius)


def within(planes: np.ndarray, shift: int, compare: np.ndarray, radius: int) -> np.ndarray:
    """For each i marked in ``compare``, whether fingerprints i and i + shift
    differ in at most ``radius`` bits."""
    far = ~_packed(compare)
    n = len(far) - 1
    skip, bits = shift // 64, np.uint64(shift % 64)
    counters = [np.zeros(n, np.uint64) for _ in range((radius + 1).bit_length())]
    far = far[:n]
    for j, plane in enumerate(planes):
        other = plane[skip : skip + n] >> bits
        if bits:
            above = plane[skip + 1 : skip + 1 + n] << (np.uint64(64) - bits)
            other[: len(above)] |= above
        carry = plane[:n] ^ other
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        reached = ~np.uint64(0)
        for i, counter in enumerate(counters):
            reached = reached & (counter if (radius + 1) >> i & 1 else ~counter)
        far = far | reached
        if j % 4 == 3 and far.min() == ~np.uint64(0):
            break
    return np.unpackbits((~far).view(np.uint8), bitorder="little")[: len(compare)].astype(bool)
