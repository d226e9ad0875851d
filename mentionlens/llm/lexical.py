"""Ranked search by words, over an index whose documents lie in strata of equal length.

How much a word's occurrences count depends on their number and on the
document's length alone. Lengths are rounded to a normaliser, a whole percentage
of the average length, and the documents of each part of the index are grouped
by it. Within such a stratum, a word's postings are sorted by frequency, so the
impact of a frequency is computed once for all documents that share it. The
highest impacts add up to a bound of what a stratum can hold for a query: strata
are visited by falling bound, until it is below the best scores found so far.

Every part is searched on its own, for many queries at once, and only the best
documents of each task are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm.arrays import NOT_ALPHANUMERIC, ranges, slices, split, utf8
from mentionlens.session import shared_dir

# How far a document's length counts, in per cent, and how soon further
# occurrences of a word stop counting, in thousandths.
LENGTH_SHARE = 75
SATURATION = 800
# Impacts and weights are whole numbers of these units.
IMPACT_UNIT = 1_000_000
WEIGHT_UNIT = 1000
# Text that makes one part of the index, and queries that are searched together.
PART_BYTES = 8 << 20
BLOCK_QUERIES = 256
# Blocks of queries whose best documents a task holds before it passes them on.
HELD_BLOCKS = 64
# Strata visited for a query before the first look at its bounds.
FIRST_VISITS = 4

PARTS = "ids array<long>, normalisers binary, terms binary, ends binary, docs binary, counts binary"


@dataclass
class Index:
    """Where the parts lie, how many documents have terms, and how many terms they have."""

    folder: str
    documents: int = 0
    terms: int = 0


def normaliser(length: int, index: Index) -> int:
    """A document's length as a percentage of the average, as far as it counts."""
    return 100 - LENGTH_SHARE + LENGTH_SHARE * length * index.documents // index.terms


def build(documents: DataFrame, id_column: str, text_column: str) -> Index:
    """Index all ``documents`` in the shared folder, by whole-number ids.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. Documents without an id or without terms (null, empty or blank
    texts) take no part; rows that repeat an id are documents of their own.
    """
    folder = f"{shared_dir(documents.sparkSession).rstrip('/')}/lexical-{uuid.uuid4().hex}"
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lengths = np.diff(split(*utf8(batch["text"]), NOT_ALPHANUMERIC).first)
            yield pa.record_batch([pa.array([int(np.count_nonzero(lengths))]), pa.array([int(lengths.sum())])], ["documents", "terms"])

    sums = rows.select("text").mapInArrow(measure, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    index = Index(folder, *(x or 0 for x in sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PART_BYTES):
            yield from index_part(batch["id"].to_numpy(), batch["text"], index)

    # Small row groups, so that readers hold few parts at a time.
    rows.mapInArrow(run, PARTS).write.option("parquet.block.size", 4 * PART_BYTES).parquet(folder)
    return index


def index_part(ids: np.ndarray, texts: pa.Array, index: Index) -> Iterator[pa.RecordBatch]:
    """One part: its documents by normaliser, and the postings of each term by
    normaliser and falling frequency. Nothing if no text has terms."""
    words = split(*utf8(texts), NOT_ALPHANUMERIC)
    if not len(words):
        return
    lengths = np.diff(words.first)
    distinct, back = np.unique(lengths, return_inverse=True)
    normalisers = np.array([normaliser(n, index) for n in distinct.tolist()])[back]
    order = np.argsort(normalisers, kind="stable")
    order = order[lengths[order] > 0]
    place = np.zeros(len(ids), np.int64)
    place[order] = np.arange(len(order))
    terms, of = np.unique(words.hashes(), return_inverse=True)
    pairs, counts = np.unique(of * len(order) + place[words.text_of_word()], return_counts=True)
    term, doc = np.divmod(pairs, len(order))
    strata = np.unique(normalisers[order], return_inverse=True)[1]
    by = np.lexsort((-counts, term * len(order) + strata[doc]))
    columns = {
        "normalisers": normalisers[order].astype("<i8"),
        "terms": terms.astype("<u8"),
        "ends": np.searchsorted(term, np.arange(len(terms)), "right").astype("<u4"),
        "docs": doc[by].astype("<u4"),
        "counts": counts[by].astype("<u4"),
    }
    packed = [pa.array([x.tobytes()]) for x in columns.values()]
    yield pa.record_batch([pa.array([ids[order]]), *packed], ["ids", *columns])


def exact_sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of whole numbers by place; each half of their digits fits a double."""
    low, high = (np.bincount(at, part, size).astype(np.int64) for part in (values & 0x3FFFFFF, values >> 26))
    return (high << 26) + low


class Queries:
    """A block of queries: the weight of each term in each query, and the best
    documents found for them so far."""

    def __init__(self, items: pa.Array, terms: np.ndarray, weights: np.ndarray, k: int):
        items = items.dictionary_encode()
        self.items, self.k = items.dictionary, k
        order = np.argsort(terms.view(np.uint64), kind="stable")
        self.terms, first = np.unique(terms.view(np.uint64)[order], return_index=True)
        self.first, self.sizes = first, np.diff(first, append=len(terms))
        self.query, self.weight = items.indices.to_numpy()[order].astype(np.int64), weights[order]
        # Query, score and id of the best documents, and the score that a further one needs.
        self.best = tuple(np.empty(0, np.int64) for _ in range(3))
        self.needed = np.ones(len(self.items), np.int64)

    def keep_best(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in zip(self.best, (query, score, ids), strict=True))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < self.k]
        self.best = query[rank < self.k], score[order], ids[order]
        last = rank == self.k - 1
        self.needed[query[last]] = self.best[1][np.searchsorted(self.best[0], query[last], "right") - 1]

    def search(self, part: dict[str, np.ndarray]) -> None:
        """Look for better documents in one part of the index."""
        at = np.minimum(np.searchsorted(part["terms"], self.terms), len(part["terms"]) - 1)
        mine = np.flatnonzero(part["terms"][at] == self.terms)
        begins = np.append(0, part["ends"]).astype(np.int64)
        sizes = begins[at[mine] + 1] - begins[at[mine]]
        postings = ranges(begins[at[mine]], sizes)
        if not len(postings):
            return
        term = np.repeat(mine, sizes)
        doc, count = part["docs"][postings].astype(np.int64), part["counts"][postings].astype(np.int64)
        normalisers, stratum_of = np.unique(part["normalisers"], return_inverse=True)
        stratum = stratum_of[doc]
        # Postings of a term in a stratum form a group; those of one frequency in it, a run.
        group = np.append(True, (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1]))
        run = group | np.append(True, count[1:] != count[:-1])
        runs = np.flatnonzero(run)
        scaled = 1000 * count[runs]
        impacts = (1000 * IMPACT_UNIT * count[runs]) // (scaled + SATURATION * normalisers[stratum[runs]] // 100)
        impact = impacts[np.cumsum(run) - 1]
        groups = np.flatnonzero(group)
        n_postings = np.diff(groups, append=len(doc))

        # Each group of each query that has its term. The first posting has the highest impact.
        pair_group = np.repeat(np.arange(len(groups)), self.sizes[term[groups]])
        pair_term = ranges(self.first[term[groups]], self.sizes[term[groups]])
        query, weight = self.query[pair_term], self.weight[pair_term]
        cell = query * len(normalisers) + stratum[groups][pair_group]
        bounds = exact_sums(cell, weight * impact[groups][pair_group], len(self.items) * len(normalisers))
        bounds = bounds.reshape(len(self.items), -1)
        order = np.argsort(-bounds, axis=1, kind="stable")
        visit = np.empty_like(order)
        np.put_along_axis(visit, order, np.arange(order.shape[1])[None], axis=1)
        done, until = 0, FIRST_VISITS
        while done < order.shape[1]:
            due = (visit >= done) & (visit < until) & (bounds >= self.needed[:, None])
            if not due.any():
                break
            chosen = np.flatnonzero(due.ravel()[cell])
            here = n_postings[pair_group[chosen]]
            posting = ranges(groups[pair_group[chosen]], here)
            gains = np.repeat(weight[chosen], here) * impact[posting]
            place = np.repeat(query[chosen], here) * len(part["ids"]) + doc[posting]
            scores = exact_sums(place, gains, len(self.items) * len(part["ids"])).reshape(len(self.items), -1)
            found = np.nonzero(scores >= self.needed[:, None])
            self.keep_best(found[0], scores[found], part["ids"][found[1]])
            done, until = until, 4 * until


def search(index: Index, queries: DataFrame, id_column: str, text_column: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query text: ``query_id``, ``rank`` (from
    1), ``id`` and ``score``, ties to the smaller id.

    A score adds up, over the query's terms with their repeats, the term's weight
    (the rarer, the higher) times its impact in the document. Documents that
    score nothing are left out, so a null, empty or blank query has no rows, and
    neither has one without an id. Rows that repeat an id are one query.

    Queries are searched in blocks. Spark sends small ones to every task, and
    otherwise pairs blocks with parts of the index.
    """
    spark = queries.sparkSession
    folder = f"{index.folder}-queries-{uuid.uuid4().hex}"
    texts = queries.select(F.col(id_column).alias("query_id"), F.col(text_column).alias("text")).where("query_id is not null")
    kind = texts.schema["query_id"].dataType.simpleString()
    parts = spark.read.schema(PARTS).parquet(index.folder)

    def read_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split(*utf8(batch["text"]), NOT_ALPHANUMERIC)
            ids = batch["query_id"].take(pa.array(words.text_of_word()))
            yield pa.record_batch([ids, pa.array(words.hashes().view(np.int64))], ["query_id", "term"])

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, ends in zip(batch["terms"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                columns = np.frombuffer(terms, np.int64), np.diff(np.frombuffer(ends, np.uint32), prepend=0).astype(np.int64)
                yield pa.record_batch([pa.array(x) for x in columns], ["term", "documents"])

    asked = texts.mapInArrow(read_terms, f"query_id {kind}, term long").groupBy("query_id", "term").count()
    asked.write.parquet(f"{folder}/terms")
    asked = spark.read.parquet(f"{folder}/terms")
    holding = parts.select("terms", "ends").mapInArrow(read_documents, "term long, documents long")
    holding = holding.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("documents"))
    weight = F.floor(WEIGHT_UNIT * F.log((2.0 * index.documents + 2) / (2 * F.col("documents") + 1)))
    weighted = asked.join(holding, "term").select("query_id", "term", (weight * F.col("count")).alias("weight"))
    blocks = -(-asked.select("query_id").distinct().count() // BLOCK_QUERIES) or 1
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")
    packed = weighted.groupBy(block).agg(F.collect_list(F.struct("query_id", "term", "weight")).alias("asked"))
    packed.select("block", *(F.col("asked")[c].alias(f"asked_{c}") for c in weighted.columns)).write.parquet(f"{folder}/blocks")

    def best(held: dict[int, Queries]) -> Iterator[pa.RecordBatch]:
        for block in held.values():
            query, score, ids = block.best
            yield pa.record_batch([block.items.take(pa.array(query)), pa.array(ids), pa.array(score)], ["query_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Queries] = {}
        kinds = {"normalisers": np.int64, "terms": np.uint64, "ends": np.uint32, "docs": np.uint32, "counts": np.uint32}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                number = row["block"].as_py()
                if number not in held:
                    if len(held) == HELD_BLOCKS:
                        yield from best(held)
                        held = {}
                    terms, weights = (row[f"asked_{c}"].values.to_numpy() for c in ("term", "weight"))
                    held[number] = Queries(row["asked_query_id"].values, terms, weights, k)
                part = {name: np.frombuffer(row[name].as_buffer(), kind) for name, kind in kinds.items()}
                held[number].search(part | {"ids": row["ids"].values.to_numpy()})
        yield from best(held)

    pairs = parts.crossJoin(spark.read.parquet(f"{folder}/blocks"))
    found = pairs.mapInArrow(run, f"query_id {kind}, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
