"""Language-model scores from an interpolated, modified Kneser-Ney bigram model.

Spark counts the word pairs of the training texts. The counts are stored as
sorted arrays of hashes in the shared folder, in files of one range of hashes
each, and the tasks that score texts map those files into memory. The model
grows with the corpus, and no task or driver ever holds all of it.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.arrays import SPACES, mix, slices, split, utf8
from mentionlens.session import shared_dir

# Stand for the beginning and the end of a text among the hashes of words.
BEGIN, END = np.uint64(1), np.uint64(2)
# Pairs that a task counts before it passes them on.
HELD_PAIRS = 1 << 21
# A word with a larger share of all pairs has its pairs in every range.
FREQUENT = 1 / 1024

WORD = np.dtype(
    [
        ("word", "<u8"),
        # Times the word occurs, and different words that it follows.
        ("count", "<i8"),
        ("before", "<i8"),
        # As a context: words that follow, and how many do so once, twice and more often.
        ("total", "<i8"),
        ("once", "<i8"),
        ("twice", "<i8"),
        ("often", "<i8"),
    ]
)


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of the token before each, and where each text's
    tokens begin. A text's tokens are its words and one end."""
    words = split(*utf8(texts), SPACES)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END, np.uint64)
    tokens[np.arange(len(words)) + words.text_of_word()] = words.hashes()
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = BEGIN
    return tokens, before, first


@dataclass
class Spread:
    """Over how many ranges of keys the pairs of a first word are spread, as
    powers of two: ``wide`` for the frequent ``words``, in order, and ``narrow``
    for all others. Few ranges keep what is said of a context together, and many
    keep the pairs of a frequent one from meeting in one task."""

    words: np.ndarray
    wide: int = 3
    narrow: int = 3


def pair_keys(before: np.ndarray, tokens: np.ndarray, spread: Spread) -> np.ndarray:
    """Keys of word pairs. The upper part comes from the first word and as many
    bits of the second as its pairs are spread by."""
    bits = np.full(len(before), spread.narrow, np.uint64)
    if len(spread.words):
        at = np.minimum(np.searchsorted(spread.words, before), len(spread.words) - 1)
        bits[spread.words[at] == before] = spread.wide
    context = mix(before + (tokens >> (np.uint64(64) - bits)))
    pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return context & np.uint64(0xFFFF << 48) | pair >> np.uint64(16)


def spread_of(texts: DataFrame, parts: int) -> Spread:
    """How to spread the pairs of the texts over so many ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, before, _ = token_pairs(batch["text"])
            words, counts = np.unique(before, return_counts=True)
            # A word that is frequent overall is so in some slice.
            often = counts >= FREQUENT * len(before)
            yield pa.record_batch([pa.array(words[often].view(np.int64)), pa.array(counts[often])], ["word", "n"])
            yield pa.record_batch([pa.array([None], pa.int64()), pa.array([len(before)])], ["word", "n"])

    counts = texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.where("word is null").first()
    found = counts.where(F.col("word").isNotNull() & (F.col("n") >= FREQUENT / 2 * (total["n"] if total else 0)))
    # At most two in FREQUENT.
    words = np.sort(np.array([r["word"] for r in found.collect()], np.int64).view(np.uint64))
    wide = max(3, math.ceil(math.log2(parts)))
    return Spread(words, wide, max(3, wide - 7))


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The range that a key lies in, of so many equal ones."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder:
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array whole or not at all; repeated tasks write the same."""
    store, path = _open(folder)
    store.create_dir(path)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(array.tobytes())
    store.move(part, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: np.dtype) -> np.ndarray:
    """Map an array into memory; from a store that can't be mapped, by a copy in
    Spark's scratch space, which is gone once it is no longer used."""
    store, path = _open(folder)
    path = f"{path}/{name}"
    if not store.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    scratch = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    with tempfile.TemporaryFile(dir=scratch) as copy, store.open_input_stream(path) as source:
        while block := source.read(1 << 20):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r")


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    add = (np.add.reduceat(v[order], starts) if len(starts) else v for v in values)
    return keys[starts], *add


PAIRS = "part long, contexts binary, runs binary, words binary, counts binary"


def _packed_pairs(before: np.ndarray, tokens: np.ndarray, parts: int, spread: Spread) -> Iterator[pa.RecordBatch]:
    """Counted pairs, a row for each range of keys: contexts with the number of
    their words, then the words."""
    keys, one, counts = np.unique(pair_keys(before, tokens, spread), return_index=True, return_counts=True)
    before, tokens, part = before[one], tokens[one], _part(keys, parts)
    order = np.lexsort((before, part))
    before, tokens, counts, part = before[order], tokens[order], counts[order], part[order]
    cuts = np.searchsorted(part, np.arange(parts + 1))
    rows = []
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        here = slice(cuts[p], cuts[p + 1])
        contexts, runs = np.unique(before[here], return_counts=True)
        data = (contexts, runs.astype(np.uint32), tokens[here], counts[here].astype(np.uint32))
        rows.append((p, *(x.tobytes() for x in data)))
    for row in rows:
        yield pa.record_batch([pa.array([x]) for x in row], ["part", "contexts", "runs", "words", "counts"])


WORDS = "part long, words binary, pairs array<long>"


def _store_pairs(table: pa.Table, folder: str, parts: int, spread: Spread) -> pa.Table:
    """Merge and write one range of pairs; return what it says of single words."""
    part = table["part"][0].as_py()
    columns = {name: table[name].to_pylist() for name in ("contexts", "runs", "words", "counts")}
    runs, counts = (np.frombuffer(b"".join(columns[name]), np.uint32) for name in ("runs", "counts"))
    contexts, tokens = (np.frombuffer(b"".join(columns[name]), np.uint64) for name in ("contexts", "words"))
    before = np.repeat(contexts, runs)
    del columns, contexts
    keys = pair_keys(before, tokens, spread)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.add.reduceat(counts[order], starts, dtype=np.int64)
    before, tokens = before[order[starts]], tokens[order[starts]]
    write_array(folder, f"pairs-{part}", keys[starts])
    write_array(folder, f"counts-{part}", np.minimum(counts, 0xFFFFFFFF).astype("<u4"))
    after = _sums(tokens, counts, np.ones(len(tokens), np.int64))
    as_context = _sums(before, counts, *(np.int64(x) for x in (counts == 1, counts == 2, counts > 2)))
    words = np.zeros(len(after[0]) + len(as_context[0]), WORD)
    for rows, names, values in (
        (slice(len(after[0])), ("word", "count", "before"), after),
        (slice(len(after[0]), None), ("word", "total", "once", "twice", "often"), as_context),
    ):
        for name, value in zip(names, values, strict=True):
            words[name][rows] = value
    words = merge_words(words)
    of = _part(words["word"], parts)
    cuts = np.searchsorted(of, np.arange(parts + 1))
    pairs = [[int((counts == n).sum()) for n in range(1, 5)]] + [[0] * 4] * (parts - 1)
    rows = [(p, words[cuts[p] : cuts[p + 1]].tobytes(), pairs[p]) for p in range(parts)]
    return pa.table([pa.array(x) for x in zip(*rows, strict=True)], ["part", "words", "pairs"])


def merge_words(words: np.ndarray) -> np.ndarray:
    """One record per word, in order, with the sums of its figures."""
    names = WORD.names[1:]
    keys, *sums = _sums(words["word"], *(words[n] for n in names))
    out = np.zeros(len(keys), WORD)
    out["word"] = keys
    for name, value in zip(names, sums, strict=True):
        out[name] = value
    return out


@dataclass
class Model:
    """Where the arrays lie, and the few figures that hold for the whole corpus."""

    folder: str
    parts: int
    spread: Spread
    tokens: int = 0
    kinds: int = 0
    pairs: int = 0
    pair_discounts: tuple = (0.5, 1.0, 1.5)
    word_discounts: tuple = (0.5, 1.0, 1.5)
    # Share of the word distribution that is kept for all words alike.
    spare: float = 1.0


def discounts(n: list[int]) -> tuple[float, float, float]:
    """What is taken off counts of one, two and more, from the numbers of things
    counted one to four times; usual values where a number is missing."""
    if min(n) == 0:
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.0), float(k)) for k in (1, 2, 3))


def _discount(counts: np.ndarray, by: tuple) -> np.ndarray:
    return np.array([0.0, *by])[np.minimum(counts, 3)]


def train(texts: DataFrame, text_column: str) -> Model:
    """Count all given texts and write the model to the shared folder.

    A-Z is lower-cased and words are runs of bytes other than white space. A
    null text is empty. Without rows, every text gets probability one.
    """
    spark = texts.sparkSession
    folder = f"{shared_dir(spark).rstrip('/')}/kneser-ney-{uuid.uuid4().hex}"
    rows = texts.select(F.col(text_column).alias("text"))
    parts = max(1, 2 * rows.rdd.getNumPartitions())
    spread = spread_of(rows, parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in slices(batches, "text"):
            tokens, before, _ = token_pairs(batch["text"])
            held.append((before, tokens))
            if sum(len(x) for x, _ in held) > HELD_PAIRS:
                yield from _packed_pairs(*map(np.concatenate, zip(*held, strict=True)), parts, spread)
                held = []
        if held:
            yield from _packed_pairs(*map(np.concatenate, zip(*held, strict=True)), parts, spread)

    def store_words(table: pa.Table) -> pa.Table:
        words = merge_words(np.frombuffer(b"".join(table["words"].to_pylist()), WORD))
        write_array(folder, f"words-{table['part'][0].as_py()}", words)
        pairs = np.sum(table["pairs"].to_pylist(), axis=0).tolist()
        alone = [int((words["before"] == n).sum()) for n in range(1, 5)]
        # The beginning of a text is a context only, and no token.
        sums = [int(words["count"].sum()), int((words["count"] > 0).sum()), int(words["before"].sum())]
        figures = [*sums, int((words["before"] > 2).sum()), *pairs, *alone]
        return pa.table([pa.array([figures])], ["figures"])

    pairs = rows.mapInArrow(count, PAIRS)
    words = pairs.groupBy("part").applyInArrow(lambda t: _store_pairs(t, folder, parts, spread), WORDS)
    figures = words.groupBy("part").applyInArrow(store_words, "figures array<long>")
    total = figures.agg(*(F.sum(F.col("figures")[i]) for i in range(12))).first()
    if total[0] is None:
        return Model(folder, parts, spread)
    tokens, kinds, distinct, often = total[:4]
    by = discounts(list(total[8:]))
    spare = (by[0] * total[8] + by[1] * total[9] + by[2] * often) / distinct
    return Model(folder, parts, spread, tokens, kinds, distinct, discounts(list(total[4:8])), by, spare)


class Scorer:
    """Looks up figures of words and pairs in the mapped arrays."""

    def __init__(self, model: Model):
        self.model = model
        self.arrays: dict[str, np.ndarray] = {}

    def _array(self, name: str, dtype: np.dtype) -> np.ndarray:
        if name not in self.arrays:
            self.arrays[name] = map_array(self.model.folder, name, dtype)
        return self.arrays[name]

    def _rows(self, keys: np.ndarray, names: tuple[str, str], dtypes: tuple, field: str | None) -> np.ndarray:
        """Values of sorted, distinct keys; zero for those that are missing."""
        out = np.zeros(len(keys), dtypes[1])
        cuts = np.searchsorted(_part(keys, self.model.parts), np.arange(self.model.parts + 1))
        for part in np.flatnonzero(np.diff(cuts)).tolist():
            wanted = keys[cuts[part] : cuts[part + 1]]
            known, values = (self._array(f"{n}-{part}", d) for n, d in zip(names, dtypes, strict=True))
            known = known[field] if field else known
            if len(known):
                row = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                found = known[row] == wanted
                out[cuts[part] : cuts[part + 1]][found] = values[row[found]]
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, tokens known from training, and the log10
        probabilities by the word counts alone and by the model."""
        m = self.model
        tokens, before, first = token_pairs(texts)
        distinct, index = np.unique(np.concatenate([tokens, before]), return_inverse=True)
        words = self._rows(distinct, ("words", "words"), (WORD, WORD), "word") if m.tokens else np.zeros(len(distinct), WORD)
        token, context = index[: len(tokens)], index[len(tokens) :]
        base = np.log10((words["count"] + 0.5) / (m.tokens + 0.5 * (m.kinds + 1)))
        alone = (words["before"] - _discount(words["before"], m.word_discounts)) / max(m.pairs, 1) + m.spare / (m.kinds + 1)
        keys, pair = np.unique(pair_keys(before, tokens, m.spread), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        if m.tokens:
            counts = self._rows(keys, ("pairs", "counts"), (np.dtype("<u8"), np.dtype("<u4")), None).astype(np.int64)
        counts = (counts - _discount(counts, m.pair_discounts))[pair]
        d = m.pair_discounts
        total = np.maximum(words["total"], 1)
        rest = (d[0] * words["once"] + d[1] * words["twice"] + d[2] * words["often"]) / total
        rest[words["total"] == 0] = 1
        chance = counts / total[context] + rest[context] * alone[token]
        # Every text has at least its end.
        known = (words["count"] > 0).astype(np.int64)[token]
        sums = (np.add.reduceat(x, first[:-1]) for x in (known, base[token], np.log10(chance)))
        return dict(zip(("n_tokens", "n_known", "base_score", "score"), (np.diff(first), *sums), strict=True))


def score(documents: DataFrame, text_column: str, model: Model) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with ``n_tokens``,
    ``n_known`` (tokens that training saw), ``base_score`` (log10 probability by
    smoothed word counts), ``score`` (log10 probability by the model) and
    ``perplexity`` of its whole text. A null text consists of its end alone."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    counts = [F.lit(0).cast("long").alias(n) for n in ("n_tokens", "n_known")]
    out = rows.select("row", *counts, F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in slices(batches, "text"):
            found = scorer.score(batch["text"])
            yield pa.record_batch([batch["row"], *map(pa.array, found.values())], ["row", *found])

    scored = rows.mapInArrow(run, out)
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
