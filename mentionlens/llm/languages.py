"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes, with the
counts of the bytes that follow them. A byte that a context has not seen costs
an escape and is coded by the next shorter context. With the counts frozen, the
code length of a text is a sum over its bytes, and the language that codes the
text shortest is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.arrays import LOWER, slices, utf8

ORDER = 4
UNKNOWN = "und"
# Bytes whose code lengths are held at once.
PART_BYTES = 1 << 20
# What stands before the first byte of a text.
BEFORE = 0x0A


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte of the texts, itself and the ``ORDER`` bytes before it in
    its text, as one number; A-Z is lower-cased."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(data)) + ORDER * (text + 1)
    padded = np.full(len(data) + ORDER * (len(offsets) - 1), BEFORE, np.int64)
    padded[at] = LOWER[data]
    codes = padded.copy()
    for back in range(1, ORDER + 1):
        codes[back:] |= padded[:-back] << (8 * back)
    return codes[at]


class ContextTrees:
    """Code lengths, in bits, of all byte strings seen in training; one column
    for each language."""

    def __init__(self, languages: list[str], codes: np.ndarray, language: np.ndarray, counts: np.ndarray):
        self.languages = languages
        # Per length of string: the strings, their code lengths, the contexts, and their escapes.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for length in range(1, ORDER + 2):
            strings, row = np.unique(codes & ((1 << 8 * length) - 1), return_inverse=True)
            seen = np.zeros((len(strings), len(languages)))
            np.add.at(seen, (row, language), counts)
            contexts, of = np.unique(strings >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            whole = np.maximum(total + kinds, 1)
            escapes = -np.log2(np.where(kinds > 0, kinds / whole, 1))
            shorter = self._shorter(strings, length - 1)
            bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / whole[of]), escapes[of] + shorter)
            self.levels.append((strings, bits.astype(np.float32), contexts, escapes.astype(np.float32)))

    def _shorter(self, codes: np.ndarray, length: int) -> np.ndarray:
        """Code lengths of the last bytes given ``length`` - 1 bytes of context."""
        if length == 0:
            return np.full((len(codes), len(self.languages)), 8, np.float32)
        strings, bits, contexts, escapes = self.levels[length - 1]
        codes = codes & ((1 << 8 * length) - 1)
        row = np.minimum(np.searchsorted(strings, codes), len(strings) - 1)
        out = bits[row]
        new = np.flatnonzero(strings[row] != codes)
        if len(new):
            codes = codes[new]
            row = np.minimum(np.searchsorted(contexts, codes >> 8), len(contexts) - 1)
            known = (contexts[row] == codes >> 8)[:, None]
            out[new] = np.where(known, escapes[row], 0) + self._shorter(codes, length - 1)
        return out

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text. Long texts are scored in
        parts, whose bits add up."""
        codes = byte_strings(data, offsets)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        for start in range(0, len(codes), PART_BYTES):
            bits = self._shorter(codes[start : start + PART_BYTES], ORDER + 1)
            edges = np.clip(offsets - start, 0, len(bits))
            filled = np.flatnonzero(np.diff(edges))
            out[filled] += np.add.reduceat(bits, edges[filled], axis=0, dtype=np.float64)
        return out


def learn(labelled: DataFrame, text_column: str, language_column: str, sample: int = 2000) -> ContextTrees | None:
    """Context trees from about ``sample`` rows of each language, drawn at
    random with a fixed seed; rows without text or language are left out.
    None if no rows remain.

    The number of distinct byte strings, which the driver receives, is bounded
    by the sample and not by the table.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).dropna()
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    drawn = rows.sampleBy("language", {k: min(1.0, sample / n) for k, n in sizes.items()}, seed=7)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names = batch["language"].to_numpy(zero_copy_only=False)
            data, offsets = utf8(batch["text"])
            codes, owner = byte_strings(data, offsets), np.repeat(names, np.diff(offsets))
            for name in dict.fromkeys(names):
                strings, counts = np.unique(codes[owner == name], return_counts=True)
                columns = [pa.array([name] * len(strings), pa.string()), pa.array(strings), pa.array(counts)]
                yield pa.record_batch(columns, ["language", "code", "n"])

    counted = drawn.mapInArrow(run, "language string, code long, n long")
    table = counted.groupBy("language", "code").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return None
    languages, index = np.unique(table["language"].to_numpy().astype(str), return_inverse=True)
    return ContextTrees(languages.tolist(), table["code"].to_numpy(), index, table["n"].to_numpy())


def identify(documents: DataFrame, text_column: str, trees: ContextTrees | None) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with the ``language``
    of its text and the ``score``, the probability that the code lengths give
    that language among those learned.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing was learned. Ties go to the first language by name. Whole
    texts are scored.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    rows = rows.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    model = documents.sparkSession.sparkContext.broadcast(trees)
    out = rows.select("row", F.lit("").alias("language"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            known = batch["letters"].to_numpy(zero_copy_only=False).astype(bool)
            if model.value is None:
                known[:] = False
                names, score = np.full(len(known), UNKNOWN), np.zeros(len(known))
            else:
                bits = model.value.code_lengths(*utf8(batch["text"]))
                best = bits.argmin(axis=1)
                names = np.array(model.value.languages)[best]
                score = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
            names = pa.array(np.where(known, names, UNKNOWN).tolist(), pa.string())
            yield pa.record_batch([batch["row"], names, pa.array(np.where(known, score, 0))], ["row", "language", "score"])

    return rows.mapInArrow(run, out)
