"""Toxicity scores from non-negative positive-unlabelled learning.

Confirmed toxic texts are the only labels. All other text is unlabelled: mostly
harmless, but with its share of toxic texts. The risk of calling a text harmless
is estimated on unlabelled text and corrected by what toxic texts contribute to
it at their known share; the corrected part is kept from falling below zero,
where the classifier would only be learning its examples by heart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.arrays import NOT_ALPHANUMERIC, slices, span_hashes, split, utf8
from mentionlens.session import shared_dir

# Words and their beginnings of these lengths in bytes, which stand for word
# stems, are hashed to so many bits; so many of them become features.
STEMS = (4, 5, 6)
HASH_BITS = 22
FEATURES = 512
# A feature must be commoner in toxic texts by so many standard errors.
SIGNIFICANT = 4
# The share of toxic texts is read off so many of the best features.
MARKERS = 20


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and stems of the texts, and the text of each."""
    words = split(*utf8(texts), NOT_ALPHANUMERIC)
    longer = [np.flatnonzero(words.ends - words.starts > n) for n in STEMS]
    starts = np.concatenate([words.starts, *(words.starts[x] for x in longer)])
    ends = np.concatenate([words.ends, *(words.starts[x] + n for n, x in zip(STEMS, longer, strict=True))])
    text = words.text_of_word()
    codes = span_hashes(words.data, starts, ends) >> np.uint64(64 - HASH_BITS)
    return codes.astype(np.int64), np.concatenate([text, *(text[x] for x in longer)])


class Classifier:
    """Logistic regression on which of the chosen words and stems a text contains."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.index = np.full(1 << HASH_BITS, -1, np.int16)
        self.index[codes] = np.arange(len(codes))
        self.weights = np.zeros(len(codes))
        self.bias = 0.0

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text and feature, each once."""
        codes, text = word_codes(texts)
        feature = self.index[codes]
        found = feature >= 0
        pairs = np.unique(text[found] * len(self.codes) + feature[found])
        return pairs // max(1, len(self.codes)), pairs % max(1, len(self.codes))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probabilities that the texts are toxic."""
        text, feature = self.present(texts)
        return _sigmoid(self.bias + np.bincount(text, self.weights[feature], minlength=len(texts)))

    def fit(self, toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05) -> None:
        """Minimise the non-negative risk with Adam over all given rows.

        ``toxic`` and ``unlabelled`` are 0/1 matrices with a column for each feature.
        """
        moments = np.zeros((2, len(self.codes) + 1))
        for step in range(1, steps + 1):
            p, u = (_sigmoid(x @ self.weights.astype(x.dtype) + self.bias) for x in (toxic, unlabelled))
            # Logistic loss of calling a text harmless, on unlabelled text less the toxic share.
            harmless = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
            pull_p, pull_u = -prior * p / len(p), u / len(u)
            if harmless < 0:
                pull_p, pull_u = -pull_p, -pull_u
            else:
                pull_p = pull_p + prior * (p - 1) / len(p)
            pull_p, pull_u = pull_p.astype(toxic.dtype), pull_u.astype(unlabelled.dtype)
            slope = np.append(pull_p @ toxic + pull_u @ unlabelled + 1e-4 * self.weights, pull_p.sum() + pull_u.sum())
            moments[0] = 0.9 * moments[0] + 0.1 * slope
            moments[1] = 0.999 * moments[1] + 0.001 * slope**2
            move = moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
            self.weights -= rate * move[:-1]
            self.bias -= rate * move[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _drawn(rows: DataFrame, sample: int) -> DataFrame:
    """All rows, or about ``sample`` of them if there are more."""
    n = rows.count()
    return rows.sample(sample / n, seed=7) if n > sample else rows


def learn(documents: DataFrame, id_column: str, text_column: str, toxic: DataFrame, sample: int = 10_000) -> Classifier:
    """A classifier from ``documents``, all of them unlabelled, and from those
    whose id is among the confirmed ones in the column of ``toxic``.

    The features are up to ``FEATURES`` words and stems that are most clearly
    commoner in toxic texts. Words that only toxic texts use show how many of the
    unlabelled texts are toxic: they are as much rarer there. Both are counted
    over all unlabelled texts. About ``sample`` confirmed rows are used at most,
    and as many others for the steps that fit the weights, drawn at random with a
    fixed seed. Null texts are empty. Without rows on a side, or without such
    words, the classifier gives every text the score 0.
    """
    shared_dir(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The drawn ids are few, whatever the tables' size, so no text is shuffled to meet them.
    ids = _drawn(toxic.toDF("id").distinct(), sample)
    confirmed = rows.join(F.broadcast(ids), "id", "left_semi").select(F.lit(True).alias("toxic"), "text").checkpoint()
    unlabelled = rows.select(F.lit(False).alias("toxic"), "text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts with each word, in unlabelled and in confirmed ones.
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in slices(batches, "text", 1 << 20):
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            codes, text = word_codes(batch["text"])
            once = np.unique(text << HASH_BITS | codes)
            words = once & ((1 << HASH_BITS) - 1) | is_toxic[once >> HASH_BITS] << HASH_BITS
            words, found = np.unique(words, return_counts=True)
            counts.reshape(-1)[words] += found.astype(np.int32)
        words = np.flatnonzero(counts.any(axis=0))
        columns = (words, *counts[::-1, words].astype(np.int64))
        yield pa.record_batch([pa.array(x) for x in columns], ["word", "toxic", "other"])

    n_toxic, n_other = confirmed.count(), rows.count()
    counts = confirmed.union(unlabelled).mapInArrow(count_words, "word long, toxic long, other long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    in_toxic, in_other = F.col("toxic") / F.lit(max(1, n_toxic)), F.col("other") / F.lit(max(1, n_other))
    share = (F.col("toxic") + F.col("other") + 1) / (n_toxic + n_other + 2)
    error = F.sqrt(share * (1 - share) * (1 / max(1, n_toxic) + 1 / max(1, n_other)))
    rated = counts.select("word", ((in_toxic - in_other) / error).alias("gap"), F.try_divide(in_other, in_toxic).alias("ratio"))
    best = rated.where(F.col("gap") >= SIGNIFICANT).orderBy(F.desc("gap"), "word").limit(FEATURES).collect()
    model = Classifier(np.array(sorted(r["word"] for r in best), np.int64))
    if not best or not n_other:
        model.bias = -np.inf
        return model
    prior = float(np.clip(np.median([r["ratio"] for r in best[:MARKERS]]), 1e-4, 0.5))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            text, feature = shared.value.present(batch["text"])
            found = np.zeros((batch.num_rows, len(shared.value.codes)), bool)
            found[text, feature] = True
            packed = pa.array([row.tobytes() for row in np.packbits(found, axis=1)], pa.binary())
            yield pa.record_batch([batch["toxic"], packed], ["toxic", "features"])

    table = confirmed.union(_drawn(unlabelled, sample)).mapInArrow(features, "toxic boolean, features binary").toArrow()
    side = table["toxic"].to_numpy()
    packed = np.frombuffer(b"".join(table["features"].to_pylist()), np.uint8).reshape(len(side), -1)
    matrix = np.unpackbits(packed, axis=1, count=len(model.codes)).astype(np.float32)
    model.fit(matrix[side], matrix[~side], prior)
    return model


def score(documents: DataFrame, text_column: str, model: Classifier) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with the ``score`` of
    its whole text from 0 to 1; a null or empty text has the score of no words."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            yield pa.record_batch([batch["row"], pa.array(shared.value.scores(batch["text"]))], ["row", "score"])

    return rows.mapInArrow(run, rows.select("row", F.lit(0.0).alias("score")).schema)
