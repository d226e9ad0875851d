"""Token counts of texts by a shortcut for whole tokens.

Most pre-tokens of ordinary text are a vocabulary entry of their own. Which
entries the tokenizer really gives back as one token is proved beforehand, by
encoding each of them alone; texts then need only look those up. The tokenizer
merges the other pre-tokens, each distinct one once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mentionlens.llm.arrays import slices
from mentionlens.llm.byte_pairs import PATTERN, REMEMBERED, REMEMBERED_LENGTH, read_vocabulary


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that are one token when encoded alone."""
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    # Parts of characters decode to a replacement sign, which is more tokens.
    return [text for i, (text, e) in enumerate(zip(texts, encoded, strict=True)) if e.ids == [i]]


class Counter:
    """Counts tokens of texts; made once per task."""

    def __init__(self, definition: str, whole: list[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = regex.compile(PATTERN).findall
        self.one = dict.fromkeys(whole, 1)
        self.known = dict(self.one)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        split, marks = [], []
        for text in texts:
            # The strings of special tokens are one token each, wherever they stand.
            parts = self.special.split(text or "")
            marks.append(len(parts) - 1)
            split.append([piece for part in parts for piece in self.split(part)])
        new = list({piece for pieces in split for piece in pieces if piece not in self.known})
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        found = {piece: len(e) for piece, e in zip(new, encoded, strict=True)}
        if len(self.known) + len(found) > REMEMBERED:
            self.known = self.one | {p: self.known[p] for pieces in split for p in pieces if p in self.known}
        self.known |= found
        counts = [n + sum(map(self.known.__getitem__, pieces)) for n, pieces in zip(marks, split, strict=True)]
        for piece in found:
            if len(piece) > REMEMBERED_LENGTH:
                del self.known[piece]
        return counts


def count_tokens(documents: DataFrame, text_column: str, tokenizer_path: str) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, with ``n_bytes`` (UTF-8)
    and ``n_tokens`` of its text, as the byte-level BPE tokenizer at
    ``tokenizer_path`` gives them without adding special tokens.

    A null text counts as empty. Strings of special tokens inside a text count
    as that one token, which is the tokenizer's default. Texts are counted
    whole, whatever their length.
    """
    spark = documents.sparkSession
    definition = read_vocabulary(spark, tokenizer_path)
    shared = spark.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))
    rows = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = rows.select("row", "text", size.alias("n_bytes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(*shared.value)
        for batch in slices(batches, "text", 1 << 20):
            counts = pa.array(counter.count(batch["text"].to_pylist()), pa.int64())
            yield pa.record_batch([batch["row"], batch["n_bytes"], counts], ["row", "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, rows.select("row", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema)
