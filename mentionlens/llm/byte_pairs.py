"""Byte-level BPE encoding and decoding with a sentencepiece model that is
written straight from a vocabulary of ranks; nothing is trained.

Every byte stands for one printable character, so the vocabulary's byte strings
become ordinary pieces. A piece's score is its negative rank: sentencepiece
merges the pair of highest score first, which is the pair of lowest rank.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm.arrays import slices

# How texts are split before merging: contractions, words, numbers, other
# signs (each with one blank before it), and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens of which a worker remembers the ids, and the longest such.
REMEMBERED = 1 << 19
REMEMBERED_LENGTH = 64

# One printable character for each byte: itself where it is one, else from 256 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHARACTERS = {b: chr(b) for b in _PRINTABLE}
_CHARACTERS |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _CHARACTERS)}


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file: a local path is read by the driver, a URI
    by Spark."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    return Path(path).read_text()


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: per line a base64 token and its rank."""
    pairs = map(str.split, filter(None, read_vocabulary(spark, path).split("\n")))
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised BPE model: the token of rank r is piece r."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    pieces = b"".join(
        _field(1, _field(1, "".join(map(_CHARACTERS.__getitem__, token)).encode()) + _field(2, -float(rank)))
        for rank, token in enumerate(tokens)
    )
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    # Trainer: BPE; no begin, end or padding piece (-1 as an unsigned number).
    trainer = _field(3, 2) + _field(40, len(tokens)) + b"".join(_field(i, (1 << 64) - 1) for i in (41, 42, 43))
    # Normaliser: identity; no added, removed or escaped blanks.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return pieces + unknown + _field(2, trainer) + _field(3, normaliser)


class Codec:
    """Encodes and decodes texts; made once per task."""

    def __init__(self, model: bytes, pattern: str = PATTERN):
        self.split = regex.compile(pattern).findall
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte = {c: b for b, c in _CHARACTERS.items()}
        size = self.processor.get_piece_size() - 1
        pieces = map(self.processor.id_to_piece, range(size))
        self.tokens = [bytes(map(byte.__getitem__, piece)) for piece in pieces]
        # A pre-token that is in the vocabulary is one token, even where merges don't lead to it.
        self.whole = {token: struct.pack("<I", i) for i, token in enumerate(self.tokens)}
        self.known: dict[str, bytes] = {}

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        split = [self.split(text or "") for text in texts]
        new = {piece for pieces in split for piece in pieces if piece not in self.known}
        found = self._encode_pieces(list(new))
        if len(self.known) + len(found) > REMEMBERED:
            self.known = {p: self.known[p] for pieces in split for p in pieces if p in self.known}
        self.known |= found
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4") for pieces in split]
        for piece in found:
            if len(piece) > REMEMBERED_LENGTH:
                del self.known[piece]
        return ids

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        found, rest = {}, []
        for piece in pieces:
            data = piece.encode()
            if data in self.whole:
                found[piece] = self.whole[data]
            else:
                rest.append((piece, "".join(map(_CHARACTERS.__getitem__, data))))
        encoded = self.processor.encode([mapped for _, mapped in rest], num_threads=1) if rest else []
        for (piece, _), ids in zip(rest, encoded, strict=True):
            found[piece] = np.array(ids, "<u4").tobytes()
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode(documents: DataFrame, text_column: str, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Every row of ``documents`` as the struct ``row``, the ``ids`` of its
    text, the same as little-endian 32-bit numbers in ``id_bytes``, and
    ``decoded``: the bytes that those ids give back.

    Special tokens are never added, and their strings in a text are ordinary
    text. A null or empty text has no ids and decodes to no bytes. Texts are
    encoded whole, whatever their length. The vocabulary, a fixed file of about
    a megabyte, is sent to the tasks as a model.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(sentencepiece_model(read_ranks(spark, ranks_path)))
    rows = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    nothing = F.lit(b"")
    out = rows.select("row", F.array().cast("array<int>").alias("ids"), nothing.alias("id_bytes"), nothing.alias("decoded"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model.value, pattern)
        for batch in slices(batches, "text", 1 << 20):
            ids = codec.encode_all(batch["text"].to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            values = pa.array(np.concatenate(ids).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(offsets), values)
            data = pa.array([x.tobytes() for x in ids], pa.binary())
            decoded = pa.array([codec.decode(x) for x in ids], pa.binary())
            yield pa.record_batch([batch["row"], lists, data, decoded], ["row", "ids", "id_bytes", "decoded"])

    return rows.mapInArrow(run, out.schema)


def decode(encoded: DataFrame, ids_column: str, ranks_path: str) -> DataFrame:
    """Every row as the struct ``row``, and the ``text`` that its ids stand for;
    null ids give a null text, and bytes that are no UTF-8 a replacement sign."""
    spark = encoded.sparkSession
    model = spark.sparkContext.broadcast(sentencepiece_model(read_ranks(spark, ranks_path)))
    rows = encoded.select(F.struct("*").alias("row"), F.col(ids_column).alias("ids"))
    out = rows.select("row", F.lit("").cast("string").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model.value)
        for batch in batches:
            lists = batch["ids"].to_pylist()
            texts = [None if x is None else codec.decode(np.array(x, np.int64)).decode(errors="replace") for x in lists]
            yield pa.record_batch([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(run, out)
