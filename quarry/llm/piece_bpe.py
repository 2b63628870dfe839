"""Byte-level BPE through a SentencePiece model built from a rank table.

A rank file lists byte strings in merge order.  Each byte is written as one
printable character, each byte string as a piece whose score is its negative
rank, and the pieces are serialised as a SentencePiece BPE model with identity
normalisation.  SentencePiece merges the adjacent pair with the best score
first and the leftmost of equals, which is merging by lowest rank.  Texts are
cut into pre-tokens by a pattern, pre-tokens are encoded on their own, and
decoding maps pieces back to bytes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import text_slices
from quarry.sources.tables import read_any

# The pattern that cuts texts into pre-tokens for the vocabulary's rank file.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same on texts of ASCII characters only, where the standard library is faster.
ASCII_PRE_TOKENS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+"""
                    r"""|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

KNOWN_WORDS = 200_000      # pre-tokens whose ids a worker remembers at most
STRETCH = 1 << 20          # characters cut into pre-tokens at a time

# a blank between two letters always starts a pre-token
_CERTAIN_CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2      # SentencePiece's piece and model types


def byte_characters() -> list[str]:
    """One printable character for each byte value.

    Printable Latin-1 characters stand for themselves, the others for code
    points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line) in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(text)) for text, rank in pairs)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path} doesn't rank its entries from 0 without gaps")
    return [text for _, text in ranked]


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _chunk(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def piece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose ids are the ranks; the id after them is "unknown"."""
    letters = byte_characters()

    def piece(text: str, score: float, kind: int) -> bytes:
        body = _chunk(1, text.encode()) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _number(3, kind)
        return _chunk(1, body)

    pieces = [piece("".join(letters[b] for b in text), -rank, _NORMAL) for rank, text in enumerate(vocabulary)]
    pieces.append(piece("<unk>", 0, _UNKNOWN))
    trainer = _number(3, _BPE) + _number(4, len(pieces)) + _number(40, len(vocabulary))
    # identity: no dummy prefix, no removal or escaping of blanks
    normaliser = _chunk(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _chunk(2, trainer) + _chunk(3, normaliser)


class PieceCodec:
    """Encodes and decodes texts with a serialised piece model."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cut, self.cut_ascii = regex.compile(PRE_TOKENS).findall, re.compile(ASCII_PRE_TOKENS).findall
        letters = byte_characters()
        self.letters = dict(enumerate(letters))
        back = {ord(c): b for b, c in enumerate(letters)}
        known = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size() - 1)]
        self.bytes_of = [bytes(back[ord(c)] for c in text) for text in known]
        self.whole = {text: i for i, text in enumerate(self.bytes_of)}
        self.ids_of: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Remember the packed ids of pre-tokens; one in the vocabulary is its own id."""
        rest = []
        for word in words:
            raw = word.encode()
            if (i := self.whole.get(raw)) is not None:
                self.ids_of[word] = struct.pack("<I", i)
            else:
                rest.append((word, raw.decode("latin-1").translate(self.letters)))
        for (word, _), ids in zip(rest, self.pieces.encode([text for _, text in rest], num_threads=1)):
            self.ids_of[word] = array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        while at < len(text):
            end = len(text)
            if end - at > STRETCH and (sure := _CERTAIN_CUT.search(text, at + STRETCH)):
                end = sure.start()
            part = text[at:end]
            words = self.cut_ascii(part) if part.isascii() else self.cut(part)
            ids = list(map(self.ids_of.get, words))
            if None in ids:
                if len(self.ids_of) > KNOWN_WORDS:
                    self.ids_of.clear()
                self._learn(set(words).difference(self.ids_of))
                ids = map(self.ids_of.__getitem__, words)
            out.append(b"".join(ids))
            at = end
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for part in text_slices(batch, 1):
                ids = [codec.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "n_tokens", "token_ids"])
    return run


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for part in text_slices(batch, 2):
                texts = [codec.decode(ids or b"") for ids in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=["id", "n_tokens", "token_ids", "decoded"])
    return run


def vocabulary_model(folder: str | None = None) -> bytes:
    """The piece model of the rank file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return piece_model(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_tokens`` and ``token_ids`` (packed little-endian unsigned 32-bit integers) of every row.

    Null and empty texts have no tokens.  Every row is encoded on its own, so
    repeated ids and null ids are fine; other columns are ignored.
    """
    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_encode(model), f"id {kind}, n_tokens bigint, token_ids binary")
            .withColumnRenamed("id", id_col))


def decode_ids(tokens: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that their ids stand for."""
    kind = dict(tokens.dtypes)[id_col]
    return (tokens.select(F.col(id_col).alias("id"), "n_tokens", "token_ids")
            .mapInArrow(_decode(model), f"id {kind}, n_tokens bigint, token_ids binary, decoded binary")
            .withColumnRenamed("id", id_col))


def token_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    model = vocabulary_model(folder)
    return decode_ids(encode_texts(docs, model), model).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def corpus_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``documents`` and decode the ids again; digests of both show an exact round trip."""
    return token_digests(read_any(spark, data_dir, "documents"))
