"""Token ids in seekable Zstandard files: one frame per document.

A file is a sequence of independent Zstandard frames, one for each document's
ids (little-endian unsigned 32-bit integers), followed by a skippable frame
with the document ids and by the seek table of Zstandard's seekable format:
compressed size, size and checksum of every frame.  A reader looks up a
document in the table and decompresses its frame only.  Ordinary Zstandard
tools can decompress the files too.

Spark's text writer puts each frame out as a record, so files are committed by
task like any other output and no task holds more than a few frames.  The
writer ends each record with one byte; a skippable frame of one byte takes it
in, and the last record leaves off its last byte.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.shingles import text_slices
from quarry.session import cut_lineage, job_folder, unique_name
from quarry.sources.tables import read_any

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
KNOWN_WORDS = 300_000       # words after which a worker forgets those it hasn't met lately
ROWS = 512                  # frames that are written or read together
LEVEL = 3                   # compression level

PARTS_TOGETHER = 256        # parts of words that the tokenizer gets as one text

# Latin letters, then ASCII punctuation other than the apostrophe; İ is left out, as its small form is two characters
_LETTERS_AND_MARKS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"

_END = b"\x8f"              # the last byte of the seek table's closing number
_TAKES_END = struct.pack("<II", 0x184D2A50, 1)       # skippable frame of one byte
_INDEX, _TABLE, _MAGIC = 0x184D2A51, 0x184D2A5E, 0x8F92EAB1
_NO_ID = -(1 << 63)


class RecentIds(dict):
    """Packed ids by text, None for unknown ones.  Those not asked for lately are forgotten, so frequent ones stay."""

    def __init__(self):
        super().__init__({"": b""})
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes | None:
        ids = self.older.get(text)
        if ids is not None:
            self[text] = ids
        return ids

    def forget(self) -> None:
        """Put what is known aside if it is much; what isn't asked for until the next time goes."""
        if len(self) > KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
            self[""] = b""


class WordCodec:
    """Encodes texts with a tokenizer that drops white space, word by word.

    No token spans white space, so a text's ids are those of its words.  In a
    word of Latin letters and closing punctuation the two are encoded apart, as
    the tokenizer does.  Each different part is looked up once for all texts,
    and its ids are remembered.  Many parts go through the tokenizer as one
    text, for each ends with a word-end token.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True      # in a text they are ordinary characters
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.ids_of = RecentIds()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
            yield np.array(found.ids, "<u4").tobytes()

    def _encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        groups = [" ".join(parts[at:at + PARTS_TOGETHER]) for at in range(0, len(parts), PARTS_TOGETHER)]
        for packed in self._encode_words(groups):
            ends = 4 * (np.flatnonzero(self.ends_word[np.frombuffer(packed, "<u4")]) + 1)
            for begin, end in pairwise([0, *ends.tolist()]):
                yield packed[begin:end]

    def _look_up(self, texts: pa.Array, encode: Callable[[list[str]], Iterator[bytes]]) -> pa.Array:
        """The packed ids of each text; null for null."""
        self.ids_of.forget()
        places = texts.dictionary_encode()
        different = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.ids_of.__getitem__, different))
        new = [at for at, known in enumerate(ids) if known is None]
        for at, found in zip(new, encode([different[at] for at in new]), strict=True):
            ids[at] = self.ids_of[different[at]] = found
        return pa.array(ids, pa.large_binary()).take(places.indices)

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The packed ids of each text."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        places = split.flatten().dictionary_encode()
        parts = pc.extract_regex(places.dictionary, _LETTERS_AND_MARKS)
        letters = self._look_up(pc.ascii_lower(pc.struct_field(parts, "letters")), self._encode_parts)
        marks = self._look_up(pc.struct_field(parts, "marks"), self._encode_parts)
        others = self._look_up(pc.if_else(parts.is_null(), places.dictionary, None), self._encode_words)
        nothing = pa.scalar(b"", pa.large_binary())
        ids = pc.coalesce(pc.binary_join_element_wise(letters, marks, nothing), others).take(places.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), nothing).to_pylist()


@lru_cache(maxsize=1)
def _codec(definition: str) -> WordCodec:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"       # Spark runs a task per core already
    return WordCodec(definition)


def file_records(documents: Iterable[tuple[int | None, bytes]], file_number: int) -> Iterator[bytes]:
    """The records of one file; each is followed by one end byte when written."""
    packer = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True)
    table, ids = [], []
    for doc_id, tokens in documents:
        frame = packer.compress(tokens) + _TAKES_END
        table.append((len(frame) + 1, len(tokens), zlib.crc32(tokens)))
        ids.append(_NO_ID if doc_id is None else doc_id)
        yield frame
    index = struct.pack("<q", file_number) + np.array(ids, "<i8").tobytes()
    index = struct.pack("<II", _INDEX, len(index)) + index + _TAKES_END
    yield index
    table.append((len(index) + 1, 0, zlib.crc32(b"")))
    entries = np.array(table, "<u4").tobytes()
    closing = struct.pack("<IBI", len(table), 0x80, _MAGIC)      # 0x80: entries have checksums
    yield (struct.pack("<II", _TABLE, len(entries) + len(closing)) + entries + closing)[:-1]


class FrameFile:
    """Random access to the documents of one file's bytes."""

    def __init__(self, data: bytes):
        count, flags, magic = struct.unpack("<IBI", data[-9:])
        if magic != _MAGIC or flags != 0x80:
            raise ValueError("no seek table at the end of the file")
        table = np.frombuffer(data[len(data) - 9 - 12 * count:-9], "<u4").reshape(count, 3)
        self.data, self.sizes, self.checksums = data, table[:-1, 1], table[:-1, 2]
        ends = np.cumsum(table[:, 0], dtype=np.int64)
        self.begins = ends - table[:, 0]
        index = data[self.begins[-1] + 8:ends[-1] - 9]
        self.file_number = struct.unpack("<q", index[:8])[0]
        self.doc_ids = np.frombuffer(index[8:], "<i8")
        self.unpacker = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def tokens(self, i: int) -> bytes:
        """The packed ids of the i-th document; only its frame is decompressed."""
        end = self.begins[i + 1]
        out = self.unpacker.decompressobj().decompress(self.data[self.begins[i]:end]) if self.sizes[i] else b""
        if zlib.crc32(out) != self.checksums[i]:
            raise ValueError(f"frame {i} doesn't match its checksum")
        return out


def _write(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, end = _codec(definition), struct.pack("<I", END_ID)

        def documents():
            for batch in batches:
                for part in text_slices(batch, 1):
                    for doc_id, ids in zip(part.column(0).to_pylist(), codec.encode(part.column(1).fill_null(""))):
                        yield doc_id, ids + end

        held = []
        for record in file_records(documents(), TaskContext.get().partitionId()):
            held.append(record)
            if len(held) == ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["record"])
                held = []
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["record"])
    return run


def write_token_files(docs: DataFrame, path: str, definition: str, files: int | None = None) -> None:
    """Encode every text and write the ids to files under ``path``, in ascending order of ``doc_id``.

    Each document's ids end with ``END_ID``.  Null and empty texts have that id
    only.  Null ids come first; rows that repeat an id follow each other in the
    order of a hash of their text.  Columns other than ``doc_id`` and ``text``
    are ignored.  ``files`` defaults to the session's shuffle partitions.
    """
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange(files, order[0]).sortWithinPartitions(*order)
     .mapInArrow(_write(definition), "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", _END.decode("latin-1")).text(path))


def _read(wanted: frozenset[int] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = FrameFile(content.as_py())
                places = np.arange(len(file))
                if wanted is not None:
                    places = places[np.isin(file.doc_ids, list(wanted))]
                first = np.concatenate([[0], np.cumsum(file.sizes, dtype=np.int64)]) // 4
                for at in range(0, len(places), ROWS):
                    some = places[at:at + ROWS]
                    ids = file.doc_ids[some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), file.file_number)), pa.array(some), pa.array(ids, mask=ids == _NO_ID),
                         pa.array(first[some]), pa.array([file.tokens(i) for i in some], pa.binary())],
                        names=["file_number", "place", "doc_id", "start_in_file", "token_ids"])
    return run


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """The documents in the files under ``path``, or only those named: their place and packed ids.

    ``start_in_file`` is the number of ids before the document in its file.
    Frames of other documents are not decompressed.
    """
    wanted = None if doc_ids is None else frozenset(doc_ids)
    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        _read(wanted), "file_number bigint, place bigint, doc_id bigint, start_in_file bigint, token_ids binary"))


def vocabulary_definition(folder: str | None = None) -> str:
    """The tokenizer definition in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids start in the whole sequence, how many it has, and their checksum."""
    rows = cut_lineage(read_token_files(spark, path).select(
        "file_number", "doc_id", "start_in_file", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32")))
    # one row per file
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file_number").agg(F.sum("n_tokens").alias("ids"))
             .select("file_number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("file_start")))
    return rows.join(files, "file_number").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of ``documents`` to seekable files and index them from what was written."""
    path = job_folder(spark, unique_name("token_files"))
    write_token_files(read_any(spark, data_dir, "documents"), path, vocabulary_definition())
    return token_file_index(spark, path)
