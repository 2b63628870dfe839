"""Encoders against their reference libraries, and exact round trips."""
import base64
import os
import random

import numpy as np
import pytest
import tiktoken
import zstandard
from tokenizers import Tokenizer

from quarry.llm import piece_bpe, token_frames
from quarry.llm.piece_bpe import PRE_TOKENS, PieceCodec, decode_ids, encode_texts, vocabulary_model
from quarry.llm.token_frames import FrameFile, WordCodec, file_records, read_token_files, token_file_index, write_token_files

# made-up strings of characters that tokenizers treat in special ways
CHARACTERS = "ab cé\n\t\r\x1c\x85 　   's'LL'll123٣²Ⅷ漢字の🙂👩‍💻é.,!?-_\x00€ßΣσİ"


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(8)
    return ["".join(rng.choice(CHARACTERS) for _ in range(rng.randrange(40))) for _ in range(3000)]


def test_pieces_equal_byte_pair_ranks(odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("known", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    codec = PieceCodec(vocabulary_model())
    for text in [*odd_texts, "word " * 300_000, "x" * 100_000, "漢" * 20_000]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_encoded_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "é", "y"), (2, None, None), (3, "", "z")]
    model = vocabulary_model()
    table = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    got = decode_ids(encode_texts(table, model), model).collect()
    assert sorted((str(r["doc_id"]), bytes(r["decoded"]).decode()) for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    assert all(r["n_tokens"] * 4 == len(r["token_ids"]) for r in got)
    assert encode_texts(table.limit(0), model).count() == 0


def test_words_equal_whole_texts(odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_frames.VOCABULARY))
    tokenizer.encode_special_tokens = True
    codec = WordCodec(token_frames.vocabulary_definition())
    texts = [*odd_texts, "Thé, thé; THÉ... the's don't (so) a_b x-y İx! ŉ Ǆ"]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_share_what_is_known_of_their_parts(monkeypatch):
    words, marks = ["tree", "Tree", "Été", "x1", "don't"], ["", ",", "...", "?!"]
    texts = [" ".join(word + mark for word in words for mark in marks), "tree", "", "tree,\ttree  x1\n\nx1", *words]
    codec = WordCodec(token_frames.vocabulary_definition())
    expected = [np.array(codec.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert list(codec.encode(texts)) == expected
    assert {"tree", "Tree,", "tree?!", "Été..."}.intersection(codec.ids_of) == {"tree"}
    monkeypatch.setattr(token_frames, "KNOWN_WORDS", 3)      # nearly all is forgotten between the texts
    assert [ids for text in texts * 2 for ids in codec.encode([text])] == expected * 2
    assert len(codec.ids_of) + len(codec.ids_of.older) < 20


def test_frames_are_independent_and_checked():
    documents = [(5, b"abcd" * 9), (None, b""), (7, b"wxyz")]
    data = b"".join(r + b"\x8f" for r in file_records(documents, 3))
    file = FrameFile(data)
    assert file.file_number == 3 and [file.tokens(i) for i in (2, 0, 1)] == [b"wxyz", b"abcd" * 9, b""]
    # ordinary tools read the same bytes
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert whole == b"abcd" * 9 + b"wxyz"
    broken = bytearray(data)
    broken[file.begins[2] + 10] ^= 255
    with pytest.raises((ValueError, zstandard.ZstdError)):
        FrameFile(bytes(broken)).tokens(2)


def test_token_files(spark, tmp_path):
    rows = [(i, f"word{i} and more") for i in range(50)] + [(None, "x"), (200, None), (200, ""), (7, "word7 and more")]
    path = str(tmp_path / "files")
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), path, token_frames.vocabulary_definition(), 4)
    index = token_file_index(spark, path).orderBy("start").collect()
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in index]
    assert len(index) == len(rows) and ids == sorted(ids)
    assert [r["start"] for r in index] == np.cumsum([0] + [r["n_tokens"] for r in index])[:-1].tolist()
    some = read_token_files(spark, path, [3, 7]).collect()
    assert sorted(r["doc_id"] for r in some) == [3, 7, 7]
    assert all(np.frombuffer(r["token_ids"], "<u4")[-1] == token_frames.END_ID for r in some)
