"""Byte-level BPE against the reference encoder of an installed library."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.test_operators import corpus, frame, same
from tillstar.llm import byte_tokens
from tillstar.llm.byte_tokens import PATTERN, Codec, decode_texts, encode_texts, read_vocabulary, vocabulary_path


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(vocabulary_path())


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def texts():
    """Made-up strings that mix scripts, white space, digits and endless words."""
    rng = random.Random(8)
    for letters in ("abcdeinorst", "aab ", " \n\t-=*#é漢字😀'sS0123x", "'reveill DM", "   a.\r\n"):
        for _ in range(400):
            yield "".join(rng.choices(letters, k=rng.randint(0, 60)))
    yield from ("a" * 20_000, " " * 20_000, "ab" * 10_000, "漢" * 9_000, "<|endoftext|> is text")


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, dtype="<u4").tolist()


def test_same_ids_as_the_library(codec, library):
    for text in texts():
        assert ids(codec.encode(text)) == library.encode_ordinary(text)
        assert codec.decode(codec.encode(text)) == text.encode()


def test_random_tokens_side_by_side(codec, library):
    rng = random.Random(9)
    tokens = list(codec.ranks)
    for _ in range(3000):
        text = b"".join(rng.choices(tokens, k=rng.randint(2, 7))).decode("utf-8", "ignore")
        assert ids(codec.encode(text)) == library.encode_ordinary(text)


def test_small_memories_change_nothing(vocabulary, codec, monkeypatch):
    monkeypatch.setattr(byte_tokens, "REMEMBERED", 2)
    monkeypatch.setattr(byte_tokens, "PIECES", 3)
    small = Codec(vocabulary)
    for text in ("one two three four five", "a" * 50, "un deux trois, un deux trois"):
        assert small.encode(text) == codec.encode(text)
        assert small.decode(codec.encode(text)) == text.encode()


def test_a_token_that_merging_never_makes_stands_for_whole_pieces_only():
    """Made-up ranks: xyz has no two parts in the vocabulary."""
    own = [bytes([b]) for b in range(256)] + [b"ab", b"xyz", b"abc"]
    codec = Codec(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(own)), r"\S+|\s")
    library = tiktoken.Encoding("tiny", pat_str=r"\S+|\s", mergeable_ranks={t: i for i, t in enumerate(own)}, special_tokens={})
    for text in ("xyz", "xyzz", "abxyz", "abcabab xyz"):
        assert ids(codec.encode(text)) == library.encode_ordinary(text)


def test_documents_there_and_back(spark, vocabulary, library):
    """Nulls, blanks, long texts, repeated rows and clashing column names."""
    docs = corpus()
    encoded = encode_texts(frame(spark, docs), vocabulary)
    same(encoded.selectExpr("row.doc_id", "hex(ids)"),
         [(i, np.array(library.encode_ordinary(t or ""), dtype="<u4").tobytes().hex().upper()) for i, t in docs])
    same(decode_texts(encoded, vocabulary).selectExpr("row.doc_id", "cast(decoded as string)"), [(i, t or "") for i, t in docs])
    assert encode_texts(frame(spark, docs).where("false"), vocabulary).collect() == []


def test_vocabulary_without_all_bytes():
    with pytest.raises(ValueError):
        Codec(b"YQ== 0")
