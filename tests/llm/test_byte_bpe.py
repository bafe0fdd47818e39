import hashlib
import struct

import pytest

from indicatorlake.llm import byte_bpe


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.encoding(byte_bpe.read_ranks(byte_bpe.ranks_file()))


def test_digests_equal_the_library(docs, texts, encoder):
    want = []
    for i, text in texts:
        ids = encoder.encode_ordinary(text or "")
        want.append((i, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    got = byte_bpe.token_digests(docs, byte_bpe.ranks_file())
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_long_texts_are_cut_where_no_token_reaches_across(encoder):
    text = "It's  5 o'clock\n\n and 1,000 more… \t we'll   see 'll 's x " * 50
    for size in range(1, 70):
        parts = list(byte_bpe.pieces(text, size))
        assert "".join(parts) == text
        assert [t for p in parts for t in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text)


@pytest.mark.parametrize("text", ["a" + " " * 60_000 + "b  c", "x\n" + "\n" * 50_000, " " * 50_000, "\u3000" * 50_001 + "\t9", "\t" * 55_555 + "\x1c" + " " * 60_000 + "é"])
def test_long_white_space_is_one_match(encoder, text):
    assert byte_bpe.encode(encoder, text).tolist() == encoder.encode_ordinary(text)


@pytest.mark.parametrize("text", ["\n" * 1_000_000, "a" + " " * 2_000_000 + "b"])
def test_white_space_beyond_the_reach_of_the_pattern_search(encoder, text):
    assert encoder.decode_bytes(byte_bpe.encode(encoder, text)) == text.encode()


def test_round_trip(docs, texts, no_docs):
    path = byte_bpe.ranks_file()
    back = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs.select("doc_id", "text", "seed"), path), path)
    assert back.columns == ["doc_id", "seed", "bytes"]
    assert sorted(((r["doc_id"], bytes(r["bytes"]).decode()) for r in back.collect()), key=str) == sorted(
        ((i, t or "") for i, t in texts), key=str)
    assert byte_bpe.encode_texts(no_docs, path).count() == 0
