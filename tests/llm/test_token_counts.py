import random

import pytest
from tokenizers import Tokenizer

from indicatorlake.llm.token_counts import PrefixCounter, count_prefix_tokens, token_counts, tokenizer_file


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def size(library, text):
    return len(library.encode(text, add_special_tokens=False))


def test_counts_equal_the_library(docs, texts, no_docs, library):
    want = []
    for i, text in texts:
        n = size(library, text or "")
        want.append((i, len((text or "").encode()), n, n > 2048))
    rows = token_counts(docs, tokenizer_file()).collect()
    assert sorted((tuple(r)[:4] for r in rows), key=str) == sorted(want, key=str)
    long = dict(texts)[406]
    cut = next(r["fitting_chars"] for r in rows if r["doc_id"] == 406)
    assert size(library, long[:cut]) <= 2048 < size(library, long[: long.index(" ", cut + 1)])
    assert token_counts(no_docs, tokenizer_file()).count() == 0


def test_every_prefix(library):
    with open(tokenizer_file(), encoding="utf-8") as f:
        counter = PrefixCounter(f.read())
    # made up for this test: special strings, contractions, odd spaces, combining marks, final sigma
    text = "It's <|endoftext|>ok  ΟΔΟΣ \r\n éä don't stop\x1cnow <|startoftext|> x‍12,5\tEnd İI\n"
    assert [counter.at(text, k) for k in range(len(text) + 1)] == [size(library, text[:k]) for k in range(len(text) + 1)]


def test_random_unicode(library):
    with open(tokenizer_file(), encoding="utf-8") as f:
        counter = PrefixCounter(f.read())
    rng = random.Random(2)
    marks = " \n\t'sdt.!́̈  　ΣσςİßéЖ中🎈‍٣½"
    for _ in range(300):
        text = "".join(rng.choice(marks) for _ in range(30))
        assert counter.breaks(text)[1][-1] == size(library, text), repr(text)


def test_stored_prefixes_answer_budgets_in_sql(docs, texts, library):
    stored = count_prefix_tokens(docs.where("doc_id = 3").select("doc_id", "text"), tokenizer_file())
    row = stored.selectExpr("size(filter(break_tokens, t -> t <= 12)) as n", "break_chars").first()
    text = dict(texts)[3]
    assert size(library, text[: row["break_chars"][row["n"] - 1]]) <= 12 < size(library, text[: row["break_chars"][row["n"]]])


@pytest.mark.parametrize("text", ["法国的首都是哪座城市" * 40, "two words " + "法国的首都是哪座城市" * 40, "x" * 3_000 + " end", "é🎈" * 200, "a b c"])
def test_words_over_the_limit_are_cut_inside(library, text):
    with open(tokenizer_file(), encoding="utf-8") as f:
        counter = PrefixCounter(f.read())
    for limit in (1, 3, 50):
        cut = counter.fitting(text, limit)
        assert size(library, text[:cut]) <= limit
        assert cut == len(text) or size(library, text[: cut + 12]) > limit
        assert cut or size(library, text[:1]) > limit
