"""Token counts at every break of a text, for limits and budgets without encoding again."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from indicatorlake.llm.tables import map_texts

#: Distinct words whose counts one task keeps at once.
KNOWN_WORDS = 1_000_000


class PrefixCounter:
    """Exact token counts of a text's prefixes under a tokenizer that never joins words across spaces.

    The count at a break (a space, a line break, or the end) is the count at
    the break before plus that of the word between, which is encoded once and
    then remembered. A prefix that ends inside a word adds the count of the
    part of the word that it holds. Added tokens' strings count as one token,
    as in the library, since none of them holds a space.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {"": 0}

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {"": 0}, list(words)
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            self.known.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))

    def breaks(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """``(characters, tokens)`` of the prefixes that end at each break, the whole text last."""
        words = text.replace("\n", " ").split(" ")
        self.learn(set(words))
        tokens = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1, np.cumsum(tokens)

    def at(self, text: str, chars: int) -> int:
        """Tokens of ``text[:chars]``, wherever it ends."""
        ends, totals = self.breaks(text)
        last = int(np.searchsorted(ends, chars, "right")) - 1
        start, before = (int(ends[last]) + 1, int(totals[last])) if last >= 0 else (0, 0)
        part = text[start:chars]
        self.learn({part})
        return before + self.known[part]


    def fitting(self, text: str, limit: int) -> int:
        """Characters of the longest prefix of whole words with at most ``limit`` tokens.

        A word that exceeds the limit by itself, such as a sentence without
        spaces, is cut inside.
        """
        ends, totals = self.breaks(text)
        last = int(np.searchsorted(totals, limit, "right")) - 1
        end, used = (int(ends[last]), int(totals[last])) if last >= 0 else (0, 0)
        if last == len(totals) - 1 or totals[last + 1] - used <= limit:
            return end
        start = end + 1 if last >= 0 else 0
        found = self.tokenizer.encode(text[start : ends[last + 1]], add_special_tokens=False)
        inside = max((stop for _, stop in found.offsets[: limit - used]), default=0)
        while inside and self.at(text, start + inside) > limit:  # a cut can split a character's or a token's letters
            inside -= 1
        return start + inside if inside else end


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Replace the text by ``break_chars`` and ``break_tokens``: the token count of every prefix that ends at a break.

    Both arrays rise, so any later limit or budget is a search in them, e.g.
    ``array_max(filter(break_tokens, t -> t <= 512))``; the last entries are
    the whole text's. Null counts as empty. All other columns pass through.
    """

    def each(counter, texts):
        found = [counter.breaks(t or "") for t in texts]
        return {
            "break_chars": pa.array([f[0] for f in found], pa.list_(pa.int64())),
            "break_tokens": pa.array([f[1] for f in found], pa.list_(pa.int64())),
        }

    return _with_counter(docs, tokenizer_path, text_col, "break_chars array<bigint>, break_tokens array<bigint>", each)


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``fitting_chars``.

    ``fitting_chars`` is the length of the longest prefix of whole words with
    at most ``limit`` tokens; a word that is too long by itself is cut inside.
    All come from the text's prefix counts.

    No begin, end or padding tokens are counted. Null counts as empty, an empty
    table gives an empty result, repeated rows each get a row, and other
    columns are ignored.
    """

    def each(counter, texts):
        total, fitting = [], []
        for text in texts:
            tokens = int(counter.breaks(text or "")[1][-1])
            total.append(tokens)
            fitting.append(len(text or "") if tokens <= limit else counter.fitting(text, limit))
        return {"n_tokens": pa.array(total, pa.int64()), "fitting_chars": pa.array(fitting, pa.int64())}

    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("bigint")
    own = docs.select(F.col(id_col), F.col(text_col).alias("whole_text"), size.alias("n_bytes"))
    counted = _with_counter(own, tokenizer_path, "whole_text", "n_tokens bigint, fitting_chars bigint", each)
    return counted.select(id_col, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def _with_counter(docs: DataFrame, tokenizer_path: str, text_col: str, schema: str, each) -> DataFrame:
    """Run ``each(counter, texts)`` in every task; the tokenizer file is read here and sent to the executors."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        counter = _counter(definition.value)
        return lambda texts: each(counter, texts)

    return map_texts(docs, text_col, schema, start)


@lru_cache(maxsize=1)
def _counter(definition: str) -> PrefixCounter:
    """One counter for each Python worker: words known from one task help the next."""
    return PrefixCounter(definition)


def tokenizer_file(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in a tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
