"""Byte-level BPE token ids of whole texts, and texts back from ids."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicatorlake.llm.tables import map_texts

#: Matches of this pattern are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A place where one match always ends and the next begins: a single space between two visible characters.
SAFE_BREAK = regex.compile(r"(?<=\S)(?= \S)")
#: White space that the pattern takes as one match, too long for its search: it fails at about a million characters.
LONG_SPACE = regex.compile(r"\p{White_Space}{50000,}")
#: Characters encoded at once. Longer texts are cut at the next safe break.
PIECE_CHARS = 100_000


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Encoder for a rank file's content: one base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding(
        "rank-file", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def pieces(text: str, size: int = PIECE_CHARS):
    """Cut a long text where no token can reach across; a text without such a place stays whole."""
    at = 0
    while len(text) - at > size:
        found = SAFE_BREAK.search(text, at + size)
        if found is None:
            break
        yield text[at : found.start()]
        at = found.start()
    yield text[at:] if at else text


def encode(encoder: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a whole text as unsigned 32-bit integers; none for null.

    A very long stretch of white space is encoded as the single match that it
    is. Its last character belongs to the text that follows, if any.
    """
    text, at, parts = text or "", 0, []
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        parts += [encoder.encode_to_numpy(p, disallowed_special=()) for p in pieces(text[at : space.start()])]
        parts.append(np.array(encoder._encode_single_piece(text[space.start() : end]), dtype="<u4"))
        at = end
    parts += [encoder.encode_to_numpy(p, disallowed_special=()) for p in pieces(text[at:] if at else text)]
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).astype("<u4", copy=False)


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """Replace the text column by ``out_col``, the array of its token ids.

    Null and empty texts give an empty array. Rows are handled one by one, so
    repeated rows stay, and all other columns pass through, but for an earlier
    one named like ``out_col``. An empty table stays empty. The rank file is
    read once and sent to the executors, so only this process must see it.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        encoder = encoding(ranks.value)

        def each(texts):
            ids = [encode(encoder, t) for t in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32)
            return {out_col: pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))}

        return each

    return map_texts(docs, text_col, f"{out_col} array<int>", start)


def decode_tokens(tokens: DataFrame, ranks_path: str, ids_col: str = "token_ids", out_col: str = "bytes") -> DataFrame:
    """Replace the id column by ``out_col``, the raw bytes that the ids stand for.

    Bytes, not text: a cut list of ids may end inside a character. Null gives
    empty bytes; an unknown id fails the job.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        encoder = encoding(ranks.value)
        return lambda rows: {out_col: [encoder.decode_bytes(ids or []) for ids in rows]}

    return map_texts(tokens, ids_col, f"{out_col} binary", start)


def token_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_tokens`` and SHA-256 digests of its ids and of the bytes they decode to.

    Encodes and decodes in one pass, so neither ids nor bytes are stored.
    ``ids_sha256`` reads the ids as little-endian unsigned 32-bit integers;
    ``decoded_sha256`` equals the digest of the text when nothing was lost.
    Null counts as empty. Other columns are dropped.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        encoder = encoding(ranks.value)

        def each(texts):
            counts, ids_digests, text_digests = [], [], []
            for text in texts:
                ids = encode(encoder, text)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(encoder.decode_bytes(ids)).hexdigest())
            return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": ids_digests, "decoded_sha256": text_digests}

        return each

    own = docs.select(F.col(id_col), F.col(text_col))
    return map_texts(own, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start)


def ranks_file(folder: str | None = None) -> str:
    """The 50k rank file in a tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
