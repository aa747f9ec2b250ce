"""Byte-pair encoding that encodes repeated passages once.

A rolling hash over the bytes cuts every text into chunks, so the same passage
falls into the same chunks in every document that has it. Each task keeps the
ids of the chunks it has met and encodes only new ones.

Cutting anywhere would change the ids near the cuts: the tokenizer first splits
a text into words, and a cut can fall inside one. So each join of two chunks is
repaired: the text from the last safe place before the cut to the first one
after it is encoded again as a whole. A place is safe if a visible ASCII
character stands before it and a space after it. The split into words always
starts anew there, so from there on the ids agree with those of the whole text.
A chunk without a safe place is absorbed by the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.llm.byte_bpe import byte_encoding

# Average bytes between cuts, a power of two.
EVERY = 512
# Bytes of text whose ids a task remembers before it starts afresh.
REMEMBERED = 24 << 20


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    return byte_encoding(path, special=True)[0]


def pieces(text: bytes) -> list[bytes]:
    """Cut a text into chunks and repaired joins, in order."""
    if len(text) <= 16:
        return [text] if text else []
    data = np.frombuffer(text, np.uint8)
    seen, new = data[:-1], data[1:]
    safe = np.flatnonzero((new == 32) & (seen > 32) & (seen < 127)) + 1
    # Hash of the eight bytes before each place.
    code = data.astype(np.uint64)
    for width in (1, 2, 4):
        code = code[:-width] | code[width:] << np.uint64(8 * width)
    cuts = np.flatnonzero(code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - EVERY.bit_length() + 1) == 0) + 8
    after = np.searchsorted(safe, cuts)
    bounds = np.unique(np.concatenate([safe[after[after < len(safe)]], safe[after[after > 0] - 1], [0, len(text)]]))
    return [text[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


class Reuse:
    """Encodes and decodes texts, each chunk once for as long as it is remembered."""

    def __init__(self, path: str):
        self.tokenizer, self.known, self.size = _tokenizer(path), {}, 0

    def __call__(self, texts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
        cut = [pieces(t) for t in texts]
        if self.size > REMEMBERED:
            self.known, self.size = {}, 0
        for chunk in {p for own in cut for p in own} - self.known.keys():
            ids = self.tokenizer.encode(chunk.decode(), allowed_special="all")
            self.known[chunk] = np.array(ids, "<u4").tobytes(), self.tokenizer.decode_bytes(ids)
            self.size += len(chunk)
        found = [[self.known[p] for p in own] for own in cut]
        return [b"".join(i for i, _ in f) for f in found], [b"".join(b for _, b in f) for f in found]


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` to documents, by the byte-level BPE in file ``tokenizer``.

    ids holds the token ids as little-endian unsigned 32-bit integers, equal to
    encoding the whole text without added special tokens; a special token's
    string in a text becomes that token. decoded is the text that the ids give
    back, special tokens included. Null and empty texts get no ids and an empty
    decoded text. All rows and other columns stay as they are.
    """

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reuse = Reuse(tokenizer)
        for batch in texts:
            own = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch]
            ids, back = [], []
            for at in range(0, len(own), 64):
                i, b = reuse(own[at : at + 64])
                ids, back = ids + i, back + b
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.binary()).cast(pa.string())], ["ids", "decoded"])

    coded = F.arrow_udf(run, "ids binary, decoded string")
    return documents.withColumn("_coded", coded("text")).select(*[F.col(f"`{c}`") for c in documents.columns if c not in ("ids", "decoded")], "_coded.*")
