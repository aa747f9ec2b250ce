"""Aligning the tokens of two tokenizers over the same text.

A is a byte-level BPE, B a sentencepiece model that puts a space before each
text; A gets that space too, so that both cut the same bytes. In every batch
``pandas.merge_asof``, keyed by document, finds for each token's start the
token of the other side that covers it. Two tokens overlap exactly if one of
them starts inside the other, so both directions together give all overlaps
(links). Where tokens of both sides end at the same byte, a group ends.

How often two ids are linked is counted over the whole corpus, in three steps
that keep every shuffle small:

1. Tasks align documents and cut them into blocks. A block lists its different
   id pairs once, with counts; its documents name them by their place in the list.
2. Spark adds the blocks' counts up and marks each B id's most frequent partners.
3. Each block gets the totals of its own pairs back and its documents add them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.llm.byte_bpe import byte_encoding
from edgeweave.llm.common import stored
from edgeweave.llm.shingles import slices

# Bytes of text after which a block ends, so that one task can hold it; a longer text ends its block.
BLOCK = 24 << 20

DOCUMENT = pa.schema(
    [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64())]
    + [("groups_sha256", pa.string()), ("groups", pa.string()), ("links", pa.binary())]
)
PAIRS = pa.schema([("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
ALIGNED = pa.schema([("block", pa.int64()), *DOCUMENT, *PAIRS])
ALIGNED_DDL = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    "groups_sha256 string, groups string, links binary, pairs array<long>, counts array<long>"
)
RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups"]
RESULT_DDL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, groups string"


class Side:
    """One tokenizer: how it encodes texts, and the bytes of each id."""

    def __init__(self, encode, entries: list[bytes]):
        self.encode = encode
        self.entries = pa.array(entries, pa.large_binary())
        self.width = np.array([len(e) for e in entries], np.int64)

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        own = self.encode(texts)
        return np.concatenate([np.asarray(o, np.int64) for o in own]), np.array([len(o) for o in own], np.int64)


@lru_cache(maxsize=1)
def sides(byte_file: str, piece_file: str) -> tuple[Side, Side, pa.Array]:
    """Both tokenizers, and all ids as digits: A's before "," and "|", then B's before "," and ";"."""
    import sentencepiece

    bpe, vocabulary = byte_encoding(byte_file, special=False)
    entries = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        entries[i] = token
    model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
    a = Side(lambda texts: [bpe.encode_to_numpy(" " + t) for t in texts], entries)
    b = Side(lambda texts: model.encode(texts, num_threads=1), pieces)
    digits = [f"{i}{end}" for own, last in ((entries, "|"), (pieces, ";")) for i in range(len(own)) for end in (",", last)]
    return a, b, pa.array(digits, pa.large_string())


def cut(values: pa.Array, at: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """All values joined, and the bytes at which the values numbered ``at`` start."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)
    return memoryview(values.buffers()[2] or b""), offsets[at]


def bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def align_texts(texts: list[str], byte_file: str, piece_file: str) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Align non-empty texts: counts and groups of each text, then all links as (text, A id * size of B + B id)."""
    a, b, digits = sides(byte_file, piece_file)
    id_b, n_b = b.tokens(texts)
    data, starts = cut(b.entries.take(pa.array(id_b)), bounds(n_b))
    same = np.array([bytes(data[x:y]) == b" " + t.encode() for t, x, y in zip(texts, starts[:-1].tolist(), starts[1:].tolist())])
    id_b, n_b = id_b[np.repeat(same, n_b)], np.where(same, n_b, 0)
    found = pd.DataFrame({"n_a": 0, "n_b": n_b, "n_groups": 0, "n_links": 0, "groups": ""}, index=range(len(texts)))
    if not same.any():
        return found, np.zeros(0, np.int64), np.zeros(0, np.int64)
    id_a, n = a.tokens([t for t, s in zip(texts, same) if s])
    n_a = np.zeros(len(texts), np.int64)
    n_a[same] = n

    # All texts lie behind one another on one axis of bytes, so both sides are sorted by their starts.
    of_a, of_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
    end_a, end_b = np.cumsum(a.width[id_a]), np.cumsum(b.width[id_b])
    left = pd.DataFrame({"start": end_a - a.width[id_a], "text": of_a, "a": id_a})
    right = pd.DataFrame({"start": end_b - b.width[id_b], "text": of_b, "b": id_b})
    from_a = pd.merge_asof(left, right, on="start", by="text")
    # Tokens that start together have met already.
    from_b = pd.merge_asof(right[~np.isin(right.start, left.start, assume_unique=True)], left, on="start", by="text")
    links = pd.concat([from_a, from_b], ignore_index=True)

    # A group is over where tokens of both sides end together. In each group A's ids
    # come first; the last one of either side has its own separator.
    last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    until_a, until_b = bounds(np.bincount(group_a)), bounds(np.bincount(group_b))
    written = np.empty(len(id_a) + len(id_b), np.int64)
    written[np.arange(len(id_a)) + until_b[group_a]] = 2 * id_a + last_a
    written[np.arange(len(id_b)) + until_a[group_b + 1]] = 2 * (len(a.width) + id_b) + last_b
    data, starts = cut(digits.take(pa.array(written)), bounds(n_a + n_b))
    found["n_a"] = n_a
    found["n_groups"] = np.bincount(of_b[last_b], minlength=len(texts))
    found["n_links"] = np.bincount(links.text, minlength=len(texts))
    found["groups"] = [str(data[x : max(x, y - 1)], "ascii") for x, y in zip(starts[:-1].tolist(), starts[1:].tolist())]
    return found, links.text.to_numpy(), links.a.to_numpy() * len(b.width) + links.b.to_numpy()


def pack(places: np.ndarray) -> bytes:
    """Compress places in a block's list: first all lowest bytes, then all second ones and so on."""
    planes = places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True)


def unpack(links: bytes, n: int) -> np.ndarray:
    planes = pa.decompress(links, decompressed_size=4 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, n).T).view("<u4").ravel()


class Block:
    """The different id pairs of the texts met so far, numbered as they come, and their counts."""

    def __init__(self, number: int):
        self.number, self.places, self.counts, self.size = number, {}, [], 0

    def add(self, pairs: np.ndarray) -> np.ndarray:
        """Count pairs; return their places in the list."""
        which, different = pd.factorize(pairs)
        places = np.array([self.places.setdefault(p, len(self.places)) for p in different.tolist()], np.int64)
        self.counts.append((places, np.bincount(which, minlength=len(different))))
        return places[which]

    def row(self) -> pa.RecordBatch:
        total = np.zeros(len(self.places), np.int64)
        for places, counts in self.counts:
            total[places] += counts
        return filled({"block": [self.number], "pairs": [list(self.places)], "counts": [total]}, 1)


def filled(columns: dict, rows: int) -> pa.RecordBatch:
    """A batch of ALIGNED with nulls for the columns not given."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in ALIGNED], schema=ALIGNED)


def align_blocks(documents: DataFrame, byte_file: str, piece_file: str, groups: bool = False) -> DataFrame:
    """Align documents (doc_id, text) and store them: a row for each, and one for each block's pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        block = Block(number)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for at, end in slices(texts):
                own = np.array([bool(t) for t in texts[at:end]])
                found = pd.DataFrame({"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": ""}, index=range(end - at))
                links = [b""] * (end - at)
                if own.any():
                    some, of, pairs = align_texts([t for t in texts[at:end] if t], byte_file, piece_file)
                    found.loc[own] = some.to_numpy()
                    order = np.argsort(of, kind="stable")
                    places, parts = block.add(pairs)[order], bounds(some.n_links)
                    for i, x, y in zip(np.flatnonzero(own), parts[:-1], parts[1:]):
                        links[i] = pack(places[x:y]) if y > x else b""
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups]
                columns = {c: found[c].to_numpy(np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}
                columns |= {"block": np.full(end - at, block.number), "doc_id": batch.column("doc_id")[at:end]}
                columns |= {"groups_sha256": digests, "links": links} | ({"groups": found.groups.tolist()} if groups else {})
                yield filled(columns, end - at)
                block.size += sum(map(len, texts[at:end]))
                if block.size >= BLOCK:
                    yield block.row()
                    number += 1
                    block = Block(number)
        yield block.row()

    return stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED_DDL), "aligned")


def link_counts(aligned: DataFrame, piece_size: int) -> DataFrame:
    """How often ids are linked in the whole corpus: a, b, n, and best, true for the most frequent partners of b, ties included."""
    listed = aligned.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
    totals = listed.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n"))
    totals = totals.select("pair", F.expr(f"pair div {piece_size}").alias("a"), F.expr(f"pair % {piece_size}").alias("b"), "n")
    # No group is larger than A's vocabulary.
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    return totals.join(most, "b").select("pair", "a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def add_up(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over the links of one block's documents, from the corpus-wide counts of its pairs."""
    n, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
    n[pairs["place"].to_numpy()], best[pairs["place"].to_numpy()] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
    sums = []
    for links, size in zip(documents["links"].to_pylist(), documents["n_links"].to_pylist()):
        places = unpack(links, size) if size else np.zeros(0, np.int64)
        sums.append((int(best[places].sum()), int(n[places].sum())))
    documents = documents.append_column("n_best", pa.array([s[0] for s in sums], pa.int64()))
    return documents.append_column("count_sum", pa.array([s[1] for s in sums], pa.int64())).select(RESULT)


def align(documents: DataFrame, byte_file: str, piece_file: str, groups: bool = False) -> DataFrame:
    """Align the tokens of every document by the byte-level BPE and the sentencepiece model in two files.

    Returns for each row of documents doc_id; n_a and n_b, its tokens; n_groups;
    n_links, the overlapping token pairs; n_best, the links whose id pair is the
    most frequent one of its B id in the corpus, ties included; count_sum, the sum
    of the links' corpus-wide counts; and groups_sha256, the digest of its groups,
    written like ``a1,a2|b1;a3|b2,b3``. With ``groups`` the text itself is returned too.

    Texts that are null, empty or changed by the sentencepiece model (such as ones
    with the letter U+2581) have no tokens: zeros and an empty digest. Repeated
    rows and ids and null ids stay as they are; other columns are left out.
    """
    aligned = align_blocks(documents, byte_file, piece_file, groups)
    listed = aligned.where("pairs is not null").select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair"))
    size = len(sides(byte_file, piece_file)[1].width)
    known = listed.join(link_counts(aligned, size).select("pair", "n", F.col("best").cast("long").alias("best")), "pair")
    rows = aligned.where("pairs is null").drop("pairs", "counts")
    done = rows.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(add_up, RESULT_DDL)
    return done if groups else done.drop("groups")
