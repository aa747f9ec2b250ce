"""Removing every byte that an earlier document already has as part of a 50-byte string.

This is suffix-array deduplication cut down to what it needs: classes of equal
strings, not their order. As in bucket-pointer refinement (Schuermann and Stoye,
2007), positions start in buckets of equal short strings, and buckets are
refined by the buckets that lie at later offsets: the identifier for 2n bytes
combines those for n bytes at the position and n bytes on, and each step reuses
the last. Identifiers are hashes of the content, so all tasks name a bucket
alike and nothing has to be sorted across the corpus.

Not every position travels. Each 50-byte string is filed under the 24-byte
string in it with the smallest identifier, and neighbouring ones mostly share
it, so about one place in 14 is an entry. A bucket is then settled in steps:

1. An entry stands for a run of strings. If the whole run also stands in an
   earlier document, all of it goes.
2. What is left of a bucket matters only if several documents are left in it.
   Then the bytes of these runs are sent to the bucket, and their strings are
   compared one by one.

Tasks settle what they can before anything is sent: of equal runs only the
earliest document's is, so a passage that fills a third of the corpus reaches a
bucket about once a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeweave.llm.common import stored
from edgeweave.llm.shingles import M1, M2, slices

# Bytes of a string and of its seed, the part that it is filed under; from 19 to 32.
LENGTH, SEED = 50, 24
# A place is first start << 6 | further starts, of which there are fewer than 32.
SHIFT, LAST = 6, 63
# Entries that a task collects before it settles and sends them.
HELD = 1 << 21
ENTRY = "part int, a binary, b binary, doc binary, place binary, known boolean"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of two strings, combined into one for both."""
    x = (left ^ (left >> np.uint64(31))) * M1 + right * M2
    return x ^ (x >> np.uint64(29))


def _identifiers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every position, identifiers of the next SEED and of the next 50 bytes."""
    code = data.astype(np.uint64)
    for width in (1, 2, 4):
        code = code[:-width] | code[width:] << np.uint64(8 * width)
    code = _join(code[:-8], code[8:])
    # Two overlapping halves say as much as two that only touch.
    seed = _join(code[: 16 - SEED], code[SEED - 16 :])
    double = _join(code[:-16], code[16:])
    return seed, _join(double[: 32 - LENGTH], double[LENGTH - 32 :])


def _runs(seed: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same smallest seed: first and last start, and where the seed is."""
    bits = np.uint64(max(20, len(seed).bit_length()))
    low = seed >> bits << bits | np.arange(len(seed), dtype=np.uint64)
    for width in (1, 2, 4, 8, LENGTH - SEED - 15):
        low = np.minimum(low[:-width], low[width:])
    at = (low[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1) != 0)
    return starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts, at[new]


def _settled(a: np.ndarray, b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries' order by bucket, and which of them, in that order, an earlier document has too."""
    order = np.lexsort((doc, b, a))
    a, b, doc = a[order], b[order], doc[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    first = doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(a) else doc
    return order, doc > first


def _packed(x: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses far better than whole numbers."""
    return x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def _unpacked(x: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _send(parts: int, a: np.ndarray, b: np.ndarray, doc: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Entries for other tasks by bucket, and those already known to go spread evenly."""
    order, gone = _settled(a, b, doc)
    for known, own in ((True, order[gone]), (False, order[~gone])):
        to = (place[own] >> SHIFT if known else a[own]) % parts
        own = own[np.argsort(to, kind="stable")]
        cut = np.searchsorted(np.sort(to), np.arange(parts + 1))
        ranges = [(p, own[i:j]) for p, (i, j) in enumerate(zip(cut[:-1], cut[1:])) if j > i]
        # Of entries known to go only the place matters.
        packed = [pa.array([_packed(x[rows]) if not known or x is doc or x is place else b"" for _, rows in ranges], pa.binary()) for x in (a, b, doc, place)]
        to_parts, flags = pa.array([p for p, _ in ranges], pa.int32()), pa.array([known] * len(ranges), pa.bool_())
        yield pa.RecordBatch.from_arrays([to_parts, *packed, flags], ["part", "a", "b", "doc", "place", "known"])


def _settle(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a part of all buckets: entries that go, and entries still open."""

    def out(doc: np.ndarray, place: np.ndarray, gone: bool) -> pa.RecordBatch:
        n = len(doc)
        return pa.RecordBatch.from_pydict({"part": np.full(n, key[0].as_py(), np.int32), "doc_id": doc, "place": place, "gone": np.full(n, gone)})

    kinds = {"a": np.uint32, "b": np.uint32, "doc": np.int64, "place": np.int64}
    held = {c: [np.zeros(0, kind)] for c, kind in kinds.items()}
    for batch in batches:
        for known, *row in zip(batch["known"].to_pylist(), *(batch[c] for c in kinds)):
            row = {c: _unpacked(x.as_buffer(), kind) for (c, kind), x in zip(kinds.items(), row)}
            if known:
                yield out(row["doc"], row["place"], True)
            else:
                for c in kinds:
                    held[c].append(row[c])
    a, b, doc, place = (np.concatenate(held[c]) for c in kinds)
    order, gone = _settled(a, b, doc)
    yield out(doc[order[gone]], place[order[gone]], True)
    left = order[~gone]
    a, doc, place = a[left], doc[left], place[left]
    new = np.flatnonzero(np.diff(a.astype(np.int64), prepend=-1))
    if len(new):
        several = np.minimum.reduceat(doc, new) < np.maximum.reduceat(doc, new)
        several = np.repeat(several, np.diff(np.append(new, len(a))))
        yield out(doc[several], place[several], False)


def _run_entries(texts: DataFrame, parts: int) -> DataFrame:
    """An entry for every run of strings with one seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            own = [t.as_buffer().to_pybytes() for t in batch["text"]]
            docs = batch["doc_id"].to_numpy()
            for i, j in slices(own):
                held.append(_runs_of(own[i:j], docs[i:j]))
                size += len(held[-1][0])
                if size > HELD:
                    yield from _send(parts, *map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if size:
            yield from _send(parts, *map(np.concatenate, zip(*held)))

    return texts.mapInArrow(run, ENTRY)


def _laid_out(own: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts end to end, with room after the last; where each begins, and its length."""
    sizes = np.array([len(t) for t in own])
    return np.frombuffer(b"".join([*own, bytes(2 * LENGTH)]), np.uint8), np.cumsum(sizes) - sizes, sizes


def _runs_of(own: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, ...]:
    data, begins, sizes = _laid_out(own)
    seed, whole = _identifiers(data)
    n = np.maximum(sizes - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(own)), n)
    starts = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + begins[text]
    first, last, at = _runs(seed, starts)
    owner = np.searchsorted(begins, first, side="right") - 1
    # Two strings of 50 bytes cover the whole run.
    run = _join(_join(whole[first], whole[last]), (last - first).astype(np.uint64))
    return (seed[at] >> np.uint64(32)).astype(np.uint32), (run >> np.uint64(32)).astype(np.uint32), docs[owner], (first - begins[owner]) << SHIFT | (last - first)


def _open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every open run, for the part that its bucket belongs to."""
    for batch in batches:
        own = [t.as_buffer().to_pybytes() for t in batch["text"]]
        for i, j in slices(own):
            data, begins, _ = _laid_out(own[i:j])
            runs = batch["runs"].slice(i, j - i)
            doc = np.repeat(batch["doc_id"].to_numpy()[i:j], np.diff(runs.offsets.to_numpy()))
            begin = np.repeat(begins, np.diff(runs.offsets.to_numpy()))
            part, place = (runs.flatten().field(c).to_numpy() for c in ("part", "place"))
            order = np.argsort(part, kind="stable")
            part, place, doc, start = part[order], place[order], doc[order], (begin + (place >> SHIFT))[order]
            new = np.flatnonzero(np.diff(part, prepend=-1))
            ranges = list(zip(new, np.append(new[1:], len(part))))
            text = [data[_counted(start[a:b], (place[a:b] & LAST) + LENGTH)].tobytes() for a, b in ranges]
            packed = [pa.array([_packed(x[a:b]) for a, b in ranges], pa.binary()) for x in (doc, place)]
            yield pa.RecordBatch.from_arrays([pa.array(part[new], pa.int32()), pa.array(text, pa.binary()), *packed], ["part", "text", "doc", "place"])


def _counted(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each start, it and the next n - 1 numbers."""
    return np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single strings of a part's open runs that an earlier document has too."""
    rows = [[x.as_buffer() for x in row] for batch in batches for row in zip(batch["text"], batch["doc"], batch["place"])]
    data = np.frombuffer(b"".join([*(r[0] for r in rows), bytes(2 * LENGTH)]), np.uint8)
    doc, place = (np.concatenate([_unpacked(r[i], np.int64) for r in rows]) for i in (1, 2))
    strings = (place & LAST) + 1
    begin = np.cumsum(strings + LENGTH - 1) - strings - LENGTH + 1
    whole = _identifiers(data)[1][_counted(begin, strings)]
    doc, start = np.repeat(doc, strings), _counted(place >> SHIFT, strings)
    order, gone = _settled(whole, whole, doc)
    yield pa.RecordBatch.from_pydict({"doc_id": doc[order[gone]], "place": start[order[gone]] << SHIFT})


def _without(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without the strings at its places: bytes removed, runs removed and the rest."""
    out = []
    for text, own in zip(texts, places):
        text = text.as_buffer().to_pybytes() if text.is_valid else b""
        if not own.is_valid:
            out.append((0, 0, text))
            continue
        place = own.values.to_numpy()
        edge = np.zeros(len(text) + 1, np.int32)
        np.add.at(edge, place >> SHIFT, 1)
        np.add.at(edge, (place >> SHIFT) + (place & LAST) + LENGTH, -1)
        gone = np.cumsum(edge[:-1]) > 0
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
        out.append((int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out) if out else ([], [], []), (pa.int64(), pa.int64(), pa.binary()))], ["n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    ``documents`` needs doc_id (an integer) and text; other columns are ignored.
    Strings are judged on the texts as given, in UTF-8, and never cross
    documents. Returns a row per row: doc_id, n_bytes, n_removed, n_spans (runs
    of removed bytes) and kept (binary; a cut may fall inside a character). A
    null text counts as empty. A row without doc_id is compared with nothing and
    keeps all. Rows that share a doc_id must have the same text and are treated
    alike. An empty table gives an empty result.
    """
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.where("doc_id is not null and octet_length(text) >= 50").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    entries = _run_entries(texts, parts).groupBy("part")
    runs = stored(entries.applyInArrow(_settle, "part int, doc_id bigint, place bigint, gone boolean"), "repeated-runs")

    unsettled = runs.where("not gone").groupBy("doc_id").agg(F.collect_list(F.struct("part", "place")).alias("runs"))
    open_runs = texts.join(unsettled, "doc_id").mapInArrow(_open_runs, "part int, text binary, doc binary, place binary")
    strings = open_runs.groupBy("part").applyInArrow(_compare, "doc_id bigint, place bigint")
    gone = runs.where("gone").select("doc_id", "place").unionByName(strings)
    gone = gone.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("place").alias("places"))

    cut = F.arrow_udf(_without, "n_removed bigint, n_spans bigint, kept binary")
    joined = documents.select("doc_id", "text").join(gone, F.col("doc_id") == F.col("_id"), "left")
    return joined.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), cut("text", "places").alias("s")).select("doc_id", "n_bytes", "s.*")
