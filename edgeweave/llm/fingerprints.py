"""Fingerprints whose likeness follows the edit distance of texts: Order MinHash.

A text's k-mers are numbered by occurrence, so that repeats stay apart. Under
each of many hash orders the smallest ones are selected, put back into the order
of the text and hashed as a tuple. Two texts share a tuple only if they have the
same k-mers in the same order, so moved passages lower the likeness, unlike with
plain MinHash (Marcais et al., "Locality-sensitive hashing for the edit
distance", Bioinformatics 2019).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from edgeweave.llm.shingles import M1, M2, mixed

# Bytes of a k-mer, from 8 to 16; tuples in a fingerprint.
K = 12
TUPLES = 64
# Each order multiplies the k-mers' hashes by an odd number of its own.
ORDERS = mixed(np.arange(1, TUPLES + 1, dtype=np.uint64)) | np.uint64(1)
# K-mers ranked at once, so that the arrays stay small however long a text is.
STEP = 4096
# Two of these letters write 12 bits of a tuple's hash.
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", np.uint8)


def numbered_kmers(text: bytes) -> np.ndarray:
    """A hash for each k-mer and its number of occurrence, in the order of the text.

    Zeros follow the text, so that a k-mer starts at each of its bytes.
    """
    code = np.frombuffer(text + bytes(K - 1), np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        code = code[:-width] | code[width:] << np.uint64(8 * width)
    code = mixed(code[: len(text)] * M1 + code[K - 8 :])
    order = np.argsort(code, kind="stable")
    ranked = code[order]
    new = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    number = np.empty(len(code), np.uint64)
    number[order] = np.arange(len(code)) - np.repeat(new, np.diff(new, append=len(code)))
    return mixed(code + number * M2)


def two_smallest(kmers: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Under each order the places of the two smallest k-mers among those at ``places``."""
    ranks = kmers[places] * ORDERS[:, None]
    rows = np.arange(TUPLES)
    first = ranks.argmin(1)
    ranks[rows, first] = np.iinfo(np.uint64).max
    second = ranks.argmin(1)
    places = np.broadcast_to(places, ranks.shape)
    return np.stack([places[rows, first], places[rows, second]], 1)


def signature(text: bytes) -> str:
    if not text:
        return "A" * 2 * TUPLES
    kmers = numbered_kmers(text)
    places = np.hstack([two_smallest(kmers, part) for part in np.array_split(np.arange(len(kmers)), -(-len(kmers) // STEP))])
    if places.shape[1] > 2:
        places = two_smallest(kmers, places)
    places.sort(axis=1)
    tuples = mixed(kmers[places[:, 0]] * M1 + kmers[places[:, 1]])
    bits = np.stack([tuples >> np.uint64(58), tuples >> np.uint64(52) & np.uint64(63)], 1)
    return LETTERS[bits.astype(np.int64)].tobytes().decode()


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a whole text: 64 tuples, two letters each. Equal texts have equal ones, null is like an empty text.

    Texts of a few words share little after any change, for each k-mer spans 12 bytes.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([signature(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch], pa.string())

    return F.arrow_udf(run, "string")(text)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of tuples that two fingerprints have in common, from 0 to 1; null if one is null."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    same = lambda i: (F.substring(a, i * 2 + 1, F.lit(2)) == F.substring(b, i * 2 + 1, F.lit(2))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), F.lit(TUPLES - 1)), F.lit(0), lambda n, i: n + same(i)) / TUPLES
