"""Order MinHash against a plain version, on small texts made up here."""

import random

import numpy as np
from pyspark.sql import functions as F

from edgeweave.llm import fingerprints
from edgeweave.llm.fingerprints import K, M1, ORDERS, TUPLES, fingerprint, likeness, mixed, numbered_kmers, signature


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioubcdlmnrst") for _ in range(pick.randint(2, 9))) for _ in range(n))


def test_kmers_are_numbered_by_occurrence():
    text = b"abcdefghijkl-abcdefghijkl-abcdefghijkl"
    padded = text + bytes(K - 1)
    seen, expected = {}, {}
    kmers = numbered_kmers(text).tolist()
    for at, kmer in enumerate(kmers):
        own = padded[at : at + K]
        seen[own] = seen.get(own, 0) + 1
        expected.setdefault((own, seen[own]), set()).add(kmer)
    assert len(set(kmers)) == len(kmers) == len(expected) == len(text)
    assert numbered_kmers(b"xx" + text)[2] == kmers[0]


def test_smallest_kmers_keep_their_order(monkeypatch):
    text = prose(1, 300).encode()
    kmers = numbered_kmers(text)
    letters = fingerprints.LETTERS.tobytes().decode()
    expected = ""
    for order in ORDERS:
        a, b = sorted(np.argsort(kmers * order)[:2])
        bits = int(mixed(kmers[a : a + 1] * M1 + kmers[b])[0]) >> 52
        expected += letters[bits >> 6] + letters[bits & 63]
    assert signature(text) == expected
    monkeypatch.setattr(fingerprints, "STEP", 100)
    assert signature(text) == expected


def test_likeness_follows_edits_and_order(spark):
    text = prose(2, 400)
    half = len(text) // 2
    others = [text, text[:-40] + prose(3, 6), text[half:] + text[:half], prose(4, 400), "", None]
    rows = spark.createDataFrame([(i, text, o) for i, o in enumerate(others)], "id int, a string, b string").repartition(2)
    prints = rows.select("id", "b", fingerprint("a").alias("x"), fingerprint("b").alias("y"))
    near = {r.id: r.near for r in prints.select("id", likeness("x", "y").alias("near")).collect()}
    assert near[0] == 1 and near[1] > 0.7 and near[1] > near[2] > 0.2 and near[3] < 0.1 and near[4] == near[5] < 0.1
    assert {len(r.y) for r in prints.collect()} == {2 * TUPLES}
    assert rows.limit(0).select(fingerprint("a")).collect() == []
    assert rows.select(likeness("a", F.lit(None).cast("string"))).first()[0] is None
