"""A quality classifier trained without labels, from rules of thumb that overlap.

Several simple labellers each vote good, bad or nothing on every text. How far
each can be trusted is not known, so expectation-maximisation estimates it from
how the votes agree (Dawid and Skene, 1979, with one rate per labeller, class
and vote). The posterior this gives every text then serves as its label, and a
linear scorer over hashed byte trigrams learns from all of them. The scorer
judges by the whole text, also where the labellers are silent.

The corpus is read three times: for the votes, for the scorer's counts and for
the scores. What comes back from a pass is bounded by the number of vote
patterns or of hash buckets, not by the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
# One more bucket counts words that repeat the word before them.
ECHO = BUCKETS
LABELLERS = ("symbols", "symbol ends", "capitals", "shouts", "echoes", "vocabulary", "bars", "sentences")
SYMBOLS = b"#*$%&<>|"
# Texts are hashed together up to about this many bytes, so that the arrays stay small.
STEP = 1 << 19


def _vote(share: float, good: float, bad: float) -> int:
    """1 (good) up to ``good``, 0 (bad) from ``bad`` on, 2 (no vote) between."""
    return 1 if share <= good else 0 if share >= bad else 2


def votes(text: bytes) -> tuple[int, ...]:
    """The labellers' votes on one text, in the order of LABELLERS."""
    words = text.split()
    n = len(words)
    if not n:
        return (0,) * len(LABELLERS)
    size = len(text)
    marks = size - len(text.translate(None, SYMBOLS))
    capitals = size - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marked = sum(text.count(c + b" ") for c in (b"#", b"*", b"$", b"%", b"&"))
    echoes = sum(map(bytes.__eq__, words, words[1:]))
    return (
        _vote(marks / n, 0.05, 0.3),
        _vote(marked / n, 0.02, 0.2),
        _vote(capitals / size, 0.08, 0.3),
        _vote(text.count(b"!") / n, 0.1, 0.5),
        _vote(echoes / n, 0.05, 0.3),
        _vote(1 - len(set(words)) / n, 0.7, 0.85),
        _vote(text.count(b"|") / n, 0.02, 0.2),
        _vote(n / (1 + text.count(b". ") + text.count(b".\n") + text.endswith(b".")), 40, 120),
    )


def _pattern(text: bytes) -> int:
    code = 0
    for v in votes(text):
        code = code * 3 + v
    return code


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[int] = Counter()
    for batch in batches:
        seen.update(map(_pattern, _bytes(batch.column(0))))
    yield pa.RecordBatch.from_pydict({"pattern": pa.array(seen, pa.int32()), "n": pa.array(seen.values(), pa.int64())})


def posteriors(patterns: np.ndarray, n: np.ndarray, rounds: int = 200) -> np.ndarray:
    """P(good) per vote pattern, by expectation-maximisation over pattern counts.

    Starts from the majority of the votes, so that "good" keeps its meaning.
    """
    k = len(LABELLERS)
    digits = (patterns[:, None] // 3 ** np.arange(k - 1, -1, -1)) % 3
    good, bad = (digits == 1).sum(1), (digits == 0).sum(1)
    p = np.where(bad >= 2, 0.1, np.where(bad > good, 0.2, 0.9))
    for _ in range(rounds):
        logs = []
        for weight in (n * (1 - p), n * p):
            rate = np.stack([np.bincount(digits[:, j], weight, 3) + 0.1 for j in range(k)])
            rate /= rate.sum(1, keepdims=True)
            logs.append(np.log(rate)[np.arange(k), digits].sum(1) + np.log(weight.sum() + 1))
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        if np.abs(new - p).max() < 1e-9:
            break
        p = new
    return p


def _features(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of texts: the index of the first, all their hashed trigrams, and how many each text has."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= STEP):
            size, end = size + len(texts[end]), end + 1
        # Two zero bytes after each text keep trigrams from joining neighbours' bytes.
        joined = np.frombuffer(b"\0\0".join([*texts[at:end], b"\0\0"]), np.uint8).astype(np.uint32)
        code = (joined[:-2] | joined[1:-1] << 8 | joined[2:] << 16) * np.uint32(2654435761) >> np.uint32(18)
        lengths = np.array([len(t) + 2 for t in texts[at:end]])
        yield at, code[: lengths.sum()].astype(np.int32), lengths
        at = end


def _echoes(text: bytes) -> int:
    """Bytes of words that repeat the word before them."""
    words = text.split()
    return sum(len(b) + 1 for a, b in zip(words, words[1:]) if a == b)


def _bytes(texts: pa.Array) -> list[bytes]:
    return [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts]


def train(documents: DataFrame) -> np.ndarray:
    """Weights of the linear scorer, one a bucket, from the texts alone."""
    texts = documents.where(F.col("text").isNotNull()).select("text")
    # At most 3 ** 8 rows, one a vote pattern.
    rows = texts.mapInArrow(_patterns, "pattern int, n bigint").groupBy("pattern").agg(F.sum("n")).collect()
    if not rows:
        return np.zeros(BUCKETS + 1)
    patterns, n = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    belief = np.full(3 ** len(LABELLERS), 0.5)
    belief[patterns] = posteriors(patterns, n)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS + 1))
        for batch in batches:
            texts = [t for t in _bytes(batch.column(0)) if t]
            for at, code, lengths in _features(texts):
                own = texts[at : at + len(lengths)]
                good = belief[[_pattern(t) for t in own]]
                echoes = np.array([_echoes(t) for t in own]) / lengths
                # Every text weighs alike, however long.
                for k, p in enumerate((1 - good, good)):
                    total[k, :ECHO] += np.bincount(code, np.repeat(p / lengths, lengths), BUCKETS)
                    total[k, ECHO] += p @ echoes
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(BUCKETS + 1), pa.int32()), "bad": total[0], "good": total[1]})

    summed = texts.mapInArrow(counts, "bucket int, bad double, good double").groupBy("bucket").agg(F.sum("bad"), F.sum("good"))
    found = np.array(sorted(summed.collect()), float)[:, 1:] + 1e-7 * n.sum()
    rate = found / found.sum(0)
    return np.log(rate[:, 1] / rate[:, 0])


def _score(text: Column, weights: np.ndarray) -> Column:
    def scores(texts: pa.Array) -> pa.Array:
        own, out = _bytes(texts), []
        for at, code, lengths in _features(own):
            echoes = np.array([_echoes(t) for t in own[at : at + len(lengths)]])
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            out.append((np.add.reduceat(weights[code], starts) + weights[ECHO] * echoes) / lengths)
        found = np.concatenate(out) if out else np.zeros(0)
        return pa.array(found, mask=np.array([not t.strip() for t in own], bool))

    return F.arrow_udf(scores, "double")(text)


def classify(documents: DataFrame, least: float = 0.0) -> DataFrame:
    """Score every text and say whether it is good enough to keep.

    ``documents`` needs doc_id and text; its other columns are ignored. Returns
    a row per row with doc_id, score (mean log odds per byte, positive for
    good) and kept (score above ``least``). Null and empty texts, and those of
    white space only, have a null score and are not kept. Repeated rows are
    judged alike. An empty table gives an empty result.
    """
    scored = documents.select("doc_id", _score(F.col("text"), train(documents)).alias("score"))
    return scored.withColumn("kept", F.coalesce(F.col("score") > least, F.lit(False)))


def good_documents(documents: DataFrame, least: float = 0.0) -> DataFrame:
    """The rows whose text ``classify`` keeps, all columns as they were."""
    return documents.where(_score(F.col("text"), train(documents)) > least)
