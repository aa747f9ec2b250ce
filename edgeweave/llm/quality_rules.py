"""Quality rules: plain counts per text, and a comparison with a trusted part of the corpus.

Words and pairs of neighbouring words are hashed into buckets. How often each
bucket occurs in trusted texts and in the whole corpus gives two multinomials,
and a text's score is the mean logarithm of their ratio over its own words and
pairs (the importance weight of Xie et al., "Data selection for language models
via importance resampling", 2023, divided by length). The scores of the trusted
texts themselves set the threshold: a text must do as well as nearly all of them.

No text may count in its own favour, or trusted texts would score above others
that are as good. So texts are dealt into parts, and each is scored by the
trusted texts of the other parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeweave.llm.common import WORD, split_words, stored
from edgeweave.session import bounded

BUCKETS = 10_000
# Parts that texts are dealt into by doc_id.
PARTS = 10
SYMBOLS = "#*$%&|<>"
# Words in a window that counts as repeated if the text has it again.
WINDOW = 8


def _hashes(text: Column) -> Column:
    """Hashes of the words, in order."""
    return F.transform(split_words(text), lambda w: F.xxhash64(w))


def _pairs() -> Column:
    """Hashes of neighbouring words in column ``words``; the first word stands alone."""
    return F.transform("words", lambda w, i: F.when(i > 0, F.xxhash64(w, F.get("words", i - 1))).otherwise(w))


def _bucket(h: Column) -> Column:
    return F.pmod(h, F.lit(BUCKETS)).cast("int")


def _part() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")


def bucket_counts(texts: DataFrame) -> DataFrame:
    """(part, bucket, n) of all words and pairs in the texts."""
    grams = texts.select(_part().alias("part"), _hashes(F.col("text")).alias("words")).select("part", F.explode(F.concat("words", _pairs())).alias("h"))
    return grams.select("part", _bucket(F.col("h")).alias("bucket")).groupBy("part", "bucket").agg(F.count(F.lit(1)).alias("n"))


def log_ratios(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: for every part, the log ratio of trusted texts outside it to the whole corpus for every bucket, both smoothed by one."""
    every = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    # Up to a limit the trusted ids go to every task, so that the texts stay where they are.
    good = documents.select("doc_id", "text").join(bounded(trusted.select("doc_id").distinct()), "doc_id")
    outside = [F.sum(F.when(F.col("part") != p, F.col("n"))).alias(f"good{p}") for p in range(PARTS)]
    whole = bucket_counts(documents).groupBy("bucket").agg(F.sum("n").alias("n"))
    both = every.join(bucket_counts(good).groupBy("bucket").agg(*outside), "bucket", "left").join(whole, "bucket", "left").na.fill(0)
    both = stored(both, "bucket-counts")
    total = both.agg(*[F.sum(c).alias(c) for c in both.columns if c != "bucket"]).first()
    corpus = F.log((F.col("n") + 1) / (total.n + BUCKETS))
    ratio = lambda p: F.log((F.col(f"good{p}") + 1) / (total[f"good{p}"] + BUCKETS)) - corpus
    in_order = lambda r: F.transform(F.array_sort(F.collect_list(F.struct("bucket", r.alias("r")))), lambda x: x["r"])
    return both.agg(F.array(*[in_order(ratio(p)) for p in range(PARTS)]).alias("ratios"))


def judge(documents: DataFrame, trusted: DataFrame, below: float = 0.005) -> DataFrame:
    """Count what the rules count, and say which texts to keep.

    ``documents`` needs doc_id and text, ``trusted`` doc_id; other columns are
    ignored. Returns a row per row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, score and kept. A text fails if it
    has under 20 words or over 30 % of them in repeated windows of 8 words, and
    is kept if it has not failed and its score reaches that of the trusted texts:
    a share ``below`` of those that have not failed score lower than the
    threshold. A null text counts as empty: it fails, with a score of 0. Without
    trusted texts that pass there is no threshold, and the counts alone decide.
    """
    text = F.coalesce("text", F.lit(""))
    length = F.char_length("text")
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(WORD))
    counted = documents.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.char_length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        (length - F.char_length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        _hashes(F.col("text")).alias("words"),
    )
    window = lambda w, i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    counted = counted.withColumn("windows", F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
    # Only texts with a repeated window are searched for where it stands.
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    counted = counted.withColumn("sorted", F.when(some, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = lambda x, i: (x["h"] == F.get("sorted", i - 1)["h"]) | F.coalesce(x["h"] == F.get("sorted", i + 1)["h"], F.lit(False))
    counted = counted.withColumn("starts", F.array_sort(F.transform(F.filter("sorted", twice), lambda x: x["i"])))
    # Each window adds the words up to the next one's start, or all of its own.
    added = F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))))
    repeated = F.coalesce(F.aggregate(added, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("bigint")

    ratios = log_ratios(documents, trusted).scalar()
    grams = counted.withColumn("ratios", F.get(ratios, _part()))
    add = lambda total, h: total + F.get("ratios", _bucket(h))
    summed = F.aggregate("words", F.aggregate(_pairs(), F.lit(0.0), add), add)
    judged = grams.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        (summed / F.greatest(2 * F.size("words"), F.lit(1))).alias("score"),
    )
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    judged = stored(judged.withColumn("base_failed", failed), "quality-scores")
    passed = judged.where("not base_failed").join(trusted.select("doc_id").distinct(), "doc_id")
    # Exact for scores of four digits, of which there are few, so reruns agree on the threshold.
    levels = passed.groupBy(F.round("score", 4).alias("level")).agg(F.count(F.lit(1)).alias("n"))
    least = levels.agg(F.percentile("level", below, F.col("n"))).first()[0]
    reached = F.lit(True) if least is None else F.col("score") >= least
    return judged.withColumn("kept", ~F.col("base_failed") & reached)
