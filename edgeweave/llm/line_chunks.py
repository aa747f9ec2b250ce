"""Removing passages of several lines that repeat anywhere in the corpus.

A text is covered with small passages: every long line, which is a paragraph of
its own, every two neighbouring shorter lines, and every shorter line between
paragraphs together with these. A longer passage that occurs again repeats in
each of the small ones it is made of, so its lines are found, wherever it begins
and whatever stands around it. The ends of a text count as paragraphs, so
nothing is left of a copy of a whole text. Small passages that occur again are
removed from all places but the first.

Passages are equal if their bytes have the same SHA-256 digest. So no text has to
move to meet its copies; texts move once, to be cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeweave.llm.common import WORD, stored

# Bytes from which a line is a paragraph: some 40 words of prose.
PARAGRAPH = 200


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with value computed once for a row, also where functions on arrays need it for every element."""
    return F.transform(F.array(value), use)[0]


def _span(first: Column, last: Column) -> Column:
    """First and last line of a passage, from 0, as one number."""
    return F.shiftleft(first.cast("bigint"), 32) + last


def _first(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def _last(span: Column) -> Column:
    return span.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")


def _within(array: Column, span: Column) -> Column:
    return F.slice(array, _first(span) + 1, _last(span) - _first(span) + 1)


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _passages(text: Column) -> Column:
    """(span, digest) of every small passage: where it stands, and the SHA-256 of its lines. Blank lines only count between others."""

    def spans(lines: Column) -> Column:
        described = F.transform(lines, lambda line, i: F.struct(i.alias("i"), (F.octet_length(line) >= PARAGRAPH).alias("long"), line.rlike(WORD).alias("filled")))
        return _let(F.filter(described, lambda x: x["filled"]), lambda filled: F.filter(F.transform(filled, lambda x, j: span(filled, x, j)), lambda s: s.isNotNull()))

    def span(filled: Column, line: Column, j: Column) -> Column:
        before, after = F.get(filled, j - 1), F.get(filled, j + 1)
        # Between paragraphs or ends; a line that is all of its text repeats singly.
        alone = F.coalesce(before["long"], F.lit(True)) & (F.size(filled) > 1)
        around = _span(F.coalesce(before["i"], line["i"]), F.coalesce(after["i"], line["i"]))
        return F.when(line["long"], _span(line["i"], line["i"])).when(~after["long"], _span(line["i"], after["i"])).when(alone, around)

    def digested(lines: Column) -> Column:
        digest = lambda s: F.unhex(F.sha2(F.array_join(_within(lines, s), "\n"), 256))
        return F.transform(spans(lines), lambda s: F.struct(s.alias("span"), digest(s).alias("digest")))

    return _let(_lines(text), digested)


def drop_repeated_chunks(documents: DataFrame) -> DataFrame:
    """Cut repeated paragraphs and passages of lines out of every text but the first that has them.

    ``documents`` needs doc_id and text. All its columns come back, with the
    text shortened, and n_removed is added: the number of lines cut. "First" is
    the smallest doc_id (null before all), then the earliest place. Rows that
    share doc_id and text are one document and stay alike. A null text stays
    null, an empty one empty; an empty table gives an empty result. Of a copy of
    a whole text at most blank lines are left, unless it is one short line.
    Shorter lines that repeat singly stay, also at the edge of a repeated
    passage where a paragraph is their only neighbour in it. Of a short line
    that stands three or more times in a row, one is left.
    """
    key = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash")]
    passages = documents.where(F.col("text").isNotNull()).select(*key, F.explode(_passages(F.col("text"))).alias("p"))
    places = stored(passages.select("p.digest", F.struct("_id", "_hash", "p.span").alias("place")), "line-passages")

    # The first place of each passage stays.
    repeated = places.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    gone = places.join(repeated.select("digest", "first"), "digest").where(~F.col("place").eqNullSafe(F.col("first")))
    gone = gone.groupBy(F.col("place._id").alias("g_id"), F.col("place._hash").alias("g_hash")).agg(F.collect_set("place.span").alias("_gone"))

    # Joined by sorting at every size: what this costs on a small corpus then tells what it costs on a large one.
    same = F.col("_id").eqNullSafe(F.col("g_id")) & (F.col("_hash") == F.col("g_hash"))
    joined = documents.select("*", *key).join(gone.hint("merge"), same, "left")

    def shortened(lines: Column) -> Column:
        cut = F.flatten(F.transform("_gone", lambda s: F.sequence(_first(s), _last(s))))
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
        rest = lambda own: F.struct(F.array_join(F.transform(own, lambda i: F.get(lines, i)), "\n").alias("text"), (F.size(lines) - F.size(own)).alias("n"))
        return _let(staying, rest)

    # Only texts that lose something are cut up again.
    cut = joined.withColumn("_cut", F.when(F.col("_gone").isNotNull(), _let(_lines(F.col("text")), shortened)))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.col("_cut.text"))
    columns = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    return cut.select(*columns, F.coalesce("_cut.n", F.lit(0)).cast("bigint").alias("n_removed"))
