"""Mixing sources to target weights by pivotal dependent rounding.

Each source is to supply a target number of words, so each of its documents
should be taken target / source size times, a fraction in general. Rounding
every document by itself would let the errors add up. Pivotal rounding settles
the fractions in pairs instead: one document hands words to the other until one
of the two is taken a whole number of times, with odds that keep each
document's expected share. A source's expected words stay the same at every
step, so only the rounding of its last open document can make it miss the
target, and turning over one document of fitting size makes up for that.

The pairs form a reduction tree: the open documents of a source fall into
small groups by a hash, each group settles all but one, and the survivors go on
to the next level. No task ever holds more than a few groups' worth of rows,
however large the source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeweave.llm.common import split_words, stored
from edgeweave.operators.ordering import positions

# Open documents that meet in one group of the reduction tree, on average.
GROUP = 32
DOC = "struct<doc_id:{id},size:bigint,base:bigint,p:double>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], cap: int) -> DataFrame:
    """Per source its size and target, in words.

    Sources in code point order, null last, take the weights in turn and share
    all words by weight. A target stops at ``cap`` times its source's size, and
    the excess goes to the others by weight until no target is above its stop.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("last", F.col("source").isNull())
    ranked = positions(per, None, ["last", "source"], "rank")
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    shares = stored(ranked.select("source", "source_size", turn.cast("double").alias("weight")), "source-weights")
    limit = F.col("source_size") * cap
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    rate, fixed = 0.0, -1
    # Each pass fixes at least one more source at its stop, or ends.
    while True:
        at_stop = limit < F.col("weight") * rate
        left, open_weight, n = shares.agg(
            F.lit(total) - F.coalesce(F.sum(F.when(at_stop, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(~at_stop, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(at_stop, 1)),
        ).first()
        if n == fixed or not open_weight:
            break
        rate, fixed = left / open_weight, n
    return shares.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * rate).alias("target"))


def _chance(*cols: Column | int) -> Column:
    """A number in [0, 1) that depends on the given values only, so that reruns agree."""
    return F.pmod(F.xxhash64(*[c if isinstance(c, Column) else F.lit(c) for c in cols]), F.lit(1 << 40)) / float(1 << 40)


def _settle(kind: str, seed: int) -> Column:
    """Fold a group's open documents (column ``docs``) into settled ones and one that stays open."""

    def with_p(doc: Column, p: Column) -> Column:
        return F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), doc["base"].alias("base"), p.alias("p"))

    def meet(state: Column, new: Column) -> Column:
        old = state["open"]
        give = F.least(old["p"] * old["size"], (1 - new["p"]) * new["size"])
        take = F.least(new["p"] * new["size"], (1 - old["p"]) * old["size"])
        gives = _chance(old["doc_id"], new["doc_id"], seed) * (give + take) < take
        # Whoever reaches 0 or 1 first is set to exactly that and is settled.
        old_p = F.when(gives, F.when(old["p"] * old["size"] <= (1 - new["p"]) * new["size"], 0.0).otherwise(old["p"] - give / old["size"])).otherwise(
            F.when((1 - old["p"]) * old["size"] <= new["p"] * new["size"], 1.0).otherwise(old["p"] + take / old["size"])
        )
        new_p = F.when(gives, F.when((1 - new["p"]) * new["size"] <= old["p"] * old["size"], 1.0).otherwise(new["p"] + give / new["size"])).otherwise(
            F.when(new["p"] * new["size"] <= (1 - old["p"]) * old["size"], 0.0).otherwise(new["p"] - take / new["size"])
        )
        pair = F.array(with_p(old, old_p), with_p(new, new_p))
        whole = (old_p == 0.0) | (old_p == 1.0)
        done, rest = F.when(whole, pair[0]).otherwise(pair[1]), F.when(whole, pair[1]).otherwise(pair[0])
        return F.struct(rest.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

    doc = DOC.format(id=kind)
    start = F.struct(F.col("docs")[0].cast(doc).alias("open"), F.array().cast(f"array<{doc}>").alias("done"))
    state = f"struct<open:{doc},done:array<{doc}>>"
    return F.aggregate(F.slice("docs", 2, F.size("docs")), start.cast(state), lambda a, x: meet(a, x).cast(state))


def mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = 3, seed: int = 7) -> DataFrame:
    """Decide how often each document is taken, so that sources meet their targets.

    ``documents`` needs doc_id, text and source; other columns are ignored.
    Returns doc_id, source, size (words; 0 for a null or empty text),
    source_size, target (the source's, in words), copies and taken (words, all
    copies together). Rows that share doc_id and source, null included, are one
    document of their joint size. A document without words is taken 0 times. An
    empty table gives an empty result.
    """
    words = F.size(split_words(F.col("text"))).cast("bigint")
    sizes = stored(documents.select("doc_id", "source", words.alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "sizes")
    kind = dict(sizes.dtypes)["doc_id"]
    targets = source_targets(sizes, weights, cap)
    # At most one row a source: Spark picks the join by the table's stored size.
    t = targets.select(F.col("source").alias("of"), "source_size", "target")
    rate = F.least(F.col("target") / F.greatest("source_size", F.lit(1)), F.lit(float(cap)))
    placed = sizes.join(t, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rated = placed.withColumn("base", F.when(F.col("size") > 0, F.floor(rate)).otherwise(0).cast("bigint"))
    rated = rated.withColumn("p", F.when(F.col("size") > 0, rate - F.col("base")).otherwise(0.0))

    settled = rated.where("p = 0").select("source", "doc_id", "size", "base", "p")
    open_docs = rated.where("p > 0").select("source", "doc_id", "size", "base", "p")
    most = open_docs.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    level = 0
    while most > 1:
        groups, level = math.ceil(most / GROUP), level + 1
        spread = F.pmod(F.xxhash64("doc_id", F.lit(seed + level)), F.lit(groups))
        docs = F.array_sort(F.collect_list(F.struct("doc_id", "size", "base", "p")))
        met = open_docs.groupBy("source", spread.alias("part")).agg(docs.alias("docs")).select("source", _settle(kind, seed + level).alias("s"))
        met = stored(met, "mix-level")
        settled = settled.unionByName(met.select("source", F.explode("s.done").alias("d")).select("source", "d.*"))
        open_docs = met.select("source", "s.open.*")
        most = groups
    settled = stored(settled.unionByName(open_docs.withColumn("p", F.round("p"))), "mix-settled")
    return _made_up(settled, t)


def _made_up(settled: DataFrame, t: DataFrame) -> DataFrame:
    """Turn over one document a source, the one whose size best makes up what rounding the last left.

    Long documents stay open longest, so the last one's rounding can miss the
    target by half its size. Only sources that are taken a fractional number
    of times have documents to turn over.
    """
    copies = F.col("base") + F.col("p").cast("bigint")
    full = settled.join(t, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies)
    miss = full.groupBy("of").agg((F.sum(F.col("copies") * F.col("size")) - F.first("target")).alias("miss"))
    turned = F.when(F.col("p") == 1, -F.col("size")).otherwise(F.col("size"))
    can = full.where("size > 0 and target > base * source_size and target < (base + 1) * source_size").select("source", "doc_id", turned.alias("by"))
    fit = can.join(miss, F.col("source").eqNullSafe(F.col("of"))).where("abs(miss + by) < abs(miss)")
    best = fit.groupBy("of").agg(F.min(F.struct(F.abs(F.col("miss") + F.col("by")).alias("left"), "doc_id", "by")).alias("b"))
    best = best.select(F.col("of").alias("b_source"), F.col("b.doc_id").alias("b_id"), F.signum("b.by").cast("bigint").alias("turn"))
    same = F.col("source").eqNullSafe(F.col("b_source")) & F.col("doc_id").eqNullSafe(F.col("b_id"))
    out = full.join(best, same, "left").withColumn("copies", F.col("copies") + F.coalesce("turn", F.lit(0)))
    return out.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), cap: int = 3, seed: int = 7) -> DataFrame:
    """The mix itself: every document's rows as often as ``mix`` takes them, all columns kept."""
    counts = mix(documents, weights, cap, seed).where("copies > 0")
    counts = counts.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").cast("int").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    taken = documents.join(counts, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return taken.select(*[F.col(f"`{c}`") for c in documents.columns])
