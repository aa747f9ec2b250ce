"""Groups of near-duplicate texts: an exact Jaccard join with adaptive prefixes.

Texts are sets of word shingles. Two sets at or above the threshold must share
shingles among the first few of each, in one order of all shingles, rarest
first. A longer prefix costs more to look up but demands more shared shingles,
so fewer pairs are left to verify (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012). Each text picks its own length from how many others
its prefix would meet.

The result is connected groups, so not every pair has to be looked at:

1. Identical sets are one vertex from the start.
2. Sets that meet the same hub most often form a family. A family is compared
   in blocks of bounded size, as products of small matrices; what its blocks
   leave apart is then compared across blocks. Pairs of different families that
   share enough shingles, and are not yet in one group, are compared one by one.
3. All this compares sketches, a small part of a set's size, which tell how much
   two sets share at most (Sandes, Teodoro and Melo, "Bitmap filter", Information
   Systems 2020). Most sets meet others by chance alone and drop out here.
4. What is left are groups of suspects. Only their whole sets are gathered, and
   compared in blocks like a family.

No link between groups is missed, and no table of all pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeweave.llm.common import stored
from edgeweave.llm.components import components
from edgeweave.llm.shingles import mixed, shingle_sets

# Hash buckets in which shingles are counted to order them by rarity.
BUCKETS = 1 << 21
PARTS = 64
SHIFT = np.uint64(64 - 21)
# A prefix may be lengthened by up to this many shingles less one.
STEPS = 4
# Cost of verifying a pair against that of meeting it in the index.
VERIFY = 10.0
# A block of a family holds about this many sets and shingles at most.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 18
# A sketch has between 2 ** 6 and 2 ** 16 bits.
SKETCH_BITS = 6, 16
# Bits in which the texts are marked whose whole sets are needed.
MARKS = 1 << 24


def _bytes(texts: pa.Array) -> list[bytes]:
    return [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts]


def _rarity(documents: DataFrame, k: int) -> np.ndarray:
    """How often each bucket's shingles occur in the corpus, on a logarithmic scale of one byte."""
    part = BUCKETS // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.uint32)
        for batch in batches:
            for own in shingle_sets(_bytes(batch.column(0)), k):
                total[own >> SHIFT] += 1
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "n": [total[i * part : (i + 1) * part].tobytes() for i in range(PARTS)]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(part)
        for batch in batches:
            for n in _bytes(batch.column("n")):
                total += np.frombuffer(n, np.uint32)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "n": [np.log2(total + 1) * 4 // 1]})

    counted = documents.select("text").mapInArrow(count, "part int, n binary")
    level = counted.groupBy("part").applyInArrow(add, "part int, n array<double>")
    rarity = np.zeros((PARTS, part), np.uint8)
    for i, n in level.collect():
        rarity[i] = n
    return rarity.ravel()


def _signature(own: np.ndarray) -> bytes | None:
    """Two sums of differently mixed hashes: 128 bits that only equal sets share."""
    return np.array([mixed(own).sum(), mixed(own ^ np.uint64(0x5555555555555555)).sum()], np.uint64).tobytes() if len(own) else None


def _sketch(own: np.ndarray) -> bytes:
    """About as many bits as shingles: for each range of hashes, whether it holds an odd number of the set's.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    least, most = SKETCH_BITS
    bits = min(max(len(own).bit_length(), least), most)
    return np.packbits(np.bincount((own >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1 == 1).tobytes()


def _prefixes(text: Column, rarity: np.ndarray, k: int, percent: int) -> Column:
    """Size, signature, sketch and longest prefix of each text's set."""

    def run(texts: pa.Array) -> pa.Array:
        sizes, signatures, sketches, prefixes = [], [], [], []
        for own in shingle_sets(_bytes(texts), k):
            n = len(own)
            order = np.argsort(rarity[own >> SHIFT], kind="stable")
            sizes.append(n)
            signatures.append(_signature(own))
            sketches.append(_sketch(own))
            prefixes.append(own[order[: n - (n * percent + 99) // 100 + STEPS]].view(np.int64))
        flat = np.concatenate([np.zeros(0, np.int64), *prefixes])
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64()))
        columns = [pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(sketches, pa.binary()), lists]
        return pa.StructArray.from_arrays(columns, ["n", "signature", "sketch", "prefix"])

    return F.arrow_udf(run, "n bigint, signature binary, sketch binary, prefix array<bigint>")(text)


def _marks(rows: DataFrame) -> np.ndarray:
    """MARKS bits, of which those are set that the hashes in ``rows`` (row) end in."""
    mark = rows.select(F.pmod("row", F.lit(MARKS)).alias("mark"))
    words = mark.groupBy(F.expr("mark div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(mark % 64)))").alias("word")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[words["at"].to_numpy()] = words["word"].to_numpy()
    return marks


def _whole_sets(documents: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """(v, n, body): the whole sets of the vertices ``wanted`` (v, row, signature).

    Texts stay where they are. Only sets whose row is marked move, which are those wanted and few others.
    """
    marks = _marks(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["row"].to_numpy() & (MARKS - 1)
            texts = batch["text"].filter(pa.array(marks[at >> 6] >> (at & 63) & 1 == 1))
            for low in range(0, len(texts), 500):
                sets = list(shingle_sets(_bytes(texts[low : low + 500]), k))
                yield pa.RecordBatch.from_pydict({"signature": pa.array([_signature(own) for own in sets], pa.binary()), "n": [len(own) for own in sets], "body": [own.tobytes() for own in sets]})

    sets = documents.select("text", F.xxhash64("doc_id", "text").alias("row")).mapInArrow(run, "signature binary, n bigint, body binary")
    return sets.dropDuplicates(["signature"]).join(wanted.select("v", "signature"), "signature").select("v", "n", "body")


def _index(classes: DataFrame, percent: int) -> DataFrame:
    """(token, v, n, need): each set's prefix tokens that other sets have too, as far as it chose to go.

    ``need`` is how many of them a partner must share, if it demands no fewer.
    """
    tokens = classes.select("v", "n", F.posexplode("prefix").alias("at", "token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    met = stored(tokens.join(shared, "token"), "prefix-tokens")
    base = F.col("n") - F.floor((F.col("n") * percent + 99) / 100)
    cost = lambda step: F.sum(F.when(F.col("at") < base + step, F.col("sets")).otherwise(0)) * (1 + VERIFY / step)
    cheapest = F.array_min(F.array(*[F.struct(cost(s).alias("cost"), F.lit(s).alias("need")) for s in range(1, STEPS + 1)]))
    chosen = met.groupBy("v").agg(cheapest["need"].alias("need"))
    index = stored(met.join(chosen, "v").where(F.col("at") < base + F.col("need")).select("token", "v", "n", "need"), "prefix-index")
    # A set with fewer shared tokens than any partner demands has no partner.
    least = index.groupBy("token").agg(F.min("need").alias("least"))
    able = index.join(least, "token").groupBy("v").agg(F.count(F.lit(1)).alias("met"), F.min("least").alias("least")).where("met >= least")
    return index.join(able.select("v"), "v")


def _shared(n: np.ndarray, sets: list[bytes], rows: np.ndarray) -> np.ndarray:
    """How many shingles each of the sets numbered ``rows`` shares with every other set."""
    owner = np.repeat(np.arange(len(n)), n)
    _, token, count = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True, return_counts=True)
    # Only shingles that several sets have can add to an overlap.
    column = (np.cumsum(count > 1) - 1)[token]
    several = count[token] > 1
    owner, column = owner[several], column[several]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(rows), len(n)), np.float32)
    for low in range(0, int((count > 1).sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        has = np.zeros((len(n), 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        overlap += has[rows] @ has.T
    return overlap


def _most_shared(n: np.ndarray, sketches: list[bytes], rows: np.ndarray) -> np.ndarray:
    """How many shingles each of the sets numbered ``rows`` shares with every other set at most, by their sketches."""
    bits = np.array([len(s) * 8 for s in sketches])

    def signs(of: np.ndarray, width: int) -> np.ndarray:
        # A longer sketch is brought to the width of a shorter one by adding up neighbouring ranges.
        odd = np.unpackbits(np.frombuffer(b"".join([sketches[i] for i in of]), np.uint8))
        return 1 - 2 * (odd.reshape(len(of), width, -1).sum(axis=2) & 1).astype(np.float32)

    most = np.minimum(n[rows][:, None], n).astype(np.float64)
    for x in np.unique(bits[rows]):
        for y in np.unique(bits):
            one, two, width = np.flatnonzero(bits[rows] == x), np.flatnonzero(bits == y), min(x, y)
            differ = (width - signs(rows[one], width) @ signs(two, width).T) / 2
            at = np.ix_(one, two)
            most[at] = np.minimum(most[at], (n[rows[one]][:, None] + n[two] - differ) / 2)
    return most


def _linked(percent: int, shared: Callable):
    """For a group of sets: links enough to join all that belong together, as far as ``wanted`` sets are concerned."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        v, group, wanted, n = (block[c].to_numpy() for c in ("v", "component", "wanted", "n"))
        rows = np.flatnonzero(wanted)
        overlap = shared(n, block["body"].to_pylist(), rows).astype(np.float64)
        near = overlap * 100 >= (n[rows][:, None] + n[None] - overlap) * percent
        one, two = np.nonzero(near & (group[rows][:, None] != group[None]))
        leader = {g: g for g in group.tolist()}
        kept = []
        for a, b in zip(rows[one].tolist(), two.tolist()):
            x, y = group[a].item(), group[b].item()
            while leader[x] != x:
                leader[x] = x = leader[leader[x]]
            while leader[y] != y:
                leader[y] = y = leader[leader[y]]
            if x != y:
                leader[x] = y
                kept.append((a, b))
        a, b = np.array(kept, int).reshape(-1, 2).T
        yield pa.RecordBatch.from_pydict({"a": v[a], "b": v[b]})

    return links


def _blocks() -> Column:
    """How many blocks the sets of a group need."""
    return F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES))


def _family_links(family: DataFrame, bodies: DataFrame, percent: int, shared: Callable) -> DataFrame:
    """Links within families (v, n, hub), enough to join all that belong together.

    ``bodies`` (v, n, body) has what ``shared`` compares: whole sets or sketches.
    """
    size = family.groupBy("hub").agg(_blocks().alias("blocks"), F.count(F.lit(1)).alias("sets"))
    placed = family.join(size.where("sets > 1"), "hub").withColumn("block", F.pmod(F.xxhash64("v"), F.col("blocks")))
    placed = stored(placed.select("v", "n", "hub", "block", "blocks"), "families")
    kind = "a bigint, b bigint"
    alone = placed.drop("n").join(bodies, "v").select("hub", "block", "v", F.col("v").alias("component"), F.lit(True).alias("wanted"), "n", "body")
    first = stored(alone.groupBy("hub", "block").applyInArrow(_linked(percent, shared), kind), "block-links")

    # Across blocks only sets outside their family's main group need comparing. They get blocks of their own.
    large = placed.where("blocks > 1").join(components(first), "v", "left").withColumn("component", F.coalesce("component", "v"))
    sizes = large.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("hub").agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups")
    large = stored(large.join(main, "hub").withColumn("apart", F.col("component") != F.col("main")), "large-families")
    large = large.join(large.where("apart").groupBy("hub").agg(_blocks().alias("rows")), "hub").drop("n")
    block = lambda count, name: F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias(name)
    one = large.where("apart").select("hub", F.pmod(F.xxhash64("v"), F.col("rows")).alias("x"), block("blocks", "y"), "v", "component", F.lit(True).alias("wanted"))
    two = large.select("hub", block("rows", "x"), F.col("block").alias("y"), "v", "component", F.lit(False).alias("wanted"))
    across = one.unionByName(two).join(bodies, "v").groupBy("hub", "x", "y").applyInArrow(_linked(percent, shared), kind)
    return stored(first.unionByName(across), "family-links")


def _may_reach(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches leave it open that they reach the threshold."""

    def run(n: pa.Array, a: pa.Array, m: pa.Array, b: pa.Array) -> pa.Array:
        sizes = np.stack([n.to_numpy(), m.to_numpy()], axis=1)
        first = np.zeros(1, int)
        most = np.array([_most_shared(size, [x, y], first)[0, 1] for size, x, y in zip(sizes, a.to_pylist(), b.to_pylist())])
        return pa.array(most * 100 >= (sizes.sum(axis=1) - most) * percent)

    a, b = (sketches.select(F.col("v").alias(x), F.col("n").alias(f"{x}_n"), F.col("body").alias(f"{x}_body")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").where(F.arrow_udf(run, "boolean")("a_n", "a_body", "b_n", "b_body")).select("a", "b")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``documents`` needs doc_id and text; other columns are ignored. Returns a row
    per row with doc_id, n_shingles and component_id, the smallest doc_id that
    links lead to, its own included. A text of fewer than ``words`` words is one
    shingle as a whole. A text without words, or a null one, has no shingles and
    links with nothing. Rows that share a doc_id are compared each by its own
    text. An empty table gives an empty result.
    """
    own = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), _prefixes(F.col("text"), _rarity(documents, words), words, percent).alias("s"))
    own = stored(own.select("doc_id", "row", "s.*"), "shingle-prefixes")
    # One vertex for all equal sets. Numbered once and stored, so the numbers stay.
    classes = own.where("n > 0").groupBy("signature").agg(F.min("doc_id").alias("least"), F.first(F.struct("row", "n", "prefix", "sketch")).alias("s"))
    classes = stored(classes.select("signature", "least", "s.*", F.monotonically_increasing_id().alias("v")), "shingle-sets")
    sketches = classes.select("v", "n", F.col("sketch").alias("body"))
    index = stored(_index(classes, percent), "partner-index")

    # Of the hubs of its tokens, a set belongs to the one it meets most often.
    hubs = index.groupBy("token").agg(F.min(F.struct(F.xxhash64("v").alias("h"), "v"))["v"].alias("hub"))
    family = index.join(hubs, "token").groupBy("v", "hub").agg(F.count(F.lit(1)).alias("met"), F.first("n").alias("n"))
    family = stored(family.groupBy("v").agg(F.max(F.struct("met", "hub"))["hub"].alias("hub"), F.first("n").alias("n")), "hubs")
    links = _family_links(family, sketches, percent, _most_shared)
    groups = components(links)

    # All pairs of different families and groups that share enough tokens.
    fits = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    placed = index.join(family.select("v", "hub"), "v").join(groups, "v", "left").withColumn("component", F.coalesce("component", "v"))
    placed = stored(placed, "placed-index")
    sizes = placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("token").agg(F.max(F.struct("size", "component")).alias("top"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    main = main.select("token", F.col("top.component").alias("main"))
    split = placed.join(main, "token")
    one = split.where("component <> main").select("token", F.col("v").alias("a"), "n", F.col("need").alias("a_need"), F.col("component").alias("a_group"), F.col("hub").alias("a_hub"))
    two = split.select("token", F.col("v").alias("b"), F.col("n").alias("m"), F.col("need").alias("b_need"), F.col("component").alias("b_group"), F.col("hub").alias("b_hub"), "main")
    # A pair outside the token's main group comes up from both sides; one is enough.
    once = (F.col("b_group") == F.col("main")) | (F.col("a") < F.col("b"))
    met = one.join(two, "token").where(fits & (F.col("a_hub") != F.col("b_hub")) & (F.col("a_group") != F.col("b_group")) & once)
    # The main group is another for every token, so a pair may come up as (a, b) and as (b, a).
    turned = F.when(F.col("a") > F.col("b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("m").alias("n"), F.col("n").alias("m"), F.col("b_need").alias("a_need"), F.col("a_need").alias("b_need")))
    turned = turned.otherwise(F.struct("a", "b", "n", "m", "a_need", "b_need"))
    met = met.select(turned.alias("p")).select("p.*").groupBy("a", "b", "n", "m", "a_need", "b_need").agg(F.count(F.lit(1)).alias("shared"))
    # At best, two sets share all that one of them has beyond its prefix.
    beyond = F.greatest(F.floor((F.col("n") * percent + 99) / 100) - F.col("a_need"), F.floor((F.col("m") * percent + 99) / 100) - F.col("b_need"))
    enough = (F.col("shared") + beyond) * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    rest = _may_reach(met.where((F.col("shared") >= F.least("a_need", "b_need")) & enough).select("a", "b"), sketches, percent)

    # Sets that belong together are in one group by now, maybe with others. Whole sets tell.
    suspects = components(stored(links.unionByName(rest), "suspected-links")).withColumnRenamed("component", "hub")
    suspects = stored(suspects.join(classes.select("v", "n", "row", "signature"), "v"), "suspects")
    sets = stored(_whole_sets(documents, suspects, words), "whole-sets")
    groups = components(_family_links(suspects.select("v", "n", "hub"), sets, percent, _shared))

    named = classes.join(groups, "v", "left").withColumn("component", F.coalesce("component", "v"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("signature", "component_id")
    return own.join(named, "signature", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates: the smallest doc_id of each group stays."""
    found = near_duplicates(documents, words, percent).where(~F.col("component_id").eqNullSafe(F.col("doc_id"))).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti")
