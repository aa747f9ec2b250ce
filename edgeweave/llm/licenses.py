"""License notices in texts: base phrases, and an exact set-similarity join with known notices.

Texts are cut into overlapping blocks of words, and a block matches a notice if
it contains enough of the notice's distinct words. Instead of comparing every
block with every notice, all words of the notices are put in one order, rarest
in the corpus first. A block that contains enough of a notice must have one of
the few rarest words of it (prefix filter). It must also be large enough
(length filter), and enough words of the notice must be left from that word on
(position filter). Only pairs that pass are counted out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeweave.llm.common import split_words, stored

# Words are runs of ASCII letters and digits and of all characters beyond ASCII. These part them.
GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())

# A text that names one of these licenses has the label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Openings of well-known notices, with their labels.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]
# Words in a block, and from one block's start to the next. A notice of up to
# BLOCK - STEP + 1 words lies wholly in some block.
BLOCK, STEP = 64, 32


def _words(text: Column) -> Column:
    return split_words(text, GAPS, lower=True)


def _places(phrase: str) -> Column:
    """Where the phrase's words stand one after another in column ``words``, from 0."""
    own = phrase.split()
    here = lambda i: reduce(lambda a, b: a & b, [F.get("words", i + k) == w for k, w in enumerate(own)])
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), here)
    # Most texts lack the phrase's last word and need no search.
    return F.when(F.array_contains("words", own[-1]), starts).otherwise(F.array().cast("array<int>"))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))


def _ordered(texts: DataFrame, sets: list[tuple[str, set[str]]]) -> list[tuple[str, list[str]]]:
    """Each notice's words, rarest in the corpus first. Only the notices' own words are counted."""
    every = sorted(set().union(*(s for _, s in sets)))
    known = texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, every)))).alias("word"))
    count = dict(known.groupBy("word").count().collect())
    return [(label, sorted(s, key=lambda w: (count.get(w, 0), w))) for label, s in sets]


def find_licenses(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, percent: int = 90) -> DataFrame:
    """Label the licenses that texts name or quote.

    ``documents`` needs doc_id and text; other columns are ignored. Returns a row
    per row: doc_id, n_words, n_base (places of a base phrase), first_word and
    last_word (the first and last such place, counted in words from 0, or null),
    base_labels, labels (with those of the notices that a block contains to
    ``percent`` or more; both sorted and comma-joined) and score, the largest
    share of a notice found, 1 for a base phrase, 0 for nothing. A null text
    counts as empty. An empty table gives an empty result.
    """
    key = [F.col("doc_id"), F.xxhash64("text").alias("hash")]
    texts = documents.select(*key, _words(F.col("text")).alias("words"))
    ordered = _ordered(texts, [(label, set(_split(text))) for label, text in notices])

    need = {i: -(-len(own) * percent // 100) for i, (_, own) in enumerate(ordered)}
    prefix = [(w, i, at, len(own), need[i], label, own) for i, (label, own) in enumerate(ordered) for at, w in enumerate(own[: len(own) - need[i] + 1])]
    spark = documents.sparkSession
    index = spark.createDataFrame(prefix, "word string, notice int, at int, n int, need int, label string, own array<string>")
    rare = F.array(*[F.lit(w) for w in sorted({p[0] for p in prefix})])

    block = lambda i: F.array_distinct(F.slice("words", i + 1, BLOCK))
    blocks = texts.where(F.arrays_overlap("words", rare)).select("doc_id", "hash", F.explode(F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.lit(STEP)), block)).alias("block"))
    met = blocks.select("doc_id", "hash", "block", F.explode(F.array_intersect("block", rare)).alias("word"))
    # The index has a few rows for each notice, whatever the corpus.
    pairs = met.join(F.broadcast(index), "word").where((F.size("block") >= F.col("need")) & (F.col("n") - F.col("at") >= F.col("need")))
    share = F.size(F.array_intersect("block", "own"))
    found = pairs.withColumn("share", share).where("share >= need")
    found = found.groupBy("doc_id", "hash").agg(F.collect_set("label").alias("more"), F.max(F.col("share") / F.col("n")).alias("most"))
    found = stored(found.select(F.col("doc_id").alias("_id"), F.col("hash").alias("_hash"), "more", "most"), "license-blocks")

    hits = [_labelled(_places(phrase), label) for phrase, label in PHRASES.items()]
    base = texts.select("doc_id", "hash", F.size("words").cast("bigint").alias("n_words"), F.concat(*hits).alias("hits"))
    joined = base.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left")
    base_labels, none = F.array_distinct("hits.label"), F.array().cast("array<string>")
    return joined.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_base"),
        F.array_min("hits.at").cast("bigint").alias("first_word"),
        F.array_max("hits.at").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.coalesce("more", none))), ",").alias("labels"),
        F.when(F.size("hits") > 0, 1.0).otherwise(F.coalesce("most", F.lit(0.0))).alias("score"),
    )


def _split(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()
