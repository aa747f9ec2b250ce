"""The text operators against brute-force versions, on small texts made up here."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edgeweave.llm import jaccard, licenses, line_chunks, mixing, neighbours, quality_rules, queries, repeats, token_chunks, url_rules, weak_labels

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, v string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int) -> str:
    """Made-up sentences of n words."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("aeioubcdlmnrst") for _ in range(pick.randint(2, 9))) for _ in range(n)]
    lines = [" ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n, 12)]
    return "\n".join(lines)


@pytest.fixture(scope="module")
def texts():
    long, passage = prose(1, 6000), prose(2, 60)
    near = prose(3, 200).split(" ")
    out = [None, "", " \n\t", "one", "one two", long, prose(4, 150) + "\n" + passage, passage + "\n" + prose(5, 150), "Ünï çødé 漢字 \U0001f600 <|endoftext|>  x"]
    out += ["Released under the MIT License. mit  LICENSE", "General Public License", "Licensed under CC BY-NC 4.0.", "echo echo " * 40, "x" * 5000]
    out += [prose(6, 90)] * 4
    for i in range(6):
        changed = list(near)
        changed[20 * i + 5] = f"changed{i}"
        out.append(" ".join(changed))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns whose names the operators also use inside."""
    rows = [(i, t, "en", [None, "a", "b", "é"][i % 4], len(t or ""), "w", "v") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    return rows


def test_licenses(documents, empty, texts):
    found = by_id(licenses.find_licenses(documents))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        at = [k for p in licenses.PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(at))
        assert (found[i].first_word, found[i].last_word) == ((min(at), max(at)) if at else (None, None))
    assert [found[i].labels for i in (9, 10, 11, 5)] == ["mit", "gpl", "cc-by-nc", ""]
    assert licenses.find_licenses(empty).count() == 0


def test_quality_rules(spark, documents, empty, texts):
    trusted = documents.where("doc_id in (5, 6, 7)")
    found = by_id(quality_rules.judge(documents, trusted))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines, found[i].n_repeat_words) == want
        assert found[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[5].kept and not found[12].kept
    assert quality_rules.judge(empty, trusted).count() == 0


def test_quality_threshold_fits_texts_held_out_from_the_trusted(spark):
    # Made up: every fifth text has some junk words that no trusted text has. One in ten is trusted.
    pick = random.Random(4)
    mixed = lambda i: " ".join(f"junk{pick.randrange(5)}" if i % 5 == 0 and k % 16 == 0 else f"word{pick.randrange(10)}" for k in range(200))
    docs = spark.createDataFrame([(i, mixed(i)) for i in range(400)], "doc_id bigint, text string")
    found = by_id(quality_rules.judge(docs, docs.where("doc_id % 10 = 1")))
    assert not any(found[i].kept for i in range(0, 400, 5))
    held_out = [found[i].kept for i in range(400) if i % 5 and i % 10 != 1]
    assert sum(held_out) >= 0.9 * len(held_out)
    # Nothing trusted: the counts alone decide.
    assert all(r.kept for r in quality_rules.judge(docs, docs.limit(0)).collect())


def test_weak_labels_hold_on_texts_with_known_quality(spark, empty):
    # Made up: every fourth text is spoilt in one of three ways.
    spoil = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "*** "), lambda t: " ".join(w for w in t.split() for _ in range(10))]
    rows = [(i, spoil[i // 4 % 3](prose(i, 150)) if i % 4 == 0 else prose(i, 150)) for i in range(240)]
    found = by_id(weak_labels.classify(spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")))
    assert sum(found[i].kept == (i % 4 != 0) for i in range(240)) >= 235
    assert not found[900].kept and not found[901].kept
    assert weak_labels.classify(empty).count() == 0


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_near_duplicates(documents, empty, texts, k, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = by_id(jaccard.near_duplicates(documents, k, percent))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    assert jaccard.near_duplicates(empty, k, percent).count() == 0
    assert jaccard.one_of_each(documents, k, percent).count() == len(set(group))


def test_sets_that_meet_by_chance_are_not_compared_whole(spark, monkeypatch):
    # Made up: 1 and 2 share two thirds of their shingles, 3 and 4 nearly all.
    words = [prose(seed, 1000).split() for seed in (21, 22, 23)]
    texts = [words[0], words[0][:400] + words[2][:190] + words[0][590:], words[1], [*words[1][:500], "changed", *words[1][501:]]]
    kept, write = {}, jaccard.stored

    def noted(df, name):
        kept[name] = write(df, name)
        return kept[name]

    monkeypatch.setattr(jaccard, "stored", noted)
    found = by_id(jaccard.near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts, 1)], "doc_id bigint, text string"), 5, 80))
    assert [found[i].component_id for i in (1, 2, 3, 4)] == [1, 2, 3, 3]
    assert kept["partner-index"].select("v").distinct().count() == 4
    assert kept["whole-sets"].count() == 2


def test_sketches_never_tell_less_than_two_sets_share():
    pick = np.random.default_rng(5)
    pool = pick.integers(0, 1 << 64, 5000, np.uint64)
    sets = [np.unique(pick.choice(pool[: 2 * n], n, replace=False)) for n in (1, 2, 40, 63, 64, 65, 200, 1000, 1100, 2500)]
    sets.append(sets[-1][:-20])
    n, rows = np.array([len(s) for s in sets]), np.array([0, 3, 7, 9])
    shared = np.array([[len(np.intersect1d(sets[i], s)) for s in sets] for i in rows])
    most = jaccard._most_shared(n, [jaccard._sketch(s) for s in sets], rows)
    others = rows[:, None] != np.arange(len(sets))
    assert (jaccard._shared(n, [s.tobytes() for s in sets], rows) == shared)[others].all()
    assert (most >= shared).all() and most[3, 10] == 2480 and most[2, 8] < 900


def test_repeats(documents, empty, texts):
    found, first = by_id(repeats.remove_repeats(documents)), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first.setdefault(data[s : s + 50], i) < i:
                gone[s : s + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(data, gone) if not g)
        spans = sum(1 for run in bytes(gone).split(b"\0") if run)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(data), sum(gone), spans, kept)
    assert repeats.remove_repeats(empty).count() == 0


def test_line_chunks_keep_the_first_place(spark, documents, empty, texts):
    passage = prose(7, 360)
    rows = [(1, prose(8, 60) + "\n" + passage), (2, passage + "\n" + prose(9, 60)), (3, None), (4, ""), (5, prose(10, 100)), (5, prose(10, 100))]
    found = {(r.doc_id, r.text): r.n_removed for r in line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[rows[0]] == 0 and found[3, None] == 0 and found[4, ""] == 0 and found[rows[4]] == 0
    (cut,) = [text for i, text in found if i == 2]
    # Whole lines go, those of the passage only, and most of them.
    left = cut.split("\n")
    assert set(prose(9, 60).split("\n")) <= set(left) and len(left) < 20 < len(rows[1][1].split("\n"))
    assert line_chunks.drop_repeated_chunks(empty).count() == 0
    assert line_chunks.drop_repeated_chunks(documents).columns == [*documents.columns, "n_removed"]


def test_repeated_paragraphs_go_and_short_lines_stay(spark):
    paragraph, short = prose(11, 60).replace("\n", " "), "A short line."
    rows = [(i, "\n".join([prose(20 + i, 12), short, paragraph, prose(30 + i, 12)])) for i in range(4)]
    found = by_id(line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [found[i].text for i in range(4)] == [rows[0][1]] + [t.replace(paragraph + "\n", "") for _, t in rows[1:]]


def test_repeated_passages_are_found_without_moving_their_texts(spark):
    docs = spark.createDataFrame([(1, "a b\nc d"), (2, "a b\nc d")], "doc_id bigint, text string")
    found = line_chunks.drop_repeated_chunks(docs)
    # The texts are read for the result alone, to be cut.
    assert found._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1
    assert {(r.doc_id, r.text, r.n_removed) for r in found.collect()} == {(1, "a b\nc d", 0), (2, "", 2)}


def test_passages_of_few_short_lines_go_whole(spark):
    # Made-up passages of 2 to 7 lines, some with blank lines inside, each in two texts with other neighbours.
    shared = [prose(40 + i, 12 * (2 + i % 6)).replace("\n", "\n\n" if i % 5 == 0 else "\n") for i in range(30)]
    own = [[prose(100 + 4 * i + k, 24) for k in range(4)] for i in range(30)]
    rows = [(i, "\n".join([own[i][0], shared[i], own[i][1]])) for i in range(30)] + [(100 + i, "\n".join([own[i][2], shared[i], own[i][3]])) for i in range(30)]
    found = by_id(line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [found[i].text for i in range(30)] == [text for _, text in rows[:30]]
    assert [found[100 + i].text.split("\n") for i in range(30)] == [(o[2] + "\n" + o[3]).split("\n") for o in own]
    assert [found[100 + i].n_removed for i in range(30)] == [len(s.split("\n")) for s in shared]


def test_nothing_is_left_of_copies_of_whole_texts(spark):
    short, long = [prose(300 + i, 6) for i in range(5)], [prose(310 + i, 60).replace("\n", " ") for i in range(3)]
    whole = ["\n".join(x) for x in ([short[0], long[0]], [long[1], short[1]], [short[2], long[2], short[3], long[0], short[4]], [long[1], "", short[0], "", long[2], ""])]
    rows = [(i, t) for i, t in enumerate(whole)] + [(10 + i, t) for i, t in enumerate(whole)] + [(20, short[0]), (21, short[0])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.char_length("text").cast("bigint"))
    found = by_id(line_chunks.drop_repeated_chunks(docs))
    assert [found[10 + i].text.strip("\n") for i in range(4)] == [""] * 4
    assert found[20].text == found[21].text == short[0]
    assert {r.doc_id for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()} == {0, 1, 2, 3, 20, 21}


def test_mix_meets_targets(spark, empty):
    rows = [(i, "w " * (1 + i * 7 % 90), ["a", "b", "c", None][i % 4]) for i in range(400)] + [(900, None, "a"), (901, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found, again = mixing.mix(docs).collect(), mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 45
    assert all(r.taken <= 3 * r.size and r.taken == r.copies * r.size for r in found)
    assert abs(sum({r.source: r.target for r in found}.values()) - sum(r.size for r in found)) < 1e-6
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in found)
    assert mixing.mix(empty).count() == 0


def test_tokens_equal_those_of_whole_texts(documents, empty, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    found = by_id(token_chunks.encode(documents, path))
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(found[i].ids), "<u4").tolist() == ids
        assert found[i].decoded == whole.decode(ids, skip_special_tokens=False) == (text or "")
    assert token_chunks.encode(empty, path).count() == 0


def test_url_rules(spark):
    urls = ["http://www.Example.com/en/1?x", "https://m.example.com/en/1", "http://a.net/fr/#t", "http://com", "x", None, "ftp://b.org/es/9"]
    mined = [f"http://casino.host{i % 5}.org/{'bonus' if i % 2 else 'news'}/{i}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls + mined)), "page_id bigint, url string")
    # Made-up labels: exactly the bonus pages are bad.
    bad = spark.createDataFrame([(7 + i, i % 2 == 1) for i in range(150)], "page_id bigint, bad boolean")
    found = {r.page_id: r for r in url_rules.judge_urls(pages, bad).collect()}
    assert [(found[i].host, found[i].rule, found[i].verdict) for i in range(7)] == [
        ("www.example.com", "www.example.com/en/", "allow"),
        ("m.example.com", "example.com/en/", "block"),
        ("a.net", "net/fr/", "block"),
        ("com", None, "allow"),
        ("", None, "allow"),
        ("", None, "allow"),
        ("b.org", None, "allow"),
    ]
    assert all(found[7 + i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert url_rules.judge_urls(pages.limit(0), bad).count() == 0


def test_url_rules_need_the_same_pages_in_a_large_table(spark):
    # Made up: one host has 20 labelled pages, all bad, beside 40,000 good ones elsewhere.
    url = F.when(F.col("id") < 30, F.concat(F.lit("http://casino.org/"), "id")).otherwise(F.concat(F.lit("http://site"), F.col("id") % 900, F.lit(".org/"), "id"))
    pages = spark.range(40_000).select(F.col("id").alias("page_id"), url.alias("url"))
    labels = pages.where("page_id < 20 or page_id >= 30").select("page_id", (F.col("page_id") < 20).alias("bad"))
    blocked = url_rules.judge_urls(pages, labels).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in blocked) == list(range(30))


def test_hosts_of_well_written_toxic_pages_are_blocked(spark, scratch):
    # Made up: all documents are of good quality, and those of one host are toxic.
    host = F.when(F.col("id") % 2 == 0, "http://spite.org/").otherwise("http://kind.org/")
    spark.range(60).select(F.col("id").alias("page_id"), F.concat(host, "id").alias("url")).write.parquet(f"{scratch}/pages.parquet")
    spark.range(40).selectExpr("id as doc_id", "1 as quality", "int(id % 2 = 0) as toxic").write.parquet(f"{scratch}/labels.parquet")
    found = queries.url_verdicts(spark, scratch).collect()
    assert all(r.verdict == ("block" if r.page_id % 2 == 0 else "allow") for r in found) and len(found) == 60


def test_neighbours_find_nine_tenths(spark):
    pick = np.random.default_rng(5)
    x = pick.normal(size=(1500, 32)).astype("float32")
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9010, [0.0] * 32), (9020, [float("nan")] * 32), (9030, [None, 1.0]), (9040, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 10):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        want = np.argsort(-score, kind="stable")[:5].tolist()
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert len(own) == 5 and q not in own
        hits += len(set(own) & set(want))
        if 100 <= q < 160:
            assert own == want
    assert hits >= 0.9 * 5 * 150
    assert {r.query_id for r in found} == set(range(0, 1500, 10))
    # Made up: four opposite directions share no bucket with the query, yet are all there is.
    few = spark.createDataFrame([(i, [float(i == k) - float(i == k + 4) for k in range(4)]) for i in range(5)], "vec_id bigint, embedding array<float>")
    assert [(r.vec_id, r.rank) for r in sorted(neighbours.nearest_neighbours(few, F.col("vec_id") == 0).collect(), key=lambda r: r.rank)] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
